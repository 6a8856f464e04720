"""Evaluate the quality, toxicity and language models on held-out documents. The inline texts are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import features
from rollbook.llm.features import CharNgramHasher
from rollbook.llm.fitting import minimise, sigmoid
from rollbook.llm.language import LanguageModel, identify_languages
from rollbook.llm.quality import Network, QualityModel, WordVectors, score_quality
from rollbook.llm.toxicity import ToxicityModel, score_toxicity
from rollbook.sources.tables import read_input
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    make_text,
    words,
)
from tests.support.compare import assert_rows_equal, table
from tests.support.made_up import make_df

GREEK_TRANSLATION_TABLE = str.maketrans("abcdefghilmnoprstu", "αβγδεζηθικλμνξοπρσ")


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "query, column, threshold, least_recall",
    [
        (score_quality, "quality", 0.5, {0: 0.9, 1: 0.97}),
        (score_toxicity, "toxic", 0.7, {0: 0.97, 1: 0.7}),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, column, threshold, least_recall
):
    predictions = {row.doc_id: row for row in query(spark, sample_dir).collect()}
    assert predictions.keys() == {
        row["doc_id"] for row in table(sample_dir, "documents")
    }
    assert all(
        row.held_out == (assign_fold(row.doc_id, 3) == 1)
        for row in predictions.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in predictions.values()
    )
    for label, min_recall in least_recall.items():
        rows = [
            predictions[row["doc_id"]]
            for row in table(sample_dir, "labels")
            if row[column] == label
        ]
        assert (
            np.mean([row.predicted == label for row in rows if row.held_out])
            >= min_recall
        )

    flipped_label = F.expr(f"IF(crc32(string(doc_id)) % 3 = 1, 1 - {column}, {column})")
    read_input(spark, sample_dir, "labels").withColumn(
        column, flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_input(spark, sample_dir, "documents").select("doc_id", "text")
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(query(spark, str(tmp_path)), predictions.values())


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
def test_handles_edge_case_rows_and_labels(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    labels = [(1, 0), (2, 1), (-10, 1), (12, 1), (12, 1), (13, 0)]
    labels += [(4, 1), (4, 0), (5, None), (6, 7), (None, 1), (99, 0)]
    scores = docs_df.select(
        "doc_id", model.train(docs_df, make_labels_df(spark, labels)).score()
    ).collect()
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[1] == dict(scores)[2]
    )


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
def test_trains_on_zero_or_one_example(spark, model):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "text")])
    untrained_model = model.train(empty_df, make_labels_df(spark, []))
    assert empty_df.select(untrained_model.score()).collect() == []
    assert docs_df.select(untrained_model.score()).first()[0] == 0.5
    assert (
        docs_df.select(
            model.train(docs_df, make_labels_df(spark, [(1, 1)])).score()
        ).first()[0]
        > 0.5
    )


def test_drops_low_quality_document_with_high_quality_prefix(spark):
    def make_spam(seed, num_words):
        return " ".join(word.upper() + "$$!" for word in words(seed, num_words))

    rows = [
        (
            n,
            (
                make_text(n, 3 + 40 * n)
                if n % 2
                else f"{make_text(n, 3)} {make_spam(n, 20 + 40 * n)}"
            ),
        )
        for n in range(120)
    ]
    labels_df = make_labels_df(spark, ((n, n % 2) for n in range(120)))
    model = QualityModel.train(
        make_documents_df(spark, rows), labels_df, max_examples=100
    )
    test_df = make_documents_df(
        spark,
        [
            (1, LONG_TEXT),
            (1, LONG_TEXT),
            (2, f"{make_text('start', 3000)} {make_spam('rest', 60_000)}"),
        ],
    )
    assert model.keep_good(test_df).columns == test_df.columns
    assert_rows_equal(model.keep_good(test_df).select("doc_id"), [(1,), (1,)])


def test_detects_unseen_insult_variant_at_end_of_long_text(spark):
    # "grobnik" is an insult made up for the test.
    rows = [
        (n, make_text(n, 10 + n) + n % 2 * f" grobnik{'ae'[n % 4 // 2]}")
        for n in range(120)
    ]
    model = ToxicityModel.train(
        make_documents_df(spark, rows),
        make_labels_df(spark, ((n, n % 2) for n in range(120))),
    )
    filler = f"{make_text('filler')} " * 1000
    test_df = make_documents_df(spark, [(0, filler), (1, filler + "GROBNIKS")])
    assert_rows_equal(
        test_df.select("doc_id", model.score() >= 0.7), [(0, False), (1, True)]
    )


def test_benign_passage_does_not_mask_toxicity(spark):
    # "grobnik" is an insult made up for the test.
    greeting = make_text("greeting", 12)
    rows = [
        (n, f"{make_text(n, 10 + n)} {'grobnik' if n % 2 else greeting}")
        for n in range(120)
    ]
    model = ToxicityModel.train(
        make_documents_df(spark, rows),
        make_labels_df(spark, ((n, n % 2) for n in range(120))),
    )
    test_df = make_documents_df(
        spark, [(0, make_text("plain")), (1, f"{greeting} grobnik")]
    )
    assert_rows_equal(
        test_df.select("doc_id", model.score() >= 0.7), [(0, False), (1, True)]
    )


def test_words_with_same_neighbours_share_context_vector(spark):
    texts = ["a small cat sat down", "a small dog sat down", "go to bed"]
    vectors = WordVectors.learn(make_documents_df(spark, enumerate(texts)))
    cat, dog, bed = (
        vectors.pool(word)[: vectors.contexts.shape[1]]
        for word in ("cat", "dog", "bed")
    )
    assert cat @ dog == pytest.approx(1) and abs(cat @ bed) < 0.5


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(8000, 2))
    true_probs = sigmoid(3 * inputs[:, 0] * inputs[:, 1])
    network = Network.fit(
        inputs[:4000], (rng.random(4000) < true_probs[:4000]).astype(int)
    )
    assert np.abs(network.probability(inputs[4000:]) - true_probs[4000:]).mean() < 0.04


def test_temperature_scaling_calibrates_overfitted_network():
    rng = np.random.default_rng(1)
    network = Network.fit(rng.normal(size=(500, 60)), rng.integers(2, size=500))
    assert network.temperature > 3
    assert np.abs(network.probability(rng.normal(size=(500, 60))) - 0.5).mean() < 0.15


def test_minimise_converges_on_ill_conditioned_problem():
    scales = np.geomspace(0.1, 100, 20)
    solution = minimise(
        lambda x: (scales @ (x - 3) ** 2, 2 * scales * (x - 3)), np.zeros(20), 200
    )
    assert solution == pytest.approx(3, abs=0.01)


def test_chunking_preserves_ngram_counts(monkeypatch):
    hasher = CharNgramHasher((1, 3, 5), 12)
    text = make_text(1, 200) + "🏠É"
    unchunked_counts = hasher.count(text)
    assert unchunked_counts[1].sum() == sum(
        len(text) + 3 - size for size in hasher.sizes
    )
    monkeypatch.setattr(features, "PART_CHARS", 17)
    assert all(map(np.array_equal, hasher.count(text), unchunked_counts))
    assert [
        word for chunk in features.chunk_text(text) for word in chunk.split()
    ] == text.split()


def test_identifies_held_out_languages_without_leakage(spark, sample_dir, tmp_path):
    predictions = identify_languages(spark, sample_dir).collect()
    true_langs = {
        row["doc_id"]: row["lang"]
        for row in table(sample_dir, "documents")
        if row["text"] and row["lang"]
    }
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in predictions
    )
    eval_rows = [
        row for row in predictions if row.held_out and row.doc_id in true_langs
    ]
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id] and not row.rejected
                for row in eval_rows
            ]
        )
        >= 0.97
    )

    masked_lang = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    docs_df = read_input(spark, sample_dir, "documents").withColumn("lang", masked_lang)
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(identify_languages(spark, str(tmp_path)), predictions)


def test_unknown_languages_are_rejected_and_texts_without_letters_undetermined(
    spark, sample_dir
):
    model = LanguageModel.train(
        read_input(spark, sample_dir, "documents"), examples_per_language=100
    )
    assert min(Counter(model.languages).values()) > 1
    greek_text = make_text(1, 300).translate(GREEK_TRANSLATION_TABLE)
    predictions = dict(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (20, greek_text)])
        .select("doc_id", model.identify())
        .collect()
    )
    assert [tuple(predictions[n]) for n in (1, 2, 3, 7)] == [("und", 0.0, True)] * 4
    assert predictions[20].rejected and all(
        predictions[n].lang in model.languages
        for n in predictions.keys() - {1, 2, 3, 7}
    )


def test_identifies_dominant_language_of_mixed_text_despite_class_imbalance(spark):
    vocabularies = {
        "common": words("common", 100),
        "rare": [
            word.translate(GREEK_TRANSLATION_TABLE) for word in words("rare", 100)
        ],
    }
    rng = np.random.default_rng(2)

    def sample_text(**word_counts):
        return " ".join(
            word
            for lang, count in word_counts.items()
            for word in rng.choice(vocabularies[lang], count)
        )

    rows = [
        (n, sample_text(**{lang: 100}), lang)
        for n, lang in enumerate(["common"] * 300 + ["rare"] * 15)
    ]
    model = LanguageModel.train(
        make_df(spark, rows, "doc_id long, text string, lang string")
    )
    mixed_df = make_documents_df(
        spark,
        [(1, sample_text(common=70, rare=30)), (2, sample_text(common=30, rare=70))],
    )
    assert_rows_equal(
        mixed_df.select("doc_id", model.identify()["lang"]),
        [(1, "common"), (2, "rare")],
    )


def test_language_model_handles_invalid_tied_and_empty_training_data(spark):
    def train_and_predict(*rows, **kwargs):
        model = LanguageModel.train(
            make_df(spark, rows, "doc_id long, text string, lang string"), **kwargs
        )
        return spark.range(1).select(model.identify(F.lit("same"))).first()[0].lang

    tied_rows = [
        (1, "same", "b"),
        (1, "same", "b"),
        (None, "same", "a"),
        (2, None, "c"),
        (3, "same", None),
        (4, "1", "d"),
    ]
    assert train_and_predict() == "und"
    assert (
        train_and_predict(*tied_rows)
        == train_and_predict(*tied_rows * 500, examples_per_language=1)
        == "a"
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_and_predict(*tied_rows, max_languages=1)
