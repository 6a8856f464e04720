"""Test spaced-seed matching against a brute-force comparison of all document and benchmark windows."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from rollbook.llm import decontamination
from rollbook.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from rollbook.llm.features import PART_CHARS
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, make_text, words
from tests.support.compare import assert_rows_equal, table
from tests.support.made_up import make_df


def make_benchmark_df(spark, rows):
    return make_df(spark, list(rows), "item_id long, text string")


def expected_overlaps(rows, items, config):
    matches_by_window = {}
    for item_id, item_text in items:
        item_words = item_text.split()
        size = min(len(item_words), config.words)
        max_mismatches = config.substitutions if size == config.words else 0
        for doc_id, text in rows if size >= config.min_words else []:
            doc_words = text.split()
            for doc_start in range(len(doc_words) - size + 1):
                for item_start in range(len(item_words) - size + 1):
                    mismatches = sum(
                        a != b
                        for a, b in zip(
                            doc_words[doc_start : doc_start + size],
                            item_words[item_start:],
                        )
                    )
                    if mismatches <= max_mismatches:
                        matches_by_window.setdefault(
                            (doc_id, doc_start, size), []
                        ).append((mismatches, item_id))
    return [
        (*window, *reversed(min(matches)))
        for window, matches in matches_by_window.items()
    ]


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapConfig(),
        OverlapConfig(16, 3),
        OverlapConfig(8, 0),
        OverlapConfig(4, 3, 1),
    ],
)
def test_seed_masks_tolerate_all_allowed_substitutions(overlap):
    for positions in combinations(range(overlap.words), overlap.substitutions):
        assert any(
            not set(mask) & set(positions) for mask in overlap.masks(overlap.words)
        )


@pytest.mark.parametrize("saturated", [False, True])
def test_finds_all_overlaps_regardless_of_filter_false_positives(
    spark, monkeypatch, saturated
):
    if saturated:
        monkeypatch.setattr(
            decontamination, "accumulate", lambda rows, size, *_: np.full(size, -1)
        )
    rng = random.Random(4)
    config = OverlapConfig(words=9, substitutions=2, min_words=5)
    rows = [
        (n, " ".join(rng.choices("abcd", k=rng.randint(0, 60)))) for n in range(120)
    ]
    items = [
        (n, " ".join(rng.choices("abcd", k=size)))
        for n, size in enumerate([3, 5, 5, 6, 9, 12, 30, 30])
    ]
    items.append((-1, items[-1][1]))
    expected = expected_overlaps(rows, items, config)
    assert len(expected) > 100
    assert_rows_equal(
        find_overlaps(
            make_documents_df(spark, rows), make_benchmark_df(spark, items), config
        ),
        expected,
    )


def test_shared_template_produces_few_candidate_pairs(spark, monkeypatch):
    template = make_text("template", 11)
    candidate_dfs = []
    original_hits = decontamination._hits
    items = [(n, f"{template} item{n // 2} end{n}") for n in range(200)]
    rows = [(n, f"{template} item{n} end{3 * n}") for n in range(200)]
    monkeypatch.setattr(
        decontamination,
        "_hits",
        lambda *args: candidate_dfs.append(original_hits(*args)) or candidate_dfs[0],
    )
    overlaps_df = find_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_rows_equal(overlaps_df, expected_overlaps(rows, items, OverlapConfig()))
    assert candidate_dfs[0].count() < len(rows) * len(items) / 10


def test_detects_contamination_despite_edits_case_and_punctuation(spark):
    item_words = words("item", 30)
    chinese_text = "天地玄黄宇宙洪荒日月盈昃辰宿列张"

    def replace_every_nth_word(step):
        return " ".join(
            "other" if n % step == 0 else word for n, word in enumerate(item_words)
        )

    contaminated_rows = [
        (30, f"{make_text(1)} “{'—'.join(item_words).upper()}”\n{make_text(2)}"),
        (31, replace_every_nth_word(5)),
        (32, "y " * (PART_CHARS // 2 - 15) + " ".join(item_words[:13])),
        (33, f"前言：{chinese_text}。"),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (34, replace_every_nth_word(3)),
        (35, f"{make_text(3)} {' '.join(item_words[5:15])} {make_text(4)}"),
    ]
    docs_df = make_documents_df(
        spark, [*contaminated_rows, contaminated_rows[0], *clean_rows]
    )
    benchmark_df = make_benchmark_df(
        spark,
        [
            *[(7, " ".join(item_words))] * 2,
            (None, chinese_text),
            (8, None),
            (9, ""),
            (10, "one"),
        ],
    )
    flags_df = flag_contaminated(docs_df, benchmark_df)
    first_match = (30, 7, 60, 89)
    assert_rows_equal(
        flags_df.filter("contaminated").select(
            "doc_id", "item_id", "first_word", "last_word"
        ),
        [
            first_match,
            first_match,
            (31, 7, 1, 29),
            (32, 7, PART_CHARS // 2 - 15, PART_CHARS // 2 - 3),
            (33, None, 2, 17),
        ],
    )
    assert flags_df.count() == docs_df.count()
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_tables(spark):
    assert flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, make_text(1))])
    ).isEmpty()
    flags_df = flag_contaminated(
        make_documents_df(spark, [(1, make_text(1))]), make_benchmark_df(spark, [])
    )
    assert_rows_equal(flags_df, [(1, False, 0, None, None, None)])


def test_query_flags_documents_that_quote_benchmark(spark, sample_dir):
    def extract_ngrams(text, size):
        tokens = re.findall(r"[^\W_]+", (text or "").casefold())
        return set(zip(*(tokens[n:] for n in range(size))))

    def find_overlapping_doc_ids(size):
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(item["text"], size)
                for item in table(sample_dir, "benchmark")
            )
        )
        return {
            row["doc_id"]
            for row in table(sample_dir, "documents")
            if extract_ngrams(row["text"], size) & benchmark_ngrams
        }

    flags = decontamination.find_benchmark_leaks(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in flags if row.contaminated}
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= flagged_ids
        <= find_overlapping_doc_ids(6)
    )
