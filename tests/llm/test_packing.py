"""Test that token ids match the reference tokenizer and packed sequences respect their limits. Texts are synthetic."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rollbook.llm import tokens
from rollbook.llm.packing import (
    SequenceLimits,
    Piece,
    fill_sequences,
    pack_documents,
    pack_examples,
)
from rollbook.llm.tokens import Encoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    requires_tokenizers,
    make_text,
)
from tests.support.compare import assert_rows_equal, table
from tests.support.made_up import make_df

pytestmark = requires_tokenizers


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def make_example(doc_id, num_tokens, prompt_length=0):
    return Piece(doc_id, 0, np.zeros(num_tokens, "<u4"), prompt_length, num_tokens)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_distinct_words_matches_reference_tokenizer(name):
    fragments = [*" \n\t\r.,!?'<|>a1é東🏠\0\x1c\x85\xa0\u2003\u3000"]
    fragments += [" ", "  ", "\n\n", "the", "'s", "'ll", "...", "<|endoftext|>"]
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(30_000)
    ]
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    for batch in (texts, ["", ""], ["a"], []):
        assert [
            ids.tolist()
            for ids in encoder.encode(pa.array(["before", *batch]).slice(1))
        ] == encode_texts(batch, name)


def test_word_cache_reuse_and_eviction_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 7)
    encoder = Encoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    for batch in [
        ["a"],
        ["a", ""],
        *([make_text(n % 4, 30) + "  ", make_text(n % 3, n)] for n in range(20)),
        ["a"],
    ]:
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(batch))
        ] == encode_texts(batch)


def test_query_packs_each_token_once_with_little_padding(spark, sample_dir):
    rows = table(sample_dir, "documents")
    ids_by_doc = {
        row["doc_id"]: np.array([*ids, 0], "<u4")
        for row, ids in zip(rows, encode_texts(row["text"] for row in rows))
    }
    segments = pack_documents(spark, sample_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments):
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(ids_by_doc[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(
            ids_by_doc[segment.doc_id][segment.start :][: segment.length]
        )
        doc_offsets[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset == sequence_lengths[segment.sequence_id]
            and segment.length > 0
        )
        sequence_lengths[segment.sequence_id] += segment.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        max(sequence_lengths.values()) <= 1024
        and np.mean(list(sequence_lengths.values())) > 0.98 * 1024
    )


def test_packs_all_edge_case_rows(spark):
    sequences = pack_examples(
        make_documents_df(spark, EDGE_CASE_ROWS),
        get_tokenizer_path(),
        end_id=50256,
        pad_id=7,
    ).collect()
    packed_tokens = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert ids[sequence.tokens :] == [7] * (
            0 if sequence.tokens.bit_count() == 1 else 1024 - sequence.tokens
        )
        packed_tokens += [
            (str(s.doc_id), s.start + n, ids[s.offset + n])
            for s in sequence.segments
            for n in range(s.length)
        ]
    encoded_rows = zip(EDGE_CASE_ROWS, encode_texts(text for _, text in EDGE_CASE_ROWS))
    expected_tokens = [
        (str(row[0]), *token)
        for row, ids in encoded_rows
        for token in enumerate([*ids, 50256])
    ]
    assert sorted(packed_tokens) == sorted(expected_tokens)
    assert pack_examples(make_documents_df(spark, []), get_tokenizer_path()).isEmpty()


def test_packs_instructions_unsplit_within_limits_regardless_of_row_order(spark):
    rng = random.Random(2)
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=100)
    rows = [
        (n, make_text(n, rng.randint(0, 40)) or None, make_text(-n, rng.randint(0, 20)))
        for n in range(700)
    ]

    def pack_rows(input_rows):
        examples_df = make_df(
            spark, input_rows, "doc_id long, question string, text string"
        ).coalesce(1)
        return pack_examples(
            examples_df, get_tokenizer_path(), limits, prompt="question"
        )

    sequences = pack_rows(rows).collect()
    assert all(
        s.tokens <= 256 and len(s.segments) <= 4 and s.loss_tokens <= 100
        for s in sequences
    )
    encoded_pairs = zip(
        encode_texts(row[1] for row in rows), encode_texts(row[2] for row in rows)
    )
    expected = [
        (n, len(question), len(question) + len(answer) + 1)
        for n, (question, answer) in enumerate(encoded_pairs)
    ]
    assert (
        sorted(
            (s.doc_id, s.prompt_length, s.length)
            for row in sequences
            for s in row.segments
        )
        == expected
    )
    assert_rows_equal(pack_rows(rows[::-1]), sequences)


def test_packing_heuristic_pairs_complementary_examples():
    long_prompts, long_answers = (
        [make_example(n, *sizes) for n in range(100)] for sizes in [(60, 55), (40, 0)]
    )
    sequences = list(
        fill_sequences(
            long_prompts + long_answers, SequenceLimits(tokens=100, loss_tokens=50)
        )
    )
    assert [
        sorted(segment.demand() for segment in segments) for segments in sequences
    ] == [[(40, 1, 40), (60, 1, 5)]] * 100


def test_splits_examples_only_when_over_limits_or_to_fill_gaps():
    def get_packed_sizes(examples, limits, max_gap=None):
        return [
            [segment.demand() for segment in segments]
            for segments in fill_sequences(examples, limits, max_gap)
        ]

    assert get_packed_sizes([make_example(1, 25, 12)], SequenceLimits(10, 1, 6)) == [
        [(10, 1, 0)],
        [(8, 1, 6)],
        [(6, 1, 6)],
        [(1, 1, 1)],
    ]
    worst_case = [make_example(n, 513) for n in range(1000)]
    assert (
        len(get_packed_sizes(worst_case, SequenceLimits())),
        len(get_packed_sizes(worst_case, SequenceLimits(), max_gap=0)),
    ) == (1000, 501)
    with pytest.raises(ValueError):
        SequenceLimits(segments=0)
