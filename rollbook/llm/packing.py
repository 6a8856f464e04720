"""Pack tokenized examples into training sequences using vector bin packing.

A sequence has three capacities: tokens, segments, and tokens that contribute to the loss. It is filled
using the dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011): among the
buffered pieces that fit, pick the one whose demand best matches the remaining capacity, weighting each
dimension by the total buffered demand. Partitions are packed independently, so there is no shuffle.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import chain, islice, repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm import corpus
from rollbook.llm.tokens import Encoder
from rollbook.llm.workers import sanitize_text

_MAX_BUFFERED_PIECES = 512
_SEQUENCE_BATCH_SIZE = 512
# A sequence id has the partition id in its high bits and a per-partition counter in this many low bits.
_SEQUENCE_NUMBER_BITS = 32
_SEGMENT_TYPE = pa.struct(
    dict.fromkeys(
        ["doc_id", "start", "length", "prompt_length", "doc_tokens", "offset"],
        pa.int64(),
    )
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["sequence_id", "tokens", "loss_tokens"], pa.int64()),
        "token_ids": pa.binary(),
        "segments": pa.list_(_SEGMENT_TYPE),
    }
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"nothing fits into {self}")


class Piece(NamedTuple):
    """A slice of an example's token ids at offset `start`. The first `prompt_length` are excluded from the loss."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    prompt_length: int
    doc_tokens: int

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, len(self.ids) - self.prompt_length

    def cut(
        self, max_tokens: int, max_loss_tokens: int
    ) -> tuple["Piece", "Piece | None"]:
        """Split into the longest prefix within both limits and the remainder, which is None if everything fits."""
        size = min(max_tokens, self.prompt_length + max_loss_tokens)
        if size >= len(self.ids):
            return self, None
        doc_id, start, ids, prompt_length, doc_tokens = self
        head = Piece(doc_id, start, ids[:size], min(prompt_length, size), doc_tokens)
        return head, Piece(
            doc_id, start + size, ids[size:], max(prompt_length - size, 0), doc_tokens
        )


def fill_sequences(
    examples: Iterable[Piece], limits: SequenceLimits, max_gap: int | None = None
) -> Iterator[list[Piece]]:
    """Pack a stream of examples, buffering up to `_MAX_BUFFERED_PIECES` pieces at a time. See `pack_examples`."""
    buffer = _PieceBuffer(limits, max_gap)
    for remainder in examples:
        while remainder:
            piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            if len(piece.ids) == limits.tokens:
                yield [piece]
                continue
            if not buffer.free:
                yield buffer.take_sequence()
            buffer.put(piece)
    while len(buffer.free) < _MAX_BUFFERED_PIECES:
        yield buffer.take_sequence()


class _PieceBuffer:
    """Fixed-size buffer of pieces, with one demand matrix column per slot. Free slots have zero demand."""

    def __init__(self, limits: SequenceLimits, max_gap: int | None):
        self.free = list(reversed(range(_MAX_BUFFERED_PIECES)))
        self._pieces: dict[int, Piece] = {}
        self._capacity = np.array(astuple(limits), float)
        self._demands = np.zeros((len(self._capacity), _MAX_BUFFERED_PIECES))
        self._max_gap = limits.tokens if max_gap is None else max_gap

    def put(self, piece: Piece) -> None:
        slot = self.free.pop()
        # Copy the slice, since a view would keep a long document's entire token array in memory.
        self._pieces[slot] = piece._replace(ids=piece.ids.copy())
        self._demands[:, slot] = piece.demand()

    def take_sequence(self) -> list[Piece]:
        sequence, remaining = [], self._capacity.copy()
        # Piece demand, remaining capacity and total demand are each normalized by capacity, hence the cube.
        weights = self._demands.sum(axis=1) / self._capacity**3
        while remaining[0] and remaining[1]:
            scores = (
                (weights * remaining)
                @ self._demands
                * (self._demands <= remaining[:, None]).all(axis=0)
            )
            best_slot = int(scores.argmax())
            if not scores[best_slot]:
                return sequence + self._cut_to_fill(
                    int(remaining[0]), int(remaining[2])
                )
            remaining -= self._demands[:, best_slot]
            sequence.append(self._take(best_slot))
        return sequence

    def _cut_to_fill(self, max_tokens: int, max_loss_tokens: int) -> list[Piece]:
        if max_tokens <= self._max_gap or not max_loss_tokens or not self._pieces:
            return []
        head, remainder = self._take(int(self._demands[0].argmax())).cut(
            max_tokens, max_loss_tokens
        )
        self.put(remainder)
        return [head]

    def _take(self, slot: int) -> Piece:
        self._demands[:, slot] = 0
        self.free.append(slot)
        return self._pieces.pop(slot)


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    max_gap: int | None = None,
    end_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize and pack examples into one (sequence_id, tokens, loss_tokens, token_ids, segments) row per sequence.

    Each example consists of the token ids of the optional column named by `prompt`, then those of `text`,
    then `end_id`. Only prompt tokens are excluded from the loss. An example is split only if it exceeds
    the limits on its own or, when `max_gap` is set, to fill a gap of more than `max_gap` tokens.

    `token_ids` holds little-endian uint32 values, padded to the limit unless the token count is a power
    of two. Each segment records its `doc_id`, its `start` within the example's `doc_tokens` tokens, its
    `length`, its `offset` in the sequence and its `prompt_length`. Null texts are treated as empty and
    produce only `end_id`. All rows are packed, including duplicates and null ids. Rows are sorted within
    partitions and ties are broken by buffer slot, so task retries produce the same sequences.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        base_id = first_batch["task"][0].as_py() << _SEQUENCE_NUMBER_BITS
        batches = chain([first_batch], batches)
        sequences = fill_sequences(
            _tokenize_batches(batches, Encoder(tokenizer_json), end_id), limits, max_gap
        )
        rows = (
            _build_sequence_row(seq_id, pieces, limits.tokens, pad_id)
            for seq_id, pieces in enumerate(sequences, base_id)
        )
        while batch_rows := list(islice(rows, _SEQUENCE_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=_SEQUENCE_SCHEMA)

    text_cols = {"text": sanitize_text("text")} | (
        {"prompt": sanitize_text(prompt)} if prompt else {}
    )
    input_df = examples.select(F.col("doc_id").cast("long"), *text_cols.values()).toDF(
        "doc_id", *text_cols
    )
    sorted_df = input_df.sortWithinPartitions(*input_df.columns).withColumn(
        "task", F.spark_partition_id()
    )
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    eos = np.array([end_id], "<u4")
    for batch in batches:
        prompts = (
            encoder.encode(batch["prompt"])
            if "prompt" in batch.schema.names
            else repeat(eos[:0])
        )
        for doc_id, prompt_ids, text_ids in zip(
            batch["doc_id"].to_pylist(), prompts, encoder.encode(batch["text"])
        ):
            ids = np.concatenate([prompt_ids, text_ids, eos])
            yield Piece(doc_id, 0, ids, len(prompt_ids), len(ids))


def _build_sequence_row(
    seq_id: int, pieces: list[Piece], max_tokens: int, pad_id: int
) -> tuple:
    segments, num_tokens, num_prompt_tokens = [], 0, 0
    for doc_id, start, ids, prompt_length, doc_tokens in pieces:
        segments.append(
            (doc_id, start, len(ids), prompt_length, doc_tokens, num_tokens)
        )
        num_tokens = num_tokens + len(ids)
        num_prompt_tokens = num_prompt_tokens + prompt_length
    padding = (
        b""
        if num_tokens.bit_count() == 1
        else pad_id.to_bytes(4, "little") * (max_tokens - num_tokens)
    )
    return (
        seq_id,
        num_tokens,
        num_tokens - num_prompt_tokens,
        b"".join([*(piece.ids for piece in pieces), padding]),
        segments,
    )


def pack_for_pretraining(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences, splitting them to fill gaps of more than 16 tokens.

    Uses `byte_bpe_50k.json` from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return pack_examples(documents, tokenizer_path, max_gap=16)


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per segment, with the segment's `token_ids` and their CRC-32 checksum."""
    segment_token_ids = F.expr(
        "substring(token_ids, int(4 * offset + 1), int(4 * length))"
    )
    segments = sequences.selectExpr(
        "sequence_id", "token_ids", "inline(segments)"
    ).withColumn("token_ids", segment_token_ids)
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return the sequence id and offset of each segment."""
    return explode_segments(
        pack_for_pretraining(corpus.read_documents(spark, data_dir))
    ).drop("token_ids")
