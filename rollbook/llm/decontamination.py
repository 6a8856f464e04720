"""Benchmark decontamination using spaced seeds, tolerant of word substitutions.

A seed is the hash of a word window under a mask that ignores some positions. Positions are assigned
round-robin to classes, with one mask for each way of ignoring k classes, where k is the number of
allowed substitutions. Two windows that differ in at most k words therefore share a seed, so there are
no false negatives. Training and test windows are joined on seed, and candidates are verified word by word.

Almost no training seeds have a match. A Bloom filter of the test seeds drops the rest map-side, so
only candidate windows are shuffled. The filter size is capped; a benchmark that exceeds its capacity
makes the join larger but does not change the result.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import corpus
from rollbook.llm.features import PART_CHARS, hash_all
from rollbook.llm.workers import accumulate, sanitize_text
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_input

_KEPT_CLASSES = 3
# A seed is a hot key if more than this many test windows share it.
_CROWD = 16
_BLOOM_BITS_PER_SEED = 64
_MIN_FILTER_POWER, _MAX_FILTER_POWER = 16, 29
_WINDOW_BATCH_SIZE = 10_000
# Arbitrary odd multipliers. Each hashes a seed to one bit position in the Bloom filter.
_BLOOM_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93],
    np.uint64,
)


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: `words` consecutive words of a benchmark item, with at most `substitutions` replaced.

    Shorter items must match exactly and in full. Items below `min_words` are too short to indicate
    contamination and never match.
    """

    words: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self):
        if (
            not 0 <= self.substitutions < self.words
            or not 0 < self.min_words <= self.words
        ):
            raise ValueError(f"{self} would match anything or nothing")

    def masks(self, size: int) -> list[list[int]]:
        """Return the positions each mask keeps for a window of `size` words."""
        if size < self.words:
            return [list(range(size))]
        num_classes = min(size, self.substitutions + _KEPT_CLASSES)
        ignored_sets = combinations(range(num_classes), self.substitutions)
        return [
            [i for i in range(size) if i % num_classes not in ignored]
            for ignored in ignored_sets
        ]

    def exact_masks(self) -> list[list[int]]:
        """Return one mask per allowed set of substitutions. Sharing one of these seeds implies a match."""
        ignored_sets = (
            ignored
            for k in range(self.substitutions + 1)
            for ignored in combinations(range(self.words), k)
        )
        return [
            [i for i in range(self.words) if i not in ignored]
            for ignored in ignored_sets
        ]


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return (doc_id, position, words, item_id, substitutions) for each document window matching a benchmark item.

    `benchmark` has columns `item_id` and `text` and can be of any size. A word is a run of letters, marks
    and digits, or a single East Asian character. Matching is case-insensitive, and `position` is a
    zero-based word offset. If a window matches several items, the one with the fewest substitutions is
    reported, with ties broken by smallest id. Null and empty texts never match. Windows are deduplicated,
    so a passage shared by many documents or items is compared only once.
    """
    scratch = Scratch(documents.sparkSession, "decontamination")
    hasher = _SeedHasher(overlap)
    test = (
        _extract_windows(benchmark, "item_id", hasher.test_windows)
        .groupBy("words")
        .agg(F.min("id").alias("item_id"))
    )
    test = scratch.hold(test)
    size_counts = dict(test.groupBy(F.size("words")).count().collect())
    bloom = _SeedFilter.of(
        benchmark,
        hasher,
        sum(count * len(overlap.masks(size)) for size, count in size_counts.items()),
    )

    candidates = _extract_windows(
        documents,
        "doc_id",
        lambda text: hasher.suspect_windows(text, sorted(size_counts), bloom),
    )
    candidates = scratch.hold(
        candidates.withColumn("window", F.unhex(F.md5(F.col("words").cast("string"))))
    )
    hamming_distance = F.expr(
        "size(filter(zip_with(words, item.words, (a, b) -> a <=> b), same -> NOT same))"
    )
    matches = (
        _hits(candidates.select("window", "words").distinct(), test, overlap, scratch)
        .withColumn("substitutions", hamming_distance)
        .filter(
            f"substitutions <= IF(size(item.words) = {overlap.words}, {overlap.substitutions}, 0)"
        )
        .groupBy("window", F.size("words").alias("words"))
        .agg(F.min(F.struct("substitutions", "item.item_id")).alias("best"))
    )
    doc_matches = corpus.join_lookup(
        candidates.select("id", "position", "window"), matches, "window", scratch
    )
    return doc_matches.selectExpr(
        "id AS doc_id", "position", "words", "best.item_id", "best.substitutions"
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return a `contaminated` flag, the `matched_windows` count and the matched word range for each row.

    `item_id` identifies the closest match. For clean documents, `item_id`, `first_word` and `last_word`
    are null. Rows with the same id, including null, are treated as one document and get the same result.
    """
    match_stats = (
        find_overlaps(documents, benchmark, overlap)
        .groupBy(F.col("doc_id").alias("found"))
        .agg(
            F.count("*").alias("windows"),
            F.min(F.struct("substitutions", "item_id"))["item_id"].alias("item_id"),
            F.min("position").alias("first_word"),
            F.max(F.col("position") + F.col("words") - 1).alias("last_word"),
        )
    )
    return (
        documents.select("doc_id")
        .join(match_stats, F.expr("doc_id <=> found"), "left")
        .selectExpr(
            "doc_id",
            "windows IS NOT NULL AS contaminated",
            "coalesce(windows, 0) AS matched_windows",
            "item_id",
            "first_word",
            "last_word",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    ids = find_overlaps(documents, benchmark, overlap).select("doc_id").distinct()
    return corpus.anti_join_ids(
        documents, Scratch(documents.sparkSession, "contaminated").hold(ids)
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    return flag_contaminated(
        corpus.read_documents(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )


# Window start positions in a text, and a matrix of word hashes with one row per window.
_Windows = tuple[np.ndarray, np.ndarray]


def _extract_windows(
    df: DataFrame, key: str, window_fn: Callable[[str], Iterator[_Windows]]
) -> DataFrame:
    """Return (id, position, words) for the windows that `window_fn` yields from each text."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_names = ["id", "position", "words"]
        buffer = []
        num_rows = 0
        for batch in batches:
            for row_id, text in zip(*batch.columns):
                for positions, words in window_fn(text.as_py()):
                    offsets = np.arange(
                        0, words.size + 1, words.shape[1], dtype=np.int32
                    )
                    word_lists = pa.ListArray.from_arrays(
                        offsets, words.ravel().view(np.int64)
                    )
                    buffer.append(
                        pa.record_batch(
                            [pa.repeat(row_id, len(words)), positions, word_lists],
                            column_names,
                        )
                    )
                    num_rows += len(words)
                    if num_rows >= _WINDOW_BATCH_SIZE:
                        yield pa.concat_batches(buffer)
                        buffer, num_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    schema = (
        f"id {df.schema[key].dataType.simpleString()}, position long, words array<long>"
    )
    return df.select(key, sanitize_text("text").alias("text")).mapInArrow(
        extract_partition, schema
    )


def _hits(
    training: DataFrame, test: DataFrame, overlap: OverlapConfig, scratch: Scratch
) -> DataFrame:
    """Pair each training window with a small set of candidate `item` windows to verify.

    A template shared by many items gives many distinct windows the same seed, and joining on that hot
    key would produce every pair. Those windows are joined on exact-mask seeds instead, where one
    representative item per seed is enough.
    """

    def explode_seeds(windows: DataFrame, masks: list[list[int]]) -> DataFrame:
        masked_words = (
            ", ".join(f"words[{position}]" for position in mask) for mask in masks
        )
        hashes_sql = ", ".join(
            f"xxhash64({i}, {words})" for i, words in enumerate(masked_words)
        )
        seeds_sql = f"IF(size(words) = {overlap.words}, array({hashes_sql}), array(xxhash64(words)))"
        return windows.selectExpr("*", f"explode({seeds_sql}) AS seed")

    def refine_hot_seeds(windows: DataFrame) -> DataFrame:
        return explode_seeds(
            windows.join(hot_seeds, "seed", "left_semi").drop("seed").distinct(),
            overlap.exact_masks(),
        )

    training, test = (
        explode_seeds(windows, overlap.masks(overlap.words))
        for windows in (training, test)
    )
    hot_seeds = scratch.hold(
        test.groupBy("seed").count().filter(F.col("count") > _CROWD)
    )
    item = F.struct("item_id", "words")
    pairs = training.join(
        test.join(hot_seeds, "seed", "left_anti").select("seed", item.alias("item")),
        "seed",
    )
    if hot_seeds.isEmpty():
        return pairs
    return pairs.union(
        refine_hot_seeds(training).join(
            refine_hot_seeds(test).groupBy("seed").agg(F.min(item).alias("item")),
            "seed",
        )
    )


class _NormalizationTable(dict):
    """Lazily populated `str.translate` table that case-folds text and separates words with spaces."""

    def __missing__(self, codepoint: int) -> str:
        char = chr(codepoint)
        if unicodedata.category(char)[0] not in "LMN":
            return self.setdefault(codepoint, " ")
        return self.setdefault(
            codepoint,
            (
                f" {char} "
                if unicodedata.east_asian_width(char) == "W"
                else char.casefold()
            ),
        )


class _SeedHasher:
    """Splits text into sliding windows of word hashes. A seed is a weighted sum of the hashes a mask keeps."""

    def __init__(self, overlap: OverlapConfig):
        self.overlap = overlap
        self._spelling = _NormalizationTable()
        self._weights = {}
        rng = np.random.default_rng(0)
        for size in range(overlap.min_words, overlap.words + 1):
            mask_matrix = np.array(
                [np.isin(np.arange(size), mask) for mask in overlap.masks(size)]
            ).T
            self._weights[size] = (
                rng.integers(2**64, size=mask_matrix.shape, dtype=np.uint64)
                | np.uint64(1)
            ) * mask_matrix

    def seeds(self, windows: np.ndarray) -> np.ndarray:
        return windows @ self._weights[windows.shape[1]]

    def test_windows(self, text: str) -> Iterator[_Windows]:
        """Return all windows of a benchmark item. A shorter item with at least `min_words` words is one window."""
        size = min(self.overlap.words, sum(map(len, self._words(text))))
        return self._all_windows(text, [size] if size >= self.overlap.min_words else [])

    def suspect_windows(
        self, text: str, sizes: Sequence[int], bloom: "_SeedFilter"
    ) -> Iterator[_Windows]:
        """Yield the windows of the given sizes with at least one seed that passes the Bloom filter."""
        for positions, windows in self._all_windows(text, sizes):
            seeds = self.seeds(windows)
            if len(hit_indices := bloom.find(seeds.ravel())):
                rows = np.unique(hit_indices // seeds.shape[1])
                yield positions[rows], windows[rows]

    def _all_windows(self, text: str, sizes: Sequence[int]) -> Iterator[_Windows]:
        carryover, offset = np.empty(0, np.uint64), 0
        for chunk in self._words(text):
            words = np.concatenate([carryover, chunk])
            for size in sizes:
                starts = np.arange(
                    max(0, len(carryover) - size + 1), len(words) - size + 1
                )
                if len(starts):
                    windows = np.ndarray(
                        (len(starts), size),
                        np.uint64,
                        words,
                        starts[0] * 8,
                        strides=(8, 8),
                    )
                    yield starts + (offset - len(carryover)), windows
            carryover = words[-self.overlap.words :]
            offset = offset + len(chunk)

    def _words(self, text: str) -> Iterator[np.ndarray]:
        partial_word = b""
        for start in range(0, len(text), PART_CHARS):
            normalized = (
                partial_word
                + text[start : start + PART_CHARS].translate(self._spelling).encode()
            )
            if start + PART_CHARS < len(text):
                normalized, _, partial_word = normalized.rpartition(b" ")
            yield hash_all(normalized.split())


@dataclass(frozen=True)
class _SeedFilter:
    """A Bloom filter of 2**power bits, at most 64 MB."""

    bits: np.ndarray
    power: int

    @classmethod
    def of(
        cls, benchmark: DataFrame, hasher: _SeedHasher, num_seeds: int
    ) -> "_SeedFilter":
        power = min(
            max((num_seeds * _BLOOM_BITS_PER_SEED).bit_length(), _MIN_FILTER_POWER),
            _MAX_FILTER_POWER,
        )

        def add_seeds(bitset: np.ndarray, text: str) -> None:
            for _, windows in hasher.test_windows(text):
                byte_indices, bit_masks = _bloom_bit_positions(
                    np.outer(hasher.seeds(windows), _BLOOM_MULTIPLIERS).ravel(), power
                )
                np.bitwise_or.at(bitset.view(np.uint8), byte_indices, bit_masks)

        return cls(
            accumulate(
                benchmark.select("text"), (1 << power) // 64, add_seeds, np.bitwise_or
            ).view(np.uint8),
            power,
        )

    def find(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of seeds that may be present. Only the few that pass the first probe are probed again."""
        byte_indices, bit_masks = _bloom_bit_positions(
            seeds * _BLOOM_MULTIPLIERS[0], self.power
        )
        candidates = np.flatnonzero(self.bits.take(byte_indices) & bit_masks != 0)
        byte_indices, bit_masks = _bloom_bit_positions(
            _BLOOM_MULTIPLIERS[1:, None] * seeds[candidates], self.power
        )
        return candidates[(self.bits.take(byte_indices) & bit_masks).all(axis=0)]


def _bloom_bit_positions(
    mixed: np.ndarray, power: int
) -> tuple[np.ndarray, np.ndarray]:
    bit_indices = (mixed >> (64 - power)).view(np.int64)
    return bit_indices >> 3, 1 << (bit_indices.astype(np.uint8) & 7)
