"""Feature hashing for words and character n-grams. Long texts are processed in chunks to limit memory use."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

PART_CHARS = 1 << 17
SPARSE_VECTOR = pa.struct(
    {"columns": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)

_WHITE_SPACE = re.compile(r"[ \t-\r]")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def chunk_text(text: str) -> Iterator[str]:
    """Yield consecutive chunks of about `PART_CHARS` characters, splitting before whitespace."""
    start = 0
    while start < len(text):
        boundary = _WHITE_SPACE.search(text, start + PART_CHARS)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def hash_all(items: Iterable[bytes], seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each item."""
    return np.fromiter(map(xxh64_intdigest, items, repeat(seed)), np.uint64)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes character n-grams of the given sizes into 2**bits buckets."""

    sizes: tuple[int, ...]
    bits: int

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted non-empty buckets and their counts for the lowercased text, space-padded at both ends."""
        padded = f" {text.lower()} "
        if len(padded) <= PART_CHARS:
            return np.unique(self._starting_in(padded, 0), return_counts=True)
        starts = range(0, len(padded), PART_CHARS)
        counts = sum(
            np.bincount(self._starting_in(padded, start), minlength=self.buckets)
            for start in starts
        )
        nonempty_buckets = np.flatnonzero(counts)
        return nonempty_buckets, counts[nonempty_buckets]

    def _starting_in(self, text: str, start: int) -> np.ndarray:
        """Return the bucket of each n-gram that begins in the chunk at offset `start`."""
        max_size = max(self.sizes)
        codepoints = np.frombuffer(
            text[start : start + PART_CHARS + max_size].encode("utf-32-le"), np.uint32
        )
        hashes = [codepoints * _HASH_MULTIPLIER]
        for size in range(1, max_size):
            hashes.append((hashes[-1][:-1] + codepoints[size:]) * _HASH_MULTIPLIER)
        return np.concatenate(
            [hashes[size - 1][:PART_CHARS] for size in self.sizes]
        ) >> (32 - self.bits)
