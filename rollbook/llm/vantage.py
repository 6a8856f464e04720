"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

Each tree node partitions fingerprints by their distance to a vantage point (Yianilos, 1993). For two
fingerprints at most r apart, those distances differ by at most r, so a search descends into both
subtrees only within r of the boundary. A small routing tree, built from a sample, assigns each
fingerprint to a shard and replicates it as a query to neighbouring shards. Each shard then builds its
own tree. The sample only affects shard balance; no pair is missed.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_SIZE = 500_000

_SAMPLES_PER_SHARD = 64
_LEAF_SIZE = 256
_VANTAGE_CANDIDATES = 8
_QUERY_BATCH_SIZE = 512
_ROW_BATCH_SIZE = 500_000


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


class _Node(NamedTuple):
    vantage: np.int64
    bound: int
    inside: "_Node | int"
    outside: "_Node | int"


class VantagePointTree:
    """Indexes distinct fingerprints in numbered `leaves` of at most `leaf_size`, independent of input order."""

    def __init__(self, points: np.ndarray, leaf_size: int = _LEAF_SIZE):
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(np.unique(points), leaf_size)

    def _grow(self, points: np.ndarray, leaf_size: int) -> _Node | int:
        if len(points) <= leaf_size:
            self.leaves.append(points)
            return len(self.leaves) - 1
        # Pick the candidate with the highest distance variance, so fewer points lie near the boundary.
        candidates = points[:: len(points) // _VANTAGE_CANDIDATES + 1]
        sample = points[:: len(points) // 512 + 1]
        vantage = candidates[
            _hamming_distances(candidates[:, None], sample).var(axis=1).argmax()
        ]
        distances = _hamming_distances(points, vantage)
        bound = int(
            np.abs(np.bincount(distances).cumsum()[:-1] - len(points) / 2).argmin()
        )
        inside = distances <= bound
        return _Node(
            vantage,
            bound,
            self._grow(points[inside], leaf_size),
            self._grow(points[~inside], leaf_size),
        )

    def reach(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf id with the indices of the queries that may have a neighbour in that leaf."""
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if isinstance(node, int):
                yield node, query_indices
            elif len(query_indices):
                distances = _hamming_distances(
                    queries[query_indices], node.vantage
                ).astype(np.int16)
                stack.append(
                    (node.inside, query_indices[distances - radius <= node.bound])
                )
                stack.append(
                    (node.outside, query_indices[distances + radius > node.bound])
                )

    def neighbours(self, queries: np.ndarray, radius: int) -> Iterator[np.ndarray]:
        """Yield batches of (query, point) pairs for all points within `radius` of each query."""
        for leaf, query_indices in self.reach(queries, radius):
            points = self.leaves[leaf]
            for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
                batch = queries[query_indices[start : start + _QUERY_BATCH_SIZE]]
                matches = np.flatnonzero(
                    _hamming_distances(batch[:, None], points) <= radius
                )
                if len(matches):
                    yield np.stack(
                        [batch[matches // len(points)], points[matches % len(points)]],
                        axis=1,
                    )


def find_pairs_within_radius(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = SHARD_SIZE,
    spanning: bool = False,
) -> DataFrame:
    """Return each (one, other) pair of fingerprints within `radius` bits exactly once.

    `fingerprints` must be a materialised table of distinct, non-null `fingerprint` values.
    With `spanning`, each task reduces its pairs to a spanning forest with the same connectivity,
    which avoids writing out every pair in a dense cluster.
    """
    num_rows = fingerprints.count()
    num_shards = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        -(-num_rows // shard_size),
    )
    sample_modulus = max(1, num_rows // (num_shards * _SAMPLES_PER_SHARD))
    sample = fingerprints.select("fingerprint").filter(
        F.pmod(F.xxhash64("fingerprint"), sample_modulus) == 0
    )
    router = VantagePointTree(
        sample.toArrow()["fingerprint"].to_numpy(), _SAMPLES_PER_SHARD
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _route_to_shards(router, batch["fingerprint"].to_numpy(), radius)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _coalesce_blocks(_search_shards(batches, radius)):
            yield pa.record_batch(
                list((_spanning_forest(pairs) if spanning else pairs).T.copy()),
                ["one", "other"],
            )

    routed = fingerprints.select("fingerprint").mapInArrow(
        route, "shard long, visitor boolean, fingerprint long"
    )
    partitioned = routed.repartitionById(len(router.leaves), F.col("shard").cast("int"))
    return partitioned.sortWithinPartitions("shard", "visitor").mapInArrow(
        search, "one long, other long"
    )


def _route_to_shards(
    router: VantagePointTree, points: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Route each point to its primary shard, and replicate it as a query (`visitor`) to neighbouring shards.

    Each point of a cross-shard pair is in range of the other's shard, so replicating in one direction is enough.
    """
    primary_by_point = np.empty(len(points), np.int64)
    for shard, local_indices in router.reach(points, 0):
        primary_by_point[local_indices] = shard
    queries_by_shard = dict(router.reach(points, radius))
    shards = np.repeat(
        list(queries_by_shard),
        [len(query_indices) for query_indices in queries_by_shard.values()],
    )
    query_indices = np.concatenate(list(queries_by_shard.values()))
    primary = primary_by_point[query_indices]
    send_mask = (shards == primary) | (
        (shards > primary) == ((shards + primary) % 2 == 0)
    )
    return pa.record_batch(
        {
            "shard": shards,
            "visitor": shards != primary,
            "fingerprint": points[query_indices],
        }
    ).filter(send_mask)


def _search_shards(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[np.ndarray]:
    """Yield each shard's pairs. Only local points are held in memory; replicas sort after them and are streamed."""
    for (_, is_replica), chunks in groupby(_iter_shard_chunks(batches), itemgetter(0)):
        if not is_replica:
            local_points = np.concatenate([points for _, points in chunks])
            tree = VantagePointTree(local_points)
            yield from (
                pairs[pairs[:, 0] < pairs[:, 1]]
                for pairs in tree.neighbours(local_points, radius)
            )
        else:
            for replicas in _coalesce_blocks(points for _, points in chunks):
                yield from tree.neighbours(replicas, radius)


def _iter_shard_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], np.ndarray]]:
    for batch in batches:
        shards, is_replica, points = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        starts = np.flatnonzero(np.diff(2 * shards + is_replica, prepend=-1))
        yield from zip(
            zip(shards[starts], is_replica[starts]), np.split(points, starts[1:])
        )


def _coalesce_blocks(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_rows = [], 0
    for block in blocks:
        buffer.append(block)
        num_rows += len(block)
        if num_rows >= _ROW_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield np.concatenate(buffer)


def _spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root fingerprint to the minimum fingerprint in its connected component."""
    points, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    roots = np.arange(len(points))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return np.stack([points, points[roots]], axis=1)[points != points[roots]]
