"""Full-batch k-means whose results are independent of row order and partitioning.

Ten initializations run together. One aggregation samples the next k-means++ centroid for all of them,
and one aggregation performs a Lloyd iteration for all of them. Only centroids and sums are collected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.sql import exact_sum
from rollbook.sources.scratch import Scratch

_NUM_INITIALIZATIONS = 10
_MAX_ITERATIONS = 300
# Convergence tolerances, as the fraction of rows reassigned: one for comparing runs, one for refining the best.
_COMPARABLE, _CONVERGED = 0.01, 0.001


def standardize(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale the features to mean 0 and population standard deviation 1. Constant features become 0."""
    means = rows.selectExpr(
        *(f"coalesce(try_divide({exact_sum(f)}, count(*)), 0)" for f in features)
    ).first()
    centred = [f"({name} - {mean!r}D)" for name, mean in zip(features, means)]
    stddevs = rows.selectExpr(
        *(
            f"IF(min({c}) < max({c}), sqrt({exact_sum(f'{c} * {c}')} / count(*)), 0)"
            for c in centred
        )
    ).first()
    scaled = (
        f"{c} / {stddev!r}D" if stddev else "0D" for c, stddev in zip(centred, stddevs)
    )
    return rows.withColumns(dict(zip(features, map(F.expr, scaled))))


@dataclass(frozen=True)
class _ClusteringState:
    """Result of assigning rows to `centres`: cluster means, explained variance, and the fraction reassigned."""

    centres: np.ndarray
    means: np.ndarray
    explained: float
    moved: float


def assign_clusters(rows: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add `segment`, the zero-based cluster index, and `distance`, the distance to that cluster's mean.

    Produces `k` non-empty clusters, or one per distinct point if there are fewer than `k`.
    """
    if k < 1:
        raise ValueError("there must be at least one segment")
    # Decimal sums are exact, so they do not depend on the order of the rows.
    weighted_features = (
        f"CAST({name} * count AS decimal(38, 18)) AS mass{n}"
        for n, name in enumerate(features)
    )
    with Scratch(rows.sparkSession, "points") as scratch:
        points = scratch.hold(
            rows.groupBy(*features).count().selectExpr("*", *weighted_features)
        )
        k = min(k, points.count())
        if not k:
            return rows.selectExpr("*", "0 AS segment", "0D AS distance")
        empty_centres = {
            run_id: np.empty((0, len(features)))
            for run_id in range(_NUM_INITIALIZATIONS)
        }
        best = max(
            _run_kmeans(points, features, k, empty_centres, _COMPARABLE),
            key=lambda state: state.explained,
        )
        (best,) = _run_kmeans(points, features, k, {0: best.means}, _CONVERGED)
    return (
        rows.selectExpr(
            "*",
            f"{_centroids_literal(best.centres)} AS _centres",
            f"{_centroids_literal(best.means)} AS _means",
        )
        .transform(_with_nearest_centroid, "segment", features, "_centres", k)
        .selectExpr(
            "*",
            f"sqrt({_squared_distances(features, '_means', k)}[segment]) AS distance",
        )
        .drop("_centres", "_means")
    )


def _run_kmeans(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    centres: dict[int, np.ndarray],
    tolerance: float,
) -> list[_ClusteringState]:
    previous, converged = {}, []
    for _ in range(_MAX_ITERATIONS):
        # Seed each run on the first iteration. On later ones, replace the centroids of empty clusters.
        while incomplete := {
            run_id: run_centres
            for run_id, run_centres in centres.items()
            if len(run_centres) < k
        }:
            centres = centres | _with_next_centre(points, features, incomplete, k)
            previous = {
                run_id: state
                for run_id, state in previous.items()
                if run_id not in incomplete
            }
        current = _kmeans_step(points, features, centres, previous)
        converged += [
            previous[run_id]
            for run_id in previous
            if current[run_id].moved <= tolerance
        ]
        previous = {
            run_id: state
            for run_id, state in current.items()
            if run_id not in previous or state.moved > tolerance
        }
        if not previous:
            return converged
        centres = {run_id: state.means for run_id, state in previous.items()}
    raise RuntimeError(f"the segments did not settle in {_MAX_ITERATIONS} steps")


def _with_next_centre(
    points: DataFrame,
    features: Sequence[str],
    centres: Mapping[int, np.ndarray],
    k: int,
) -> dict[int, np.ndarray]:
    """Add a centroid to each run by sampling a point, weighted by its row count times its squared distance.

    The weighted sampling uses exponential keys derived from hashes, so it is deterministic.
    """
    # Padding to k by repeating centroids preserves the minimum distance and lets all draws reuse generated code.
    run_structs = (
        f"struct({n}, {len(c)}, {_centroids_literal(np.resize(c, (k, len(features))))})"
        for n, c in centres.items()
    )
    weight = f"count * IF(drawn = 0, 1, array_min({_squared_distances(features, 'centres', k)}))"
    uniform = f"(pmod(xxhash64(start, drawn, {', '.join(features)}), {2**52}) + 0.5D) / {2**52}"
    candidates = points.selectExpr(
        "*", f"inline(array({', '.join(run_structs)})) AS (start, drawn, centres)"
    )
    samples = candidates.groupBy("start").agg(
        F.max(F.array(F.expr(f"{weight} / -ln({uniform})"), *features))
    )
    return {
        run_id: np.vstack([centres[run_id], point])
        for run_id, (_, *point) in samples.collect()
    }


def _kmeans_step(
    points: DataFrame,
    features: Sequence[str],
    centres: Mapping[int, np.ndarray],
    previous: Mapping[int, _ClusteringState],
) -> dict[int, _ClusteringState]:
    k = max(map(len, centres.values()))
    run_structs = (
        f"struct({n}, {_centroids_literal(c)}, {_centroids_literal(previous[n].centres if n in previous else c)})"
        for n, c in centres.items()
    )
    reassigned_count = "sum(IF(segment = earlier_segment, 0, count))"
    aggregates = [
        "sum(count)",
        reassigned_count,
        *(f"double(sum(mass{n}))" for n in range(len(features))),
    ]
    stats_df = (
        points.selectExpr(
            "*", f"inline(array({', '.join(run_structs)})) AS (start, centres, earlier)"
        )
        .transform(_with_nearest_centroid, "segment", features, "centres", k)
        .transform(_with_nearest_centroid, "earlier_segment", features, "earlier", k)
        .groupBy("start", "segment")
        .agg(*map(F.expr, aggregates))
    )
    stats = np.array(sorted(stats_df.collect()), dtype=float)

    def build_state(run_id: int) -> _ClusteringState:
        run_stats = stats[stats[:, 0] == run_id]
        sizes = run_stats[:, 2:3]
        reassigned = run_stats[:, 3]
        sums = run_stats[:, 4:]
        return _ClusteringState(
            centres[run_id],
            sums / sizes,
            np.sum(sums**2 / sizes),
            reassigned.sum() / sizes.sum(),
        )

    return {run_id: build_state(run_id) for run_id in centres}


def _centroids_literal(centres: np.ndarray) -> str:
    return f"array({', '.join(f'{value!r}D' for value in centres.ravel().tolist())})"


def _squared_distances(features: Sequence[str], centres: str, k: int) -> str:
    """Build a SQL array of squared distances to `k` centroids, whose coordinates are flattened in `centres`."""

    def squared_distance_to(centre_index: int) -> str:
        diffs = (
            f"({name} - {centres}[{n}])"
            for n, name in enumerate(features, centre_index * len(features))
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return f"array({', '.join(map(squared_distance_to, range(k)))})"


def _with_nearest_centroid(
    rows: DataFrame, name: str, features: Sequence[str], centres: str, k: int
) -> DataFrame:
    with_distances = rows.selectExpr(
        "*", f"{_squared_distances(features, centres, k)} AS _gaps"
    )
    return with_distances.selectExpr(
        "* EXCEPT (_gaps)",
        f"int(array_position(_gaps, array_min(_gaps)) - 1) AS {name}",
    )
