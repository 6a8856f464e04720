"""A sort-merge range join that matches keys to their prefixes.

The keys that start with a prefix form an interval, and any two such intervals are nested or disjoint.
A sweep line over the sorted starts, ends and keys can therefore track open intervals on a stack. Two
window functions emulate it: a running sum over start and end events gives the stack height, and the
interval at a given level is the last one that started at that height.

The key space is range-partitioned into evenly sized blocks, one per task. Each interval is replicated
to every block it overlaps, so blocks can be processed independently. Neither side is broadcast, and
both can be of any size.
"""

import base64
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.session import get_task_count

# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
_UPPER_BOUND_SUFFIX = b"\xff"
_SAMPLES_PER_BLOCK = 20


def prefix_join(
    points: DataFrame, prefixes: DataFrame, longest_only: bool = False
) -> DataFrame:
    """Left-join `points` to `prefixes` where `key` starts with `prefix`.

    Keys and prefixes must be non-null, and prefixes must be distinct. Equal keys go to the same block,
    so keys should have a unique suffix to avoid skew. Both inputs are scanned three times.
    """
    key = F.col("key").cast("binary")
    start = F.col("prefix").cast("binary")
    end = F.concat(start, F.lit(_UPPER_BOUND_SUFFIX))
    bounds = _sample_range_bounds(
        points.select(key.alias("at")).union(prefixes.select(start))
    )
    endpoints = F.array(
        *(
            F.struct(pos.alias("at"), F.lit(step).alias("step"))
            for pos, step in [(start, 1), (end, -1)]
        )
    )
    blocks = F.sequence(
        _find_block_index(start, bounds), _find_block_index(end, bounds)
    )
    intervals = prefixes.select(F.struct("*"), endpoints, F.explode(blocks)).toDF(
        "interval", "borders", "block"
    )
    keys = points.select(
        F.struct("*"), _find_block_index(key, bounds), key, F.lit(0)
    ).toDF("point", "block", "at", "step")
    events = keys.unionByName(
        intervals.select("interval", "block", F.inline("borders")),
        allowMissingColumns=True,
    )

    min_level = (
        F.col("height")
        if longest_only
        else F.expr("IF(step = 0, least(height, 1), height)")
    )
    return (
        events.repartitionById(len(bounds) + 1, "block")
        .withColumn("height", F.sum("step").over(_sweep_window("block")))
        .filter("step >= 0")
        .withColumn("level", F.explode(F.sequence(min_level, "height")))
        .withColumn(
            "interval",
            F.last("interval", ignorenulls=True).over(_sweep_window("block", "level")),
        )
        .filter("step = 0")
        .select("point.*", "interval.*")
    )


def _sweep_window(*partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("at", F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _sample_range_bounds(keys: DataFrame) -> list[bytes]:
    """Return sorted range bounds that split column `at` into about one block per task, sampling about 20 keys per block."""
    sampling_modulus = max(
        1, keys.count() // (get_task_count(keys.sparkSession) * _SAMPLES_PER_BLOCK)
    )
    sample = (
        keys.filter(F.pmod(F.xxhash64("at"), sampling_modulus) == 0)
        .distinct()
        .collect()
    )
    return sorted(bytes(row.at) for row in sample)[
        _SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK
    ]


def _find_block_index(key: Column, bounds: Sequence[bytes]) -> Column:
    """Return the number of bounds less than or equal to `key`, using binary search."""
    bounds_array = F.from_json(
        F.lit(json.dumps([base64.b64encode(bound).decode() for bound in bounds])),
        "array<binary>",
    )
    strides = F.lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda acc, stride: F.when(
            F.get(bounds_array, acc + stride - 1) <= key, acc + stride
        ).otherwise(acc),
    )
