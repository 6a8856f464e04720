"""Row numbering and running maxima for datasets too large to sort in a single task."""

import itertools
import json
import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.session import get_task_count
from rollbook.sources.scratch import Scratch

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_INDEX_BITS = 33
# Sample enough keys to balance the range partitions to within a few percent.
_KEYS_PER_RANGE, _LEAST_KEYS = 300, 50_000


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add `output_col` with consecutive row numbers from `start`, ordered by `order_by`.

    Rows are sorted into range partitions and materialized once, so their positions stay stable even
    if executors are lost later. Only partition sizes are collected to the driver. Ties are broken by
    input partition ID, which lets a heavily duplicated key span several partitions.
    """
    scratch = scratch or Scratch(df.sparkSession, "numbering")
    sorted_df = df.orderBy(*order_by, F.spark_partition_id())
    return assign_contiguous_ids(
        scratch.hold(sorted_df.withColumn(output_col, F.monotonically_increasing_id())),
        output_col,
        start,
    )


def repartition_by_sampled_range(
    df: DataFrame, estimated_keys: DataFrame, key_count: int, num_partitions: int
) -> DataFrame:
    """Like `repartitionByRange` on the columns of `estimated_keys`, without recomputing `df` to sample it.

    Boundaries come from a bounded sample of `estimated_keys`, which has `key_count` rows. A poor
    estimate only causes partition skew.
    """
    key = F.struct(*estimated_keys.columns)
    fraction = min(
        1.0, max(_LEAST_KEYS, _KEYS_PER_RANGE * num_partitions) / max(key_count, 1)
    )
    sample_df = estimated_keys.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list(key)).alias("keys")
    )
    bounds_df = sample_df.selectExpr(
        f"transform(sequence(0L, {num_partitions - 1}), n -> get(keys, int(n * size(keys) / {num_partitions})))"
    )
    lower_bounds = F.from_json(
        F.lit(bounds_df.select(F.to_json(bounds_df[0])).first()[0]),
        bounds_df.schema[0].dataType,
    )

    def binary_search_step(low: Column, step: Column) -> Column:
        return F.when(F.get(lower_bounds, low + step) <= key, low + step).otherwise(low)

    step_sizes = [1 << bit for bit in reversed(range(num_partitions.bit_length()))]
    return df.repartitionById(
        num_partitions, F.aggregate(F.lit(step_sizes), F.lit(0), binary_search_step)
    )


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)


def assign_contiguous_ids(df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Convert a materialized `monotonically_increasing_id` column to contiguous IDs from `start`.

    Rows may have been filtered out after materialization, but only from the end of each partition.
    """
    partition_id = F.shiftright(id_col, _ROW_INDEX_BITS).cast("int")
    partition_sizes = (
        dict(df.groupBy(partition_id).count().collect())
        if len(df.inputFiles()) > 1
        else {}
    )
    first_ids = itertools.accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=start,
    )
    offsets_json = json.dumps(
        [first_id - (n << _ROW_INDEX_BITS) for n, first_id in enumerate(first_ids)]
    )
    return df.withColumn(
        id_col,
        df[id_col]
        + F.get(F.from_json(F.lit(offsets_json), "array<bigint>"), partition_id),
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order_col: str, values: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each entry in `values` with its maximum over preceding rows with the same keys.

    To handle skewed keys, the numeric `order_col` is bucketed into blocks by quantile. One window
    computes maxima within each block, and a second, over one row per block, propagates them to later
    blocks. The keys and `order_col` must not be null. The input is scanned three times.
    """
    bucketed_df = _with_blocks(df, order_col)
    block_keys = [*keys, "_block"]

    def build_preceding_window(
        partition_by: Sequence[str], order_by: str
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    preceding_block_maxima = (
        bucketed_df.groupBy(*block_keys)
        .agg(*(F.max(value).alias(name) for name, value in values.items()))
        .select(
            *block_keys,
            *(
                F.max(name)
                .over(build_preceding_window(keys, "_block"))
                .alias(f"_{name}")
                for name in values
            ),
        )
    )
    max_columns = {
        name: F.greatest(
            F.max(value).over(build_preceding_window(block_keys, order_col)), f"_{name}"
        )
        for name, value in values.items()
    }
    return (
        bucketed_df.join(preceding_block_maxima, block_keys)
        .withColumns(max_columns)
        .select(*df.columns, *values)
    )


def _with_blocks(df: DataFrame, order_col: str) -> DataFrame:
    num_blocks = get_task_count(df.sparkSession)
    quantiles = df.approxQuantile(
        order_col, [n / num_blocks for n in range(1, num_blocks + 1)], 0.1 / num_blocks
    ) or [0.0]
    splits = [-math.inf, *sorted(set(quantiles)), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_block"
    ).transform(df)
    return bucketed_df.withColumn("_block", F.col("_block").cast("int"))
