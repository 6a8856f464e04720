"""Per-group aggregations and joins that handle skewed keys."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.sql import identifier

# Groups up to this size are small enough to process in a single task.
SMALL_GROUP_ROWS = 50_000
# A hot key has more than 1 / _MAX_HOT_KEYS of all rows, so there are always fewer hot keys than this.
_MAX_HOT_KEYS = 10_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order`, along with any named per-key `aggregates`.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("latest")
    grouped = df.groupBy(*keys).agg(
        latest, *(agg.alias(name) for name, agg in aggregates.items())
    )
    return grouped.select(*keys, "latest.*", *aggregates)


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates, sorted. Dates have low cardinality, so this is safe at any row count."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def skew_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    count_col: str,
    total_rows: int,
    small: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Join `df`, which has `total_rows` rows, to `groups`, which has one row per key with its count in `count_col`.

    Hot keys use a broadcast join to avoid shuffling their rows. All other keys use a regular
    join. The join keys must not be null.
    """
    keys = list(keys)
    is_hot = find_hot_keys(groups, keys, count_col, total_rows, small)
    if is_hot is None:
        return df.join(groups, keys)
    return (
        df.filter(~is_hot)
        .join(groups, keys)
        .unionByName(df.filter(is_hot).join(F.broadcast(groups.filter(is_hot)), keys))
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    total_rows: int,
    small: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Add per-group `aggregates` to each row, equivalent to a window partitioned by `keys`.

    Hot keys bypass the window and get their aggregates from a broadcast join, so their rows are not
    shuffled. `total_rows` is an upper bound on the row count. The keys must not be null.
    """
    keys = list(keys)
    window_exprs = {
        name: agg.over(Window.partitionBy(*keys)) for name, agg in aggregates.items()
    }
    is_hot = find_hot_keys(df.groupBy(*keys).count(), keys, "count", total_rows, small)
    if is_hot is None:
        return df.withColumns(window_exprs)
    hot_groups = (
        df.filter(is_hot)
        .groupBy(*keys)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )
    return (
        df.filter(~is_hot)
        .withColumns(window_exprs)
        .unionByName(df.filter(is_hot).join(F.broadcast(hot_groups), keys))
    )


def find_hot_keys(
    groups: DataFrame, keys: Sequence[str], count_col: str, total_rows: int, small: int
) -> Column | None:
    """Return a predicate matching the hot keys (at most 10,000), or None if there are none."""
    if total_rows <= small:
        return None
    key_hash = f"xxhash64({', '.join(map(identifier, keys))})"
    hot_hashes = (
        groups.filter(F.col(count_col) > max(small, total_rows // _MAX_HOT_KEYS))
        .selectExpr(key_hash)
        .collect()
    )
    hash_literals = ", ".join(f"{value}L" for (value,) in hot_hashes)
    return F.expr(f"{key_hash} IN ({hash_literals})") if hot_hashes else None
