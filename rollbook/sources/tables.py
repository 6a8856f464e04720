"""Parquet I/O for the input tables in a data directory and for partitioned outputs."""

import secrets
from collections.abc import Callable, Iterable
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from rollbook import model
from rollbook.functions.sql import identifier
from rollbook.sources.storage import Location, NewFolder

_SPLIT_BYTES = 128 * 1024 * 1024

# user_records is intentionally omitted: its schema is inferred from the files so new nested fields are picked up.
_INPUT_SCHEMAS = {
    "api_responses": model.RESPONSES_SCHEMA,
    "stored_users": model.USERS_SCHEMA,
    "flat_files": model.FLAT_FILES_SCHEMA,
    "report_files": model.REPORT_FILES_SCHEMA,
    "summary_lines": model.ARCHIVE_SCHEMA,
}


def read_input(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`. If set, `spread_by` is the key for `repartition_small_input`."""
    path = f"{data_dir}/{name}.parquet"
    reader = (
        spark.read.schema(_INPUT_SCHEMAS[name])
        if name in _INPUT_SCHEMAS
        else spark.read
    )
    df = reader.parquet(path)
    return repartition_small_input(df, path, spread_by) if spread_by else df


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the users table from `data_dir`."""
    return read_input(spark, data_dir, "stored_users")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw API responses from `data_dir`, partitioned so that parsing uses all cores."""
    return read_input(spark, data_dir, "api_responses", spread_by="response_id")


def repartition_small_input(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition `df` by a unique key if its source files at `path` are too few and small to use all cores.

    Intended for scans followed by expensive per-row processing. Larger inputs are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    sizes = list(islice(Location(df.sparkSession, path).file_sizes(), cores))
    return (
        df.repartition(cores, key)
        if 0 < len(sizes) < cores and sum(sizes) < cores * _SPLIT_BYTES
        else df
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an output table in schema column order. Returns an empty DataFrame if it does not exist yet."""
    paths = [path] if Location(spark, path).exists() else []
    return (
        spark.read.schema(schema).parquet(*paths).select(*map(identifier, schema.names))
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_col: str,
    values: Iterable[date | int | str],
) -> DataFrame:
    """Like `read_table`, but read only the given date or numeric partitions, without listing files in the others."""
    pattern = f"{path}/{partition_col}={{{','.join(map(str, values))}}}"
    if not Location(spark, pattern).matches_anything():
        return spark.read.schema(schema).parquet()
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(pattern)
        .select(*map(identifier, schema.names))
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema's order, casing and types, filling missing columns with nulls."""
    source_cols = {name.lower(): identifier(name) for name in df.columns}

    def build_cast_expr(field: StructField) -> str:
        return f"CAST({source_cols.get(field.name.lower(), 'NULL')} AS {field.dataType.simpleString()})"

    return df.selectExpr(
        *(f"{build_cast_expr(field)} AS {identifier(field.name)}" for field in schema)
    )


def rebalance_by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance by the partition column to avoid small files. Spark splits oversized partitions."""
    return df.hint("rebalance", partition_col)


def write_table(
    df: DataFrame, path: str, partition_col: str | None = None
) -> DataFrame:
    """Write a new table and return a DataFrame that reads from it. The table must not already exist."""
    df.write.parquet(path, partitionBy=partition_col)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str, partition_col: str) -> None:
    """Append rows to a table.

    Each write uses its own staging directory. With the default shared one, the job commit would also
    pick up files from completed tasks of an earlier application that was killed.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    df.write.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
        path, "append", partition_col
    )


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the partitions present in `df`, leaving all others unchanged."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_col
    )


def write_by_outcome(df: DataFrame, path: str, accepted: str) -> DataFrame:
    """Write a new table partitioned by validation outcome in a single pass, and return it.

    Rows matching the SQL predicate `accepted` go to `outcome=accepted`, and all others to
    `outcome=quarantined`.
    """
    labeled_df = df.selectExpr(
        "*", f"IF({accepted}, 'accepted', 'quarantined') AS outcome"
    )
    return write_table(labeled_df, path, "outcome")


def overwrite_date_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_col: str,
    dates: Iterable[date | str],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the given date partitions by applying `transform` to their rows, which may leave a partition empty.

    Spark deletes a partition before replacing it, so the new rows are staged first. If the swap is
    interrupted, the next call retries it.
    """
    swap_marker = Location(spark, f"{path}/_swapping.json")

    def commit_staged(saved: str, dates: list[str]) -> None:
        staged_table = Location(spark, f"{path}/{saved}/rows")
        replace_partitions(
            read_table(spark, staged_table.path, schema), path, partition_col
        )
        for empty_partition in (
            f"{partition_col}={day}"
            for day in dates
            if not (staged_table / f"{partition_col}={day}").exists()
        ):
            conform_to_schema(spark.range(0), schema).drop(partition_col).write.parquet(
                f"{path}/{empty_partition}", "overwrite"
            )
        swap_marker.write_json(None)

    if pending_swap := swap_marker.read_json():
        commit_staged(**pending_swap)
    if dates := sorted(set(map(str, dates))):
        staging_dir = NewFolder(spark, path, "_rewritten")
        write_table(
            transform(read_partitions(spark, path, schema, partition_col, dates)),
            f"{staging_dir.path}/rows",
            partition_col,
        )
        swap_marker.write_json({"saved": staging_dir.name, "dates": dates})
        commit_staged(staging_dir.name, dates)
        staging_dir.remove()
