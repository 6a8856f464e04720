"""Fix duplicates and encoding errors left in the users table by earlier loads. Each job writes a new table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.sql import row_digest
from rollbook.functions.text import has_widened_bytes, repair_widened_bytes
from rollbook.model import PUBLIC_FIELDS, TEXT, get_column_types
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_users


def write_deduplicated_users(users: DataFrame, path: str) -> DataFrame:
    """Write the users table without the duplicates created by same-day reruns.

    Duplicates match on every column except `id` and the salted password hash; the row with the lowest id
    is retained. Rows are compared by SHA-256 digest, which is much cheaper to shuffle than a full row.
    Returns (id, users_id, date_insertion, copies) for the retained rows.
    """
    digest = F.expr(row_digest(get_column_types(PUBLIC_FIELDS)))
    grouped = users.groupBy("users_id", "date_insertion", digest)
    group_stats = grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    scratch = Scratch(users.sparkSession, "copies")
    deduplicated = scratch.hold(
        group_stats.select("id", "users_id", "date_insertion", "copies")
    )
    # Materialise the duplicate ids so Spark knows their size. They are usually few enough to broadcast, avoiding a shuffle.
    duplicate_ids = scratch.hold(
        users.select("id").join(deduplicated, "id", "left_anti")
    )
    users.join(duplicate_ids, "id", "left_anti").write.parquet(
        path, partitionBy="date_insertion"
    )
    return deduplicated


def repair_mojibake(users: DataFrame) -> DataFrame:
    """Repair strings that were incorrectly decoded as one character per UTF-8 byte."""
    string_columns = _get_string_columns(users)
    values = F.array(*string_columns)
    has_mojibake = has_widened_bytes(F.concat_ws("", *string_columns))
    repaired = users.withColumn(
        "_cells",
        F.when(has_mojibake, F.transform(values, repair_widened_bytes)).otherwise(
            values
        ),
    )
    return repaired.selectExpr(
        *(
            f"_cells[{string_columns.index(c)}] AS {c}" if c in string_columns else c
            for c in users.columns
        )
    )


def list_mojibake_repairs(users: DataFrame) -> DataFrame:
    """Return one (id, column_name, stored, repaired) row per value that `repair_mojibake` changes."""
    string_columns = _get_string_columns(users)
    candidate_rows = users.filter(has_widened_bytes(F.concat_ws("", *string_columns)))
    unpivoted = candidate_rows.unpivot("id", string_columns, "column_name", "stored")
    return unpivoted.withColumn(
        "repaired", repair_widened_bytes(F.col("stored"))
    ).filter("repaired <> stored")


def _get_string_columns(users: DataFrame) -> list[str]:
    return [field.name for field in users.schema if field.dataType == TEXT]


def deduplicate_same_day_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users table without same-day duplicates and list the retained rows."""
    deduplicated = write_deduplicated_users(
        read_users(spark, data_dir), Scratch(spark, "cleaned").path
    )
    return deduplicated.select("id", "users_id", "date_insertion", "copies")


def repair_text_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users table with mojibake repaired and list the changed values."""
    users = read_users(spark, data_dir)
    repair_mojibake(users).write.parquet(
        Scratch(spark, "repaired").path, partitionBy="date_insertion"
    )
    return list_mojibake_repairs(users)
