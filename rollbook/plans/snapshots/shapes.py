"""Schema inference, comparison and drift detection for schemaless records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions import variants
from rollbook.operators.documents import (
    parse_documents,
    explode_records,
    explode_objects,
)
from rollbook.operators.ordering import add_row_numbers
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_responses

_LEAF_TYPES = ("boolean", "null", "number", "string")


def explode_leaves(responses: DataFrame) -> DataFrame:
    """Explode records into one (response_id, pos, path, value) row per leaf, without a shuffle."""
    records = explode_records(parse_documents(responses, for_text=True), "response_id")
    leaves = records.selectExpr(
        "response_id", "pos", f"inline({variants.leaves('record')})"
    )
    return leaves.withColumn("value", F.expr(variants.scalar_text("value")))


def describe_paths(responses: DataFrame) -> DataFrame:
    """Return each leaf path in header order, with its record count, JSON types and first and last load dates.

    `in_first_record` indicates whether a header inferred from the first record overall would include the path.
    """
    # Keys containing dots can produce duplicate paths within a record; count only the first occurrence.
    flagged_leaves_expr = "transform(shape, (l, i) -> struct(l.path, l.kind, NOT l.path <=> get(shape, i - 1).path AS counted))"
    observed_types_sql = ", ".join(
        f"IF(bool_or(kind = '{leaf_type}'), '{leaf_type}', NULL)"
        for leaf_type in _LEAF_TYPES
    )
    scratch = Scratch(responses.sparkSession, "paths")
    # Keep records without leaves under a null path, since one of them may be the first record.
    path_stats = scratch.hold(
        _count_records_by_schema(responses)
        .selectExpr("* EXCEPT (shape)", f"inline_outer({flagged_leaves_expr})")
        .groupBy("path")
        .agg(
            F.expr("sum(records) FILTER (WHERE counted)").alias("records"),
            F.expr(f"array_compact(array({observed_types_sql}))").alias("kinds"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.min("first_place").alias("first_place"),
        )
    )
    (first_record_key,) = path_stats.agg(F.min("first_place")).first()
    return add_row_numbers(
        path_stats.filter("path IS NOT NULL"), ["path"], "position", scratch=scratch
    ).select(
        "path",
        F.col("position").cast("int"),
        "records",
        "kinds",
        "first_date",
        "last_date",
        (F.col("first_place") == first_record_key).alias("in_first_record"),
    )


def _count_records_by_schema(responses: DataFrame) -> DataFrame:
    """Count records by schema (`shape`: sorted leaf paths and types). Most records share a few schemas."""
    schema_expr = f"transform({variants.leaves('record')}, l -> struct(l.path, {variants.kind('l.value')} AS kind))"
    # Pack response_id and pos into one number so Spark can find the minimum without sorting.
    record_key = F.expr("CAST(response_id AS decimal(19)) * 4294967296 + pos")
    return (
        explode_objects(parse_documents(responses), "response_id", "load_date")
        .groupBy(F.expr(f"sort_array({schema_expr})").alias("shape"))
        .agg(
            F.count("*").alias("records"),
            F.min("load_date").alias("first_date"),
            F.max("load_date").alias("last_date"),
            F.min(record_key).alias("first_place"),
        )
    )


def compare_with_first_record(
    responses: DataFrame, excluded_keys: Sequence[str] = ()
) -> DataFrame:
    """Compare the leaf paths of each valid document's records with its first record, ignoring `excluded_keys`."""

    def build_paths_expr(record_expr: str) -> str:
        return f"array_distinct(coalesce({variants.leaves(record_expr, without=excluded_keys)}.path, array()))"

    documents = parse_documents(responses).selectExpr(
        "response_id", "records", f"{build_paths_expr('get(records, 0)')} AS header"
    )
    return (
        explode_records(documents, "response_id", "header")
        .selectExpr("response_id", "header", f"{build_paths_expr('record')} AS paths")
        .selectExpr(
            "response_id",
            "size(header) AS width",
            "paths",
            "array_except(paths, header) AS extra",
        )
        .groupBy("response_id")
        .agg(
            F.expr("max(width) AS header_columns"),
            F.expr("int(count(*)) AS records"),
            F.expr("int(count_if(size(extra) > 0)) AS with_extra"),
            F.expr("int(count_if(size(paths) - size(extra) < width)) AS with_gaps"),
            # collect_set is bounded: each group holds the paths of one document, which already fit in a single row.
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(extra)))) AS unknown_paths"
            ),
        )
        .selectExpr("*", "size(unknown_paths) = 0 AS fits")
    )


def find_drift(responses: DataFrame) -> DataFrame:
    """Find fields (path and type pairs) added or removed between a feed's consecutive load dates.

    Array indexes are normalised to '*' and JSON nulls are ignored, so longer arrays and sparse values are not drift.
    """
    non_null_leaves_expr = f"filter({variants.leaves('record', index_as='*')}, l -> NOT is_variant_null(l.value))"
    fields_expr = f"array_distinct(transform({non_null_leaves_expr}, l -> concat({variants.kind('l.value')}, ':', l.path)))"
    # Keep records without fields under a null field so their date still counts as loaded.
    field_counts = Scratch(responses.sparkSession, "fields").hold(
        explode_objects(parse_documents(responses), "feed_id", "load_date")
        .selectExpr("feed_id", "load_date", f"explode_outer({fields_expr}) AS field")
        .groupBy("feed_id", "load_date", "field")
        .agg(F.count("*").alias("records"))
    )
    load_dates = (
        field_counts.select("feed_id", "load_date")
        .distinct()
        .withColumns(_adjacent_dates("load", "feed_id"))
    )
    field_dates = field_counts.filter("field IS NOT NULL").withColumns(
        _adjacent_dates("seen", "feed_id", "field")
    )
    changes_expr = """stack(2,
        last_load <=> last_seen, load_date, last_load, 'added',
        next_load <=> next_seen, next_load, load_date, 'removed') AS (steady, load_date, previous_date, change)"""
    return (
        field_dates.join(load_dates, ["feed_id", "load_date"])
        .selectExpr("feed_id", "split(field, ':', 2) AS f", "records", changes_expr)
        .filter("NOT steady")
        .selectExpr(
            "feed_id",
            "load_date",
            "f[1] AS path",
            "f[0] AS kind",
            "previous_date",
            "change",
            "records",
        )
    )


def _adjacent_dates(suffix: str, *partition_keys: str) -> dict[str, Column]:
    """Return the previous and next load dates as `last_<suffix>` and `next_<suffix>`. Assumes one row per key and date."""
    date_window = Window.partitionBy(*partition_keys).orderBy("load_date")
    return {
        f"last_{suffix}": F.lag("load_date").over(date_window),
        f"next_{suffix}": F.lead("load_date").over(date_window),
    }


def flatten_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten arbitrarily nested records into (path, string value) pairs."""
    return explode_leaves(read_responses(spark, data_dir))


def infer_flat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the flattened columns across all snapshots."""
    return describe_paths(read_responses(spark, data_dir))


def check_first_record_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a CSV header inferred from each document's first record covers all its records."""
    return compare_with_first_record(read_responses(spark, data_dir))


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added fields, removed fields and type changes between consecutive loads of a feed."""
    return find_drift(read_responses(spark, data_dir))
