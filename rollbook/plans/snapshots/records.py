"""Read user records directly from raw snapshots, without loading them into the users table."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import variants
from rollbook.functions.sql import literal
from rollbook.model import (
    PUBLIC_FIELDS,
    REQUIRED_PATHS,
    TEXT,
    USER_FIELDS,
    Field,
    get_user_fields,
)
from rollbook.operators.documents import (
    parse_documents,
    project_fields,
    explode_records,
    explode_objects,
)
from rollbook.plans.reports.demographics import age_band
from rollbook.plans.snapshots.quarantine import rejected_payload, screen_records
from rollbook.rules import STANDARD_RULES, ReportRules
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_responses, write_by_outcome


def write_document_status(
    documents: DataFrame, path: str, expected: DataFrame | None = None
) -> DataFrame:
    """Validate each document once, write the results to a new table, and return its `status` and `records` count.

    Rejected documents are stored in the quarantined partition with their raw bodies.
    A missing or zero-byte download is detected only if its (response_id, load_date) is in `expected`,
    in which case it is marked as malformed.
    """
    join_keys = ["response_id", "load_date"]
    statuses = parse_documents(documents).selectExpr(
        *join_keys,
        "status",
        "array_size(records) AS records",
        "IF(status = 'ok', NULL, body) AS body",
    )
    if expected is not None:
        statuses = statuses.join(expected.select(*join_keys), join_keys, "full").fillna(
            {"status": "malformed"}
        )
    return write_by_outcome(
        statuses.hint("rebalance"), path, accepted="status = 'ok'"
    ).drop("body", "outcome")


def write_json_lines(responses: DataFrame, path: str) -> None:
    """Write records as JSON Lines {"response_id", "pos", "load_date", "record"} to a new directory, partitioned by date."""
    # Preserve numbers that a variant cannot represent by encoding them as marker-prefixed strings.
    marker = uuid.uuid4().hex
    marked = responses.withColumn(
        "body", F.expr(variants.mark_extreme_numbers("body", marker))
    )
    records = explode_records(
        parse_documents(marked), "response_id", "load_date"
    ).withColumn("text", F.to_json("record"))
    record_json = F.regexp_replace(
        F.expr(variants.restore_deep_values("text")), f'"{marker}([^"]+)"', "$1"
    )
    template = '{"response_id":%s,"pos":%s,"load_date":"%s","record":%s}'
    line = F.format_string(
        template, "response_id", "pos", F.col("load_date").cast(TEXT), record_json
    )
    records.select(line, "load_date").write.partitionBy("load_date").text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_json_lines`, returning each record as a JSON string with its `kind` and `key_count`."""
    parse_expr = variants.parse_json_array("concat('[', value, ']')")
    lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "value", f"{parse_expr}[0] AS line"
    )
    return lines.selectExpr(
        "*", f"{variants.at('line', 'record')} AS element"
    ).selectExpr(
        "variant_get(line, '$.response_id', 'bigint') AS response_id",
        "variant_get(line, '$.pos', 'int') AS pos",
        "variant_get(line, '$.load_date', 'date') AS load_date",
        f"{variants.kind('element')} AS kind",
        "array_size(map_keys(try_cast(element AS map<string, variant>))) AS key_count",
        """regexp_extract(value, '(?s)"record":(.*)}') AS record""",
    )


def partition_records_by_completeness(
    responses: DataFrame, path: str, required_paths: Sequence[str] = REQUIRED_PATHS
) -> DataFrame:
    """Write each record to the accepted or quarantined partition of a new table, and return the table.

    Accepted records are stored as variants. Quarantined records are stored as JSON strings with their `missing` paths.
    """
    records = screen_records(parse_documents(responses), required_paths).filter(
        "pos IS NOT NULL"
    )
    rows = records.withColumn("payload", rejected_payload()).selectExpr(
        "response_id",
        "pos",
        "load_date",
        "missing",
        "payload",
        "IF(reason IS NULL, record, NULL) AS record",
    )
    return write_by_outcome(rows, path, accepted="size(missing) = 0")


def coerce_numbers(responses: DataFrame) -> DataFrame:
    """Cast numeric fields to the users table's types. Invalid values become 0, with their keys listed in `defaulted`."""
    numeric_fields = [field for field in USER_FIELDS if field.type != TEXT]
    cast_failed = {
        field: f"{field.path} IS NOT NULL AND {field.column} IS NULL"
        for field in numeric_fields
    }
    defaulted_keys_sql = ", ".join(
        f"IF({cast_failed[field]}, {literal(field.path)}, NULL)"
        for field in numeric_fields
    )
    return (
        explode_objects(parse_documents(responses), "response_id")
        .selectExpr(
            "*",
            *(f"{variants.at('record', f.path)} AS {f.path}" for f in numeric_fields),
        )
        .selectExpr(
            "*",
            *(
                f"{variants.as_number(f.path, f.type, booleans=True)} AS {f.column}"
                for f in numeric_fields
            ),
        )
        .selectExpr(
            "response_id",
            "pos",
            *(
                f"IF({cast_failed[field]}, 0, {field.column}) AS {field.column}"
                for field in numeric_fields
            ),
            f"array_compact(array({defaulted_keys_sql})) AS defaulted",
        )
    )


def count_loadable_by_age(
    responses: DataFrame, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Compute the age and gender report that loading only these responses would produce."""
    valid_records = explode_records(parse_documents(responses)).filter(
        variants.has_paths("record", REQUIRED_PATHS)
    )
    users = project_fields(
        valid_records, get_user_fields("age", "gender"), stand_ins=True
    )
    return users.groupBy(age_band(rules).alias("age_range"), "users_gender").agg(
        F.count("*").alias("total")
    )


def unnest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the snapshots to JSON Lines, preserving each record's lineage, and read them back."""
    path = Scratch(spark, "json-lines").path
    write_json_lines(read_responses(spark, data_dir), path)
    return read_json_lines(spark, path)


def project_users(
    spark: SparkSession, data_dir: str, fields: Sequence[Field] = PUBLIC_FIELDS
) -> DataFrame:
    """Project records to typed columns for analysis, preserving nulls and excluding the password by default."""
    parsed = parse_documents(read_responses(spark, data_dir), for_text=True)
    return project_fields(explode_objects(parsed, "response_id"), fields)


def coerce_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ids, ages, heights and weights a load would default to zero."""
    return coerce_numbers(read_responses(spark, data_dir))


def validate_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incomplete records and list the required fields missing from each."""
    records = partition_records_by_completeness(
        read_responses(spark, data_dir), Scratch(spark, "records").path
    )
    return records.filter("outcome = 'quarantined'").select(
        "response_id", "pos", "load_date", "missing"
    )


def age_report_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age and gender report directly from the raw JSON."""
    return count_loadable_by_age(read_responses(spark, data_dir))
