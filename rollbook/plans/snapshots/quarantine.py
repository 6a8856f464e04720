"""Quarantine rejected documents and records with their rejection reasons, so nothing is silently dropped."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rollbook.functions import variants
from rollbook.functions.text import redact_json_key
from rollbook.model import DATE, INT, LONG, PASSWORD, REQUIRED_PATHS, TEXT, schema
from rollbook.operators.documents import explode_or_reject
from rollbook.sources.tables import conform_to_schema, read_table

# `pos` is null when a whole document is rejected. `source_url` and `error` are set only for failed fetches.
# `load` identifies the run that rejected the row.
QUARANTINE_SCHEMA = schema(
    response_id=LONG,
    load_date=DATE,
    pos=INT,
    reason=TEXT,
    missing=ArrayType(TEXT),
    payload=TEXT,
    source_url=TEXT,
    error=TEXT,
    load=TEXT,
)


def screen_records(
    parsed: DataFrame,
    required: Sequence[str] = REQUIRED_PATHS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per record or invalid document, with a rejection `reason` that is null for valid records.

    Records that lack required paths get the reason 'missing_fields', with those paths listed in `missing`.
    """
    rows = explode_or_reject(parsed, "response_id", "load_date", *keep)
    rows = rows.selectExpr(
        "*",
        f"IF(reason IS NULL, {variants.missing_paths('record', required)}, NULL) AS missing",
    )
    return rows.withColumn(
        "reason", F.expr("IF(size(missing) > 0, 'missing_fields', reason)")
    )


def rejected_payload() -> Column:
    """Return a rejected row's document `body`, falling back to its `record` as JSON, with passwords redacted."""
    payload = F.expr("IF(reason IS NULL, NULL, coalesce(body, to_json(record)))")
    return redact_json_key(payload, PASSWORD.path)


def write_quarantine(rows: DataFrame, path: str, load: str) -> None:
    """Write rows with a rejection `reason` to the load's partition, overwriting any earlier attempt."""
    rejected = conform_to_schema(
        rows.filter("reason IS NOT NULL"), QUARANTINE_SCHEMA
    ).drop("load")
    rejected.hint("rebalance").write.parquet(
        f"{path}/load={quote(load, safe='')}", "overwrite"
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows from the quarantine table."""
    return read_table(spark, path, QUARANTINE_SCHEMA)
