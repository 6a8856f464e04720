"""The archive table, which stores every report line, unparsed and in order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import split_lines
from rollbook.model import ARCHIVE_SCHEMA, LONG, schema
from rollbook.operators.ordering import add_row_numbers
from rollbook.sources.numbered_table import Load, NumberedTable
from rollbook.sources.scratch import Scratch

# Lineage columns record the source file and line of new rows. They are null for older rows.
ARCHIVE_LINEAGE_SCHEMA = schema(ARCHIVE_SCHEMA, file_id=LONG, line_no=LONG)


def archive_table(spark: SparkSession, path: str) -> NumberedTable:
    """Return the archive table at `path`. Its `registers` column holds one raw report line."""
    return NumberedTable(spark, path, ARCHIVE_LINEAGE_SCHEMA, "date_insert")


def archive_files(files: DataFrame, archive: NumberedTable, load_name: str) -> Load:
    """Append every line of `files` (file_id, report_date, body), ordered by date, file and line number.

    Idempotent for a given `load_name`.
    """
    if completed_load := archive.finished(load_name):
        return completed_load
    lines = files.select(
        "file_id", "report_date", F.posexplode(split_lines(F.col("body")))
    ).selectExpr(
        "col AS registers",
        "report_date AS date_insert",
        "file_id",
        "pos + 1L AS line_no",
    )
    with Scratch(archive.spark, "lines") as scratch:
        return archive.append(
            add_row_numbers(
                lines, ["date_insert", "file_id", "line_no"], "id", scratch=scratch
            ),
            load_name,
        )
