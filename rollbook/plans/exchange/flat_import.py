"""Import legacy flat CSV exports, whose columns and column order vary, into one typed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.delimited import split_cells, split_rows
from rollbook.functions.sql import (
    identifier,
    literal,
    parse_number,
    string_array_literal,
)
from rollbook.model import (
    PASSWORD,
    PUBLIC_FIELDS,
    TEXT,
    Field,
    get_column_types,
    get_user_fields,
)
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_input, write_by_outcome


def import_flat(
    files: DataFrame, path: str, fields: Sequence[Field] = PUBLIC_FIELDS
) -> DataFrame:
    """Parse `files` (file_id, export_date, body) into a new table in one pass, and return the accepted rows.

    Empty cells and missing columns become null. Rows with more or fewer cells than their header are
    quarantined with a `reason` and their `rejected_cells`.
    """

    def build_column_expr(index: int, field: Field) -> str:
        cell = f"wanted[{index}]"
        return f"{cell if field.type == TEXT else parse_number(cell, field.type)} AS {identifier(field.column)}"

    # The password may have shifted by up to the number of extra or missing cells, so redact that whole range.
    may_be_password = "exists(secrets, at -> i >= at + least(surplus, 0) AND i <= at + greatest(surplus, 0))"
    parsed_df = (
        _parse_data_rows(files, fields)
        .selectExpr(
            "*",
            "IF(surplus = 0, transform(places, at -> nullif(get(cells, at), '')), NULL) AS wanted",
        )
        .selectExpr(
            "file_id",
            "bigint(row_no) AS row_no",
            "export_date",
            *(build_column_expr(index, field) for index, field in enumerate(fields)),
            "CASE WHEN surplus > 0 THEN 'too_many_cells' WHEN surplus < 0 THEN 'too_few_cells' END AS reason",
            f"IF(surplus = 0, NULL, transform(cells, (c, i) -> IF({may_be_password}, NULL, c))) AS rejected_cells",
        )
    )
    written_df = write_by_outcome(parsed_df, path, accepted="reason IS NULL")
    return written_df.filter("outcome = 'accepted'").drop(
        "reason", "rejected_cells", "outcome"
    )


def _parse_data_rows(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Split each data row into `cells`, with `surplus` as its cell count minus the header width.

    `places` and `secrets` hold the header indices of the requested fields and of the password columns.
    """
    field_paths = string_array_literal(field.path for field in fields)
    password_indices = f"array_compact(transform(header, (name, i) -> IF(name = {literal(PASSWORD.path)}, i, NULL)))"
    return (
        files.select("file_id", "export_date", split_rows(F.col("body")).alias("lines"))
        .withColumn("header", split_cells(F.get("lines", 0)))
        .selectExpr(
            "* EXCEPT (header)",
            "size(header) AS width",
            f"transform({field_paths}, path -> int(array_position(header, path)) - 1) AS places",
            f"{password_indices} AS secrets",
        )
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (row_no, line)")
        .filter("row_no > 0")
        .withColumn("cells", split_cells(F.col("line")))
        .selectExpr("*", "size(cells) - width AS surplus")
    )


def import_flat_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy flat exports and return the main columns of every imported row."""
    users = import_flat(
        read_input(spark, data_dir, "flat_files", spread_by="file_id"),
        Scratch(spark, "import").path,
    )
    output_fields = get_user_fields(
        "id",
        "age",
        "weight",
        "gender",
        "email",
        "address.address",
        "address.city",
        "userAgent",
    )
    return users.select(
        "file_id", "row_no", "export_date", *get_column_types(output_fields)
    )
