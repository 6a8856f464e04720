"""Export snapshots as flat CSV, with one column per dotted path and no declared schema."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import variants
from rollbook.functions.sql import string_array_literal
from rollbook.model import PASSWORD
from rollbook.operators.documents import parse_documents, explode_or_reject
from rollbook.plans.snapshots.quarantine import rejected_payload, write_quarantine
from rollbook.plans.snapshots.shapes import compare_with_first_record
from rollbook.session import run_concurrently
from rollbook.sources.flat_csv import explode_csv_cells, write_csv
from rollbook.sources.scratch import Scratch
from rollbook.sources.storage import Location
from rollbook.sources.tables import read_responses
from rollbook.sources.text_files import read_flat_files


class UnknownColumnError(ValueError):
    """Raised by a strict export when a record has a path that is missing from its document's first record."""


def export_flat(
    responses: DataFrame,
    output_dir: str,
    quarantine_path: str,
    load_name: str,
    excluded_keys: Sequence[str] = (PASSWORD.path,),
    strict: bool = False,
) -> dict[date, str]:
    """Write each load date's records to `ETL_<date>`, overwriting any previous export, and return the directories.

    Top-level `excluded_keys` are dropped. Each date's header lists all remaining paths, in byte order.
    Invalid documents, non-object elements and records with duplicate leaf paths are quarantined under
    `load_name`. A `strict` export writes nothing unless each document's first record contains every
    path in that document.
    """
    if strict and (
        mismatch := compare_with_first_record(responses, excluded_keys)
        .filter("NOT fits")
        .first()
    ):
        raise UnknownColumnError(
            f"the first record of response {mismatch.response_id} lacks {mismatch.unknown_paths[0]!r}"
        )
    spark = responses.sparkSession
    Location(spark, output_dir).make_folder()
    with Scratch(spark, "flat") as scratch:
        flattened_records = scratch.hold(
            _flatten_records(responses, excluded_keys), partition="load_date"
        )
        valid_records = flattened_records.filter("reason IS NULL")
        headers = _collect_headers(valid_records)
        export_paths = {day: f"{output_dir}/ETL_{day}" for day in headers}
        write_tasks = (
            partial(_write_date_partition, valid_records, day, headers[day], path)
            for day, path in export_paths.items()
        )
        run_concurrently(
            spark,
            *write_tasks,
            partial(write_quarantine, flattened_records, quarantine_path, load_name),
        )
    return export_paths


def _flatten_records(responses: DataFrame, excluded_keys: Sequence[str]) -> DataFrame:
    """Return one row per record, with either a `cells` map from path to text or a rejection `reason`."""
    reason_expr = """CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN leaves IS NULL THEN 'not_object'
        WHEN size(array_distinct(leaves.path)) < size(leaves) THEN 'path_collision' END"""
    entries_expr = (
        f"transform(leaves, l -> struct(l.path, {variants.scalar_text('l.value')}))"
    )
    return (
        explode_or_reject(
            parse_documents(responses, for_text=True), "response_id", "load_date"
        )
        .selectExpr(
            "*", f"{variants.leaves('record', without=excluded_keys)} AS leaves"
        )
        .withColumn("reason", F.expr(reason_expr))
        .withColumn("payload", rejected_payload())
        .withColumn(
            "cells",
            F.expr(f"IF(reason IS NULL, map_from_entries({entries_expr}), NULL)"),
        )
        .drop("body", "record", "leaves")
    )


def _collect_headers(records: DataFrame) -> dict[date, list[str]]:
    """Collect each date's distinct paths, sorted, to use as its CSV header."""
    paths = records.selectExpr(
        "load_date", "explode(map_keys(cells)) AS path"
    ).distinct()
    headers = defaultdict(list)
    for day, path in sorted(paths.collect()):
        headers[day].append(path)
    return headers


def _write_date_partition(
    records: DataFrame, day: date, header: Sequence[str], path: str
) -> None:
    # map_zip_with aligns the cells with the header by hashing, which avoids a linear map scan per column.
    header_expr = string_array_literal(header)
    aligned_cells = f"map_values(map_zip_with(map_from_arrays({header_expr}, {header_expr}), cells, (path, name, cell) -> cell))"
    write_csv(
        records.filter(F.col("load_date") == day).selectExpr(
            f"{aligned_cells} AS cells"
        ),
        header,
        path,
    )


def describe_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Profile exports by date and column: row count, non-empty cells, distinct values and total bytes."""
    files = read_flat_files(spark, export_dir).withColumnRenamed(
        "export_date", "load_date"
    )
    value_counts = (
        explode_csv_cells(files, "load_date")
        .groupBy("load_date", "position", "heading", "cell")
        .count()
    )
    return (
        value_counts.withColumn("rows", F.expr("IF(heading, 0, count)"))
        .groupBy("load_date", "position")
        .agg(
            F.expr("collect_list(IF(heading, cell, NULL))[0] AS path"),
            F.expr("sum(rows) AS csv_rows"),
            F.expr("sum(IF(cell = '', 0, rows)) AS filled"),
            F.expr("count_if(NOT heading AND cell <> '') AS distinct_cells"),
            F.expr("sum(rows * octet_length(cell)) AS cell_bytes"),
        )
        .selectExpr("load_date", "path", "* EXCEPT (load_date, path)")
    )


def export_flat_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each day's snapshots as flat CSV without passwords, and profile the exported columns."""
    output_dir = Scratch(spark, "flat-export").path
    export_flat(
        read_responses(spark, data_dir),
        f"{output_dir}/flat",
        f"{output_dir}/quarantine",
        "export",
    )
    return describe_exports(spark, f"{output_dir}/flat")
