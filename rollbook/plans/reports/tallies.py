"""Compute all five reports with one scan and one shuffle.

Each count row (report, label, gender, total, and a count per expected gender) covers the whole
table, an age band and gender, a city or an operating system. The counts are additive, so the
summary file, the cumulative reports and the streaming jobs can all reuse them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.sql import identifier, literal
from rollbook.model import LONG, TEXT, schema
from rollbook.operators.groups import collect_distinct_dates
from rollbook.plans.reports.demographics import REPORT_COLUMNS, report_dimensions
from rollbook.plans.users.history import get_latest_user_rows
from rollbook.rules import STANDARD_RULES, ReportRules
from rollbook.sources.tables import read_users

COUNT_KEYS = ("report", "label", "gender")


def build_counts_schema(rules: ReportRules = STANDARD_RULES) -> StructType:
    """Build the schema for a table of report counts."""
    return schema(
        **dict.fromkeys(COUNT_KEYS, TEXT),
        **dict.fromkeys(("total", *rules.genders), LONG),
    )


def emit_row_counts(
    users: DataFrame, rules: ReportRules = STANDARD_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Expand each input row into four count rows (total, age, city and OS), each with a total of 1."""
    gender_flags = [
        f"bigint(gender <=> {literal(gender)}) AS {identifier(gender)}"
        for gender in rules.genders
    ]
    stack_expr = "stack(4, 'total', NULL, NULL, 'age', age_range, gender, 'city', city, NULL, 'os', os, NULL)"
    return (
        users.withColumns(report_dimensions(rules))
        .selectExpr(
            *keep, "age_range", "gender", "city", "os", "1L AS total", *gender_flags
        )
        .selectExpr(
            *keep,
            f"{stack_expr} AS (report, label, gender)",
            *_count_column_names(rules),
        )
    )


def aggregate_counts(
    counts: DataFrame, rules: ReportRules = STANDARD_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Sum the counts by key. Also supports streaming DataFrames."""
    sum_exprs = (
        F.expr(f"sum({column}) AS {column}") for column in _count_column_names(rules)
    )
    return counts.groupBy(*by, *COUNT_KEYS).agg(*sum_exprs)


def aggregate_counts_with_total(
    counts: DataFrame, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Like `aggregate_counts`, but always include the grand total row, even for empty input."""
    zeros = ("0L" for _ in _count_column_names(rules))
    zero_row = counts.sparkSession.range(0, 1, 1, 1).selectExpr(
        "'total'", "string(NULL)", "string(NULL)", *zeros
    )
    return aggregate_counts(
        counts.select(*COUNT_KEYS, *_count_column_names(rules)).union(zero_row), rules
    )


def unpivot_report_counts(
    counts: DataFrame, rules: ReportRules = STANDARD_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot aggregated counts into one (report, label, gender, total) row per value in the five reports."""
    gender_structs = ", ".join(
        f"struct(IF(report = 'total', 'gender', report) AS report, label, "
        f"{literal(gender)} AS gender, {identifier(gender)} AS total)"
        for gender in rules.genders
    )
    row_struct = "struct(report, label, gender, total)"
    cells_expr = f"""CASE report
        WHEN 'total' THEN array({row_struct}, {gender_structs})
        WHEN 'city' THEN array({gender_structs})
        ELSE array({row_struct}) END"""
    return counts.selectExpr(*keep, f"inline({cells_expr})")


def build_all_reports(
    users: DataFrame, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Compute the five reports over `users` in long format."""
    return unpivot_report_counts(
        aggregate_counts_with_total(emit_row_counts(users, rules), rules), rules
    )


def reports_by_date(users: DataFrame, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Compute the five reports in long format, cumulative through each load date (`as_of`).

    Each row is counted once. Cumulative values are running sums of the daily counts, forward-filled
    over the dates on which they did not change.
    """
    daily_counts = aggregate_counts(
        emit_row_counts(users, rules, keep=["date_insertion"]),
        rules,
        by=["date_insertion"],
    )
    window = Window.partitionBy(*COUNT_KEYS).orderBy("date_insertion")
    running_totals = daily_counts.withColumns(
        {
            **{
                column: F.sum(identifier(column)).over(window)
                for column in ("total", *rules.genders)
            },
            "next_change": F.lead("date_insertion").over(window),
        }
    ).withColumn(
        "dates",
        F.lit(collect_distinct_dates(users, "date_insertion")).cast("array<date>"),
    )
    fill_dates = "filter(dates, day -> day >= date_insertion AND (day < next_change OR next_change IS NULL))"
    return unpivot_report_counts(
        running_totals.selectExpr("*", f"explode({fill_dates}) AS as_of"),
        rules,
        keep=["as_of"],
    )


def _count_column_names(rules: ReportRules) -> list[str]:
    return [identifier(name) for name in ("total", *rules.genders)]


def cumulative_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five reports as of each load date."""
    return reports_by_date(read_users(spark, data_dir))


def current_user_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five reports over each user's latest row, so that daily reloads do not inflate the counts."""
    return build_all_reports(
        get_latest_user_rows(read_users(spark, data_dir), REPORT_COLUMNS)
    )
