"""Parse counts from legacy reports, whose cells are unquoted."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.sql import literal
from rollbook.operators.groups import latest_per_key
from rollbook.operators.ordering import with_preceding_max
from rollbook.plans.reports.summary import section_headers
from rollbook.rules import STANDARD_RULES, ReportRules
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_input, write_by_outcome

_COUNT_PATTERN = "[0-9]{1,12}"
_SECTION_SUMS = {
    "total": "registers",
    "gender": "gender_sum",
    "age": "age_sum",
    "city": "city_sum",
    "os": "os_sum",
}


def parse_lines(archive: DataFrame, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Parse non-empty archive lines into `report_id`, `section`, `label`, `gender` and `counts`.

    `counts` is null for headers and for lines that do not match their section's format. Labels may
    contain unquoted commas, so counts are read from the end of the line.
    """
    lines = _assign_report_sections(archive, rules)
    count_regex = literal(rf"\A{_COUNT_PATTERN}\z")
    is_valid = f"""CASE section WHEN 'total' THEN size(names) = 0 WHEN 'age' THEN size(names) > 1 ELSE size(names) > 0 END
        AND forall(numbers, number -> number RLIKE {count_regex})"""
    label_expr = "CASE section WHEN 'total' THEN NULL WHEN 'age' THEN get(names, 0) ELSE array_join(names, ',') END"
    return (
        lines.selectExpr(
            "*",
            "split(line, ',') AS cells",
            f"IF(section = 'city', {len(rules.genders)}, 1) AS n",
        )
        .selectExpr(
            "*",
            "slice(cells, 1, greatest(size(cells) - n, 0)) AS names",
            "slice(cells, -n, n) AS numbers",
        )
        .selectExpr(
            *lines.columns,
            f"{label_expr} AS label",
            "IF(section = 'age', array_join(slice(names, 2, size(names)), ','), NULL) AS gender",
            f"IF({is_valid}, CAST(numbers AS array<bigint>), NULL) AS counts",
        )
    )


def _assign_report_sections(archive: DataFrame, rules: ReportRules) -> DataFrame:
    """Forward-fill each line's report ID and section, dropping lines before a date's first report.

    A report starts at its first section header and uses that line's ID as its report ID.
    """
    header_cases = " ".join(
        f"WHEN {literal(header)} THEN '{section}'"
        for section, header in section_headers(rules).items()
    )
    lines = archive.filter("registers <> ''").selectExpr(
        "id",
        "date_insert",
        "registers AS line",
        f"CASE registers {header_cases} END AS opens",
    )
    boundary_markers = {
        "last_report": F.expr("IF(opens = 'total', id, NULL)"),
        "last_header": F.expr("IF(opens IS NULL, NULL, struct(id, opens))"),
    }
    annotated_lines = with_preceding_max(
        lines, ["date_insert"], "id", boundary_markers
    ).selectExpr(
        "id",
        "date_insert",
        "IF(opens = 'total', id, last_report) AS report_id",
        "coalesce(opens, last_header.opens) AS section",
        "opens IS NOT NULL AS is_header",
        "line",
    )
    return annotated_lines.filter("report_id IS NOT NULL")


def write_parsed(
    archive: DataFrame, path: str, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Write the archive's data lines to a new table, quarantine malformed lines and return the accepted rows."""
    lines = parse_lines(archive, rules).filter("NOT is_header").drop("is_header")
    written_df = write_by_outcome(lines, path, accepted="counts IS NOT NULL")
    return written_df.filter("outcome = 'accepted'").drop("line", "outcome")


def check_reports(archive: DataFrame, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Return one row per archived report with its section totals and whether it is complete and consistent.

    The age and OS sections count every row. The gender and city sections both count only the
    expected genders.
    """
    lines = parse_lines(archive, rules).selectExpr(
        "*", "aggregate(counts, 0L, (sum, count) -> sum + count) AS amount"
    )
    sum_exprs = (
        f"coalesce(sum(amount) FILTER (WHERE section = '{section}'), 0) AS {alias}"
        for section, alias in _SECTION_SUMS.items()
    )
    has_each_header_once = " AND ".join(
        f"count_if(is_header AND section = '{section}') = 1"
        for section in _SECTION_SUMS
    )
    reports = lines.groupBy("report_id", "date_insert").agg(
        F.expr("count_if(is_header) AS headers"),
        F.expr("count_if(NOT is_header AND amount IS NULL) AS bad_lines"),
        *map(F.expr, sum_exprs),
        F.expr(f"{has_each_header_once} AS whole"),
    )
    return reports.selectExpr(
        "* EXCEPT (whole)",
        """whole AND bad_lines = 0 AND age_sum = registers AND os_sum = registers
            AND city_sum = gender_sum AND gender_sum <= registers AS consistent""",
    )


def daily_growth(files: DataFrame) -> DataFrame:
    """Return each feed's row count per report date and its growth since the previous report date.

    Counts come from the latest parseable file for each feed and date.
    """
    total_pattern = (
        rf"\A{section_headers()['total']}(?:\r\n?|\n)({_COUNT_PATTERN})(?:[\r\n]|\z)"
    )
    total = F.regexp_extract("body", total_pattern, 1).try_cast("long")
    file_totals = files.select(
        "feed_id", "report_date", "file_id", total.alias("registers")
    ).dropna(subset="registers")
    feed_window = Window.partitionBy("feed_id").orderBy("report_date")
    return latest_per_key(
        file_totals, ["feed_id", "report_date"], ["file_id"]
    ).withColumns(
        {
            "previous_date": F.lag("report_date").over(feed_window),
            "growth": F.col("registers") - F.lag("registers").over(feed_window),
        }
    )


def parse_report_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive's raw lines into typed, queryable rows."""
    return write_parsed(
        read_input(spark, data_dir, "summary_lines"),
        Scratch(spark, "parsed-archive").path,
    )


def check_archived_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag archived reports that are incomplete or have inconsistent section totals."""
    return check_reports(read_input(spark, data_dir, "summary_lines"))


def report_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each feed's day-to-day growth from the running totals in its report files."""
    return daily_growth(read_input(spark, data_dir, "report_files"))
