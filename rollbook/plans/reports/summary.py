"""The summary file, with a section for each of the five reports: a header, data rows and a blank line."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.delimited import quote_cell
from rollbook.functions.sql import identifier
from rollbook.operators.ordering import add_row_numbers
from rollbook.plans.reports.tallies import aggregate_counts_with_total, emit_row_counts
from rollbook.rules import STANDARD_RULES, ReportRules
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_users
from rollbook.sources.text_files import write_text_file

# Within a section, lines are sorted by rank first. Data rows rank between these two values.
_HEADER_RANK, _EMPTY_LINE_RANK = -(2**63), 1


def section_headers(rules: ReportRules = STANDARD_RULES) -> dict[str, str]:
    """Return the header line of each section, in file order."""
    return {
        "total": "registers",
        "gender": "users_gender,Total",
        "age": "AgeRange,users_gender,Total",
        "city": ",".join(["city", *rules.genders]),
        "os": "SO,Total",
    }


def summary_lines(counts: DataFrame, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Build the file's (line_no, section, line) rows from the output of `aggregate_counts_with_total`.

    Operating systems are sorted by descending count and everything else by label, in byte order with nulls first.
    """
    headers = section_headers(rules)
    section_numbers = {name: number for number, name in enumerate(headers, 1)}

    def build_line(
        section: str, *cells: Column | str, rank: Column | int = 0, tiebreaker: str = ""
    ) -> Column:
        return F.struct(
            F.lit(section_numbers[section]),
            F.lit(rank),
            F.lit(tiebreaker),
            F.concat_ws(",", *cells),
        )

    # The grand total row always exists, so use it to emit the lines that appear in every file.
    fixed_lines = F.array(
        *(
            build_line(name, F.lit(header), rank=_HEADER_RANK)
            for name, header in headers.items()
        ),
        *(build_line(name, F.lit(""), rank=_EMPTY_LINE_RANK) for name in headers),
        *(
            build_line(
                "gender",
                quote_cell(F.lit(gender)),
                identifier(gender),
                tiebreaker=gender,
            )
            for gender in rules.genders
        ),
        build_line("total", "total"),
    )
    report = F.col("report")
    label = quote_cell(F.col("label"))
    lines = (
        F.when(
            report == "age",
            F.array(build_line("age", label, quote_cell(F.col("gender")), "total")),
        )
        .when(
            report == "city",
            F.array(build_line("city", label, *map(identifier, rules.genders))),
        )
        .when(
            report == "os",
            F.array(build_line("os", label, "total", rank=F.negate("total"))),
        )
        .otherwise(fixed_lines)
    )
    unsorted_lines = counts.select(
        "label", "gender", F.inline(lines).alias("section", "rank", "tie", "line")
    )
    numbered_lines = add_row_numbers(
        unsorted_lines, ["section", "rank", "label", "gender", "tie"], "line_no"
    )
    return numbered_lines.select("line_no", "section", "line")


def write_summary_from_counts(
    counts: DataFrame,
    output_dir: str,
    run_date: date,
    rules: ReportRules = STANDARD_RULES,
) -> DataFrame:
    """Write `summary_<run_date>.csv`, overwriting any existing file, and return its lines."""
    lines = summary_lines(counts, rules)
    write_text_file(lines, "line_no", "line", output_dir, f"summary_{run_date}.csv")
    return lines


def write_summary(
    users: DataFrame,
    output_dir: str,
    run_date: date | None = None,
    rules: ReportRules = STANDARD_RULES,
) -> DataFrame:
    """Compute the counts in one scan of `users` and write them with `write_summary_from_counts`.

    `run_date` defaults to the latest load date, or to today for an empty table.
    """
    run_date = run_date or users.agg(F.max("date_insertion")).first()[0] or date.today()
    return write_summary_from_counts(
        aggregate_counts_with_total(emit_row_counts(users, rules), rules),
        output_dir,
        run_date,
        rules,
    )


def write_summary_report(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Write the summary file for the users table and return its lines."""
    return write_summary(
        read_users(spark, data_dir), Scratch(spark, "summary").path, run_date
    )
