"""Report counts that are updated incrementally by load date, without rescanning earlier loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.model import LONG, TEXT, schema, get_user_fields
from rollbook.operators.groups import collect_distinct_dates
from rollbook.plans.reports.demographics import report_dimensions
from rollbook.plans.users.deliveries import select_user_columns
from rollbook.rules import STANDARD_RULES, ReportRules
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_input, read_users
from rollbook.sources.versioned_table import VersionedTable

REPORT_COUNTS_SCHEMA = schema(
    age_range=TEXT, gender=TEXT, city=TEXT, os=TEXT, total=LONG, added=LONG
)

_COUNTED_FIELDS = get_user_fields("age", "gender", "address.city", "userAgent")


class ReportCounts:
    """Row counts per age band, gender, city and OS. `total` counts all rows and `added` only those from merges."""

    def __init__(
        self, spark: SparkSession, path: str, rules: ReportRules = STANDARD_RULES
    ):
        self._table = VersionedTable(spark, path, REPORT_COUNTS_SCHEMA)
        self._dimensions = report_dimensions(rules)

    def read(self) -> DataFrame:
        """Return the counts as of the last completed merge."""
        return self._table.read()

    def start(self, users: DataFrame) -> None:
        """Initialize the counts from the existing users table. Subsequent calls are no-ops."""
        counts = users.withColumns(self._dimensions).selectExpr(
            *self._dimensions, "1L AS total", "0L AS added"
        )
        self._add(counts, "start")

    def merge(self, records: DataFrame) -> None:
        """Deduplicate incoming records and add their counts, one load date at a time.

        Previously merged dates are skipped, so merge a date only after all its records have arrived.
        """
        already_merged = F.col("load_date").cast(TEXT).isin(self._table.loads())
        users = select_user_columns(
            records.filter(~already_merged & F.isnotnull("person")), _COUNTED_FIELDS
        )
        labelled = (
            users.withColumns(self._dimensions)
            .select("record_id", "load_date", *self._dimensions)
            .distinct()
        )
        with Scratch(records.sparkSession, "daily-counts") as scratch:
            daily_counts = scratch.hold(
                labelled.groupBy("load_date", *self._dimensions).count(),
                partition="load_date",
            )
            for load_date in collect_distinct_dates(daily_counts, "load_date"):
                counts = daily_counts.filter(F.col("load_date") == load_date)
                self._add(
                    counts.selectExpr(
                        *self._dimensions, "count AS total", "count AS added"
                    ),
                    str(load_date),
                )

    def _add(self, counts: DataFrame, load_id: str) -> None:
        if load_id not in (committed_loads := self._table.loads()):
            grouped = self.read().unionByName(counts).groupBy(*self._dimensions)
            updated_counts = grouped.agg(
                F.sum("total").alias("total"), F.sum("added").alias("added")
            )
            self._table.publish(updated_counts, [*committed_loads, load_id])


def refresh_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored users, merge each day's incoming records, and replay the last day as a no-op."""
    records = read_input(spark, data_dir, "user_records")
    counts = ReportCounts(spark, Scratch(spark, "report-counts").path)
    counts.start(read_users(spark, data_dir))
    counts.merge(records)
    counts.merge(
        records.filter(F.col("load_date") == records.agg(F.max("load_date")).first()[0])
    )
    return counts.read()
