"""The five reports as materialized counts, updated incrementally without rescanning earlier loads."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.reports.tallies import (
    aggregate_counts_with_total,
    unpivot_report_counts,
    emit_row_counts,
    build_counts_schema,
)
from rollbook.rules import STANDARD_RULES, ReportRules
from rollbook.sources.numbered_table import NumberedTable
from rollbook.sources.versioned_table import VersionedTable


class LiveReports:
    """The published state of the five reports. Readers always see all five as of the same load."""

    def __init__(
        self, spark: SparkSession, path: str, rules: ReportRules = STANDARD_RULES
    ):
        self.rules = rules
        self._table = VersionedTable(spark, path, build_counts_schema(rules))

    def tallies(self) -> DataFrame:
        """Return the aggregated counts, or the counts for an empty table if nothing has been published."""
        return (
            self._table.read()
            if self._table.loads()
            else aggregate_counts_with_total(self._table.read(), self.rules)
        )

    def read(self) -> DataFrame:
        """Return the reports in long format: one (report, label, gender, total) row per count."""
        return unpivot_report_counts(self.tallies(), self.rules)

    def refresh(self, users_table: NumberedTable) -> None:
        """Bring the reports up to date with the users table.

        After a single append, only the appended rows are read. The first refresh, replaced rows,
        multiple new loads or changed rules trigger a full recompute.
        """
        latest_load = users_table.latest()
        published_version = self._table.loads()
        if latest_load and published_version == self._version(latest_load.name):
            return
        if (
            latest_load
            and latest_load.appended_to
            and published_version == self._version(latest_load.appended_to)
        ):
            counts = self._table.read().unionByName(
                emit_row_counts(users_table.rows_of(latest_load), self.rules)
            )
        else:
            counts = emit_row_counts(users_table.read(), self.rules)
        self.publish(counts, latest_load and latest_load.name)

    def publish(self, counts: DataFrame, load_id: str | None) -> None:
        """Aggregate and publish the given counts, replacing the previous version."""
        self._table.publish(
            aggregate_counts_with_total(counts, self.rules), self._version(load_id)
        )

    def _version(self, load_id: str | None) -> list[str]:
        return [f"{load_id!r} by {self.rules}"]
