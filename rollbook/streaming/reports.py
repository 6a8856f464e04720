"""Streaming queries that keep the five reports and their archive up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.plans.archive.archiving import archive_files
from rollbook.plans.reports.live import LiveReports
from rollbook.plans.reports.tallies import aggregate_counts, emit_row_counts
from rollbook.sources.numbered_table import NumberedTable
from rollbook.streaming.batches import start_foreach_batch


def start_reporting(
    users_df: DataFrame,
    reports: LiveReports,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate rows as they are appended to the users table, and publish the reports after each micro-batch.

    There is no watermark, because late rows must always be counted. The state holds one row per aggregation key.
    The stream cannot detect deletes, so restart it with a new checkpoint after overwriting date partitions.
    """
    counts_df = aggregate_counts(
        emit_row_counts(users_df, reports.rules), reports.rules
    )
    return start_foreach_batch(
        counts_df, checkpoint, reports.publish, trigger_interval, "complete"
    )


def start_archiving(
    files_df: DataFrame,
    archive: NumberedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Archive the lines of each incoming report file exactly once."""
    return start_foreach_batch(
        files_df,
        checkpoint,
        lambda batch_df, batch_name: archive_files(batch_df, archive, batch_name),
        trigger_interval,
    )
