"""Streaming queries that keep the user tables up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.model import PASSWORD
from rollbook.plans.reports.live import LiveReports
from rollbook.plans.users.current import CurrentUsersTable
from rollbook.plans.users.loading import UserLoader
from rollbook.sources.tables import append_rows, rebalance_by_partition, read_partitions
from rollbook.streaming.batches import start_foreach_batch

# At this limit, the broadcast hash table takes a few tens of megabytes.
_MAX_BROADCAST_IDS = 2_000_000


def start_loading(
    responses_df: DataFrame,
    loader: UserLoader,
    reports: LiveReports,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load incoming responses and refresh the five reports over all loads so far."""

    def load_batch(batch_df: DataFrame, batch_name: str) -> None:
        loader.append(batch_df, batch_name)
        reports.refresh(loader.table)

    return start_foreach_batch(responses_df, checkpoint, load_batch, trigger_interval)


def start_merging(
    records_df: DataFrame,
    table: CurrentUsersTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each user's latest record into the table, handling late, out-of-order and duplicate records."""
    return start_foreach_batch(
        records_df,
        checkpoint,
        lambda batch_df, _: table.merge(batch_df),
        trigger_interval,
    )


def start_deduplicating(
    records_df: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Drop passwords, deduplicate by `record_id` and append to a table partitioned by load date.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict state. A duplicate has the same
    load date as the original, so it is checked against the target table instead; see `deduplicate_deliveries`.
    """

    def append_new_records(batch_df: DataFrame, _: str) -> None:
        append_rows(
            rebalance_by_partition(deduplicate_deliveries(batch_df, path), "load_date"),
            path,
            "load_date",
        )

    redacted_df = records_df.withColumn(
        "person", F.col("person").dropFields(PASSWORD.path)
    )
    return start_foreach_batch(
        redacted_df, checkpoint, append_new_records, trigger_interval
    )


def deduplicate_deliveries(batch_df: DataFrame, path: str) -> DataFrame:
    """Return one row per `record_id` in the batch that is not already in the table at `path`.

    The table scan is pruned to the batch's date partitions and id range. The batch's ids are broadcast
    to avoid shuffling the existing ids, unless the batch is too large to broadcast.
    """
    row_count, min_id, max_id, dates = batch_df.selectExpr(
        "count(*)", "min(record_id)", "max(record_id)", "collect_set(load_date)"
    ).first()
    stored_ids_df = read_partitions(
        batch_df.sparkSession, path, batch_df.schema, "load_date", dates
    ).select("record_id")
    seen_ids_df = stored_ids_df.filter(F.col("record_id").between(min_id, max_id))
    if row_count <= _MAX_BROADCAST_IDS:
        seen_ids_df = F.broadcast(
            seen_ids_df.join(
                F.broadcast(batch_df.select("record_id")), "record_id", "left_semi"
            )
        )
    return batch_df.join(seen_ids_df, "record_id", "left_anti").dropDuplicates(
        ["record_id"]
    )
