"""Streaming data quality monitoring for incoming responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.model import LONG, TIME, schema
from rollbook.operators.documents import parse_documents
from rollbook.operators.groups import latest_per_key
from rollbook.sources.versioned_table import VersionedTable
from rollbook.streaming.batches import start_foreach_batch

HOURLY_HEALTH_SCHEMA = schema(
    window_start=TIME, responses=LONG, usable=LONG, broken=LONG, records=LONG, late=LONG
)


def aggregate_hourly_health(responses_df: DataFrame) -> DataFrame:
    """Count usable, broken and late responses per hour of `fetched_at`. Late means fetched after the load date."""
    return (
        parse_documents(responses_df)
        .groupBy(F.window("fetched_at", "1 hour"))
        .agg(
            F.expr("count(*) AS responses"),
            F.expr("count_if(status = 'ok') AS usable"),
            F.expr("count_if(status <> 'ok') AS broken"),
            F.expr("coalesce(sum(array_size(records)), 0) AS records"),
            F.expr("count_if(date(fetched_at) > load_date) AS late"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )


def start_monitoring(
    responses_df: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of `aggregate_hourly_health` metrics by upserting the windows updated in each micro-batch.

    There is no watermark, because a response counts toward its window however late it arrives. The state
    grows by 24 small rows per day.
    """
    table = VersionedTable(responses_df.sparkSession, path, HOURLY_HEALTH_SCHEMA)

    def upsert_batch(updates_df: DataFrame, _: str) -> None:
        # Counts only increase, so the latest row for a window is the one with the most responses.
        table.publish(
            latest_per_key(
                updates_df.unionByName(table.read()), ["window_start"], ["responses"]
            )
        )

    return start_foreach_batch(
        aggregate_hourly_health(responses_df),
        checkpoint,
        upsert_batch,
        trigger_interval,
        "update",
    )


def read_health(spark: SparkSession, path: str) -> DataFrame:
    """Read the hourly health table maintained by `start_monitoring`."""
    return VersionedTable(spark, path, HOURLY_HEALTH_SCHEMA).read()
