"""Completeness checks for missing load dates, pages and records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions import variants
from rollbook.model import REQUIRED_PATHS
from rollbook.operators.documents import parse_documents
from rollbook.operators.ordering import with_preceding_max
from rollbook.plans.snapshots.landing import parse_responses
from rollbook.plans.snapshots.quarantine import screen_records
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_responses, read_users

_SNAPSHOT_KEYS = ["feed_id", "load_date"]
_MAX_OFFSET = 2**63 - 1


def reconcile_row_counts(responses: DataFrame, users: DataFrame) -> DataFrame:
    """Reconcile received response, record and loadable record counts against stored rows per date."""
    loadable_expr = f"filter(records, r -> {variants.has_paths('r', REQUIRED_PATHS)})"
    received = parse_documents(responses).selectExpr(
        "load_date",
        "status",
        "array_size(records) AS records",
        f"array_size({loadable_expr}) AS loadable",
    )
    combined = received.unionByName(
        users.selectExpr("date_insertion AS load_date"), allowMissingColumns=True
    )
    counts = combined.groupBy("load_date").agg(
        F.expr("count(status) AS responses"),
        F.expr("count_if(status <> 'ok') AS bad_documents"),
        F.expr("coalesce(sum(records), 0) AS records"),
        F.expr("coalesce(sum(loadable), 0) AS loadable"),
        F.expr("coalesce(sum(records - loadable), 0) AS rejected"),
        F.expr("count_if(status IS NULL) AS stored_rows"),
    )
    return counts.selectExpr("*", "loadable - stored_rows AS shortfall")


def count_rejections(responses: DataFrame) -> DataFrame:
    """Count rejected documents and records by feed, date and reason.

    Incomplete records are also grouped by their missing paths. `example_response_id` is the lowest
    response ID in each group. A response with a fetch `error` counts as 'fetch_failed'.
    """
    rejected = screen_records(parse_responses(responses), keep=["feed_id"]).filter(
        "reason IS NOT NULL"
    )
    return rejected.groupBy(
        *_SNAPSHOT_KEYS, "reason", F.array_join("missing", ",").alias("missing")
    ).agg(
        F.count("*").alias("rejected"),
        F.min("response_id").alias("example_response_id"),
    )


def find_missed_days(responses: DataFrame) -> DataFrame:
    """Find each feed's date ranges with no valid document, within the overall date range of all feeds."""
    min_date, max_date = responses.agg(F.min("load_date"), F.max("load_date")).first()
    start_sentinel = F.date_sub(F.lit(min_date), 1)
    end_sentinel = F.date_add(F.lit(max_date), 1)
    # Add a valid sentinel day after the last date to close any trailing gap in each feed.
    outcomes = parse_documents(responses).select(
        "feed_id",
        F.stack(
            F.lit(2), "load_date", F.expr("status = 'ok'"), end_sentinel, F.lit(True)
        ).alias("day", "ok"),
    )
    daily_failures = outcomes.groupBy("feed_id", "day").agg(
        F.expr("IF(bool_or(ok), 0, count(*)) AS failed")
    )
    feed_window = Window.partitionBy("feed_id").orderBy("day")
    valid_days = daily_failures.withColumn(
        "failed_so_far", F.sum("failed").over(feed_window)
    ).filter("failed = 0")
    previous_valid_day = F.coalesce(F.lag("day").over(feed_window), start_sentinel)
    return valid_days.select(
        "feed_id",
        F.date_add(previous_valid_day, 1).alias("first_date"),
        F.date_sub("day", 1).alias("last_date"),
        (F.datediff("day", previous_valid_day) - 1).alias("days"),
        (
            F.col("failed_so_far") - F.lag("failed_so_far", default=0).over(feed_window)
        ).alias("failed_responses"),
    ).filter("days > 0")


def find_page_gaps(responses: DataFrame) -> DataFrame:
    """Find the expected offset ranges that no page covers, as `skip` and `records` per feed and date.

    A date with no valid page, fetched or not, is one gap from offset 0. Its size is the feed's previous
    reported total, falling back to the next one, then null. Dates span the overall range of all feeds.
    """
    pages = _get_page_ranges(responses)
    min_date, max_date = pages.agg(F.min("load_date"), F.max("load_date")).first()
    all_dates = F.explode(
        F.sequence(F.lit(min_date).cast("date"), F.lit(max_date).cast("date"))
    ).alias("load_date")
    date_spine = pages.select("feed_id").distinct().select("feed_id", all_dates)
    daily_totals = date_spine.join(_get_expected_totals(pages), _SNAPSHOT_KEYS, "left")
    feed_window = Window.partitionBy("feed_id")
    nearest_totals = (
        F.last("announced", True).over(feed_window.orderBy(order))
        for order in ("load_date", F.desc("load_date"))
    )
    missing_days = daily_totals.withColumn(
        "records", F.coalesce(*nearest_totals)
    ).filter("announced IS NULL")
    return _find_gaps(pages).union(
        missing_days.selectExpr(*_SNAPSHOT_KEYS, "0L AS skip", "records")
    )


def measure_coverage(responses: DataFrame) -> DataFrame:
    """Compute page coverage of the expected total (`announced`) and the first missing offset per feed and date."""
    pages = _get_page_ranges(responses)
    gaps = (
        _find_gaps(pages)
        .groupBy(*_SNAPSHOT_KEYS)
        .agg(F.sum("records").alias("missing"), F.min("skip").alias("first_missing"))
    )
    snapshots = _get_expected_totals(pages).join(gaps, _SNAPSHOT_KEYS, "left")
    return snapshots.withColumn(
        "covered", F.expr("announced - coalesce(missing, 0)")
    ).selectExpr(
        *_SNAPSHOT_KEYS,
        "pages",
        "announced",
        "covered",
        "announced - covered AS missing",
        "first_missing",
    )


def _get_page_ranges(responses: DataFrame) -> DataFrame:
    """Return the [`skip`, `stop`) range per feed, date and offset. Invalid pages have a null `skip`."""
    pagination = parse_documents(responses, values=["skip", "total"]).selectExpr(
        *_SNAPSHOT_KEYS,
        *(f"{variants.as_integer(key)} AS {key}" for key in ("skip", "total")),
        "array_size(records) AS length",
    )
    page_struct = (
        f"struct(skip, coalesce(try_add(skip, length), {_MAX_OFFSET}) AS stop, total)"
    )
    pages = pagination.selectExpr(
        *_SNAPSHOT_KEYS,
        f"IF(skip >= 0 AND total >= 0 AND length >= 0, {page_struct}, NULL) AS page",
    )
    page_ranges = pages.groupBy(*_SNAPSHOT_KEYS, "page.skip").agg(
        F.count("page").alias("pages"),
        F.max("page.stop").alias("stop"),
        F.max("page.total").alias("total"),
    )
    return Scratch(responses.sparkSession, "pages").hold(page_ranges)


def _get_expected_totals(pages: DataFrame) -> DataFrame:
    return pages.groupBy(*_SNAPSHOT_KEYS).agg(
        F.sum("pages").alias("pages"), F.max("total").alias("announced")
    )


def _find_gaps(pages: DataFrame) -> DataFrame:
    """Find gaps where a range starts after the maximum end offset of all preceding ranges.

    A sentinel range covers all offsets from the expected total onward. It exposes a trailing gap and
    suppresses any gap beyond that total.
    """
    sentinel_ranges = _get_expected_totals(pages).selectExpr(
        *_SNAPSHOT_KEYS, "announced AS skip", f"{_MAX_OFFSET} AS stop"
    )
    ranges = (
        pages.filter("skip < stop")
        .select(*sentinel_ranges.columns)
        .union(sentinel_ranges.filter("skip IS NOT NULL"))
    )
    with_max_stop = with_preceding_max(
        ranges, _SNAPSHOT_KEYS, "skip", {"reach": F.col("stop")}
    ).fillna({"reach": 0})
    return with_max_stop.filter("skip > reach").selectExpr(
        *_SNAPSHOT_KEYS, "reach AS skip", "skip - reach AS records"
    )


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare received and stored row counts per day to find partial or missing loads."""
    return reconcile_row_counts(
        read_responses(spark, data_dir), read_users(spark, data_dir)
    )


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejection counts and reasons for each feed's owner."""
    return count_rejections(read_responses(spark, data_dir))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges in which a feed delivered no valid document, as backfill candidates."""
    return find_missed_days(read_responses(spark, data_dir))


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's pages cover the total record count reported by their feed."""
    return measure_coverage(read_responses(spark, data_dir))


def missing_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offsets and sizes of the pages to refetch to complete each day's snapshot."""
    return find_page_gaps(read_responses(spark, data_dir))
