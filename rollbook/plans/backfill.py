"""Backfill late-arriving and refetched pages into dates that have already been landed and loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.passwords import DEFAULT_COST, DEMO_COST
from rollbook.operators.groups import collect_distinct_dates
from rollbook.plans.daily import Warehouse
from rollbook.plans.snapshots.landing import (
    FETCH_FAILED,
    FETCHED_SCHEMA,
    PAGE_KEYS,
    land,
    upsert_responses,
)
from rollbook.plans.snapshots.quarantine import write_quarantine
from rollbook.plans.users.loading import UserLoader, summarize_users_by_response
from rollbook.sources.numbered_table import Load
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import conform_to_schema, read_input

_RESPONSE_KEYS = ["load_date", "response_id"]


def backfill(
    responses: DataFrame, warehouse: Warehouse, load_name: str, cost: int = DEFAULT_COST
) -> Load:
    """Upsert responses into the raw store and replace the users of each page whose latest response changed.

    A response with a malformed body also replaces its page's users, but a failed fetch is only
    quarantined. Other pages and their users are unchanged, and IDs are never reused. Merging a response
    again is a no-op. After a failure, retry with the same `load_name`. The next daily report includes
    the new users.
    """
    if completed_load := warehouse.users.finished(load_name):
        return completed_load
    with Scratch(warehouse.spark, "backfill") as scratch:
        fetched_responses = scratch.hold(conform_to_schema(responses, FETCHED_SCHEMA))
        failed_fetches = fetched_responses.filter("error IS NOT NULL").withColumn(
            "reason", F.lit(FETCH_FAILED)
        )
        write_quarantine(failed_fetches, warehouse.quarantine, f"fetch-{load_name}")
        late_responses = fetched_responses.filter("error IS NULL")
        upsert_responses(late_responses, warehouse.raw)

        dates = collect_distinct_dates(late_responses, "load_date")
        current_responses = warehouse.landed(dates).join(
            late_responses.select(_RESPONSE_KEYS), _RESPONSE_KEYS, "left_semi"
        )
        users = warehouse.users.read().filter(F.col("date_insertion").isin(dates))
        loaded_keys = scratch.hold(
            summarize_users_by_response(users).select(_RESPONSE_KEYS)
        )
        superseded_ids_expr = (
            "explode(array_remove(deliveries.response_id, response_id)) AS response_id"
        )
        superseded_keys = current_responses.selectExpr("load_date", superseded_ids_expr)
        # Rewrite only if superseded users are still stored. An interrupted rewrite must be completed regardless.
        if not warehouse.users.started(load_name):
            superseded_keys = superseded_keys.join(
                loaded_keys, _RESPONSE_KEYS, "left_semi"
            )
        pending_responses = scratch.hold(
            current_responses.join(loaded_keys, _RESPONSE_KEYS, "left_anti").select(
                *_RESPONSE_KEYS, "body"
            )
        )
        loader = UserLoader(warehouse.users, warehouse.quarantine, cost)
        return loader.replace_responses(
            pending_responses, load_name, scratch.hold(superseded_keys)
        )


def backfill_late_pages(
    spark: SparkSession, data_dir: str, cost: int = DEMO_COST
) -> DataFrame:
    """Load each page's first response if fetched by its load date, backfill the rest twice and summarize each page."""
    scratch = Scratch(spark, "late-pages")
    warehouse = Warehouse(spark, f"{scratch.path}/warehouse")
    responses = read_input(spark, data_dir, "api_responses")
    first_responses = responses.groupBy(PAGE_KEYS).agg(
        F.min(F.struct("fetched_at", "response_id")).alias("first")
    )
    on_time_ids = scratch.hold(
        first_responses.filter("date(first.fetched_at) <= load_date").select(
            "first.response_id"
        )
    )

    def read_page_stats() -> DataFrame:
        user_stats = summarize_users_by_response(warehouse.users.read())
        return (
            warehouse.table("raw")
            .join(user_stats, _RESPONSE_KEYS, "left")
            .fillna({"users": 0})
        )

    land(responses.join(on_time_ids, "response_id", "left_semi"), warehouse.raw)
    UserLoader(warehouse.users, warehouse.quarantine, cost).append(
        warehouse.table("raw"), "on-time"
    )
    initial_stats = scratch.hold(
        read_page_stats().selectExpr(
            *PAGE_KEYS, "response_id AS first_response", "users AS users_before"
        )
    )
    for load_name in ("late", "late-again"):
        backfill(
            responses.join(on_time_ids, "response_id", "left_anti"),
            warehouse,
            load_name,
            cost,
        )
    action_cases = "CASE WHEN first_response IS NULL THEN 'inserted' WHEN first_response = response_id THEN 'kept'"
    return (
        read_page_stats()
        .join(initial_stats, PAGE_KEYS, "left")
        .selectExpr(
            *PAGE_KEYS,
            "response_id",
            "replaced",
            f"{action_cases} ELSE 'updated' END AS action",
            "coalesce(users_before, 0) AS users_before",
            "users AS users_after",
            "first_id",
            "last_id",
        )
    )
