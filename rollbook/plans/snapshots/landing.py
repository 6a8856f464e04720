"""Fetch responses and land them unmodified in a raw store partitioned by load date."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rollbook.model import LONG, RESPONSES_SCHEMA, TEXT, schema
from rollbook.operators.documents import parse_documents
from rollbook.operators.groups import collect_distinct_dates, latest_per_key
from rollbook.sources import http
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import (
    conform_to_schema,
    read_input,
    read_partitions,
    read_table,
    replace_partitions,
    overwrite_date_partitions,
    write_table,
)

PAGE_KEYS = ["load_date", "source_url"]
FETCH_FAILED = "fetch_failed"
# `error` records why a fetch returned no body.
FETCHED_SCHEMA = schema(RESPONSES_SCHEMA, error=TEXT)
# `deliveries` has one entry per batch containing the page: its latest response ID and a hash of all its response IDs.
RAW_STORE_SCHEMA = schema(
    FETCHED_SCHEMA,
    replaced=LONG,
    deliveries=ArrayType(schema(response_id=LONG, digest=LONG)),
)

_RECENCY_ORDER = ["fetched_at", "response_id"]
_RESPONSE_IDS_PER_DATE = 10**12


def fetch_responses(
    urls: DataFrame,
    load_date: date,
    schemes: Collection[str] = http.WEB_SCHEMES,
    num_tasks: int | None = None,
    id_offset: int | None = None,
) -> DataFrame:
    """Lazily fetch one date's responses for (position, source_url) rows. Requests run when the result is landed.

    A response's ID is `id_offset` plus its URL's first position, so users are numbered in list order.
    By default each date has its own ID range. URLs that differ only in their query string share a feed.
    """
    base_id = (
        load_date.toordinal() * _RESPONSE_IDS_PER_DATE
        if id_offset is None
        else id_offset
    )
    requests = urls.groupBy("source_url").agg(
        (F.min("position").cast(LONG) + base_id).alias("response_id"),
        F.xxhash64(F.substring_index("source_url", "?", 1)).alias("feed_id"),
        F.lit(load_date).alias("load_date"),
    )
    return http.fetch(requests, schemes, num_tasks)


def download_to_table(
    requests: DataFrame, path: str, schemes: Collection[str] = http.WEB_SCHEMES
) -> DataFrame:
    """Fetch every `source_url` into a new table and return it, preserving the other columns of `requests`."""
    return write_table(http.fetch(requests, schemes), path)


def land(responses: DataFrame, path: str) -> None:
    """Write the latest response per load date and URL, even if invalid, overwriting those date partitions.

    `replaced` counts the superseded responses. Other partitions are unchanged. To add pages to an
    existing date, use `upsert_responses`.
    """
    replace_partitions(_get_latest_per_page(responses), path, "load_date")


def upsert_responses(responses: DataFrame, path: str) -> None:
    """Upsert responses into the raw store, keeping the latest per page. Other pages are unchanged.

    Replaying the same responses for a page is idempotent, including the `replaced` count. Only date
    partitions with new data are rewritten.
    """
    spark = responses.sparkSession
    with Scratch(spark, "late-pages") as scratch:
        incoming = scratch.hold(_get_latest_per_page(responses))

        def get_new_responses(existing: DataFrame) -> DataFrame:
            seen = existing.select(
                *PAGE_KEYS, F.explode("deliveries.digest").alias("digest")
            )
            unseen = incoming.withColumn("digest", F.col("deliveries")[0].digest).join(
                seen, seen.columns, "left_anti"
            )
            return unseen.drop("digest")

        def merge(existing: DataFrame) -> DataFrame:
            candidates = existing.join(
                incoming.select(PAGE_KEYS), PAGE_KEYS, "left_semi"
            ).unionByName(get_new_responses(existing))
            history = F.sort_array(F.flatten(F.collect_list("deliveries")))
            merged = latest_per_key(
                candidates,
                PAGE_KEYS,
                _RECENCY_ORDER,
                others=F.sum(F.col("replaced") + 1) - 1,
                history=history,
            )
            upserted = merged.select(*FETCHED_SCHEMA.names, "others", "history").toDF(
                *RAW_STORE_SCHEMA.names
            )
            return existing.join(
                incoming.select(PAGE_KEYS), PAGE_KEYS, "left_anti"
            ).unionByName(upserted)

        landed = read_partitions(
            spark,
            path,
            RAW_STORE_SCHEMA,
            "load_date",
            collect_distinct_dates(incoming, "load_date"),
        )
        overwrite_date_partitions(
            spark,
            path,
            RAW_STORE_SCHEMA,
            "load_date",
            collect_distinct_dates(get_new_responses(landed), "load_date"),
            merge,
        )


def _get_latest_per_page(responses: DataFrame) -> DataFrame:
    aggregations = {
        "replaced": F.count("*") - 1,
        "digest": F.bit_xor(F.xxhash64("response_id")),
    }
    latest = latest_per_key(
        conform_to_schema(responses, FETCHED_SCHEMA),
        PAGE_KEYS,
        _RECENCY_ORDER,
        **aggregations,
    )
    delivery_struct = "struct(response_id, xxhash64(response_id, digest) AS digest)"
    return latest.selectExpr(
        "* EXCEPT (digest)", f"array({delivery_struct}) AS deliveries"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses with `parse_documents`, setting the status to 'fetch_failed' where there is an `error`."""
    parsed = parse_documents(conform_to_schema(responses, FETCHED_SCHEMA))
    return parsed.withColumn(
        "status", F.when(F.isnull("error"), F.col("status")).otherwise(FETCH_FAILED)
    )


def body_fingerprint() -> list[Column]:
    """Return the byte length and SHA-256 checksum of `body`, for verifying a copy against its source."""
    return [
        F.octet_length("body").cast("long").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    ]


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all responses, replay the latest date to simulate a rerun, and list the raw store's contents."""
    responses = read_input(spark, data_dir, "api_responses")
    path = Scratch(spark, "raw").path
    land(responses, path)
    land(
        responses.filter(
            F.col("load_date") == responses.agg(F.max("load_date")).first()[0]
        ),
        path,
    )
    stored = read_table(spark, path, RAW_STORE_SCHEMA)
    return stored.select(
        "load_date", "source_url", "response_id", *body_fingerprint(), "replaced"
    )
