"""List the captures in WARC files, resolving each revisit to the response that stores its payload."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import join_lookup
from rollbook.llm.warc.reading import read_warc
from rollbook.llm.warc.writing import sha1_to_base32, write_warc
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_input


def list_captures(records: DataFrame) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to) for each response and revisit.

    Size and digest are computed from the stored payload, not taken from a header. A revisit inherits
    both from its original response, and `refers_to` is that response's page ID. All three are null
    if the response is missing from `records`.
    """
    scratch = Scratch(records.sparkSession, "captures")
    captures = scratch.hold(
        records.selectExpr(
            "try_cast(fields['page-id'] AS bigint) AS page_id",
            "record_type",
            "coalesce(fields[IF(record_type = 'revisit', 'warc-refers-to', 'warc-record-id')], '') AS response",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS sha1",
        )
    )
    responses = captures.filter("record_type = 'response'")
    revisits = captures.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    response_lookup = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .dropDuplicates(["response"])
    )
    originals = (
        revisits.select("response").distinct().join(response_lookup, "response", "left")
    )
    return (
        join_lookup(revisits, originals, "response", scratch)
        .unionByName(responses, allowMissingColumns=True)
        .select(
            "page_id",
            "payload_bytes",
            sha1_to_base32(F.col("sha1")).alias("payload_digest"),
            "record_type",
            "refers_to",
        )
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and list their captures."""
    archive_dir = f"{Scratch(spark, 'archives').path}/pages"
    write_warc(
        read_input(spark, data_dir, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    return list_captures(read_warc(spark, archive_dir))
