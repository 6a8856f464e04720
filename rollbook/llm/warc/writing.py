"""Write pages to WARC files with deduplicated payloads."""

import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.warc.records import GZIP_WBITS, resolve_file_system
from rollbook.operators.groups import skew_join
from rollbook.sources.scratch import Scratch
from rollbook.sources.storage import Location, NewFolder

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# The base32 alphabets used by `conv` and by RFC 4648, respectively.
_RADIX_32 = (string.digits + string.ascii_uppercase)[:32]
_BASE_32 = string.ascii_uppercase + "234567"


def sha1_to_base32(hex_sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to the base32 form used in WARC files. Ten hex digits map to eight characters."""
    chunks = (
        F.lpad(F.conv(F.substring(hex_sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*chunks), _RADIX_32, _BASE_32)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
) -> None:
    """Write a WARC record for each (page_id, url, html) row to a new directory, one file per task.

    Among pages that share a payload of at least `min_revisit_bytes`, the one with the largest ID is a
    response and the others are revisits that refer to it. Null HTML is written as an empty payload, a
    null URL as `about:blank`, and a null ID sorts lowest. Exact duplicate rows produce identical records.
    The ID is stored in the `Page-ID` field. A `gzip_level` of None disables compression.

    Only the file from each task's successful attempt is committed, and the directory is published atomically.
    """
    spark = pages.sparkSession
    target = Location(spark, output_dir)
    if target.exists():
        raise FileExistsError(f"{output_dir} exists already")
    captures = _prepare_captures(pages)
    parent_dir = target.absolute().rpartition("/")[0]
    with Scratch(spark, "revisits") as scratch, NewFolder(
        spark, parent_dir, "_warc"
    ) as staging_dir:
        revisits = _find_revisits(
            captures.filter(F.length("payload") >= min_revisit_bytes), scratch
        )
        records = captures.join(revisits, "record_id", "left").withColumn(
            "sha1", F.sha1("payload")
        )
        attempts_dir = staging_dir / "attempts"
        committed_dir = staging_dir / "finished"
        attempts_dir.make_folder()
        committed_dir.make_folder()
        filenames = _write_files(
            records.select(_serialize_record(captured_at)),
            attempts_dir.absolute(),
            gzip_level,
        )
        for index, filename in enumerate(filenames):
            (attempts_dir / filename).move_to(
                committed_dir
                / f"part-{index:05}.warc{'' if gzip_level is None else '.gz'}"
            )
        committed_dir.move_to(target)


def _prepare_captures(pages: DataFrame) -> DataFrame:
    uri = F.coalesce("url", F.lit("about:blank"))
    for char in " \t\r\n":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    captures = pages.select(
        "page_id",
        uri.alias("uri"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    # Compare payloads by SHA-256, because files with colliding SHA-1 digests exist on the web.
    hashed_captures = captures.withColumn("digest", F.sha2("payload", 256))
    record_hash = F.md5(F.concat_ws(" ", "digest", "uri", "page_id"))
    return hashed_captures.withColumn(
        "record_id",
        F.regexp_replace(
            record_hash,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        ),
    )


def _find_revisits(captures: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each revisit's `record_id` and `original`. Payloads are not shuffled, and few pages are revisits."""
    metadata = scratch.hold(captures.drop("payload"))
    digest_groups = metadata.groupBy("digest").agg(
        F.max(F.struct("page_id", "record_id", "uri")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates = skew_join(
        metadata,
        scratch.hold(digest_groups.filter("copies > 1")),
        ["digest"],
        "copies",
        metadata.count(),
    )
    return scratch.hold(
        duplicates.filter("record_id <> original.record_id")
        .select("record_id", "original")
        .distinct()
    )


def _serialize_record(captured_at: datetime) -> Column:
    is_revisit = F.isnotnull("original")
    http_header = F.concat(F.lit(_HTTP_HEADER), F.length("payload"), F.lit("\r\n\r\n"))
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    header = _format_header(
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": F.lit(
                f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
            ),
            "WARC-Target-URI": F.col("uri"),
            "WARC-Payload-Digest": F.concat(
                F.lit("sha1:"), sha1_to_base32(F.col("sha1"))
            ),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.col("original.record_id"),
            "WARC-Refers-To-Target-URI": F.col("original.uri"),
            "Page-ID": F.col("page_id"),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header) + F.length(stored_payload),
        }
    )
    return F.concat(
        F.concat(header, http_header).cast("binary"), stored_payload, F.lit(b"\r\n\r\n")
    ).alias("record")


def _format_header(fields: Mapping[str, Column]) -> Column:
    """Format a WARC header, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))


def _write_files(
    records: DataFrame, output_dir: str, gzip_level: int | None
) -> list[str]:
    """Write a uniquely named file per task attempt and return the filenames from the attempts Spark accepted."""

    def maybe_compress(record: bytes) -> bytes:
        if gzip_level is None:
            return record
        compressor = zlib.compressobj(gzip_level, wbits=GZIP_WBITS)
        return compressor.compress(record) + compressor.flush()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record.as_py() for batch in batches for record in batch["record"])
        if (first := next(rows, None)) is None:
            return
        fs, fs_path = resolve_file_system(output_dir)
        filename = uuid.uuid4().hex
        with fs.open_output_stream(
            f"{fs_path}/{filename}", compression=None, buffer_size=1 << 20
        ) as file:
            for record in chain([first], rows):
                file.write(maybe_compress(record))
        yield pa.record_batch({"name": [filename]})

    return [
        row.name for row in records.mapInArrow(write_partition, "name string").collect()
    ]
