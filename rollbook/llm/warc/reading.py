"""Read WARC files of any size in parallel, verifying record boundaries across splits.

A task that starts mid-file cannot distinguish a real record from an archive embedded in a payload.
Each task therefore only lists candidate records, along with the successor offset implied by each
one's length. The real records form the chain that starts at offset 0. Pointer jumping finds this
chain: first within each split, mapping every candidate to the offset where its chain exits the split,
then across splits with self-joins that double the jump distance. Only candidates on the chain are read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.warc.records import Archive, split_block
from rollbook.sources.scratch import Scratch

SPLIT_BYTES = 32 << 20
DAMAGED = "damaged"

_BYTES_PER_TASK = 128 << 20
_BYTES_AT_ONCE = 4 << 20
_CANDIDATES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "split": pa.int64(),
        **dict.fromkeys(["offsets", "successors", "exits"], pa.list_(pa.int64())),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession,
    input_dir: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read a directory's `.warc` and `.warc.gz` files as (path, offset, record_type, fields, http_header, payload).

    `fields` is the WARC header, keyed by lowercase field name. If a record chain breaks before the end
    of its file, the rest of the file cannot be trusted: the job fails in `strict` mode, and otherwise
    emits a row of type 'damaged' at that offset. Empty directories and empty files produce no rows.
    """
    scratch = Scratch(spark, "warc-chain")
    listing = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    files = scratch.hold(listing.select("path", "length").where("length > 0"))
    total_bytes, max_file_bytes = files.selectExpr(
        "coalesce(sum(length), 0)", "coalesce(max(length), 1)"
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // max(split_bytes, _BYTES_PER_TASK),
    )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield _scan_split_candidates(**split, split_bytes=split_bytes)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, entry_offset, offsets, successors in zip(*batch.columns):
                chain = _follow_chain(
                    entry_offset.as_py(),
                    offsets.values.to_numpy(),
                    successors.values.to_numpy(),
                )
                yield from _batch_records(
                    _read_records(path.as_py(), chain, split_bytes), strict
                )

    splits = files.selectExpr(
        "path", f"explode(sequence(0L, (length - 1) DIV {split_bytes})) AS split"
    )
    splits = splits.repartitionByRange(num_partitions, "path", "split")
    candidates = scratch.hold(
        splits.mapInArrow(scan_splits, from_arrow_schema(_CANDIDATES_SCHEMA))
    )
    entries = _find_split_entries(
        files, candidates, -(-max_file_bytes // split_bytes), scratch
    )
    # If a chain breaks inside a split, both its entry and break offsets are listed. The entry is the smaller.
    split = F.expr(f"offset DIV {split_bytes}").alias("split")
    split_entries = entries.groupBy("path", split).agg(F.min("offset").alias("entry"))
    splits_to_read = scratch.hold(
        split_entries.join(candidates, ["path", "split"]).select(
            "path", "entry", "offsets", "successors"
        )
    )
    return splits_to_read.repartitionByRange(
        num_partitions, "path", "entry"
    ).mapInArrow(read_splits, from_arrow_schema(_RECORDS_SCHEMA))


def _scan_split_candidates(path: str, split: int, split_bytes: int) -> pa.RecordBatch:
    """Return one row with a split's candidate offsets, their successors, and the exit offsets of their chains."""
    with Archive(path) as archive:
        candidates = list(
            archive.candidates(
                split * split_bytes, min((split + 1) * split_bytes, archive.size)
            )
        )
    offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
    jumps = _successor_indices(offsets, successors)
    while (jumps != jumps[jumps]).any():
        jumps = jumps[jumps]
    return pa.record_batch(
        [[path], [split], [offsets], [successors], [successors[jumps]]],
        schema=_CANDIDATES_SCHEMA,
    )


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index, or its own index if the successor is not a candidate in this split."""
    indices = np.searchsorted(offsets, successors)
    return np.where(
        np.append(offsets, -1)[indices] == successors, indices, np.arange(len(offsets))
    )


def _find_split_entries(
    files: DataFrame, candidates: DataFrame, max_splits: int, scratch: Scratch
) -> DataFrame:
    """Return each (path, offset) where the chain from the start of a file enters a split or breaks."""
    reachable = files.selectExpr("path", "0L AS offset")
    exits = candidates.selectExpr("path", "explode(array_distinct(exits)) AS offset")
    pointers = candidates.selectExpr(
        "path", "inline(arrays_zip(offsets, exits)) AS (offset, target)"
    )
    pointers = pointers.join(exits.union(reachable), ["path", "offset"], "left_semi")
    for _ in range(max_splits.bit_length()):
        pointers = scratch.hold(pointers)
        reachable = scratch.hold(
            reachable.union(
                reachable.join(pointers, ["path", "offset"]).select("path", "target")
            )
        )
        two_hop_pointers = pointers.join(
            pointers.toDF("path", "target", "beyond"), ["path", "target"]
        )
        pointers = two_hop_pointers.selectExpr("path", "offset", "beyond AS target")
    return (
        reachable.join(files, "path").where("offset < length").select("path", "offset")
    )


def _follow_chain(
    entry_offset: int, offsets: np.ndarray, successors: np.ndarray
) -> list[int]:
    """Return `entry_offset`, followed by the successor of each candidate reachable from it within the split."""
    on_chain = offsets == entry_offset
    jumps = _successor_indices(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        on_chain[jumps[on_chain]] = True
        jumps = jumps[jumps]
    return [entry_offset, *successors[on_chain].tolist()]


def _read_records(path: str, chain: list[int], split_bytes: int) -> Iterator[tuple]:
    with Archive(path) as archive:
        for offset, successor in zip(chain, chain[1:]):
            if record := archive.read(offset, successor):
                yield path, offset, record[0].get("warc-type"), record[0], *split_block(
                    *record
                )
            else:
                yield path, offset, DAMAGED, None, None, b""
        if (
            chain[-1] < archive.size
            and chain[-1] // split_bytes == chain[0] // split_bytes
        ):
            yield path, chain[-1], DAMAGED, None, None, b""


def _batch_records(records: Iterator[tuple], strict: bool) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        path, offset, _, fields, _, payload = record
        if strict and fields is None:
            raise ValueError(f"{path} has no valid record at offset {offset}")
        buffer.append(record)
        buffered_bytes += len(payload) + sum(map(len, (fields or {}).values()))
        if buffered_bytes >= _BYTES_AT_ONCE:
            yield pa.record_batch(list(zip(*buffer)), schema=_RECORDS_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=_RECORDS_SCHEMA)
