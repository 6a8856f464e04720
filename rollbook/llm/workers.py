"""Run NumPy code over text in Spark tasks, either as a per-row UDF or as a global aggregation."""

import zlib
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.session import get_task_count, limit_arrow_batch_size

# Partial aggregates are merged in this many slices, so that no single process receives all of them.
_SLICES = 256
# The number of partial aggregates scales with cluster size rather than input size.
_PARTIALS_PER_TASK_SLOT = 4


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for Python workers: limit the Arrow batch size, replace invalid UTF-8, and map null to ''."""
    limit_arrow_batch_size()
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def apply_text_udf(
    func: Callable[[str], Any], return_type: pa.DataType, text: Column | str
) -> Column:
    """Apply `func` to a text column. Values are transferred in Arrow batches and decoded one at a time."""

    @F.arrow_udf(from_arrow_type(return_type))
    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], return_type)

    return compute_batch(sanitize_text(text))


def accumulate(
    df: DataFrame, size: int, update: Callable[..., None], combine: np.ufunc = np.add
) -> np.ndarray:
    """Aggregate rows into an array of `size` integers by calling `update(acc, **row)` for each row.

    `df` must have a `text` column. Each task builds its own partial array, and `combine` merges
    them. Integer arithmetic makes the result independent of how the rows are partitioned.
    """

    def serialize_slices(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if compressed := {
            slice_id: zlib.compress(values, 1)
            for slice_id, values in slices.items()
            if values.any()
        }:
            yield pa.record_batch(
                {"slice": list(compressed), "cells": list(compressed.values())}
            )

    def deserialize_slices(
        batch: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for slice_id, compressed in zip(*batch.columns):
            yield slice_id.as_py(), np.frombuffer(
                zlib.decompress(compressed.as_py()), np.int64
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(size, np.int64)
        for batch in batches:
            names = batch.schema.names
            for row in zip(*batch.columns):
                update(acc, **{name: value.as_py() for name, value in zip(names, row)})
        yield from serialize_slices(dict(enumerate(np.array_split(acc, _SLICES))))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = {}
        for batch in batches:
            for slice_id, values in deserialize_slices(batch):
                merged[slice_id] = combine(merged.get(slice_id, 0), values)
        yield from serialize_slices(merged)

    slice_schema = "slice long, cells binary"
    num_partitions = _PARTIALS_PER_TASK_SLOT * get_task_count(df.sparkSession)
    partials = (
        df.withColumn("text", sanitize_text("text"))
        .coalesce(num_partitions)
        .mapInArrow(aggregate_partition, slice_schema)
    )
    result = np.zeros(size, np.int64)
    slices = np.array_split(result, _SLICES)
    for slice_id, values in deserialize_slices(
        partials.repartition("slice").mapInArrow(merge_partials, slice_schema).toArrow()
    ):
        slices[slice_id][:] = values
    return result
