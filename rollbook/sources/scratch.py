"""Intermediate tables materialized in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.storage import NewFolder
from rollbook.sources.tables import write_table

_LOCAL_SCRATCH_DIR_KEY = "spark.rollbook.localScratchDir"
# Thread-local Spark property, inherited by the threads that a job starts.
_SCOPE_PROPERTY = "rollbook.scratchScope"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    if not spark.conf.get(_LOCAL_SCRATCH_DIR_KEY, None):
        spark.conf.set(_LOCAL_SCRATCH_DIR_KEY, tempfile.mkdtemp(prefix="rollbook-"))
    return spark.conf.get(_LOCAL_SCRATCH_DIR_KEY)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every scratch directory created within the block.

    DataFrames returned by jobs may read from those directories, so consume them within the block.
    """
    outer_scope = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    with Scratch(spark, "scope") as scope_dir:
        spark.sparkContext.setLocalProperty(_SCOPE_PROPERTY, scope_dir.path)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


class Scratch(NewFolder):
    """A unique directory under the shared scratch root.

    Jobs that write their results elsewhere use it as a context manager, which deletes it on exit. If a
    returned DataFrame still reads from it, it is kept until the caller's `scratch_scope` exits.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        parent = spark.sparkContext.getLocalProperty(
            _SCOPE_PROPERTY
        ) or get_scratch_root(spark)
        super().__init__(spark, parent, f"rollbook-{purpose}")

    def hold(self, df: DataFrame, partition: str | None = None) -> DataFrame:
        """Materialize `df` as Parquet and read it back so it can be reused without recomputation."""
        return write_table(df, f"{self.path}/held-{uuid.uuid4().hex}", partition)
