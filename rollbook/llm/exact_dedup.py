"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest. A new batch is reduced to its distinct
digests, which are sort-merge anti-joined with the index and appended to it. Neither the index nor
any text is shuffled, so a batch costs one pass over its texts and two scans of the index.
"""

import secrets
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.sql import literal
from rollbook.functions.text import lower_ascii
from rollbook.llm import corpus
from rollbook.operators.groups import skew_join
from rollbook.session import get_task_count
from rollbook.sources.scratch import Scratch
from rollbook.sources.storage import Location


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of the ASCII-lowercased text. Null is treated as an empty string."""
    return F.unhex(F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256))


class DigestIndex:
    """Persistent mapping from text digest to canonical document id. Concurrent writers are not supported.

    The number of `buckets` is fixed on first use, so choose it for the eventual size of the index.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.folder = Location(spark, path)
        layout_file = self.folder / "_layout.json"
        if not layout_file.exists():
            layout_file.write_json({"buckets": buckets or get_task_count(spark)})
        self.buckets = layout_file.read_json()["buckets"]

    def add(self, documents: DataFrame) -> DataFrame:
        """Index the new texts in a batch and return (doc_id, digest, keep_id, group_size, kept) for each row.

        An already indexed text keeps its canonical document. For a new text, the row with the largest
        id is kept, with null ids ranked lowest. `group_size` is the number of rows in the batch with
        that text. Rows with the same id and text get the same result. The operation is idempotent, so
        a batch can safely be retried after a failure.
        """
        scratch = Scratch(self.spark, "digests")
        doc_digests = scratch.hold(
            documents.select("doc_id", text_digest(F.col("text")).alias("digest"))
        )
        # Materialize the aggregate, or Spark would run the anti-join first and send all duplicates of a text to one task.
        groups = doc_digests.groupBy("digest").agg(
            F.max("doc_id").alias("top"), F.count("*").alias("group_size")
        )
        groups = scratch.hold(groups)
        with self.table() as table_name:
            new_digests = self.unknown(groups.select("digest", "top"), table_name)
            new_digests.repartition(self.buckets, "digest").write.insertInto(table_name)
            canonical_ids = scratch.hold(
                groups.drop("top").join(
                    self.spark.table(table_name).hint("merge"), "digest"
                )
            )
        joined = skew_join(
            doc_digests, canonical_ids, ["digest"], "group_size", doc_digests.count()
        )
        return joined.selectExpr(
            "doc_id", "digest", "keep_id", "group_size", "doc_id <=> keep_id AS kept"
        )

    def keep_new(self, documents: DataFrame) -> DataFrame:
        """Index a batch and return its kept rows with all columns, one per text even if the input has duplicate rows."""
        decisions = self.add(documents).withColumnRenamed("digest", "signature")
        return corpus.apply_dedup_decisions(documents, decisions, text_digest)

    def unknown(self, digests: DataFrame, table_name: str) -> DataFrame:
        """Return the rows whose `digest` is not in the index registered as `table_name`."""
        return digests.join(
            self.spark.table(table_name).hint("merge"), "digest", "left_anti"
        )

    @contextmanager
    def table(self) -> Iterator[str]:
        """Temporarily register the index as an external table, since Spark only reads bucketing from the catalog.

        The random attempt id gives an append its own staging directory, isolated from any left by a killed job.
        """
        table_name = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(
            f"""CREATE TABLE {table_name} (digest binary, keep_id bigint) USING parquet
            OPTIONS ('mapreduce.job.application.attempt.id' = '{1 + secrets.randbelow(2**31 - 1)}')
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION {literal(self.folder.absolute())}"""
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new index and return the canonical document id for each."""
    index = DigestIndex(spark, Scratch(spark, "digest-index").path)
    decisions = index.add(corpus.read_documents(spark, data_dir))
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )
