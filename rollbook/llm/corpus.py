"""Helpers for reading a corpus, splitting it for evaluation, and filtering its rows by id."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.sql import identifier
from rollbook.operators.groups import skew_join
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_input

# Broadcast row limit. A million (id, number) rows make a hash table of a few tens of megabytes.
BROADCAST_IDS = 1_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents in `data_dir`, partitioned to use all cores."""
    return read_input(spark, data_dir, "documents", spread_by="doc_id")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether `doc_id` is in `fold`, assigned by the CRC-32 of the id as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_label_held_out() -> Column:
    """Check whether a document is in the one-third holdout set whose labels are reserved for evaluation."""
    return in_fold(1, 3)


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one label column from `data_dir` as (doc_id, label), excluding the holdout set."""
    labels = read_input(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )
    return labels.filter(~is_label_held_out())


def get_valid_labels(labels: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one (doc_id, label) per document whose 0/1 labels agree. Other values and null ids are ignored."""
    label = F.col("label").cast("int")
    bounds = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("top"))
    )
    return (
        bounds.filter("label = top")
        .drop("top")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )


def sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` labels deterministically by the hash of `doc_id`."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join documents to their validated labels, returning (doc_id, text, label)."""
    return documents.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is small. Larger ones use a shuffle join."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def join_lookup(
    df: DataFrame, values: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Join a materialized DataFrame to `values` (one row per key), adding its row count per key as `group_size`.

    Rows with hot keys are not shuffled.
    """
    groups = scratch.hold(
        df.groupBy(key).agg(F.count("*").alias("group_size")).join(values, key)
    )
    return skew_join(df, groups, [key], "group_size", df.count())


def anti_join_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the full rows whose `key` is not in the materialized table `ids`, using null-safe equality."""
    return _join_ids(df, ids, key, "left_anti")


def _join_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    lookup_ids = broadcast_if_small(ids.select(F.col(key).alias("listed")))
    return df.join(lookup_ids, df[key].eqNullSafe(lookup_ids["listed"]), how)


def apply_dedup_decisions(
    documents: DataFrame, decisions: DataFrame, signature_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return one full document row for each (doc_id, signature) that `decisions` marks as `kept`.

    `decisions` has one row per document row. Signatures are recomputed with `signature_fn` only
    for rows with duplicate ids, to distinguish them.
    """
    id_stats = decisions.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or("kept").alias("kept")
    )
    affected_ids = Scratch(documents.sparkSession, "dropped").hold(
        id_stats.filter("rows > 1 OR NOT kept")
    )
    unaffected_docs = anti_join_ids(documents, affected_ids)
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    keyed_docs = _join_ids(documents, duplicate_ids, "doc_id", "left_semi").select(
        F.struct("doc_id", signature_fn(F.col("text")).alias("signature")).alias("key"),
        F.struct(*map(identifier, documents.columns)).alias("row"),
    )
    retained_keys = (
        decisions.filter("kept")
        .select(F.struct("doc_id", "signature").alias("key"))
        .distinct()
    )
    return unaffected_docs.union(
        keyed_docs.dropDuplicates(["key"]).join(retained_keys, "key").select("row.*")
    )
