"""Near-duplicate detection using the Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import corpus
from rollbook.llm.features import hash_all, chunk_text
from rollbook.llm.vantage import SHARD_SIZE, find_pairs_within_radius
from rollbook.llm.workers import apply_text_udf
from rollbook.operators.components import connected_components
from rollbook.sources.scratch import Scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
# The spanning forest makes each group's minimum fingerprint a hub. Above this degree, its edges stay distributed.
_HUB_DEGREE_THRESHOLD = 100


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: a strict majority vote per bit over the XXH64 of all shingles, including repeats.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle. Null texts and texts without words return 0.
    """

    def compute_simhash(value: str) -> int:
        bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
        for chunk in chunk_text(value):
            words = (
                words[max(0, len(words) - shingle_words + 1) :]
                + chunk.encode().lower().split()
            )
            hashes = hash_all(
                map(b" ".join, zip(*(words[n:] for n in range(shingle_words)))),
                _HASH_SEED,
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            num_shingles += len(hashes)
        if words and not num_shingles:
            return hash_all([b" ".join(words)], _HASH_SEED).view(np.int64)[0]
        return np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0]

    return apply_text_udf(compute_simhash, pa.int64(), text)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, kept) for every input row, including duplicate rows.

    Fingerprints are connected if they differ in at most `max_distance` bits. `component_id` is the smallest
    id in the connected component, and that document is `kept`; a null id is kept only if there is no other.
    Empty texts have fingerprint 0 and are matched as usual. Fingerprints are deduplicated before the search.
    """
    scratch = Scratch(documents.sparkSession, "simhash")
    doc_fingerprints = scratch.hold(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    unique_fingerprints = scratch.hold(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    edges = find_pairs_within_radius(
        unique_fingerprints, max_distance, shard_size, spanning=True
    )
    roots = connected_components(edges, scratch, small=_HUB_DEGREE_THRESHOLD)
    with_roots = unique_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = scratch.hold(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = members.groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "fingerprint")).alias("leader")
    )
    component_lookup = corpus.join_lookup(
        members, representatives, "root", scratch
    ).selectExpr(
        "fingerprint",
        "leader.doc_id AS component_id",
        "leader.fingerprint = fingerprint AS leads",
    )
    assigned = corpus.join_lookup(
        doc_fingerprints, component_lookup, "fingerprint", scratch
    )
    return assigned.selectExpr(
        "doc_id",
        "fingerprint",
        "component_id",
        "leads AND doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row per `group_near_duplicates` group, the one with the smallest id, even if rows repeat."""
    decisions = group_near_duplicates(
        documents, shingle_words, max_distance
    ).withColumnRenamed("fingerprint", "signature")
    return corpus.apply_dedup_decisions(
        documents, decisions, partial(fingerprint, shingle_words=shingle_words)
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(corpus.read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
