"""Small test corpora. All text is synthetic."""

import os
import random

import pytest
from pyspark.sql import functions as F

from rollbook.llm.features import PART_CHARS
from tests.support.made_up import make_df

requires_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "id key row rows label score digest signature fingerprint kept listed found words task window a.b".split()


def words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 7)))
        for _ in range(count)
    ]


def make_text(seed, word_count=60):
    return " ".join(words(seed, word_count))


LONG_TEXT = make_text("long", PART_CHARS // 2)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "Two WORDS"),
        (6, "two words"),
        (7, "12 345 !?"),
    ],
    *[
        (8, "É İ ß\N{NO-BREAK SPACE}東京 🏠 \0 end"),
        (9, "é İ ß\N{NO-BREAK SPACE}東京 🏠 \0 END"),
    ],
    *[
        (-10, LONG_TEXT),
        (2**62, "x" * (2 * PART_CHARS + 5)),
        (None, make_text("no id")),
    ],
    *[(12, make_text("repeated"))] * 2,
    *[(13, make_text("one id")), (13, make_text("another text"))],
]


def with_conflicting_columns(df, column_names=CONFLICTING_COLUMNS):
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in column_names if name not in df.columns)
    )


def make_documents_df(spark, rows):
    """Build a multi-partition (doc_id, text) DataFrame with extra columns that have conflicting names."""
    return with_conflicting_columns(
        make_df(spark, list(rows), "doc_id long, text string")
    ).repartition(3, "doc_id")


def make_labels_df(spark, rows):
    return make_df(spark, list(rows), "doc_id long, label int")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
