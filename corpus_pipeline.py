"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. Every stage except the last filters rows without modifying them.
See the underlying operators for the handling of null and empty text, ties and duplicate rows.
Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.corpus import read_documents, read_training_labels
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.exact_dedup import DigestIndex
from rollbook.llm.packing import explode_segments, pack_for_pretraining
from rollbook.llm.quality import QualityModel
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.session import build_session
from rollbook.sources.scratch import Scratch, scratch_scope
from rollbook.sources.tables import read_input


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on `sf_dir` and keep rows scoring at least 0.5, or all rows if there are no labels."""
    model = QualityModel.train(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir, "quality")
    )
    return model.keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return DigestIndex(spark, Scratch(spark, "digest-index").path).keep_new(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster (3-word shingles, Hamming distance up to 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return each segment's position and token ids.

    Empty text produces a single token id.
    """
    return explode_segments(pack_for_pretraining(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.hold(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and clean up intermediate files."""
    parser = ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus",
        help="the folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with scratch_scope(spark):
        run(spark, options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
