"""Toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (2012). Character n-grams match inflected and
misspelled forms of a word, in any language that the labels cover.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import corpus
from rollbook.llm.features import SPARSE_VECTOR, CharNgramHasher
from rollbook.llm.fitting import log_loss, minimise, sigmoid
from rollbook.llm.workers import accumulate, apply_text_udf
from rollbook.sources.scratch import Scratch

THRESHOLD = 0.7

_NGRAM_HASHER = CharNgramHasher(sizes=(3, 4, 5), bits=21)
# Minimum G statistic for selecting an n-gram as a feature; unlikely to be reached by chance.
_MIN_EVIDENCE = 15.0
# Longer texts match more n-grams by chance, so features are gradually scaled down beyond this many distinct n-grams.
_SHORT_TEXT_NGRAMS = 500
_WEIGHT_DECAY, _STEPS = 2.0, 100


@dataclass(frozen=True)
class LogCountRatios:
    """The feature index and log-count ratio of each n-gram bucket associated with toxic text.

    Buckets associated with non-toxic text are excluded, so benign content cannot offset an insult.
    """

    column_of: np.ndarray
    ratios: np.ndarray

    @classmethod
    def learn(cls, examples: DataFrame, max_features: int) -> "LogCountRatios":
        """Learn ratios from all (text, label) rows, using a sublinear term frequency of 1 + floor(log2(count))."""

        def add_counts(acc: np.ndarray, text: str, label: int) -> None:
            buckets, term_freqs = _NGRAM_HASHER.count(text)
            acc.reshape(2, -1)[label][buckets] += 1 + np.log2(term_freqs).astype(
                np.int64
            )

        counts = accumulate(
            examples.select("text", "label"), 2 * _NGRAM_HASHER.buckets, add_counts
        ).reshape(2, -1)
        priors = (counts.sum(1, keepdims=True) + 1) / (counts.sum() + 2)
        candidates = np.flatnonzero(counts[1] / priors[1] > counts[0] / priors[0])
        counts = counts[:, candidates]
        g_stats = 2 * np.sum(
            counts * np.log(np.maximum(counts, 1) / (priors * counts.sum(0))), axis=0
        )
        selected = np.argsort(-g_stats, kind="stable")[
            : min(max_features, np.sum(g_stats >= _MIN_EVIDENCE))
        ]
        non_toxic, toxic = counts[:, selected] / priors + 1
        column_by_bucket = np.full(_NGRAM_HASHER.buckets, -1, np.int32)
        column_by_bucket[candidates[selected]] = np.arange(len(selected))
        return cls(column_by_bucket, np.log(toxic / non_toxic))

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return sparse (columns, values) features: length-normalised log counts weighted by their ratios."""
        buckets, counts = _NGRAM_HASHER.count(text)
        columns = self.column_of.take(buckets)
        columns, counts = columns[columns >= 0], counts[columns >= 0]
        values = (
            self.ratios[columns]
            * (1 + np.log(counts))
            / (1 + len(buckets) / _SHORT_TEXT_NGRAMS) ** 0.25
        )
        return columns, values.astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts from 0 to 1 (toxic). The model is picklable and 8 MB regardless of corpus size."""

    grams: LogCountRatios
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 10_000,
        max_features: int = 4096,
    ) -> "ToxicityModel":
        """Learn the ratios from all labelled documents, and fit the weights on at most `max_examples` of them.

        Each class gets up to half of `max_examples`, and class weights are balanced. The top `max_features`
        n-grams by G statistic are used, and fitting needs 4 * `max_examples` * `max_features` bytes.
        `labels` has `doc_id` and a `label` of 0 or 1. Null and conflicting labels are ignored, and
        examples are deduplicated by id. If there are no examples, every text scores 0.5.
        """
        with Scratch(documents.sparkSession, "toxicity") as scratch:
            labels = scratch.hold(corpus.get_valid_labels(labels, documents))
            ngrams = LogCountRatios.learn(
                corpus.join_labels(documents, labels), max_features
            )
            non_toxic, toxic = (
                corpus.sample_labels(labels.filter(f"label = {n}"), max_examples // 2)
                for n in (0, 1)
            )
            features = apply_text_udf(ngrams.features, SPARSE_VECTOR, "text").alias(
                "features"
            )
            labelled = corpus.join_labels(documents, non_toxic.union(toxic)).select(
                "doc_id", "label", features
            )
            examples = (
                labelled.groupBy("doc_id", "label")
                .agg(F.min("features").alias("features"))
                .toArrow()
            )
        *weights, bias = _fit_logistic_regression(
            examples.sort_by("doc_id"), len(ngrams.ratios)
        )
        return cls(ngrams, np.array(weights), bias)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1, assuming equal class priors. Null is scored as an empty string."""

        def predict_proba(value: str) -> float:
            columns, feature_values = self.grams.features(value)
            return sigmoid(self.weights[columns] @ feature_values + self.bias)

        return apply_text_udf(predict_proba, pa.float64(), text)


def _fit_logistic_regression(examples: pa.Table, num_features: int) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return the weights followed by the bias."""
    labels = examples["label"].to_numpy()
    inputs = np.zeros((len(labels), num_features + 1), np.float32)
    inputs[:, num_features] = 1
    for row, features in zip(inputs, examples["features"]):
        row[features["columns"].values.to_numpy()] = features[
            "values"
        ].values.to_numpy()
    sample_weights = len(labels) / 2 / np.bincount(labels, minlength=2)[labels]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = log_loss(
            (inputs @ weights.astype(np.float32)).astype(float), labels, sample_weights
        )
        gradient = errors.astype(np.float32) @ inputs + _WEIGHT_DECAY * weights
        return loss + _WEIGHT_DECAY / 2 * weights @ weights, gradient

    return minimise(objective, np.zeros(num_features + 1), _STEPS)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a third of the labels held out, then score every document."""
    documents = corpus.read_documents(spark, data_dir)
    model = ToxicityModel.train(
        documents, corpus.read_training_labels(spark, data_dir, "toxic")
    )
    scored = documents.select(
        "doc_id",
        corpus.is_label_held_out().alias("held_out"),
        model.score().alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
