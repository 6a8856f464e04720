"""Document quality classifier: a two-layer network over mean-pooled random-indexing word vectors.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of the index
vectors of its neighbours over the whole corpus (Sahlgren, "An Introduction to Random Indexing",
2005). Rare words have little context, so each word vector also includes the index vector of the word
shape: the character classes it contains, and whether it repeats the previous word.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import corpus
from rollbook.llm.features import hash_all, chunk_text
from rollbook.llm.fitting import log_loss, minimise, sigmoid
from rollbook.llm.workers import accumulate, apply_text_udf
from rollbook.sources.scratch import Scratch

THRESHOLD = 0.5

_WORD_BUCKETS = 1 << 15
_CONTEXT_SIZE = 64
_SHAPE_SIZE = 32
_INDEX_ENTRIES = 4
_NEIGHBOURS = 2
_POOLED_SIZE = _CONTEXT_SIZE + _SHAPE_SIZE + 3
_HIDDEN_UNITS = 16
_WEIGHT_DECAY = 2.0
_STEPS = 120
_CALIBRATION_STRIDE = 5

# A word shape is a bitmask: one bit per character class, one for all other bytes, and one for a repeated word.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,:;",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_OTHER = 1 << len(_CHAR_CLASSES)
_REPEAT = 2 << len(_CHAR_CLASSES)


def _classify_char(char: str) -> int:
    return (
        0
        if char in string.whitespace
        else next(
            (1 << bit for bit, chars in enumerate(_CHAR_CLASSES) if char in chars),
            _OTHER,
        )
    )


_CHAR_CLASS_BY_BYTE = np.array(
    [_classify_char(chr(byte)) for byte in range(256)], np.uint8
)


def _word_buckets(chunk: bytes) -> np.ndarray:
    return (hash_all(chunk.split()) % _WORD_BUCKETS).astype(np.intp)


def _word_shapes(chunk: bytes, words: np.ndarray) -> np.ndarray:
    classes = _CHAR_CLASS_BY_BYTE.take(np.frombuffer(b" " + chunk, np.uint8))
    shapes = np.bitwise_or.reduceat(
        classes, np.flatnonzero((classes[:-1] == 0) & (classes[1:] != 0))
    )
    shapes[1:][words[1:] == words[:-1]] |= _REPEAT
    return shapes


@dataclass(frozen=True)
class WordVectors:
    """An L2-normalised context vector per word hash bucket, and an index vector per word shape."""

    contexts: np.ndarray
    shapes: np.ndarray

    @classmethod
    def learn(cls, documents: DataFrame, seed: int = 0) -> "WordVectors":
        """Learn word vectors by summing each word's contexts across all documents. Requires no labels."""
        rng = np.random.default_rng(seed)
        dims = rng.integers(
            _CONTEXT_SIZE, size=(_WORD_BUCKETS, _INDEX_ENTRIES), dtype=np.uint8
        )
        signs = rng.choice(np.array([-1, 1], np.int8), dims.shape)

        def add_contexts(acc: np.ndarray, text: str) -> None:
            overlap = np.empty(0, np.intp)
            for chunk in chunk_text(text):
                words = np.concatenate([overlap, _word_buckets(chunk.encode())])
                starts = {
                    gap: max(gap, len(overlap)) for gap in range(1, _NEIGHBOURS + 1)
                }
                right = [words[start:] for start in starts.values()]
                left = [words[start - gap : -gap] for gap, start in starts.items()]
                word = np.concatenate(left + right)
                neighbour = np.concatenate(right + left)
                flat_indices = (
                    np.repeat(word * _CONTEXT_SIZE, _INDEX_ENTRIES)
                    + dims.take(neighbour, 0).ravel()
                )
                np.add.at(
                    acc, flat_indices, signs.take(neighbour, 0).ravel().astype(np.int64)
                )
                overlap = words[-_NEIGHBOURS:]

        sums = accumulate(
            documents.select("text"), _WORD_BUCKETS * _CONTEXT_SIZE, add_contexts
        ).reshape(_WORD_BUCKETS, -1)
        contexts = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
        shapes = rng.choice([-1.0, 0.0, 1.0], (2 * _REPEAT, _SHAPE_SIZE))
        return cls(contexts.astype(np.float32), shapes)

    def pool(self, text: str) -> np.ndarray:
        """Return the mean word vector, distinct-word ratio, norm of the mean context vector and log word count."""
        context_sum = np.zeros(_CONTEXT_SIZE)
        shape_counts = np.zeros(len(self.shapes))
        num_distinct = 0
        for chunk in map(str.encode, chunk_text(text)):
            words = _word_buckets(chunk)
            unique_words, counts = np.unique(words, return_counts=True)
            context_sum += counts.astype(np.float32) @ self.contexts.take(
                unique_words, 0
            )
            shape_counts += np.bincount(
                _word_shapes(chunk, words), minlength=len(shape_counts)
            )
            num_distinct += len(unique_words)
        num_words = shape_counts.sum()
        means = np.concatenate(
            [
                context_sum,
                shape_counts @ self.shapes,
                [num_distinct, np.linalg.norm(context_sum)],
            ]
        ) / max(num_words, 1)
        return np.append(means, np.log1p(num_words))


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one tanh hidden layer and temperature scaling."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray, seed: int = 0) -> "Network":
        """Fit the weights on a stratified 80% split and calibrate the temperature on the rest."""
        num_weights = (inputs.shape[1] + 2) * _HIDDEN_UNITS + 1
        if len(set(labels)) < 2:
            prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
            return cls(
                np.zeros(inputs.shape[1]),
                np.ones(inputs.shape[1]),
                np.append(np.zeros(num_weights - 1), prior),
            )
        rank_in_class = np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
        held_out = rank_in_class % _CALIBRATION_STRIDE == 0
        network = cls(
            inputs.mean(0),
            inputs.std(0) + 1e-3,
            np.random.default_rng(seed).normal(0, 0.1, num_weights),
        )
        return network._trained(inputs[~held_out], labels[~held_out])._calibrated(
            inputs[held_out], labels[held_out]
        )

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for a feature vector or each row of a feature matrix."""
        return sigmoid(self._logits(inputs) / self.temperature)

    def _logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = _unpack_weights(self.weights)
        return np.tanh((inputs - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def _trained(self, inputs: np.ndarray, labels: np.ndarray) -> "Network":
        standardised = (inputs - self.centre) / self.scale

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            w1, b1, w2, b2 = _unpack_weights(weights)
            hidden = np.tanh(standardised @ w1 + b1)
            loss, errors = log_loss(hidden @ w2 + b2, labels)
            hidden_errors = np.outer(errors, w2) * (1 - hidden**2)
            gradient = np.concatenate(
                [
                    (standardised.T @ hidden_errors).ravel(),
                    hidden_errors.sum(0),
                    errors @ hidden,
                    [errors.sum()],
                ]
            )
            return (
                loss + _WEIGHT_DECAY / 2 * weights @ weights,
                gradient + _WEIGHT_DECAY * weights,
            )

        return replace(self, weights=minimise(objective, self.weights, _STEPS))

    def _calibrated(self, inputs: np.ndarray, labels: np.ndarray) -> "Network":
        """Fit the temperature. Platt's label smoothing keeps it above 0 even if no example is misclassified."""
        if not len(labels):
            return self
        num_positive = labels.sum()
        logits = self._logits(inputs)
        targets = np.where(
            labels == 1,
            (num_positive + 1) / (num_positive + 2),
            1 / (len(labels) - num_positive + 2),
        )
        best = min(
            np.geomspace(0.05, 20, 201),
            key=lambda temperature: log_loss(logits / temperature, targets)[0],
        )
        return replace(self, temperature=float(best))


def _unpack_weights(
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    rows = weights[:-1].reshape(-1, _HIDDEN_UNITS)
    return rows[:-2], rows[-2], rows[-1], weights[-1]


@dataclass(frozen=True)
class QualityModel:
    """Scores text quality from 0 (low) to 1 (high). The model is picklable and 8 MB regardless of corpus size."""

    vectors: WordVectors
    network: Network

    @classmethod
    def train(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "QualityModel":
        """Learn word vectors from all documents, and fit the network on at most `max_examples` labelled ones.

        `labels` has `doc_id` and a `label` of 0 or 1. Null and conflicting labels are ignored, and
        examples are deduplicated by id. Unless both classes are present, every text is scored with
        the smoothed positive rate, which is 0.5 if there are no examples.
        """
        vectors = WordVectors.learn(documents)
        with Scratch(documents.sparkSession, "quality") as scratch:
            sample = scratch.hold(
                corpus.sample_labels(
                    corpus.get_valid_labels(labels, documents), max_examples
                )
            )
            pooled = apply_text_udf(vectors.pool, pa.list_(pa.float64()), "text").alias(
                "pooled"
            )
            labelled = corpus.join_labels(documents, sample).select(
                "doc_id", "label", pooled
            )
            examples = (
                labelled.groupBy("doc_id", "label")
                .agg(F.min("pooled").alias("pooled"))
                .toArrow()
                .sort_by("doc_id")
            )
        inputs = (
            examples["pooled"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _POOLED_SIZE)
        )
        return cls(vectors, Network.fit(inputs, examples["label"].to_numpy()))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1. Null, empty and blank texts are all scored as having no words."""
        return apply_text_udf(
            lambda value: self.network.probability(self.vectors.pool(value)),
            pa.float64(),
            text,
        )

    def keep_good(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose text scores at least `threshold`. Preserves duplicates and does not shuffle."""
        return documents.filter(self.score() >= threshold)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a third of the labels held out, then score every document."""
    documents = corpus.read_documents(spark, data_dir)
    model = QualityModel.train(
        documents, corpus.read_training_labels(spark, data_dir, "quality")
    )
    scored = documents.select(
        "doc_id",
        corpus.is_label_held_out().alias("held_out"),
        model.score().alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
