"""Nearest-centroid language identification with multiple TF-IDF centroids per language.

Texts are represented as unit vectors of character n-grams. Each language's examples are clustered so
that short texts, lists and prose get separate centroids. A text is marked as rejected if it is much
farther from the nearest centroid than is typical for texts of that language and length.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm import corpus
from rollbook.llm.features import SPARSE_VECTOR, CharNgramHasher, chunk_text
from rollbook.llm.workers import accumulate, apply_text_udf

UNDETERMINED = "und"

_NGRAM_HASHER = CharNgramHasher(sizes=(1, 2, 3, 4), bits=16)
# ASCII digits, punctuation and whitespace are common to all languages, so treat them as word breaks.
_WORD_BREAKS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_SIZE_CLASSES = _NGRAM_HASHER.bits + 2
# Fixed-point scale factors for summing fractions as integers.
_COSINE_STEPS, _SHARE_STEPS = 10**6, 2**62
_KMEANS_ITERATIONS = 8
_MIN_CLUSTER_EXAMPLES = 10
_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)
_PROFILE_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "mean": pa.list_(pa.float32()),
        "centroids": pa.list_(pa.float32()),
    }
)

Vector = tuple[np.ndarray, np.ndarray]


def _count_ngrams(text: str) -> Vector:
    cleaned_chunks = (
        b" ".join(chunk.encode().translate(_WORD_BREAKS).split())
        for chunk in chunk_text(text)
    )
    return _NGRAM_HASHER.count(b" ".join(filter(None, cleaned_chunks)).decode())


def _balanced_idf(examples: DataFrame, lang_counts: dict[str, int]) -> np.ndarray:
    """Compute inverse document frequencies with all languages weighted equally.

    Otherwise the majority language's n-grams would get the lowest weights, and a foreign passage would dominate them.
    """

    def update_doc_freqs(acc: np.ndarray, text: str, lang: str) -> None:
        acc[_count_ngrams(text)[0]] += _SHARE_STEPS // (
            len(lang_counts) * lang_counts[lang]
        )

    doc_freqs = (
        accumulate(
            examples.select("text", "lang"), _NGRAM_HASHER.buckets, update_doc_freqs
        )
        / _SHARE_STEPS
    )
    num_docs = sum(lang_counts.values())
    return (1 + np.log((1 + num_docs) / (1 + num_docs * doc_freqs))).astype(np.float32)


def _tfidf_vector(text: str, idf: np.ndarray) -> Vector:
    buckets, counts = _count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return buckets.astype(np.int32), values / np.linalg.norm(values)


@dataclass(frozen=True)
class LanguageModel:
    """Holds the centroids (one per column), their language labels, and mean cosine similarity by language and text size."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual_cosines: dict[str, np.ndarray]

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        centroids: int = 4,
        examples_per_language: int = 2000,
        max_languages: int = 256,
    ) -> "LanguageModel":
        """Train on (doc_id, text, lang) rows, ignoring those with a null language or no letters.

        Document frequencies and rejection thresholds are computed from all rows. Each language's centroids
        are fitted in a separate task on a deduplicated, hash-based sample of about `examples_per_language`
        rows. Each centroid takes 256 kB. Raises ValueError if there are more than `max_languages` languages.
        """
        labeled = examples.select("doc_id", "text", "lang").where(
            F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
        )
        row_hash = F.xxhash64("doc_id", "text")
        lang_stats = (
            labeled.groupBy("lang")
            .agg(F.count("*"), F.min(row_hash))
            .take(max_languages + 1)
        )
        if len(lang_stats) > max_languages:
            raise ValueError(f"the examples have more than {max_languages} languages")
        languages, counts, min_hashes = (
            [row[i] for row in lang_stats] for i in range(3)
        )
        idf = _balanced_idf(labeled, dict(zip(languages, counts)))

        def fit_profile(group: pa.Table) -> pa.Table:
            return _fit_language_profile(group, centroids)

        lang_count = F.map_from_arrays(
            F.lit(languages).cast("array<string>"), F.lit(counts)
        )[F.col("lang")]
        # Duplicate rows share a hash, so sampling could miss a language entirely. Always include its minimum hash.
        sample = labeled.where(
            (F.pmod(row_hash, lang_count) < examples_per_language)
            | row_hash.isin(min_hashes)
        )
        vector = apply_text_udf(
            lambda text: _tfidf_vector(text, idf), SPARSE_VECTOR, "text"
        )
        deduplicated = sample.select("lang", "text").distinct()
        vectors = deduplicated.select(
            "lang", F.xxhash64("text").alias("draw"), vector.alias("vector")
        )
        profiles = vectors.groupBy("lang").applyInArrow(
            fit_profile, from_arrow_schema(_PROFILE_SCHEMA)
        )
        return cls._from_profiles(
            idf, profiles.toArrow().sort_by("lang")
        )._with_usual_cosines(labeled)

    @classmethod
    def _from_profiles(cls, idf: np.ndarray, profiles: pa.Table) -> "LanguageModel":
        """Build a model from profiles. Clusters closer to another language than their own are dropped as mislabeled."""
        means, clusters = (
            [cell.values.to_numpy() for cell in column]
            for column in profiles.columns[1:]
        )
        labeled_centroids = []
        for i, flat_centroids in enumerate(clusters):
            valid = [
                c
                for c in flat_centroids.reshape(-1, _NGRAM_HASHER.buckets)
                if np.argmax([c @ mean for mean in means]) == i
            ]
            labeled_centroids += [(i, centroid) for centroid in valid or [means[i]]]
        centroid_matrix = np.array(
            [centroid for _, centroid in labeled_centroids], np.float32
        ).T.copy()
        return cls(
            idf,
            centroid_matrix,
            [profiles["lang"][i].as_py() for i, _ in labeled_centroids],
            {},
        )

    def _with_usual_cosines(self, examples: DataFrame) -> "LanguageModel":
        """Return a copy with the mean cosine similarities of correctly classified examples, interpolating unseen sizes."""
        languages = sorted(set(self.languages))

        def update_totals(acc: np.ndarray, text: str, lang: str) -> None:
            predicted_lang, cosine, size_class = self._nearest(text)
            if predicted_lang == lang:
                acc.reshape(-1, 2, _SIZE_CLASSES)[
                    languages.index(lang), :, size_class
                ] += (1, round(cosine * _COSINE_STEPS))

        def interpolate_means(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
            seen = np.flatnonzero(counts)
            return np.interp(
                np.arange(_SIZE_CLASSES),
                [0, *seen],
                [0, *sums[seen] / counts[seen] / _COSINE_STEPS],
            )

        totals = accumulate(
            examples.select("text", "lang"),
            len(languages) * 2 * _SIZE_CLASSES,
            update_totals,
        )
        mean_cosines = {
            lang: interpolate_means(*stats)
            for lang, stats in zip(languages, totals.reshape(-1, 2, _SIZE_CLASSES))
        }
        return replace(self, usual_cosines=mean_cosines)

    def _nearest(self, text: str) -> tuple[str, float, int]:
        """Return the nearest centroid's language and cosine similarity, and the text's log2 size class."""
        buckets, values = _tfidf_vector(text, self.idf)
        cosines = values @ self.centroids.take(buckets, 0)
        return (
            self.languages[cosines.argmax()],
            min(float(cosines.max()), 1.0),
            len(buckets).bit_length(),
        )

    def identify(
        self, text: Column | str = "text", min_score_ratio: float = 0.6
    ) -> Column:
        """Return a struct of the predicted `lang`, its cosine similarity as `score`, and a `rejected` flag.

        A text is rejected if its score is below `min_score_ratio` times the mean for that language and
        text size. Ties go to the language that sorts first. The result is ('und', 0, True) if the text
        is null or has no letters, or if the model was trained on no examples.
        """

        def predict(value: str) -> tuple[str, float, bool]:
            if not self.languages or not any(map(str.isalpha, value)):
                return UNDETERMINED, 0.0, True
            lang, cosine, size_class = self._nearest(value)
            return (
                lang,
                cosine,
                bool(cosine < min_score_ratio * self.usual_cosines[lang][size_class]),
            )

        return apply_text_udf(predict, _PREDICTION_TYPE, text)


def _fit_language_profile(examples: pa.Table, num_clusters: int) -> pa.Table:
    """Cluster one language's examples with spherical k-means, initialized by grouping texts of similar size."""
    cells = examples.sort_by("draw")["vector"]
    vectors = [
        (cell["columns"].values.to_numpy(), cell["values"].values.to_numpy())
        for cell in cells
    ]
    vectors.sort(key=lambda vector: len(vector[0]))
    num_clusters = max(1, min(num_clusters, len(vectors) // _MIN_CLUSTER_EXAMPLES))
    assignments = np.arange(len(vectors)) * num_clusters // len(vectors)
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _compute_centroids(vectors, assignments)
        cosines = np.array(
            [centroids.take(buckets, 1) @ values for buckets, values in vectors]
        )
        assignments = np.unique(cosines.argmax(1), return_inverse=True)[1]
    mean = _compute_centroids(vectors, np.zeros_like(assignments))
    row = [examples["lang"][0].as_py(), mean.ravel(), centroids.ravel()]
    return pa.table([[cell] for cell in row], schema=_PROFILE_SCHEMA)


def _compute_centroids(vectors: list[Vector], assignments: np.ndarray) -> np.ndarray:
    sums = np.zeros((assignments.max() + 1, _NGRAM_HASHER.buckets), np.float32)
    for (buckets, values), cluster in zip(vectors, assignments):
        sums[cluster][buckets] += values
    return sums / np.linalg.norm(sums, axis=1, keepdims=True)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of five folds from training."""
    documents = corpus.read_documents(spark, data_dir)
    held_out = corpus.in_fold(0, 5)
    model = LanguageModel.train(documents.where(~held_out))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), model.identify().alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.rejected"
    )
