"""Single-pass least squares regression with cross-validated feature selection."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.sql import exact_sum

_FOLDS = 5
# A candidate group must reduce the cross-validated squared error below this fraction of the current
# error, which is unlikely to happen by chance.
_MAX_ERROR_RATIO = 0.95


def fit_linear(
    training_df: DataFrame,
    features: Sequence[str],
    target: str,
    candidate_groups: Sequence[Sequence[str]] = (),
) -> Column:
    """Regress `target` on an intercept and the SQL expressions in `features`, and return the prediction.

    Each group of terms in `candidate_groups` is added if it clearly lowers the cross-validation error.
    These terms are not validated outside the range of the training features, so extrapolation uses
    the baseline model. Predictions are null if there are no training rows.

    A single aggregation computes each fold's Gram matrix, whose size depends only on the number of
    terms. The sums are exact, so the model does not depend on partitioning.
    """
    terms = ["1D", *features, *itertools.chain(*candidate_groups), target]
    upper_indices = np.triu_indices(len(terms))
    product_sums = (
        exact_sum(f"({terms[i]}) * ({terms[j]})") for i, j in zip(*upper_indices)
    )
    aggregates = [
        product_sums,
        (f"min({feature})" for feature in features),
        (f"max({feature})" for feature in features),
    ]
    fold_id = F.expr(f"pmod(xxhash64({', '.join(terms)}), {_FOLDS})")
    fold_stats = sorted(
        training_df.groupBy(fold_id)
        .agg(*(F.expr(f"array({', '.join(exprs)})") for exprs in aggregates))
        .collect()
    )
    if not fold_stats:
        return F.lit(None).cast("double")
    _, sums, minima, maxima = map(np.array, zip(*fold_stats))
    fold_grams = np.zeros((len(fold_stats), len(terms), len(terms)))
    fold_grams[:, upper_indices[0], upper_indices[1]] = fold_grams[
        :, upper_indices[1], upper_indices[0]
    ] = sums

    baseline_indices = selected_indices = list(range(1 + len(features)))
    for group in candidate_groups:
        candidate_indices = selected_indices + [terms.index(term) for term in group]
        if _cross_validation_error(
            fold_grams, candidate_indices
        ) < _MAX_ERROR_RATIO * _cross_validation_error(fold_grams, selected_indices):
            selected_indices = candidate_indices

    def build_prediction_sql(term_indices: list[int]) -> str:
        weights = _solve_least_squares(fold_grams.sum(axis=0), term_indices).tolist()
        return " + ".join(f"{weights[n]!r}D * ({terms[n]})" for n in term_indices)

    feature_ranges = zip(
        features, minima.min(axis=0).tolist(), maxima.max(axis=0).tolist()
    )
    in_training_range = " AND ".join(
        f"{feature} BETWEEN {low!r}D AND {high!r}D"
        for feature, low, high in feature_ranges
    )
    return F.expr(
        f"IF({in_training_range}, {build_prediction_sql(selected_indices)}, {build_prediction_sql(baseline_indices)})"
    )


def _solve_least_squares(gram: np.ndarray, term_indices: list[int]) -> np.ndarray:
    """Return a weight per term, with 0 for unused terms and -1 for the target, so the weighted sum is the residual."""
    weights = np.zeros(len(gram))
    weights[term_indices], weights[-1] = (
        np.linalg.lstsq(
            gram[np.ix_(term_indices, term_indices)],
            gram[term_indices, -1],
            rcond=1e-10,
        )[0],
        -1,
    )
    return weights


def _cross_validation_error(fold_grams: np.ndarray, term_indices: list[int]) -> float:
    """Return the total out-of-fold squared error, with a lower bound so that rounding errors compare equal."""
    total_gram = fold_grams.sum(axis=0)
    fold_weights = [
        _solve_least_squares(total_gram - gram, term_indices) for gram in fold_grams
    ]
    return max(
        sum(
            weights @ gram @ weights for weights, gram in zip(fold_weights, fold_grams)
        ),
        1e-12 * total_gram[-1, -1],
    )
