"""Regression and clustering models of the current users' age, height and weight."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.clustering import assign_clusters, standardize
from rollbook.operators.regression import fit_linear
from rollbook.plans.users.history import get_latest_user_rows
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_users

_MEASUREMENT_COLUMNS = ("users_age", "users_height", "users_weight")
_VALID_AGE_HEIGHT_FILTER = (
    "users_age BETWEEN 1 AND 120 AND users_height BETWEEN 30 AND 250"
)
_VALID_WEIGHT_FILTER = "users_weight > 0 AND users_weight <= 500"

# Centre features on a typical adult and scale them to similar ranges to keep the least-squares fit well conditioned.
_AGE = "(users_age - 40) / 20"
_HEIGHT = "(users_height - 170) / 20"
_GENDER_FEATURES = (
    "double(users_gender <=> 'male')",
    "double(users_gender <=> 'female')",
)
_QUADRATIC_FEATURES = (f"pow({_AGE}, 2)", f"pow({_HEIGHT}, 2)")


def predict_weights(users: DataFrame) -> DataFrame:
    """Return a `predicted_weight` for each current user with a valid age and height.

    `split` is 'missing' for users without a valid weight. Of the rest, user ids divisible by 5 are held
    out as 'test' for evaluation, and the model is fitted only on the 'train' rows.
    """
    current_users = get_latest_user_rows(
        users, [*_MEASUREMENT_COLUMNS, "users_gender"]
    ).filter(_VALID_AGE_HEIGHT_FILTER)
    split_expr = f"IF({_VALID_WEIGHT_FILTER}, IF(users_id % 5 = 0, 'test', 'train'), 'missing') AS split"
    dataset = Scratch(users.sparkSession, "weights").hold(
        current_users.selectExpr("*", split_expr)
    )
    prediction = fit_linear(
        dataset.filter("split = 'train'"),
        [_AGE, _HEIGHT],
        "users_weight",
        [_GENDER_FEATURES, _QUADRATIC_FEATURES],
    )
    return dataset.select("users_id", "split", prediction.alias("predicted_weight"))


def assign_segments(users: DataFrame, segments: int = 5) -> DataFrame:
    """Cluster the current users with valid measurements by their standardised age, height and weight."""
    current_users = get_latest_user_rows(users, _MEASUREMENT_COLUMNS).filter(
        f"{_VALID_AGE_HEIGHT_FILTER} AND {_VALID_WEIGHT_FILTER}"
    )
    features = Scratch(users.sparkSession, "segments").hold(
        current_users.select("users_id", *_MEASUREMENT_COLUMNS)
    )
    return assign_clusters(
        standardize(features, _MEASUREMENT_COLUMNS), _MEASUREMENT_COLUMNS, segments
    ).select("users_id", "segment", "distance")


def impute_missing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict weight from age, height and gender to impute weights stored as zero or null."""
    return predict_weights(read_users(spark, data_dir))


def segment_users(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Cluster users into demographic segments that complement the fixed age bands."""
    return assign_segments(read_users(spark, data_dir), segments)
