"""Tests for weight prediction and user segmentation against NumPy reference implementations."""

import numpy as np
import pytest

from rollbook.model import USERS_SCHEMA
from rollbook.operators import clustering
from rollbook.operators.clustering import assign_clusters
from rollbook.plans.users import models
from rollbook.sources.tables import read_users
from tests.support import by_hand
from tests.support.compare import force_large_data_plan, assert_rows_equal, table
from tests.support.made_up import make_df, make_user


def read_valid_users(data_dir):
    rows = by_hand.get_latest_rows(table(data_dir, "stored_users"))
    return [
        row
        for row in rows
        if 1 <= (row["users_age"] or 0) <= 120
        and 30 <= (row["users_height"] or 0) <= 250
    ]


def assign_split(row):
    if not 0 < (row["users_weight"] or 0) <= 500:
        return "missing"
    return "train" if row["users_id"] % 5 else "test"


def to_measurement_matrix(rows):
    return np.array(
        [[row["users_age"], row["users_height"], row["users_weight"]] for row in rows]
    ).reshape(-1, 3)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points, k):
    costs = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), k, replace=False
        )
        for _ in range(100):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in set(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def assert_segment_quality(points, segments, distances, k):
    assert set(segments) == set(range(k))
    sq_distances = squared_distances(
        points, np.array([points[segments == n].mean(axis=0) for n in range(k)])
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments]
    assert distances == pytest.approx(np.sqrt(assigned_sq_distances), abs=1e-6)
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert assigned_sq_distances.sum() <= 1.2 * best_kmeans_cost(points, k) + 1e-9


def test_every_valid_user_gets_a_split_and_finite_prediction(spark, data_dir):
    predicted = models.impute_missing_weights(spark, data_dir)
    expected = [
        (row["users_id"], assign_split(row), True) for row in read_valid_users(data_dir)
    ]
    assert_rows_equal(
        predicted.selectExpr(
            "users_id", "split", "abs(predicted_weight) < double('inf')"
        ),
        expected,
    )


def test_holdout_rmse_is_within_tolerance_of_ols_baseline(spark, sample_dir):
    train, test = (
        [row for row in read_valid_users(sample_dir) if assign_split(row) == s]
        for s in ("train", "test")
    )
    predicted = dict(
        models.impute_missing_weights(spark, sample_dir).drop("split").collect()
    )

    def build_design_matrix(rows):
        return np.column_stack([np.ones(len(rows)), to_measurement_matrix(rows)[:, :2]])

    def rmse(predictions):
        return np.sqrt(np.mean((predictions - to_measurement_matrix(test)[:, 2]) ** 2))

    ols_baseline = (
        build_design_matrix(test)
        @ np.linalg.lstsq(
            build_design_matrix(train), to_measurement_matrix(train)[:, 2]
        )[0]
    )
    assert rmse([predicted[row["users_id"]] for row in test]) <= 1.1 * rmse(
        ols_baseline
    )


def test_imputes_zero_null_and_nan_weights(spark):
    rng = np.random.default_rng(4)
    rows, true_weights = [], {}
    for n in range(3000):
        age = int(rng.integers(18, 80))
        height = rng.normal(170, 10)
        gender = [None, "male", "female", "?"][n % 4]
        true_weights[n] = 0.3 * age + 0.7 * height - 60 + 6 * (gender == "male")
        stored_weight = {0: 0.0, 1: None, 2: np.nan}.get(
            n % 31, true_weights[n] + rng.normal(0, 2)
        )
        rows.append(
            make_user(n, n, age=age, height=height, gender=gender, weight=stored_weight)
        )
    unseen_rows = (
        models.predict_weights(make_df(spark, rows, USERS_SCHEMA))
        .filter("split <> 'train'")
        .collect()
    )
    assert {row.split for row in unseen_rows} == {"missing", "test"}
    assert (
        np.sqrt(
            np.mean(
                [
                    (row.predicted_weight - true_weights[row.users_id]) ** 2
                    for row in unseen_rows
                ]
            )
        )
        < 0.5
    )


@pytest.mark.parametrize("seed, noise", [(0, 5.0), (1, 1.0), (2, 0.001), (3, 12.0)])
def test_error_bound_holds_for_out_of_distribution_users(spark, seed, noise):
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [np.ones(500), rng.integers(20, 70, 500), rng.normal(172, 8, 500)]
    )
    features[0], features[5] = (1, 4, 100), (1, 119, 240)
    weights = features @ (-50, 0.1, 0.7) + rng.uniform(-noise, noise, 500)
    rows = [
        make_user(n, n, age=int(age), height=height, weight=weights[n])
        for n, (_, age, height) in enumerate(features)
    ]
    prediction_rows = sorted(
        models.predict_weights(make_df(spark, rows, USERS_SCHEMA)).collect()
    )
    predicted = np.array([row.predicted_weight for row in prediction_rows])
    test_mask = np.arange(500) % 5 == 0
    ols_baseline = (
        features @ np.linalg.lstsq(features[~test_mask], weights[~test_mask])[0]
    )
    assert np.linalg.norm((predicted - weights)[test_mask]) <= 1.1 * np.linalg.norm(
        (ols_baseline - weights)[test_mask]
    )


def test_holdout_rows_are_excluded_from_training(spark):
    def predict(*rows):
        return models.predict_weights(make_df(spark, rows, USERS_SCHEMA)).select(
            "predicted_weight"
        )

    holdout_user = make_user(5, 5, age=30, height=170.0, weight=400.0)
    assert_rows_equal(predict(holdout_user), [(None,)])
    predictions = predict(
        holdout_user, make_user(1, 1, age=30, height=170.0, weight=50.0)
    ).collect()
    assert [weight for (weight,) in predictions] == pytest.approx([50.0, 50.0])


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_segments(spark, data_dir):
    rows = [row for row in read_valid_users(data_dir) if assign_split(row) != "missing"]
    assignments = {
        row.users_id: row for row in models.segment_users(spark, data_dir).collect()
    }
    assert assignments.keys() == {row["users_id"] for row in rows}
    _, segments, distances = map(
        np.array, zip(*(assignments[row["users_id"]] for row in rows))
    )
    points = (
        to_measurement_matrix(rows) - to_measurement_matrix(rows).mean(axis=0)
    ) / to_measurement_matrix(rows).std(axis=0)
    assert_segment_quality(
        points, segments, distances, min(5, len(np.unique(points, axis=0)))
    )


def test_clustering_fits_large_input_without_sampling(spark):
    points = np.random.default_rng(3).normal(size=(75_000, 2)) * (3, 1)
    points[:25_000] = (2.0, 2.0)
    # These outliers are rare enough for a sample to miss, but distant enough to require their own cluster.
    points[-3:] += 900
    rows = assign_clusters(
        make_df(spark, points.tolist(), "x double, y double"), ["x", "y"], 3
    ).collect()
    x, y, segments, distances = map(np.array, zip(*rows))
    assert_segment_quality(np.column_stack([x, y]), segments, distances, 3)
    assert np.bincount(segments).min() == 3


def test_empty_cluster_centroid_is_reinitialized(spark, monkeypatch):
    original = clustering._with_next_centre
    bad_centroids = [dict.fromkeys(range(10), np.array([[0.0], [500.0], [600.0]]))]
    monkeypatch.setattr(
        clustering,
        "_with_next_centre",
        lambda *args: bad_centroids.pop() if bad_centroids else original(*args),
    )
    points = make_df(
        spark, [(x,) for x in (0.0, 1.0, 10.0, 11.0, 30.0, 31.0)], "x double"
    )
    segments = assign_clusters(points, ["x"], 3).groupBy("segment", "distance").count()
    assert_rows_equal(segments, [(segment, 0.5, 2) for segment in range(3)])


def test_fewer_distinct_points_than_segments(spark):
    rows = [
        make_user(n, n, age=20 + n % 2, height=170.1, weight=70.3) for n in range(6)
    ]
    assignments = models.assign_segments(make_df(spark, rows, USERS_SCHEMA))
    assert_rows_equal(
        assignments.groupBy("segment", "distance").count(), [(0, 0.0, 3), (1, 0.0, 3)]
    )
    assert models.assign_segments(make_df(spark, [], USERS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("model", [models.predict_weights, models.assign_segments])
def test_results_do_not_depend_on_partitioning(spark, sample_dir, model):
    expected = model(read_users(spark, sample_dir)).collect()
    with force_large_data_plan(spark):
        assert_rows_equal(model(read_users(spark, sample_dir).repartition(7)), expected)
