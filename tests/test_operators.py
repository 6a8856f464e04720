"""Tests for the shared operators on skewed, multi-partition data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollbook.operators.components import connected_components
from rollbook.operators.flatten import flatten_structs_and_arrays, spread_structs
from rollbook.operators.groups import with_group_aggregates
from rollbook.operators.ordering import (
    repartition_by_sampled_range,
    with_preceding_max,
    add_row_numbers,
)
from rollbook.sources.scratch import Scratch
from tests.support.compare import force_large_data_plan, assert_rows_equal, settings
from tests.support.made_up import make_df


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame of 3,000 rows in 16 partitions, with half the rows sharing one key."""
    with force_large_data_plan(spark), settings(spark, shuffle_partitions=16):
        yield spark.range(0, 3000, 1, 16).selectExpr(
            "id", "IF(id % 2 = 0, 0, id % 97) AS key", "hash(id) AS value"
        )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_numbers_are_consecutive_and_ordered(skewed):
    expected = sorted(skewed.collect(), key=lambda row: (row.key, -row.id))
    numbered = add_row_numbers(skewed, ["key", F.desc("id")], "n", start=2**40)
    assert_rows_equal(numbered, [(*row, n) for n, row in enumerate(expected, 2**40)])


def test_row_numbering_splits_ties_across_partitions(spark, skewed):
    with Scratch(spark, "test") as scratch:
        numbered = add_row_numbers(skewed.select("key"), ["key"], "n", scratch=scratch)
        assert_rows_equal(
            numbered,
            [
                (key, n)
                for n, key in enumerate(sorted(row.key for row in skewed.collect()), 1)
            ],
        )
        assert (
            max(
                size
                for _, size in numbered.groupBy(F.input_file_name()).count().collect()
            )
            < 600
        )


def test_preceding_max_matches_window_and_splits_hot_key(skewed):
    sparse_value = F.expr("IF(id % 700 = 4, value, NULL)")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result = with_preceding_max(skewed, ["key"], "id", {"top": sparse_value})
    assert_rows_equal(
        result,
        skewed.withColumn("top", F.max(sparse_value).over(preceding_window)).collect(),
    )
    assert max_partition_fraction(result) < 0.2


@pytest.mark.parametrize("small", [100, 5000])
def test_group_aggregates_match_window(skewed, small):
    result = with_group_aggregates(
        skewed, ["key"], {"least": F.min("value")}, 3000, small
    )
    expected = skewed.withColumn(
        "least", F.min("value").over(Window.partitionBy("key"))
    )
    assert_rows_equal(result.select(*expected.columns), expected.collect())


def test_group_aggregates_avoid_partition_skew(skewed):
    assert (
        max_partition_fraction(
            with_group_aggregates(
                skewed, ["key"], {"least": F.min("value")}, 3000, small=100
            )
        )
        < 0.2
    )


def test_connected_components_with_cycle_self_loop_and_duplicate_edge(spark):
    cycle = random.Random(5).sample(range(-500, 500), 64)
    edges = [*zip(cycle, cycle[1:] + cycle[:1]), (900, 900), (902, 901), (901, 902)]
    with Scratch(spark, "test") as scratch:
        roots = connected_components(make_df(spark, edges, "a long, b long"), scratch)
        assert_rows_equal(
            roots,
            [(902, 901), *((node, min(cycle)) for node in cycle if node != min(cycle))],
        )


def test_flattens_nested_structs_and_arrays(spark):
    nested = spark.sql("""SELECT * FROM VALUES
            (named_struct('a.b', named_struct('c`', 1)), array(named_struct('m', array(1, 2)), NULL), array()),
            (NULL, NULL, array()) AS t(s, t, nothing)""")
    assert spread_structs(nested, "/").columns == ["s/a.b/c`", "t", "nothing"]
    flattened = flatten_structs_and_arrays(nested)
    assert flattened.columns == ["s.a.b.c`", "t.0.m.0", "t.0.m.1"]
    assert_rows_equal(flattened, [(1, 1, 2), (None, None, None)])


def test_flattened_column_count_matches_longest_array(spark):
    flattened = flatten_structs_and_arrays(
        spark.sql("SELECT sequence(0, col1) AS readings FROM VALUES 10000, 0")
    )
    assert flattened.columns[-1] == "readings.10000"
    assert_rows_equal(flattened, [list(range(10_001)), [0, *[None] * 10_000]])


@pytest.mark.parametrize("guessed, filled", [(0, 1), (20, 5), (100, 5), (100_000, 1)])
def test_range_partitioning_preserves_rows_and_order_with_inaccurate_estimates(
    spark, guessed, filled
):
    def make_keys(count):
        return spark.range(count).selectExpr(
            "id", "nullif(id div 10, 0) AS page", "id % 10 AS pos"
        )

    repartitioned = repartition_by_sampled_range(
        make_keys(100), make_keys(guessed).drop("id"), guessed, 5
    )
    ids, partition_ids = zip(
        *sorted(repartitioned.select("id", F.spark_partition_id()).collect())
    )
    assert (
        list(ids) == list(range(100))
        and list(partition_ids) == sorted(partition_ids)
        and len(set(partition_ids)) == filled
    )
