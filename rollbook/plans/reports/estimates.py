"""Approximate statistics from bounded-size sketches, where an exact result would shuffle the whole table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rollbook.model import DATE, LONG, TEXT, schema
from rollbook.plans.reports.demographics import operating_system
from rollbook.rules import STANDARD_RULES, ReportRules
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import (
    rebalance_by_partition,
    read_table,
    read_users,
    replace_partitions,
)

CITY_SKETCHES_SCHEMA = schema(
    city=TEXT, registers=LONG, sketch=BinaryType(), date_insertion=DATE
)

# 2^14 HyperLogLog buckets: a standard error of 0.8%, in at most 16 kB and far less for small cities.
_SKETCH_PRECISION = 14
# A percentile's rank error is at most the number of values divided by this accuracy.
_RANK_ACCURACY = 1_000
_MEASURES = ("age", "height", "weight")


def write_city_sketches(users: DataFrame, path: str) -> None:
    """Write a row count and an HLL sketch of user IDs per load date and city, overwriting those date partitions."""
    sketches = users.groupBy(
        "date_insertion", F.col("users_address_city").alias("city")
    ).agg(
        F.count("*").alias("registers"),
        F.hll_sketch_agg("users_id", _SKETCH_PRECISION).alias("sketch"),
    )
    replace_partitions(
        rebalance_by_partition(sketches, "date_insertion"), path, "date_insertion"
    )


def estimate_city_users(sketches: DataFrame) -> DataFrame:
    """Merge the given daily sketches into a row count and an approximate distinct user count per city."""
    return sketches.groupBy("city").agg(
        F.sum("registers").alias("registers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"),
    )


def estimate_percentiles(
    users: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate age, height and weight percentiles per gender. Zero marks an unparseable value and is excluded."""
    stack_args = ", ".join(
        f"'{measure}', double(users_{measure})" for measure in _MEASURES
    )
    unpivoted = users.selectExpr(
        "users_gender", f"stack({len(_MEASURES)}, {stack_args}) AS (measure, value)"
    )
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in percents], _RANK_ACCURACY
    )
    return (
        unpivoted.filter("value > 0 AND value < double('inf')")
        .groupBy("users_gender", "measure")
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(list(percents)), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("pct", "estimate"))
        .select("users_gender", "measure", "pct", "n", "estimate")
    )


def dominant_agents(
    users: DataFrame, share: float = 0.005, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Return the user agents that account for at least `share` of the rows with a non-null user agent.

    The first pass finds frequent-item candidates using a few hundred counters, with no false negatives.
    The second counts only those candidates, so the long tail of rare agents is never shuffled.
    """
    agent = F.col("users_useragent")
    agents = users.select(agent).filter(agent.isNotNull())
    (candidates,) = agents.freqItems(["users_useragent"], 0.9 * share).first()
    counts = agents.groupBy(
        F.when(agent.isin(candidates), agent).alias("users_useragent")
    ).count()
    # There is one count per candidate and one for all other agents, so they fit in a single row.
    counts_with_total = counts.selectExpr(
        "sum(count) AS rows", "inline(collect_list(struct(users_useragent, count)))"
    )
    return counts_with_total.filter(
        agent.isNotNull() & (F.col("count") / F.col("rows") >= share)
    ).select(
        agent, operating_system(rules).alias("os"), F.col("count").alias("approx_total")
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per city from daily sketches, alongside each city's row count."""
    path = Scratch(spark, "city-sketches").path
    write_city_sketches(read_users(spark, data_dir), path)
    return estimate_city_users(read_table(spark, path, CITY_SKETCHES_SCHEMA))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of age, height and weight for each gender over all loads."""
    return estimate_percentiles(read_users(spark, data_dir))


def frequent_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent user agents counted in the operating system report."""
    return dominant_agents(read_users(spark, data_dir))
