"""Detailed breakdowns of the counts in the standard reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.sql import identifier
from rollbook.operators.categories import category_counts
from rollbook.plans.reports.demographics import report_dimensions
from rollbook.rules import STANDARD_RULES, ReportRules
from rollbook.sources.tables import read_users


def count_cube(users: DataFrame, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Count rows for every grouping set of age band, gender, city and operating system.

    `rolled_up` is the grouping ID, with one bit per rolled-up dimension (8, 4, 2 and 1) to distinguish
    subtotals from null values. Rows are pre-aggregated at the finest grain before the 16-way cube expansion.
    """
    dimensions = report_dimensions(rules)
    base_counts = (
        users.withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(F.count("*").alias("total"))
    )
    # A cube over empty input has no grand total, so add a zero-count row.
    zero_row = users.sparkSession.range(0, 1, 1, 1).toDF("total")
    cube = base_counts.unionByName(zero_row, allowMissingColumns=True).cube(*dimensions)
    counts = cube.agg(
        F.grouping_id().cast("int").alias("rolled_up"), F.sum("total").alias("total")
    )
    return counts.select("rolled_up", *dimensions, "total").filter(
        "total > 0 OR rolled_up = 15"
    )


def largest_cities(
    users: DataFrame, top: int = 5, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Return the `top` cities per state by row count, with counts per gender. Ties are broken by city name.

    Spark limits each task's output to `top` cities per state before the ranking shuffle.
    """
    location_columns = [
        F.col(f"users_address_{field}").alias(field)
        for field in ("country", "state", "city")
    ]
    counts = users.groupBy(*location_columns).agg(
        F.count("*").alias("total"), *category_counts("users_gender", rules.genders)
    )
    position = F.row_number().over(
        Window.partitionBy("country", "state").orderBy(F.desc("total"), "city")
    )
    gender_columns = map(identifier, rules.genders)
    ranked = counts.select(
        "country", "state", position.alias("position"), "city", "total", *gender_columns
    )
    return ranked.filter(F.col("position") <= top)


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users table by every combination of the report dimensions, with all subtotals."""
    return count_cube(read_users(spark, data_dir))


def top_cities_by_state(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Rank each state's largest home cities. Unlike the city report, this separates same-named cities by state."""
    return largest_cities(read_users(spark, data_dir), top)
