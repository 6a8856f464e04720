"""The five standard reports, computed individually. They count rows across all loads, not distinct users."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.labels import band_label, first_matching_term
from rollbook.operators.categories import category_counts, count_categories
from rollbook.operators.ordering import add_row_numbers
from rollbook.rules import STANDARD_RULES, ReportRules
from rollbook.sources.tables import read_users

# The only columns of the users table that the reports read.
REPORT_COLUMNS = ("users_age", "users_gender", "users_address_city", "users_useragent")


def age_band(
    rules: ReportRules = STANDARD_RULES, age_column: str = "users_age"
) -> Column:
    """Return the age band label for `age_column`."""
    return band_label(F.col(age_column), rules.age_bands, rules.age_fallback)


def operating_system(rules: ReportRules = STANDARD_RULES) -> Column:
    """Derive the operating system from the user agent."""
    return first_matching_term(
        F.col("users_useragent"), rules.systems, rules.system_fallback
    )


def report_dimensions(rules: ReportRules = STANDARD_RULES) -> dict[str, Column]:
    """Return the column expressions for the four report dimensions, keyed by name."""
    return {
        "age_range": age_band(rules),
        "gender": F.col("users_gender"),
        "city": F.col("users_address_city"),
        "os": operating_system(rules),
    }


def with_labels(users: DataFrame, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Add `age_range`, `os` and a `gender_counted` flag for rows included in the gender reports."""
    is_expected_gender = F.coalesce(
        F.col("users_gender").isin(*rules.genders), F.lit(False)
    )
    return users.withColumns(
        {
            "age_range": age_band(rules),
            "os": operating_system(rules),
            "gender_counted": is_expected_gender,
        }
    )


def count_rows(users: DataFrame) -> DataFrame:
    """Return the total row count as a single-row DataFrame."""
    return users.agg(F.count("*").alias("registers"))


def count_by_gender(users: DataFrame, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Count rows per expected gender, returning 0 for genders with no rows."""
    return count_categories(users, "users_gender", rules.genders).toDF(
        "users_gender", "Total"
    )


def count_by_age_and_gender(
    users: DataFrame, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Count rows per observed (age band, gender) pair and number the results in that sort order."""
    counts = users.groupBy(age_band(rules).alias("AgeRange"), "users_gender").agg(
        F.count("*").alias("Total")
    )
    return add_row_numbers(counts, ["AgeRange", "users_gender"], "position")


def count_by_city(users: DataFrame, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Return one row per home city name with a count per expected gender, numbered in city order."""
    by_city = users.groupBy(F.col("users_address_city").alias("city"))
    return add_row_numbers(
        by_city.agg(*category_counts("users_gender", rules.genders)),
        ["city"],
        "position",
    )


def count_by_os(users: DataFrame, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Count rows per observed operating system, ranked by descending count."""
    # User agents have low cardinality, so pre-aggregating is cheaper than matching every term on every row.
    agent_counts = users.groupBy("users_useragent").count()
    os_totals = agent_counts.groupBy(operating_system(rules).alias("SO")).agg(
        F.sum("count").alias("count")
    )
    # There is at most one count per rule, so they can be collected into a single array for ranking.
    ranked = os_totals.selectExpr(
        "posexplode(sort_array(collect_list(struct(-count AS fewer, SO, count))))"
    )
    return ranked.selectExpr("col.SO", "col.count AS Total", "pos + 1L AS position")


def total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the users table."""
    return count_rows(read_users(spark, data_dir))


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users table by expected gender."""
    return count_by_gender(read_users(spark, data_dir))


def age_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users table by age band and gender."""
    return count_by_age_and_gender(read_users(spark, data_dir))


def city_gender_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users table by home city and gender."""
    return count_by_city(read_users(spark, data_dir))


def os_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users table by operating system."""
    return count_by_os(read_users(spark, data_dir))


def label_users(
    spark: SparkSession, data_dir: str, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Return the report labels assigned to each row of the users table."""
    return with_labels(read_users(spark, data_dir), rules).select(
        "id", "age_range", "os", "gender_counted"
    )
