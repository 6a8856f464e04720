"""Data quality audits for records that the standard reports exclude or misclassify."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import age_in_years, parse_date
from rollbook.functions.labels import all_matching_terms
from rollbook.functions.text import normalize_text
from rollbook.operators.categories import count_categories
from rollbook.plans.reports.demographics import age_band
from rollbook.rules import STANDARD_RULES, ReportRules
from rollbook.sources.tables import read_users

_EARLIEST_BIRTH = date(1900, 1, 1)


def count_genders_by_date(
    users: DataFrame, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Return the `total` for each expected gender and load date, including zero counts."""
    return count_categories(users, "users_gender", rules.genders, by=["date_insertion"])


def count_unexpected_genders(
    users: DataFrame, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Count the rows for each unexpected gender value.

    `resembles` holds the expected gender, if any, that the value matches after normalizing case and spaces.
    """
    gender = F.col("users_gender")
    excluded_users = users.filter(gender.isNull() | ~gender.isin(*rules.genders))
    counts = excluded_users.groupBy(gender).agg(F.count("*").alias("total"))
    return counts.withColumn(
        "resembles",
        F.when(normalize_text(gender).isin(*rules.genders), normalize_text(gender)),
    )


def count_hidden_terms(
    users: DataFrame, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Count rows and distinct user agents for each pair of first-matching OS term and later match it shadows."""
    user_agent_counts = users.groupBy("users_useragent").agg(F.count("*").alias("rows"))
    matches = user_agent_counts.select(
        "rows",
        all_matching_terms(F.col("users_useragent"), rules.systems).alias("terms"),
    )
    shadowed_terms = matches.selectExpr(
        "rows",
        "get(terms, 0) AS os",
        "explode(slice(terms, 2, size(terms))) AS hidden_term",
    )
    return shadowed_terms.groupBy("os", "hidden_term").agg(
        F.sum("rows").alias("total"), F.count("*").alias("agents")
    )


def compare_ages(users: DataFrame, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Count rows by reported age band and the band derived from the birth date (null if the date is invalid)."""
    birth_date = F.col("born")
    load_date = F.col("date_insertion")
    ages_df = users.withColumn("born", parse_date(F.col("users_birthdate"))).withColumn(
        "birth_age",
        F.when(
            birth_date.between(_EARLIEST_BIRTH, load_date),
            age_in_years(birth_date, load_date),
        ),
    )
    derived_age_band = F.when(F.isnotnull("birth_age"), age_band(rules, "birth_age"))
    return ages_df.groupBy(
        age_band(rules).alias("age_range"), derived_age_band.alias("birth_range")
    ).agg(
        F.count("*").alias("total"),
        F.count_if(ages_df.users_age == ages_df.birth_age).alias("same_age"),
    )


def daily_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's load by expected gender, to reveal loads with an unusual distribution."""
    return count_genders_by_date(read_users(spark, data_dir))


def missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected genders that have no rows in a day's load."""
    return daily_gender_counts(spark, data_dir).filter("total = 0").drop("total")


def excluded_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gender values excluded from the gender and city reports."""
    return count_unexpected_genders(read_users(spark, data_dir))


def os_rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often an earlier operating-system rule shadows a later one."""
    return count_hidden_terms(read_users(spark, data_dir))


def check_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ages with birth dates to detect placeholder ages in the first and last bands."""
    return compare_ages(read_users(spark, data_dir))
