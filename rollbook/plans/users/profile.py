"""Column statistics per load, for detecting data quality issues before they reach reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.sql import to_string_array, string_array_literal
from rollbook.model import TEXT, USER_FIELDS, get_column_types
from rollbook.sources.tables import read_input


def profile_columns(users: DataFrame) -> DataFrame:
    """Compute row, null, placeholder and distinct counts and the maximum string byte length per load date and column.

    Placeholders are the defaults a load stores for invalid input: 0, 'null' and ''. Counts are pre-aggregated
    before the shuffle, so a heavily skewed value is shuffled only once per task.
    """
    column_names_expr = string_array_literal(field.column for field in USER_FIELDS)
    numeric_positions = ", ".join(
        str(pos) for pos, field in enumerate(USER_FIELDS) if field.type != TEXT
    )
    is_placeholder = f"IF(pos IN ({numeric_positions}), value IN ('0', '0.0'), value IN ('', 'null'))"
    return (
        users.selectExpr(
            "date_insertion",
            f"posexplode({to_string_array(get_column_types(USER_FIELDS))}) AS (pos, value)",
        )
        .groupBy("date_insertion", "pos", "value")
        .count()
        .groupBy("date_insertion", "pos")
        .agg(
            F.expr(f"{column_names_expr}[pos] AS column_name"),
            F.expr("sum(count) AS total"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.expr(f"sum(IF({is_placeholder}, count, 0)) AS stand_ins"),
            F.expr("count(value) AS distinct_values"),
            F.expr(
                f"IF(pos IN ({numeric_positions}), NULL, bigint(max(octet_length(value)))) AS max_bytes"
            ),
        )
        .drop("pos")
    )


def profile_user_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the users table for each load date."""
    return profile_columns(read_input(spark, data_dir, "stored_users", spread_by="id"))
