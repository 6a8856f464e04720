"""User history and change detection. The shared guest id 0 is treated like any other; null user ids are excluded.

Rows are first deduplicated by user and date, so each window partition has at most one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.sql import literal, row_digest, string_array_literal
from rollbook.model import PUBLIC_FIELDS
from rollbook.operators.groups import collect_distinct_dates, latest_per_key
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_users, write_table

TRACKED_COLUMNS = (
    "users_email",
    "users_address_city",
    "users_company_name",
    "users_company_title",
    "users_role",
)
# All user fields except the id and the password, whose hash changes on every load.
VALUE_COLUMNS = tuple(
    field.column for field in PUBLIC_FIELDS if field.column != "users_id"
)


def get_latest_user_rows(users: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of each user's latest row by load date, breaking ties by highest id."""
    return latest_per_key(
        _select_rows_with_user_id(users, columns),
        ["users_id"],
        ["date_insertion", "id"],
    )


def get_daily_user_rows(users: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of the latest row per user and load date."""
    return latest_per_key(
        _select_rows_with_user_id(users, columns),
        ["users_id", "date_insertion"],
        ["id"],
    )


def _select_rows_with_user_id(users: DataFrame, columns: Sequence[str]) -> DataFrame:
    return users.filter("users_id IS NOT NULL").select(
        "users_id", "date_insertion", "id", *columns
    )


def user_versions(
    users: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history, starting a new user version whenever a tracked column changes.

    Days without a row do not close a version. `valid_to` is the next version's start date.
    """
    date_window = Window.partitionBy("users_id").orderBy("date_insertion")
    tracked_values = F.struct(*tracked)
    flagged_rows = get_daily_user_rows(users, tracked).withColumns(
        {
            "unchanged": tracked_values.eqNullSafe(
                F.lag(tracked_values).over(date_window)
            ),
            "seen_before": F.lag("date_insertion").over(date_window),
            "seen_last": F.max("date_insertion").over(Window.partitionBy("users_id")),
        }
    )
    return flagged_rows.filter("NOT unchanged").select(
        "users_id",
        F.row_number().over(date_window).alias("version"),
        F.col("date_insertion").alias("valid_from"),
        F.coalesce(F.lead("seen_before").over(date_window), "seen_last").alias(
            "last_seen"
        ),
        F.lead("date_insertion").over(date_window).alias("valid_to"),
        *tracked,
    )


def compare_days(users: DataFrame, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Return the users 'added', 'removed' or 'changed' between consecutive load dates, with the changed columns.

    Snapshots are compared by row digest. Full rows are fetched only for changed users.
    """
    load_dates = F.lit(collect_distinct_dates(users, "date_insertion")).cast(
        "array<date>"
    )
    digest = F.expr(row_digest({name: users.schema[name].dataType for name in columns}))
    snapshots = get_daily_user_rows(users.withColumn("digest", digest), ["digest"])
    load_window = Window.partitionBy("users_id").orderBy("n")
    flagged_rows = snapshots.withColumn(
        "n", F.array_position(load_dates, F.col("date_insertion")).cast("int")
    ).withColumns(
        {
            "id_before": F.lag("id").over(load_window),
            "differs": F.lag("digest").over(load_window) != F.col("digest"),
            "came": F.lag("n", default=0).over(load_window) < F.col("n") - 1,
            "goes": ~F.lead("n").over(load_window).eqNullSafe(F.col("n") + 1),
        }
    )
    changes_expr = "stack(3, came, n, 'added', goes, n + 1, 'removed', differs AND NOT came, n, 'changed')"
    events = Scratch(users.sparkSession, "changes").hold(
        flagged_rows.selectExpr(
            "users_id", "id_before", "id", f"{changes_expr} AS (happened, n, change)"
        )
        .withColumn("date_insertion", F.try_element_at(load_dates, "n"))
        .filter("happened AND date_insertion IS NOT NULL")
    )
    event_keys = ["date_insertion", "users_id", "change"]
    before_after_ids = events.filter("change = 'changed'").selectExpr(
        *event_keys, "explode(array(id_before, id)) AS id"
    )
    before_after_rows = before_after_ids.join(
        users.select("id", F.struct(*columns).alias("row")), "id"
    )
    changed_columns_sql = ", ".join(
        f"IF(two[0].{name} <=> two[1].{name}, NULL, {literal(name)})"
        for name in sorted(columns)
    )
    return (
        before_after_rows.groupBy(*event_keys)
        .agg(F.collect_list("row").alias("two"))
        .selectExpr(
            *event_keys,
            f"array_compact(array({changed_columns_sql})) AS changed_columns",
        )
        .union(
            events.filter("change <> 'changed'").selectExpr(
                *event_keys, string_array_literal([])
            )
        )
    )


def build_user_history(
    spark: SparkSession, data_dir: str, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build a history table with one row per user version from the daily snapshots, and return it."""
    return write_table(
        user_versions(read_users(spark, data_dir), tracked),
        Scratch(spark, "history").path,
    )


def daily_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily user snapshot with the previous one."""
    return compare_days(read_users(spark, data_dir))
