"""A current-state table with one row per user, maintained by upserting delivered records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.model import (
    DATE,
    LONG,
    PUBLIC_FIELDS,
    TEXT,
    TIME,
    get_column_types,
    schema,
)
from rollbook.operators.groups import latest_per_key
from rollbook.plans.users.deliveries import select_user_columns
from rollbook.plans.users.history import VALUE_COLUMNS, get_latest_user_rows
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import conform_to_schema, read_input, read_users
from rollbook.sources.versioned_table import VersionedTable

# All user fields except the password. `record_id` and the timestamps are null in rows seeded from the users table.
CURRENT_USERS_SCHEMA = schema(
    **get_column_types(PUBLIC_FIELDS),
    as_of=DATE,
    action=TEXT,
    record_id=LONG,
    fetched_at=TIME,
    first_fetched_at=TIME,
)
MAIN_COLUMNS = (
    "users_email",
    "users_age",
    "users_gender",
    "users_address_city",
    "users_role",
)


class CurrentUsersTable:
    """A merge-on-read table of each user's latest record. Reordering or repeating merges yields the same values.

    `action` is 'kept' (unchanged since creation), 'inserted' or 'updated'. Each merge writes only its batch's
    latest records as a new layer, and reads select each user's latest row across layers. Above `max_layers`,
    the newest layers are compacted; an older layer is included only once their combined size reaches its own.
    """

    def __init__(self, spark: SparkSession, path: str, max_layers: int = 12):
        self._table = VersionedTable(spark, path, CURRENT_USERS_SCHEMA)
        self._max_layers = max_layers

    def read(self) -> DataFrame:
        """Return the current row for each user."""
        layers = self._table.layers()
        return (
            _get_latest_per_user(layers) if len(layers) > 1 else self._table.read()
        ).fillna({"action": "inserted"})

    def create_from(self, users: DataFrame) -> None:
        """Create the table from each user's latest row in `users`. The table must not already exist."""
        if self._table.layer_bytes():
            raise FileExistsError(self._table.path)
        latest = get_latest_user_rows(users, VALUE_COLUMNS)
        self._table.publish(
            latest.withColumns(
                {"as_of": F.col("date_insertion"), "action": F.lit("kept")}
            )
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert users from delivered records, skipping those with a null `users_id` or `person`."""
        users = select_user_columns(
            records.filter("users_id IS NOT NULL AND person IS NOT NULL")
        )
        updates = users.withColumns(
            {"as_of": F.col("load_date"), "first_fetched_at": F.col("fetched_at")}
        )
        self._table.publish(
            _get_latest_per_user([conform_to_schema(updates, CURRENT_USERS_SCHEMA)]),
            keep_layers=len(self._table.layer_bytes()),
        )
        layer_sizes = self._table.layer_bytes()
        if len(layer_sizes) > self._max_layers:
            compaction_candidates = (
                i
                for i, size in enumerate(layer_sizes)
                if size <= sum(layer_sizes[i + 1 :])
            )
            self.compact(next(compaction_candidates, len(layer_sizes) - 2))

    def compact(self, keep_layers: int = 0) -> None:
        """Compact all but the oldest `keep_layers` layers into one. Reading a single-layer table needs no shuffle."""
        if len(layers := self._table.layers()[keep_layers:]) > 1:
            self._table.publish(_get_latest_per_user(layers), keep_layers=keep_layers)


def _get_latest_per_user(layers: Sequence[DataFrame]) -> DataFrame:
    """Return each user's latest row. Ties go to the older layer, so a redelivery does not count as an update."""
    layers_with_age = (
        layer.withColumn("age", F.lit(age))
        for age, layer in enumerate(reversed(layers))
    )
    latest = latest_per_key(
        reduce(DataFrame.union, layers_with_age),
        keys=["users_id"],
        order=["as_of", "fetched_at", "record_id", "age"],
        earliest=F.min("first_fetched_at"),
        oldest=F.max("age"),
    )
    action = F.expr("IF(age < oldest, 'updated', action)")
    return latest.withColumns(
        {"action": action, "first_fetched_at": F.col("earliest")}
    ).select(CURRENT_USERS_SCHEMA.names)


def upsert_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-state table from the stored users, upsert the delivered records and return the result."""
    table = CurrentUsersTable(spark, Scratch(spark, "current-users").path)
    table.create_from(read_users(spark, data_dir))
    table.merge(read_input(spark, data_dir, "user_records"))
    return table.read().select("users_id", "as_of", "action", *MAIN_COLUMNS)
