"""A date-partitioned Parquet table whose `id` sequence continues without gaps across loads."""

from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.sources.storage import Location
from rollbook.sources.tables import (
    append_rows,
    conform_to_schema,
    read_partitions,
    read_table,
    replace_partitions,
    overwrite_date_partitions,
)


class IncompleteLoadError(RuntimeError):
    """A previous load was interrupted and must be retried with the same rows before any other load."""


@dataclass(frozen=True)
class Load:
    """Metadata for a named write: its id range and ISO dates. An empty load has `last_id == first_id - 1`.

    For an append-only load, `appended_to` names the preceding load, if any.
    """

    name: str
    first_id: int
    last_id: int
    dates: list[str]
    appended_to: str | None = None

    @property
    def rows(self) -> int:
        return self.last_id - self.first_id + 1


def is_added_by_loads(*loads: Load) -> Column:
    """Return a predicate matching rows whose id was assigned by one of the given loads."""
    return F.expr(
        " OR ".join(
            [
                "false",
                *(f"id >= {load.first_id} AND id <= {load.last_id}" for load in loads),
            ]
        )
    )


class NumberedTable:
    """A single-writer table with exactly-once appends.

    Each named load reserves its id range under `_loads` before writing and adds a commit marker on
    completion. Rerunning a committed load is a no-op. Retrying an interrupted append writes only the
    missing rows, and `read` hides the partial write until it is committed.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, date_column: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.date_column = date_column
        self._latest_marker = Location(spark, f"{path}/_loads/latest.json")

    def read(self) -> DataFrame:
        """Return the rows of all committed loads."""
        df = read_table(self.spark, self.path, self.schema)
        pending_load = self._unfinished()
        return df.filter(F.col("id") < pending_load.first_id) if pending_load else df

    def rows_of(self, *loads: Load) -> DataFrame:
        """Return the rows added by the given loads, scanning only their date partitions."""
        dates = sorted({day for load in loads for day in load.dates})
        return read_partitions(
            self.spark, self.path, self.schema, self.date_column, dates
        ).filter(is_added_by_loads(*loads))

    def latest(self) -> Load | None:
        """Return the latest load, or None if there is none or it is uncommitted."""
        return None if self._unfinished() else _read_load(self._latest_marker)

    def finished(self, load_name: str) -> Load | None:
        """Return the named load if it has been committed."""
        return _read_load(self._finished_marker(load_name))

    def started(self, load_name: str) -> Load | None:
        """Return the named load if it has reserved its ids, whether or not it is committed."""
        load = self.finished(load_name) or self._unfinished()
        return load if load and load.name == load_name else None

    def create_from(self, df: DataFrame) -> None:
        """Create the table from `df`, preserving its ids. The table must not already exist."""
        conform_to_schema(df, self.schema).write.parquet(
            self.path, partitionBy=self.date_column
        )

    def append(self, df: DataFrame, load_name: str) -> Load:
        """Append rows with a 1-based sequential `id`, offsetting the ids to follow the table's maximum."""

        def write(new_df: DataFrame, load: Load, is_retry: bool) -> None:
            if is_retry:
                new_df = new_df.join(self.rows_of(load).select("id"), "id", "left_anti")
            append_rows(new_df, self.path, self.date_column)

        return self._load(df, load_name, write, appends=True)

    def replace_dates(self, df: DataFrame, load_name: str) -> Load:
        """Like `append`, but overwrite the date partitions present in `df`. Ids are never reused."""
        return self._load(
            df,
            load_name,
            lambda new_df, *_: replace_partitions(new_df, self.path, self.date_column),
        )

    def replace_rows(
        self,
        df: DataFrame,
        load_name: str,
        dates: Iterable[date],
        survivors: Callable[[DataFrame], DataFrame],
    ) -> Load:
        """Like `append`, but filter existing rows with `survivors` in the partitions for `dates` and those in `df`."""

        def write(new_df: DataFrame, load: Load, _: bool) -> None:
            def merge_rows(existing_df: DataFrame) -> DataFrame:
                return survivors(
                    existing_df.filter(~is_added_by_loads(load))
                ).unionByName(new_df)

            overwrite_date_partitions(
                self.spark,
                self.path,
                self.schema,
                self.date_column,
                [*dates, *load.dates],
                merge_rows,
            )

        return self._load(df, load_name, write)

    def _load(
        self,
        df: DataFrame,
        load_name: str,
        write_fn: Callable[[DataFrame, Load, bool], None],
        appends: bool = False,
    ) -> Load:
        if load := self.finished(load_name):
            return load
        load, is_retry = self._reserve_ids(df, load_name, appends)
        new_df = df.withColumn("id", F.col("id") + (load.first_id - 1))
        write_fn(conform_to_schema(new_df, self.schema), load, is_retry)
        self._finished_marker(load_name).write_json(asdict(load))
        return load

    def _reserve_ids(
        self, df: DataFrame, load_name: str, appends: bool
    ) -> tuple[Load, bool]:
        """Reserve an id range. Return the load and whether a previous attempt had already reserved it."""
        counts_by_date = dict(df.groupBy(self.date_column).count().collect())
        row_count = sum(counts_by_date.values())
        dates = sorted(map(str, counts_by_date))
        if pending_load := self._unfinished():
            if (load_name, row_count, dates) != (
                pending_load.name,
                pending_load.rows,
                pending_load.dates,
            ):
                raise IncompleteLoadError(
                    f"load {pending_load.name!r} into {self.path} must be repeated first"
                )
            return pending_load, True
        latest = _read_load(self._latest_marker)
        last_id = (
            latest.last_id if latest else self.read().agg(F.max("id")).first()[0] or 0
        )
        load = Load(
            load_name,
            last_id + 1,
            last_id + row_count,
            dates,
            latest.name if latest and appends else None,
        )
        self._latest_marker.write_json(asdict(load))
        return load, False

    def _unfinished(self) -> Load | None:
        latest = _read_load(self._latest_marker)
        return (
            latest
            if latest and not self._finished_marker(latest.name).exists()
            else None
        )

    def _finished_marker(self, load_name: str) -> Location:
        return Location(
            self.spark, f"{self.path}/_loads/finished/{quote(load_name, safe='')}.json"
        )


def _read_load(marker: Location) -> Load | None:
    metadata = marker.read_json()
    return Load(**metadata) if metadata else None
