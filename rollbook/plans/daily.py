"""The daily job: land the responses, export flat CSV, load users, write the report and archive it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.passwords import DEFAULT_COST, DEMO_COST
from rollbook.model import DATE, INT, LONG, TEXT, schema
from rollbook.operators.groups import collect_distinct_dates
from rollbook.plans.archive.archiving import archive_table
from rollbook.plans.exchange.flat_export import export_flat
from rollbook.plans.reports.live import LiveReports
from rollbook.plans.reports.summary import section_headers, write_summary_from_counts
from rollbook.plans.snapshots.landing import (
    FETCH_FAILED,
    PAGE_KEYS,
    RAW_STORE_SCHEMA,
    land,
    parse_responses,
)
from rollbook.plans.snapshots.quarantine import read_quarantine, write_quarantine
from rollbook.plans.users.loading import (
    OnReject,
    UserLoader,
    summarize_users_by_response,
    get_users_table,
)
from rollbook.rules import STANDARD_RULES, ReportRules
from rollbook.session import run_concurrently
from rollbook.sources.numbered_table import NumberedTable, is_added_by_loads
from rollbook.sources.scratch import Scratch, scratch_scope
from rollbook.sources.storage import Location, NewFolder
from rollbook.sources.tables import (
    read_input,
    read_partitions,
    read_table,
    read_users,
    replace_partitions,
    repartition_small_input,
)

STEPS = ("land", "export", "load", "report", "archive")
# The names under which a warehouse's tables are queried. The archive of report lines is "summary".
TABLES = ("raw", "quarantine", "users", "summary")
REPORT_LINES_SCHEMA = schema(line_no=LONG, section=INT, line=TEXT, run_date=DATE)


class LandingError(RuntimeError):
    """A run has no responses to land, or it is too late to land them again."""


class Warehouse:
    """The outputs of the daily job, all below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.raw = f"{folder}/raw"
        self.flat = f"{folder}/flat"
        self.quarantine = f"{folder}/quarantine"
        self.reports = f"{folder}/reports"
        self.report_lines = f"{folder}/report_lines"
        self.tallies = f"{folder}/tallies"
        self.users = get_users_table(spark, f"{folder}/users", traced=True)
        self.archive = archive_table(spark, f"{folder}/archive")

    def table(self, name: str) -> DataFrame:
        """One of the `TABLES`. Exports and loads each quarantine their own rejects; `load` tells whose they are."""
        readers = {
            "raw": lambda: read_table(self.spark, self.raw, RAW_STORE_SCHEMA),
            "quarantine": lambda: read_quarantine(self.spark, self.quarantine),
            "users": self.users.read,
            "summary": self.archive.read,
        }
        return readers[name]()

    def landed(self, dates: Sequence[date]) -> DataFrame:
        """The raw store's pages of some dates."""
        return read_partitions(
            self.spark, self.raw, RAW_STORE_SCHEMA, "load_date", dates
        )

    def attempts(self, day: date) -> list[str]:
        """A name for each time that the run of a date was started over, and last for its current attempt."""
        return self._attempts_marker(day).read_json() or [str(day)]

    def add_attempt(self, day: date) -> None:
        """Give the run of a date a new name, under which none of its steps has been done."""
        earlier = self.attempts(day)
        self._attempts_marker(day).write_json([*earlier, f"{day}-{len(earlier) + 1}"])

    def _attempts_marker(self, day: date) -> Location:
        return Location(self.spark, f"{self.folder}/_runs/{day}/attempts")

    def adopt(self, users: DataFrame, archive: DataFrame) -> None:
        """Start a new warehouse with an existing users table and archive. Neither appears unless both were copied."""
        targets = [
            Location(self.spark, table.path) for table in (self.users, self.archive)
        ]
        if any(target.exists() for target in targets):
            raise FileExistsError(f"{self.folder} has tables already")
        with NewFolder(self.spark, self.folder, "adopting") as work:
            copy = Warehouse(self.spark, work.path)
            run_concurrently(
                self.spark,
                lambda: copy.users.create_from(users),
                lambda: copy.archive.create_from(archive),
            )
            for table, target in zip((copy.users, copy.archive), targets):
                Location(self.spark, table.path).move_to(target)


def run_daily(
    responses: DataFrame,
    folder: str,
    run_date: date,
    cost: int = DEFAULT_COST,
    until: str = STEPS[-1],
    on_reject: OnReject = OnReject.SKIP_RECORD,
    rules: ReportRules = STANDARD_RULES,
    reland: bool = False,
    strict_header: bool = False,
) -> list[str]:
    """Run the job for the responses of one load date, up to the step `until`; return the steps that ran.

    Each step reads only what earlier steps wrote, can be repeated, and leaves a marker when it is
    done. Calling this again therefore resumes after a failure and does nothing after a success.
    `reland` starts over with the given responses instead, as long as the run has stored no user, as
    after an outage. Its new report then takes the place of the archived one, and its failed fetches
    stay in the quarantine. With `strict_header`, a path that a document's first record lacks fails the export.
    """
    run = _DailyRun(
        responses,
        Warehouse(responses.sparkSession, folder),
        run_date,
        cost,
        on_reject,
        rules,
        strict_header,
    )
    if reland:
        run.start_over()
    pending = [
        step
        for step in STEPS[: STEPS.index(until) + 1]
        if run.marker(step).read_json() != "done"
    ]

    def take(*steps: Callable[[], None]) -> None:
        for step in steps:
            if step.__name__ in pending:
                step()
                run.marker(step.__name__).write_json("done")

    take(run.land)
    run_concurrently(
        run.spark,
        lambda: take(run.export),
        lambda: take(run.load, run.report, run.archive),
    )
    return pending


def _load_name(attempt: str) -> str:
    return f"daily-{attempt}"


@dataclass(frozen=True)
class _DailyRun:
    """One date's run, with a method for each of the `STEPS`."""

    responses: DataFrame
    warehouse: Warehouse
    day: date
    cost: int
    on_reject: OnReject
    rules: ReportRules
    strict_header: bool

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def attempt(self) -> str:
        return self.warehouse.attempts(self.day)[-1]

    def marker(self, step: str) -> Location:
        return Location(
            self.spark, f"{self.warehouse.folder}/_runs/{self.attempt}/{step}"
        )

    def start_over(self) -> None:
        self._require_no_users()
        # An append that was cut off would block its table for the next attempt, so it is finished first.
        for table, step in (
            (self.warehouse.users, self.load),
            (self.warehouse.archive, self.archive),
        ):
            if table.started(_load_name(self.attempt)):
                step()
        self.warehouse.add_attempt(self.day)

    def land(self) -> None:
        if Location(self.spark, self._raw_folder).exists():
            self._require_no_users()
        land(self.responses.filter(F.col("load_date") == self.day), self.warehouse.raw)
        if not Location(self.spark, self._raw_folder).exists():
            raise LandingError(f"there are no responses for {self.day} yet")
        failed = (
            self.warehouse.landed([self.day])
            .filter("error IS NOT NULL")
            .withColumn("reason", F.lit(FETCH_FAILED))
        )
        write_quarantine(failed, self.warehouse.quarantine, f"fetch-{self.attempt}")

    def export(self) -> None:
        folders = self.warehouse.flat, self.warehouse.quarantine
        export_flat(
            self._received(), *folders, f"export-{self.day}", strict=self.strict_header
        )

    def load(self) -> None:
        loader = UserLoader(
            self.warehouse.users, self.warehouse.quarantine, self.cost, self.on_reject
        )
        loader.append(self._received(), _load_name(self.attempt))

    def report(self) -> None:
        reports = LiveReports(self.spark, self.warehouse.tallies, self.rules)
        reports.refresh(self.warehouse.users)
        with scratch_scope(self.spark):
            lines = write_summary_from_counts(
                reports.tallies(), self.warehouse.reports, self.day, self.rules
            )
            replace_partitions(
                lines.withColumn("run_date", F.lit(self.day)),
                self.warehouse.report_lines,
                "run_date",
            )

    def archive(self) -> None:
        archive = self.warehouse.archive
        lines = read_partitions(
            self.spark,
            self.warehouse.report_lines,
            REPORT_LINES_SCHEMA,
            "run_date",
            [self.day],
        )
        rows = lines.selectExpr(
            "line_no AS id", "line AS registers", "run_date AS date_insert", "line_no"
        )
        *earlier, name = map(_load_name, self.warehouse.attempts(self.day))
        if outdated := list(filter(None, map(archive.finished, earlier))):
            archive.replace_rows(
                rows,
                name,
                [self.day],
                lambda stored: stored.filter(~is_added_by_loads(*outdated)),
            )
        else:
            archive.append(rows, name)

    def _received(self) -> DataFrame:
        return repartition_small_input(
            self.warehouse.landed([self.day]).filter("error IS NULL"),
            self._raw_folder,
            "response_id",
        )

    def _require_no_users(self) -> None:
        """Landing anew would double the users that this run or a backfill has loaded from the day's pages."""
        load = self.warehouse.users.started(_load_name(self.attempt))
        stored = summarize_users_by_response(
            self.warehouse.users.read().filter(F.col("date_insertion") == self.day)
        )
        traced = stored.join(
            self.warehouse.landed([self.day]), ["load_date", "response_id"], "left_semi"
        )
        if (load and load.rows) or not traced.isEmpty():
            raise LandingError(
                f"{self.day} has stored users already; backfill its missing pages instead"
            )

    @property
    def _raw_folder(self) -> str:
        return f"{self.warehouse.raw}/load_date={self.day}"


def describe_runs(warehouse: Warehouse, dates: Sequence[date]) -> DataFrame:
    """What the runs of the given dates left in the warehouse, one row for each."""
    users = _read_run_rows(warehouse, warehouse.users, dates).selectExpr(
        "date_insertion AS load_date", "id"
    )
    return (
        warehouse.landed(dates)
        .select("load_date", "response_id")
        .unionByName(users, allowMissingColumns=True)
        .groupBy("load_date")
        .agg(
            F.count("response_id").alias("landed"),
            F.count("id").alias("users_added"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .join(_read_archived_reports(warehouse, dates), "load_date", "left")
        .selectExpr(
            "* EXCEPT (reports_archived)",
            "coalesce(reports_archived, 0) AS reports_archived",
        )
    )


def describe_pages(warehouse: Warehouse, dates: Sequence[date]) -> DataFrame:
    """What became of each page of the given dates: its status, failed fetches and users, and its day's report."""
    failures = warehouse.table("quarantine").filter(F.col("reason") == FETCH_FAILED)
    users = summarize_users_by_response(
        warehouse.users.read().filter(F.col("date_insertion").isin(dates))
    )
    landed = warehouse.landed(dates)
    response = ["load_date", "response_id"]
    # A page that gave users is 'ok', so only the others are parsed again.
    loaded = landed.join(users, response, "left_semi").selectExpr(
        *PAGE_KEYS, "response_id", "'ok' AS status"
    )
    others = parse_responses(landed.join(users, response, "left_anti")).select(
        loaded.columns
    )
    return (
        loaded.union(others)
        .join(
            failures.groupBy(PAGE_KEYS).agg(F.count("*").alias("failed_fetches")),
            PAGE_KEYS,
            "left",
        )
        .join(users.withColumnRenamed("users", "users_added"), response, "left")
        .join(_read_archived_reports(warehouse, dates), "load_date", "left")
        .fillna(0, ["failed_fetches", "users_added", "reports_archived"])
        .drop("response_id")
    )


def _read_archived_reports(warehouse: Warehouse, dates: Sequence[date]) -> DataFrame:
    """One row per date, which makes it small enough to broadcast."""
    lines = _read_run_rows(warehouse, warehouse.archive, dates)
    reports = lines.groupBy(F.col("date_insert").alias("load_date")).agg(
        F.count_if(F.col("registers") == section_headers()["total"]).alias(
            "reports_archived"
        ),
        F.expr("max(IF(line_no = 2, bigint(registers), NULL))").alias("registers"),
    )
    return F.broadcast(reports)


def _read_run_rows(
    warehouse: Warehouse, table: NumberedTable, dates: Sequence[date]
) -> DataFrame:
    """The rows that a table holds from any attempt at the runs of these dates."""
    names = (
        _load_name(attempt) for day in dates for attempt in warehouse.attempts(day)
    )
    return table.rows_of(*filter(None, map(table.finished, names)))


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse in a scratch folder, with copies of a data folder's users table and archive."""
    warehouse = Warehouse(spark, Scratch(spark, "warehouse").path)
    warehouse.adopt(
        read_users(spark, data_dir), read_input(spark, data_dir, "summary_lines")
    )
    return warehouse


def daily_run(spark: SparkSession, data_dir: str, cost: int = DEMO_COST) -> DataFrame:
    """Run the daily job for each load date, on copies of the tables, and return the new archive rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    responses = read_input(spark, data_dir, "api_responses")
    dates = collect_distinct_dates(responses, "load_date")
    for day in dates:
        run_daily(responses, warehouse.folder, day, cost)
    return _read_run_rows(warehouse, warehouse.archive, dates).drop("file_id")


def daily_run_restart(
    spark: SparkSession, data_dir: str, cost: int = DEMO_COST
) -> DataFrame:
    """Rehearse a recovery: stop the first run before it archives, restart it, and repeat the last run.

    Returns what each run left in the warehouse, which must be the same as without the disturbances.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    responses = read_input(spark, data_dir, "api_responses")
    dates = collect_distinct_dates(responses, "load_date")
    if dates:
        run_daily(responses, warehouse.folder, dates[0], cost, until="load")
    for day in dates + dates[-1:]:
        run_daily(responses, warehouse.folder, day, cost)
    return describe_runs(warehouse, dates)
