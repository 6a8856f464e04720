"""Command-line interface: `python -m rollbook <command>`. Cluster settings come from spark-submit."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from rollbook.functions.passwords import DEFAULT_COST
from rollbook.model import ARCHIVE_SCHEMA, USERS_SCHEMA
from rollbook.plans.archive import parsing
from rollbook.plans.archive.archiving import archive_files
from rollbook.plans.backfill import backfill
from rollbook.plans.daily import STEPS, TABLES, Warehouse, run_daily
from rollbook.plans.erasure import erase
from rollbook.plans.reports import audits, breakdowns, estimates, tallies
from rollbook.plans.reports.summary import write_summary
from rollbook.plans.snapshots import completeness, shapes
from rollbook.plans.snapshots.landing import FETCHED_SCHEMA, fetch_responses
from rollbook.plans.users import history, identities, models, profile
from rollbook.plans.users.loading import OnReject, UserLoader
from rollbook.session import build_session
from rollbook.sources.database import DatabaseTable
from rollbook.sources.http import WEB_SCHEMES
from rollbook.sources.scratch import scratch_scope
from rollbook.sources.storage import Location
from rollbook.sources.text_files import (
    read_flat_files,
    read_report_files,
    read_snapshot_files,
    read_snapshot_lines,
    read_url_list,
)

# Analyses available to `analyse`: name -> (source warehouse table, job to run on it).
ANALYSES = {
    "reports-by-date": ("users", tallies.reports_by_date),
    "cube": ("users", breakdowns.count_cube),
    "top-cities": ("users", breakdowns.largest_cities),
    "excluded-genders": ("users", audits.count_unexpected_genders),
    "hidden-systems": ("users", audits.count_hidden_terms),
    "ages": ("users", audits.compare_ages),
    "percentiles": ("users", estimates.estimate_percentiles),
    "frequent-agents": ("users", estimates.dominant_agents),
    "profile": ("users", profile.profile_columns),
    "history": ("users", history.user_versions),
    "changes": ("users", history.compare_days),
    "people": ("users", identities.group_people),
    "weights": ("users", models.predict_weights),
    "segments": ("users", models.assign_segments),
    "rejections": ("raw", completeness.count_rejections),
    "missed-days": ("raw", completeness.find_missed_days),
    "coverage": ("raw", completeness.measure_coverage),
    "missing-pages": ("raw", completeness.find_page_gaps),
    "paths": ("raw", shapes.describe_paths),
    "drift": ("raw", shapes.find_drift),
    "archived-reports": ("summary", parsing.check_reports),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its status message."""
    options = _build_parser().parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        print(options.run(Warehouse(spark, options.warehouse), options))


def _load_responses(
    warehouse: Warehouse, options: Namespace, after_id: int | None = None
) -> DataFrame:
    if options.responses:
        return warehouse.spark.read.schema(FETCHED_SCHEMA).parquet(options.responses)
    urls = read_url_list(warehouse.spark, options.urls)
    return fetch_responses(urls, options.date, options.schemes, options.tasks, after_id)


def _run_daily_command(warehouse: Warehouse, options: Namespace) -> str:
    executed_steps = run_daily(
        _load_responses(warehouse, options),
        warehouse.folder,
        options.date,
        options.cost,
        until=options.until,
        on_reject=OnReject(options.on_reject),
        reland=options.reland,
        strict_header=options.strict_header,
    )
    return f"{options.date}: ran {', '.join(executed_steps) or 'nothing, as all steps were done'}"


def _run_backfill_command(warehouse: Warehouse, options: Namespace) -> str:
    (last_id,) = warehouse.landed([options.date]).selectExpr("max(response_id)").first()
    load = backfill(
        _load_responses(warehouse, options, last_id),
        warehouse,
        options.name,
        options.cost,
    )
    return f"load {load.name} holds {load.rows} users"


def _load(warehouse: Warehouse, options: Namespace) -> str:
    loader = UserLoader(
        warehouse.users, warehouse.quarantine, options.cost, OnReject(options.on_reject)
    )
    read = read_snapshot_lines if options.json_lines else read_snapshot_files
    write = loader.replace_dates if options.replace_dates else loader.append
    load = write(read(warehouse.spark, options.folder), options.name)
    return f"load {load.name} holds {load.rows} users"


def _run_report_command(warehouse: Warehouse, options: Namespace) -> str:
    lines = write_summary(warehouse.users.read(), warehouse.reports, options.date)
    return f"wrote {lines.count()} lines to {warehouse.reports}"


def _run_archive_command(warehouse: Warehouse, options: Namespace) -> str:
    load = archive_files(
        read_report_files(warehouse.spark, options.folder),
        warehouse.archive,
        options.name,
    )
    return f"load {load.name} holds {load.rows} lines"


def _run_adopt_command(warehouse: Warehouse, options: Namespace) -> str:
    warehouse.adopt(
        *(
            DatabaseTable(options.url, name).read(warehouse.spark)
            for name in ("users", "summary")
        )
    )
    return f"adopted {warehouse.users.read().count()} users and {warehouse.archive.read().count()} lines"


def _run_mirror_command(warehouse: Warehouse, options: Namespace) -> str:
    targets = [
        (
            DatabaseTable(options.url, "users"),
            warehouse.users.read().select(*USERS_SCHEMA.names),
        ),
        (
            DatabaseTable(options.url, "summary"),
            warehouse.archive.read().select(*ARCHIVE_SCHEMA.names),
        ),
    ]
    for table, df in targets:
        if table.has_other_rows(df):
            raise SystemExit(
                f"the table {table.name} has rows that the warehouse has not; mirror into a new database"
            )
    for table, df in targets:
        table.append(df)
    return "the database has all rows"


def _run_erase_command(warehouse: Warehouse, options: Namespace) -> str:
    tables = {
        "stored_users": warehouse.table("users"),
        "api_responses": warehouse.table("raw"),
    }
    if Location(warehouse.spark, warehouse.flat).exists():
        tables["flat_files"] = read_flat_files(warehouse.spark, warehouse.flat)
    ids = warehouse.spark.read.csv(options.ids, "users_id long", mode="FAILFAST")
    totals = (
        erase(tables, ids, options.output)
        .selectExpr("sum(erased)", "sum(unchecked)")
        .first()
    )
    return f"the copies in {options.output} lack {totals[0] or 0} records; {totals[1] or 0} could not be checked"


def _run_analyse_command(warehouse: Warehouse, options: Namespace) -> str:
    table, job = ANALYSES[options.analysis]
    return _output_result(job(warehouse.table(table)), options.output)


def _run_sql_command(warehouse: Warehouse, options: Namespace) -> str:
    for name in TABLES:
        warehouse.table(name).createOrReplaceTempView(name)
    return _output_result(warehouse.spark.sql(options.statement), options.output)


def _output_result(result: DataFrame, output_path: str | None) -> str:
    if not output_path:
        result.show(truncate=False)
        return "pass --output to write all rows"
    result.write.parquet(output_path)
    return f"wrote {output_path}"


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rollbook", description="Load user snapshots and report on them."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Warehouse, Namespace], str], description: str
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        command_parser.set_defaults(run=handler)
        command_parser.add_argument(
            "--warehouse", required=True, help="the folder that holds all outputs"
        )
        return command_parser

    daily_parser = add_command(
        "daily", _run_daily_command, "land, export, load, report and archive one day"
    )
    daily_parser.add_argument(
        "--until", choices=STEPS, default=STEPS[-1], help="the last step to run"
    )
    daily_parser.add_argument(
        "--reland",
        action="store_true",
        help="start the day over, if it has stored no user",
    )
    daily_parser.add_argument(
        "--strict-header",
        action="store_true",
        help="fail on a path that a page's first record lacks",
    )

    backfill_parser = add_command(
        "backfill",
        _run_backfill_command,
        "merge late or refetched pages into days that are loaded already",
    )
    backfill_parser.add_argument(
        "--name", required=True, help="names this load; a name is only ever loaded once"
    )

    today = datetime.now(timezone.utc).date()
    for subparser in (daily_parser, backfill_parser):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--urls",
            help="a text file with one URL to fetch per line, in the order to load them",
        )
        source_group.add_argument(
            "--responses", help="a Parquet table of responses that were fetched already"
        )
        subparser.add_argument(
            "--date",
            type=date.fromisoformat,
            default=today,
            help="the load date, or today in UTC",
        )
        subparser.add_argument(
            "--schemes", nargs="+", default=WEB_SCHEMES, help="the URL schemes to allow"
        )
        subparser.add_argument(
            "--tasks",
            type=int,
            help="how many tasks fetch (default: one per shuffle partition)",
        )

    erase_parser = add_command(
        "erase",
        _run_erase_command,
        "copy the users, raw pages and flat files without some users' records",
    )
    erase_parser.add_argument("ids", help="a text file with one user id per line")
    erase_parser.add_argument(
        "--output", required=True, help="a new folder for the copies"
    )

    load_parser = add_command(
        "load", _load, "load a folder of data_<date>.json files into the users table"
    )
    load_parser.add_argument(
        "--json-lines",
        action="store_true",
        help="read data_<date>.jsonl, one document per line",
    )
    load_parser.add_argument(
        "--replace-dates",
        action="store_true",
        help="replace the stored rows of the files' dates",
    )

    report_parser = add_command(
        "report",
        _run_report_command,
        "write summary_<date>.csv for the users table as it stands",
    )
    report_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the date in the name (default: the latest load's)",
    )

    archive_parser = add_command(
        "archive",
        _run_archive_command,
        "append a folder of summary_<date>.csv files to the archive",
    )
    adopt_parser = add_command(
        "adopt",
        _run_adopt_command,
        "start a warehouse from the tables users and summary of a database",
    )
    mirror_parser = add_command(
        "mirror",
        _run_mirror_command,
        "append the rows that a database's tables users and summary lack",
    )

    analyse_parser = add_command(
        "analyse", _run_analyse_command, "run one of the analyses on the warehouse"
    )
    analyse_parser.add_argument("analysis", choices=ANALYSES)
    sql_parser = add_command(
        "sql", _run_sql_command, f"run Spark SQL on the tables {', '.join(TABLES)}"
    )
    sql_parser.add_argument("statement")

    for subparser in (daily_parser, backfill_parser, load_parser):
        subparser.add_argument(
            "--cost",
            type=int,
            default=DEFAULT_COST,
            help="the bcrypt cost (default: %(default)s)",
        )
    for subparser in (daily_parser, load_parser):
        subparser.add_argument(
            "--on-reject",
            choices=[policy.value for policy in OnReject],
            default=OnReject.SKIP_RECORD.value,
            help="what an incomplete record costs (default: %(default)s)",
        )
    for subparser in (load_parser, archive_parser):
        subparser.add_argument("folder", help="where the files are")
        subparser.add_argument(
            "--name",
            required=True,
            help="names this load; a name is only ever loaded once",
        )
    for subparser in (adopt_parser, mirror_parser):
        subparser.add_argument(
            "url",
            help="the database's JDBC URL; its JDBC library must be on Spark's class path",
        )
    for subparser in (analyse_parser, sql_parser):
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet (default: print some rows)",
        )
    return parser
