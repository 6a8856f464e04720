"""Streaming tests that stop each query after every input batch, restart it from its checkpoint and replay the batch."""

import os
import time
from datetime import datetime

import pytest

from rollbook.functions.passwords import DEMO_COST
from rollbook.model import DELIVERIES_SCHEMA, RESPONSES_SCHEMA, USERS_SCHEMA
from rollbook.plans.archive.archiving import archive_table
from rollbook.plans.reports.live import LiveReports
from rollbook.plans.reports.tallies import build_all_reports
from rollbook.plans.snapshots import landing
from rollbook.plans.snapshots.quarantine import read_quarantine
from rollbook.plans.users.current import CurrentUsersTable
from rollbook.plans.users.loading import UserLoader, get_users_table
from rollbook.sources.tables import read_users
from rollbook.sources.text_files import read_report_files
from rollbook.streaming.batches import read_table_stream
from rollbook.streaming.health import read_health, start_monitoring
from rollbook.streaming.reports import start_archiving, start_reporting
from rollbook.streaming.users import start_deduplicating, start_loading, start_merging
from tests.support.compare import assert_rows_equal, read_parquet_as_text, table
from tests.support.made_up import (
    PASSWORD,
    day,
    make_delivery,
    make_document,
    make_df,
    record,
    make_response,
    make_user,
    write_parquet_file,
)


def run_and_replay_last_batch(start_query, checkpoint):
    """Run a query to completion, delete its last commit file to simulate a crash, then restart it."""
    start_query(str(checkpoint)).awaitTermination()
    last_commit = max(
        checkpoint.glob("commits/[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    start_query(str(checkpoint)).awaitTermination()
    assert last_commit.exists()


@pytest.fixture
def deliver(spark, tmp_path):
    def process_batches(schema, start_query, *batches):
        for n, rows in enumerate(batches):
            write_parquet_file(tmp_path / f"in/{n}.parquet", rows, schema)
            # Backdate each file to a month before the previous one to simulate a restore from backup.
            os.utime(tmp_path / f"in/{n}.parquet", (0, time.time() - n * 30 * 86_400))
            run_and_replay_last_batch(
                lambda path: start_query(
                    read_table_stream(spark, f"{tmp_path}/in", schema), path
                ),
                tmp_path / "checkpoint",
            )

    return process_batches


def test_loading(spark, tmp_path, deliver):
    loader = UserLoader(
        get_users_table(spark, f"{tmp_path}/users"), f"{tmp_path}/rejects", DEMO_COST
    )
    loader.table.create_from(make_df(spark, [make_user(0, users_id=9)], USERS_SCHEMA))
    reports = LiveReports(spark, f"{tmp_path}/reports")
    deliver(
        RESPONSES_SCHEMA,
        lambda stream, checkpoint: start_loading(stream, loader, reports, checkpoint),
        [
            make_response(
                5, make_document(record(id=1), {}, record(id=2, gender="male")), on=1
            )
        ],
        [make_response(4, None)],
        [make_response(3, make_document(record(id=1)))],
    )
    users = loader.table.read()
    expected = [(0, 9, day(0)), (1, 1, day(1)), (2, 2, day(1)), (3, 1, day(0))]
    assert_rows_equal(users.select("id", "users_id", "date_insertion"), expected)
    assert_rows_equal(
        read_quarantine(spark, loader.quarantine).select("response_id", "pos"),
        [(5, 1), (4, None)],
    )
    assert_rows_equal(reports.read(), build_all_reports(users).collect())


def test_loading_counts_external_writes_between_batches(spark, tmp_path):
    loader = UserLoader(
        get_users_table(spark, f"{tmp_path}/users"), f"{tmp_path}/rejects", DEMO_COST
    )
    reports = LiveReports(spark, f"{tmp_path}/reports")

    def ingest_file(name):
        write_parquet_file(
            tmp_path / f"in/{name}.parquet",
            [make_response(1, make_document(record()))],
            RESPONSES_SCHEMA,
        )
        stream = read_table_stream(spark, f"{tmp_path}/in", RESPONSES_SCHEMA)
        start_loading(
            stream, loader, reports, f"{tmp_path}/checkpoint"
        ).awaitTermination()

    ingest_file("first")
    loader.table.replace_dates(
        make_df(spark, [make_user(1, gender="other"), make_user(2)], USERS_SCHEMA),
        "backfill",
    )
    ingest_file("second")
    assert loader.table.read().count() == 3
    assert_rows_equal(reports.read(), build_all_reports(loader.table.read()).collect())


def test_reporting(spark, odd_dir, tmp_path, deliver):
    reports = LiveReports(spark, f"{tmp_path}/reports")
    assert_rows_equal(
        reports.read().select("report", "total"), [("total", 0), *[("gender", 0)] * 3]
    )
    rows = table(odd_dir, "stored_users")
    deliver(
        USERS_SCHEMA,
        lambda stream, checkpoint: start_reporting(stream, reports, checkpoint),
        rows[::2],
        rows[1::2],
    )
    assert_rows_equal(
        reports.read(), build_all_reports(read_users(spark, odd_dir)).collect()
    )


def test_active_query_processes_appends_to_users_table(spark, tmp_path):
    users = get_users_table(spark, f"{tmp_path}/users")
    reports = LiveReports(spark, f"{tmp_path}/reports")
    users.create_from(make_df(spark, [make_user(1)], USERS_SCHEMA))
    stream = read_table_stream(spark, users.path, USERS_SCHEMA)
    query = start_reporting(
        stream, reports, f"{tmp_path}/checkpoint", "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        users.append(
            make_df(spark, [make_user(1, on=1), make_user(2, on=1)], USERS_SCHEMA),
            "next",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(reports.read().filter("report = 'total'").select("total"), [(3,)])


def test_merging(spark, tmp_path, deliver):
    current_users = CurrentUsersTable(spark, f"{tmp_path}/current")
    latest_record = make_delivery(2, on=3, role="admin")
    deliver(
        DELIVERIES_SCHEMA,
        lambda stream, checkpoint: start_merging(stream, current_users, checkpoint),
        [
            latest_record,
            make_delivery(1, on=3, role="tied"),
            make_delivery(7, users_id=0, role="guest"),
        ],
        [
            latest_record,
            make_delivery(9, role="late"),
            make_delivery(8, users_id=None),
            make_delivery(10, users_id=0, hours=9),
        ],
    )
    assert_rows_equal(
        current_users.read().select(
            "users_id", "record_id", "users_role", "first_fetched_at"
        ),
        [
            (1, 2, "admin", datetime(2025, 2, 27, 8)),
            (0, 10, None, datetime(2025, 2, 27, 8)),
        ],
    )


def test_deduplicating(spark, tmp_path, deliver):
    null_person_record = {**make_delivery(3, users_id=None, on=-90), "person": None}
    deliver(
        DELIVERIES_SCHEMA,
        lambda stream, checkpoint: start_deduplicating(
            stream, f"{tmp_path}/out", checkpoint
        ),
        [make_delivery(1), make_delivery(1)],
        [make_delivery(2, on=400)],
        [make_delivery(1), null_person_record, make_delivery(4)],
    )
    written = spark.read.parquet(f"{tmp_path}/out").selectExpr(
        "record_id", "person IS NULL"
    )
    assert_rows_equal(written, [(1, False), (2, False), (3, True), (4, False)])
    assert PASSWORD not in read_parquet_as_text(tmp_path / "out")


def test_monitoring(spark, tmp_path, deliver):
    deliver(
        RESPONSES_SCHEMA,
        lambda stream, checkpoint: start_monitoring(
            stream, f"{tmp_path}/out", checkpoint
        ),
        [
            make_response(1, make_document(1, 2)),
            make_response(2, None, hours=9),
            make_response(3, make_document(), hours=24 * 30),
        ],
        [make_response(4, make_document(1), hours=8.999)],
    )
    assert_rows_equal(
        read_health(spark, f"{tmp_path}/out"),
        [
            (datetime(2025, 2, 27, 8), 2, 2, 0, 3, 0),
            (datetime(2025, 2, 27, 9), 1, 0, 1, 0, 0),
            (datetime(2025, 3, 29, 0), 1, 0, 1, 0, 1),
        ],
    )


def test_monitoring_starts_on_empty_raw_store(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    stream = read_table_stream(spark, f"{tmp_path}/raw", RESPONSES_SCHEMA)
    query = start_monitoring(
        stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        landing.land(
            make_df(spark, [make_response(1, make_document(1))], RESPONSES_SCHEMA),
            f"{tmp_path}/raw",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        read_health(spark, f"{tmp_path}/out"),
        [(datetime(2025, 2, 27, 8), 1, 1, 0, 1, 0)],
    )


def test_archiving(spark, tmp_path):
    archive = archive_table(spark, f"{tmp_path}/archive")

    def ingest_file(folder, name, content):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / name).write_bytes(content)
        stream = read_report_files(spark, f"{tmp_path}/{folder}", streaming=True)
        run_and_replay_last_batch(
            lambda checkpoint: start_archiving(stream, archive, checkpoint),
            tmp_path / f"{folder}-checkpoint",
        )

    ingest_file("in", "summary_2025-03-01_9.csv", b"a\r\n\r\n")
    ingest_file("in", "summary_2025-02-27_1.csv", b"a\r\n\r\n")
    # A new query's batch IDs restart at zero, which must not be mistaken for a replay.
    ingest_file("other", "summary_2025-02-27_2.csv", b"b")
    assert_rows_equal(
        archive.read().select("id", "file_id", "line_no", "registers"),
        [(1, 9, 1, "a"), (2, 9, 2, ""), (3, 1, 1, "a"), (4, 1, 2, ""), (5, 2, 1, "b")],
    )
