"""Tests for the daily job, failure recovery and the CLI."""

import shlex

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rollbook import cli
from rollbook.functions.passwords import DEMO_COST
from rollbook.model import ARCHIVE_SCHEMA, RESPONSES_SCHEMA, USERS_SCHEMA
from rollbook.plans.daily import (
    STEPS,
    LandingError,
    Warehouse,
    daily_run,
    describe_pages,
    run_daily,
)
from rollbook.plans.exchange.flat_export import UnknownColumnError
from rollbook.plans.snapshots.landing import fetch_responses, parse_responses
from rollbook.plans.snapshots.quarantine import read_quarantine
from rollbook.plans.users.loading import OnReject, RejectedInputError
from rollbook.rules import ReportRules
from rollbook.sources.scratch import get_scratch_root
from rollbook.sources.storage import Location
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, table
from tests.support.made_up import (
    day,
    make_document,
    make_df,
    record,
    make_response,
    make_user,
)


def test_archives_report_for_each_load_date(spark, odd_dir):
    users, landed = table(odd_dir, "stored_users"), by_hand.landed(
        table(odd_dir, "api_responses")
    )
    lines = []
    for load_date in sorted({row["load_date"] for row in landed}):
        users += by_hand.expected_loaded_users(
            [row for row in landed if row["load_date"] == load_date]
        )
        lines += [
            (line, load_date, n)
            for n, (_, line) in enumerate(by_hand.expected_summary(users), 1)
        ]
    last_id = max(row["id"] for row in table(odd_dir, "summary_lines"))
    assert_rows_equal(
        daily_run(spark, odd_dir),
        [(n, *line) for n, line in enumerate(lines, last_id + 1)],
    )


def test_run_recovers_from_crash_before_each_marker_write(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.adopt(
        make_df(spark, [make_user(40)], USERS_SCHEMA),
        make_df(spark, [(9, "older", day(0))], ARCHIVE_SCHEMA),
    )
    responses = make_df(
        spark,
        [make_response(1, make_document(record(id=5), {"id": 6}, record(id=7)))],
        RESPONSES_SCHEMA,
    )
    scratch_before = Location(spark, get_scratch_root(spark)).names()
    write_marker = Location.write_json
    attempted_paths = set()

    def fail_first_write(marker, value):
        if marker.path not in attempted_paths:
            attempted_paths.add(marker.path)
            raise InterruptedError(marker.path)
        write_marker(marker, value)

    monkeypatch.setattr(Location, "write_json", fail_first_write)
    # The five steps and the aggregate counts write one marker each, and the two appends write two more each.
    while len(attempted_paths) < 10:
        with pytest.raises(InterruptedError):
            run_daily(responses, str(tmp_path), day(0), DEMO_COST)
    assert run_daily(responses, str(tmp_path), day(0), DEMO_COST) == ["archive"]
    assert run_daily(responses, str(tmp_path), day(0), DEMO_COST) == []

    assert_rows_equal(
        warehouse.users.read().select("id", "users_id"), [(40, 1), (41, 5), (42, 7)]
    )
    assert_rows_equal(
        read_quarantine(spark, warehouse.quarantine).select("pos"), [(1,)]
    )
    assert_rows_equal(
        spark.read.csv(f"{warehouse.flat}/ETL_{day(0)}", header=True).select("id"),
        [("5",), ("6",), ("7",)],
    )
    report = (tmp_path / f"reports/summary_{day(0)}.csv").read_text().splitlines()
    assert report[:2] == ["registers", "3"]
    assert_rows_equal(
        warehouse.archive.read().select("id", "registers"),
        enumerate(["older", *report], 9),
    )
    assert Location(spark, get_scratch_root(spark)).names() == scratch_before


def test_run_can_be_retried_after_missing_or_rejected_input(spark, tmp_path):
    def run_with_responses(*responses, **options):
        responses = make_df(spark, responses, RESPONSES_SCHEMA)
        return run_daily(
            responses,
            str(tmp_path),
            day(0),
            DEMO_COST,
            on_reject=OnReject.FAIL,
            **options,
        )

    with pytest.raises(LandingError, match="no responses"):
        run_with_responses()
    with pytest.raises(RejectedInputError):
        run_with_responses(make_response(1, None))
    assert not (tmp_path / "reports").exists()
    valid_response = make_response(1, make_document(record()))
    assert run_with_responses(
        valid_response, reland=True, rules=ReportRules(system_fallback="Unknown")
    ) == list(STEPS)
    assert "Unknown,1\n" in (tmp_path / f"reports/summary_{day(0)}.csv").read_text()
    with pytest.raises(LandingError, match="stored users already"):
        run_with_responses(valid_response, reland=True)


def test_rerun_after_outage_archives_one_report_and_preserves_url_order(
    spark, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    warehouse.adopt(
        make_df(spark, [make_user(40)], USERS_SCHEMA),
        make_df(spark, [(9, "older", day(0))], ARCHIVE_SCHEMA),
    )
    page_z, page_a, missing_page = (
        tmp_path / name for name in ("z.json", "a.json", "gone.json")
    )
    urls = make_df(
        spark,
        enumerate(page.as_uri() for page in (page_z, page_a, missing_page, page_z)),
        "position int, source_url string",
    )
    responses = fetch_responses(urls, day(0), schemes=["file"])
    assert run_daily(responses, warehouse.folder, day(0), DEMO_COST) == list(STEPS)
    page_z.write_text(make_document(record(), record(readings=[0] * 10_001)))
    page_a.write_text(make_document(record()))
    assert run_daily(
        responses, warehouse.folder, day(0), DEMO_COST, reland=True
    ) == list(STEPS)

    outcomes = [
        (page_z, "ok", 1, 2, 41, 42),
        (page_a, "ok", 1, 1, 43, 43),
        (missing_page, "fetch_failed", 2, 0, None, None),
    ]
    assert_rows_equal(
        describe_pages(warehouse, [day(0)]),
        [(day(0), page.as_uri(), *rest, 1, 4) for page, *rest in outcomes],
    )
    assert (
        warehouse.table("quarantine").filter("error LIKE '%No such file%'").count() == 4
    )
    report = (tmp_path / f"out/reports/summary_{day(0)}.csv").read_text().splitlines()
    assert [row.registers for row in sorted(warehouse.archive.read().collect())] == [
        "older",
        *report,
    ]


def test_describe_pages_parses_only_pages_without_loaded_users(
    spark, tmp_path, monkeypatch
):
    bodies = {
        "good": make_document(record()),
        "incomplete": make_document({}),
        None: "<html>",
    }
    pages = [
        {**make_response(n, body), "source_url": url}
        for n, (url, body) in enumerate(bodies.items())
    ]
    run_daily(
        make_df(spark, pages, RESPONSES_SCHEMA),
        str(tmp_path),
        day(0),
        DEMO_COST,
        until="load",
    )
    parser_inputs = []
    monkeypatch.setattr(
        "rollbook.plans.daily.parse_responses",
        lambda df: parser_inputs.append(df) or parse_responses(df),
    )
    page_stats = describe_pages(Warehouse(spark, str(tmp_path)), [day(0)]).select(
        "source_url", "status", "users_added"
    )
    assert_rows_equal(
        page_stats, [("good", "ok", 1), ("incomplete", "ok", 0), (None, "malformed", 0)]
    )
    assert_rows_equal(parser_inputs[0].select("source_url"), [("incomplete",), (None,)])


def test_daily_report_does_not_read_earlier_user_partitions(spark, tmp_path):
    responses = make_df(
        spark,
        [make_response(n, make_document(record()), on=n) for n in (0, 1)],
        RESPONSES_SCHEMA,
    )
    run_daily(responses, str(tmp_path), day(0), DEMO_COST)
    # Corrupt the first day's partition so that any attempt to read it fails.
    for file in tmp_path.glob(f"users/date_insertion={day(0)}/*.parquet"):
        file.write_text("made-up damage")
    run_daily(responses, str(tmp_path), day(1), DEMO_COST)
    assert (
        (tmp_path / f"reports/summary_{day(1)}.csv")
        .read_text()
        .startswith("registers\n2\n")
    )


def test_daily_export_with_strict_header_rejects_unknown_columns(spark, tmp_path):
    responses = make_df(
        spark, [make_response(1, make_document({"a": 1}, {"b": 2}))], RESPONSES_SCHEMA
    )
    with pytest.raises(UnknownColumnError):
        run_daily(responses, str(tmp_path), day(0), until="export", strict_header=True)


def test_adopt_can_be_retried_after_failure_but_not_after_success(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    users = make_df(spark, [make_user(1)], USERS_SCHEMA)
    with pytest.raises((Py4JJavaError, PySparkException)):
        warehouse.adopt(
            users, make_df(spark, [(1, "no date")], "id long, date_insert string")
        )
    warehouse.adopt(users, make_df(spark, [], ARCHIVE_SCHEMA))
    with pytest.raises(FileExistsError):
        warehouse.adopt(users, make_df(spark, [], ARCHIVE_SCHEMA))
    assert warehouse.users.read().count() == 1


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command):
        cli.main([*shlex.split(command), "--warehouse", f"{tmp_path}/out"])
        return capsys.readouterr().out.strip()

    return run_command


def test_cli_backfill_and_erase(spark, tmp_path, run):
    first_page = tmp_path / "first.json"
    second_page = tmp_path / "second.json"
    first_page.write_text(make_document(record(id=1)))
    (tmp_path / "all.txt").write_text(f"{first_page.as_uri()}\n{second_page.as_uri()}")
    (tmp_path / "late.txt").write_text(f"{second_page.as_uri()}\n{first_page.as_uri()}")
    (tmp_path / "ids.txt").write_text("1\n")
    common_args = "--schemes file --date 2025-02-27 --cost 4"
    run(f"daily --urls {tmp_path}/all.txt {common_args} --until load")
    second_page.write_text(make_document(record(id=2)))
    first_page.unlink()
    assert (
        run(f"backfill --urls {tmp_path}/late.txt {common_args} --name late")
        == "load late holds 1 users"
    )
    assert "lack 3 records" in run(
        f"erase {tmp_path}/ids.txt --output {tmp_path}/clean"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/clean/stored_users").select("id", "users_id"),
        [(2, 2)],
    )
