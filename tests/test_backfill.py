"""Tests for backfilling late-arriving pages into loaded dates, checked against a plain Python reference."""

import shutil
from collections import defaultdict

import pytest

from rollbook.functions.passwords import DEMO_COST
from rollbook.model import RESPONSES_SCHEMA
from rollbook.plans.backfill import backfill, backfill_late_pages
from rollbook.plans.daily import LandingError, Warehouse, run_daily
from rollbook.sources.tables import replace_partitions
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, table
from tests.support.made_up import day, make_document, make_df, record, make_response


def test_late_pages_replace_only_their_own_users(spark, data_dir):
    responses_by_page = defaultdict(list)
    for row in sorted(
        table(data_dir, "api_responses"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    ):
        responses_by_page[row["load_date"], row["source_url"]].append(row)
    on_time = {
        page: rows[0]
        for page, rows in responses_by_page.items()
        if rows[0]["fetched_at"].date() <= page[0]
    }
    late = {
        page: rows[-1]
        for page, rows in responses_by_page.items()
        if rows[-1] is not on_time.get(page)
    }
    initial_users = by_hand.expected_loaded_users(on_time.values())
    ids_by_response = defaultdict(list)
    for row in initial_users + by_hand.expected_loaded_users(
        late.values(), len(initial_users)
    ):
        ids_by_response[row["response_id"]].append(row["id"])
    expected = []
    for page, rows in responses_by_page.items():
        latest_id = rows[-1]["response_id"]
        action = (
            "kept" if page not in late else "updated" if page in on_time else "inserted"
        )
        old_ids = (
            ids_by_response[on_time[page]["response_id"]] if page in on_time else []
        )
        new_ids = ids_by_response[latest_id]
        id_range = min(new_ids, default=None), max(new_ids, default=None)
        expected.append(
            (
                *page,
                latest_id,
                len(rows) - 1,
                action,
                len(old_ids),
                len(new_ids),
                *id_range,
            )
        )
    assert_rows_equal(backfill_late_pages(spark, data_dir), expected)


def test_daily_run_reflects_backfill_deletes_and_inserts(spark, tmp_path):
    def make_responses_df(*rows):
        return make_df(spark, rows, RESPONSES_SCHEMA)

    warehouse = Warehouse(spark, str(tmp_path))
    run_daily(
        make_responses_df(
            make_response(1, make_document(record(), record()), url="page")
        ),
        warehouse.folder,
        day(0),
        DEMO_COST,
    )
    malformed = make_response(2, "<html>", url="page", hours=9)
    early = make_response(3, make_document(record()), on=2)
    backfill(make_responses_df(malformed, early), warehouse, "late", DEMO_COST)
    run_daily(
        make_responses_df(make_response(4, make_document(record()), on=1)),
        warehouse.folder,
        day(1),
        DEMO_COST,
    )
    assert_rows_equal(
        warehouse.users.read().select("id", "response_id"), [(3, 3), (4, 4)]
    )
    assert (
        (tmp_path / f"reports/summary_{day(1)}.csv")
        .read_text()
        .startswith("registers\n2\n")
    )
    with pytest.raises(LandingError, match="stored users already"):
        run_daily(make_responses_df(early), warehouse.folder, day(2), DEMO_COST)


@pytest.fixture
def refetched(spark, tmp_path):
    """Load two pages into the warehouse at `tmp_path` and return a newer response for one of them."""
    on_time = [
        make_response(1, make_document(record()), url="page"),
        make_response(2, make_document(record())),
    ]
    backfill(
        make_df(spark, on_time, RESPONSES_SCHEMA),
        Warehouse(spark, str(tmp_path)),
        "on-time",
        DEMO_COST,
    )
    return make_df(
        spark,
        [make_response(3, make_document(record()), url="page", hours=9)],
        RESPONSES_SCHEMA,
    )


def test_repeated_backfill_does_not_rewrite_files(spark, tmp_path, refetched):
    def list_data_files():
        return {
            file
            for table_name in ("raw", "users")
            for file in (tmp_path / table_name).rglob("*.parquet")
        }

    warehouse = Warehouse(spark, str(tmp_path))
    backfill(refetched, warehouse, "late", DEMO_COST)
    files_before = list_data_files()
    assert backfill(refetched, warehouse, "again", DEMO_COST).rows == 0
    assert list_data_files() == files_before
    assert_rows_equal(
        warehouse.users.read().select("id", "response_id"), [(2, 2), (3, 3)]
    )


def test_backfill_retry_restores_partition_deleted_before_crash(
    spark, tmp_path, refetched, monkeypatch
):
    def delete_users_partition_and_fail(df, path, partition_column):
        if partition_column == "date_insertion":
            shutil.rmtree(tmp_path / f"users/date_insertion={day(0)}")
            raise InterruptedError
        replace_partitions(df, path, partition_column)

    warehouse = Warehouse(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "rollbook.sources.tables.replace_partitions",
            delete_users_partition_and_fail,
        )
        backfill(refetched, warehouse, "late", DEMO_COST)
    backfill(refetched, warehouse, "late", DEMO_COST)
    assert_rows_equal(
        warehouse.users.read().select("id", "response_id"), [(2, 2), (3, 3)]
    )
