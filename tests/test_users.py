"""Tests for user cleaning, change detection, merges, identity resolution, profiling and record flattening."""

import random
from collections import Counter, defaultdict

import pytest

from rollbook.model import DELIVERIES_SCHEMA, TEXT, USER_FIELDS, USERS_SCHEMA
from rollbook.plans.users import cleaning, deliveries, history, identities, profile
from rollbook.plans.users.current import CurrentUsersTable
from rollbook.sources.storage import Location
from rollbook.sources.tables import read_input, read_table, read_users
from tests.support import by_hand
from tests.support.compare import (
    force_large_data_plan,
    assert_rows_equal,
    read_parquet_as_text,
    table,
)
from tests.support.made_up import PASSWORD, make_delivery, make_df, make_user


def nan_safe_equal(left, right):
    return left == right or (left != left and right != right)


def test_flatten_structs(spark, data_dir):
    paths = [field.path for field in USER_FIELDS[1:]]
    flat_df = deliveries.flatten_structs(spark, data_dir)
    assert flat_df.columns == ["record_id", *(path.replace(".", "_") for path in paths)]
    rows = [
        [r["record_id"], *(by_hand.lookup(r["person"], p) for p in paths)]
        for r in table(data_dir, "user_records")
    ]
    assert_rows_equal(
        flat_df,
        [
            [None if value is by_hand.MISSING else value for value in row]
            for row in rows
        ],
    )


def test_flatten_arrays(spark, data_dir):
    rows = table(data_dir, "user_records")
    max_tags, max_devices = (
        max((len(row[name] or []) for row in rows), default=0)
        for name in ("tag_list", "device_list")
    )
    header = [f"tag_list.{n}" for n in range(max_tags)]
    header += [
        f"device_list.{n}.{name}" for n in range(max_devices) for name in ("kind", "ip")
    ]
    expected = [
        (row["record_id"], header, list(map(dict(by_hand.leaves(row)).get, header)))
        for row in rows
    ]
    assert_rows_equal(deliveries.flatten_arrays(spark, data_dir), expected)


def test_daily_user_changes(spark, data_dir):
    snapshots = defaultdict(dict)
    for row in sorted(table(data_dir, "stored_users"), key=lambda row: row["id"]):
        snapshots[row["date_insertion"]][row["users_id"]] = row
    tracked_columns = sorted(
        field.column for field in USER_FIELDS if field.path != "password"
    )
    expected = []
    for prev_date, load_date in zip(sorted(snapshots), sorted(snapshots)[1:]):
        for users_id in (snapshots[prev_date].keys() | snapshots[load_date].keys()) - {
            None
        }:
            old, new = snapshots[prev_date].get(users_id), snapshots[load_date].get(
                users_id
            )
            if not old or not new:
                expected.append(
                    (load_date, users_id, "added" if new else "removed", [])
                )
            elif changed_columns := [
                name
                for name in tracked_columns
                if not nan_safe_equal(old[name], new[name])
            ]:
                expected.append((load_date, users_id, "changed", changed_columns))
    assert_rows_equal(history.daily_user_changes(spark, data_dir), expected)


def test_merge_is_idempotent(spark, odd_dir, tmp_path):
    users_table = CurrentUsersTable(spark, f"{tmp_path}/current")
    users_table.create_from(read_users(spark, odd_dir))
    users_table.merge(read_input(spark, odd_dir, "user_records"))
    merged_rows = users_table.read().collect()
    users_table.merge(read_input(spark, odd_dir, "user_records"))
    assert_rows_equal(users_table.read(), merged_rows)
    assert (
        "users_password" not in users_table.read().columns
        and PASSWORD not in read_parquet_as_text(tmp_path)
    )


def test_merge_failure_before_commit_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    users_table = CurrentUsersTable(spark, f"{tmp_path}/current")
    users_table.create_from(
        make_df(spark, [make_user(1, 1), make_user(2, 2)], USERS_SCHEMA)
    )
    deliveries_df = make_df(spark, [make_delivery(1, users_id=3)], DELIVERIES_SCHEMA)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write_json", raise_interrupted)
        users_table.merge(deliveries_df)
    assert users_table.read().count() == 2
    users_table.merge(deliveries_df)
    assert_rows_equal(
        users_table.read().select("users_id", "action"),
        [(1, "kept"), (2, "kept"), (3, "inserted")],
    )


def test_small_merges_and_auto_compaction_do_not_rewrite_base_files(spark, tmp_path):
    users_table = CurrentUsersTable(spark, str(tmp_path), max_layers=2)
    users_table.create_from(
        make_df(
            spark,
            [make_user(n, n, email=str(n**9)) for n in range(20_000)],
            USERS_SCHEMA,
        )
    )
    base_files = set(tmp_path.rglob("*.parquet"))
    for n, users_id in enumerate([3, -1, -2, -1]):
        users_table.merge(
            make_df(
                spark, [make_delivery(n, users_id, role=f"role {n}")], DELIVERIES_SCHEMA
            )
        )
    new_files = set(tmp_path.rglob("*.parquet")) - base_files
    assert (
        all(file.exists() for file in base_files)
        and spark.read.parquet(*map(str, new_files)).count() < 20
    )
    expected = [
        ("kept", None, 19_999),
        ("updated", "role 0", 1),
        ("inserted", "role 2", 1),
        ("updated", "role 3", 1),
    ]
    assert_rows_equal(
        users_table.read().groupBy("action", "users_role").count(), expected
    )
    users_table.compact()
    assert_rows_equal(
        users_table.read().groupBy("action", "users_role").count(), expected
    )


def test_deduplication_preserves_full_rows_and_leaves_no_duplicates(
    spark, odd_dir, tmp_path
):
    retained_ids = {
        row.id
        for row in cleaning.write_deduplicated_users(
            read_users(spark, odd_dir), f"{tmp_path}/once"
        ).collect()
    }
    deduplicated_df = read_table(spark, f"{tmp_path}/once", USERS_SCHEMA)
    assert_rows_equal(
        deduplicated_df,
        [
            list(row.values())
            for row in table(odd_dir, "stored_users")
            if row["id"] in retained_ids
        ],
    )
    second_pass_df = cleaning.write_deduplicated_users(
        deduplicated_df, f"{tmp_path}/twice"
    )
    assert_rows_equal(
        second_pass_df.select("id", "copies"), [(row_id, 1) for row_id in retained_ids]
    )


def test_repair_text_encoding_reports_changed_cells(spark, data_dir):
    cells = [
        (row["id"], *cell)
        for row in table(data_dir, "stored_users")
        for cell in row.items()
    ]
    expected = [
        (*cell, by_hand.repaired(cell[2]))
        for cell in cells
        if not nan_safe_equal(by_hand.repaired(cell[2]), cell[2])
    ]
    assert_rows_equal(cleaning.repair_text_encoding(spark, data_dir), expected)


def test_repair_mojibake_preserves_all_rows_and_columns(spark, odd_dir):
    expected = [
        list(map(by_hand.repaired, row.values()))
        for row in table(odd_dir, "stored_users")
    ]
    assert_rows_equal(cleaning.repair_mojibake(read_users(spark, odd_dir)), expected)


def expected_identity_groups(rows):
    parent = {row["id"]: row["id"] for row in rows}
    first_id_by_key = {}

    def find_root(row_id):
        while parent[row_id] != row_id:
            row_id = parent[row_id]
        return row_id

    for row in rows:
        for column in ("users_email", "users_phone", "users_ssn"):
            value = (row.get(column) or "").strip(" ").encode().lower()
            if value not in (b"", b"null"):
                min_root, max_root = sorted(
                    [
                        find_root(row["id"]),
                        find_root(
                            first_id_by_key.setdefault((column, value), row["id"])
                        ),
                    ]
                )
                parent[max_root] = min_root
    group_sizes = Counter(map(find_root, parent))
    return [
        (row_id, find_root(row_id), group_sizes[find_root(row_id)]) for row_id in parent
    ]


def test_resolve_identities(spark, data_dir):
    assert_rows_equal(
        identities.resolve_identities(spark, data_dir),
        expected_identity_groups(table(data_dir, "stored_users")),
    )


def test_identity_resolution_handles_long_chains_and_skewed_keys(spark):
    ids = random.Random(1).sample(range(10_000), 400)
    chain_rows = [
        make_user(row_id, email=f"e{n // 2}", phone=f"p{(n + 1) // 2}")
        for n, row_id in enumerate(ids[:200])
    ]
    placeholder_phone_rows = [
        make_user(row_id, email=f"own{row_id}", phone="000") for row_id in ids[200:300]
    ]
    duplicate_email_rows = [make_user(row_id, email="e7") for row_id in ids[300:350]]
    rows = (
        chain_rows
        + placeholder_phone_rows
        + duplicate_email_rows
        + [make_user(row_id) for row_id in ids[350:]]
    )
    with force_large_data_plan(spark):
        assert_rows_equal(
            identities.group_people(make_df(spark, rows, USERS_SCHEMA), small=10),
            expected_identity_groups(rows),
        )


def test_profile_user_columns(spark, data_dir):
    values_by_date_and_field = defaultdict(list)
    for row in table(data_dir, "stored_users"):
        for field in USER_FIELDS:
            values_by_date_and_field[row["date_insertion"], field].append(
                row[field.column]
            )
    expected = []
    for (load_date, field), values in values_by_date_and_field.items():
        non_null_values = [value for value in values if value is not None]
        placeholder_count = sum(value in (0, "", "null") for value in non_null_values)
        distinct_count = len(
            {value if value == value else "NaN" for value in non_null_values}
        )
        max_bytes = max(
            (len(value.encode()) for value in non_null_values if field.type == TEXT),
            default=None,
        )
        expected.append(
            (
                load_date,
                field.column,
                len(values),
                len(values) - len(non_null_values),
                placeholder_count,
                distinct_count,
                max_bytes,
            )
        )
    assert_rows_equal(profile.profile_user_columns(spark, data_dir), expected)
