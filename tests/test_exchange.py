"""Tests for flat CSV import and export, and the masked export."""

from collections import defaultdict

import pytest

from rollbook.model import RESPONSES_SCHEMA, TEXT, USERS_SCHEMA, get_user_fields
from rollbook.plans.exchange import flat_export, flat_import
from rollbook.plans.snapshots.quarantine import read_quarantine
from rollbook.sources.tables import read_input, read_responses
from rollbook.sources.text_files import read_flat_files
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, read_parquet_as_text, table
from tests.support.made_up import (
    PASSWORD,
    day,
    make_document,
    make_df,
    record,
    make_response,
)


def expected_exports(data_dir):
    """Return the expected export header and rows for each load date."""
    records_by_date = defaultdict(list)
    for response, _, user in by_hand.extract_user_objects(
        table(data_dir, "api_responses")
    ):
        leaves = by_hand.leaves(
            {key: value for key, value in user.items() if key != "password"}
        )
        if len(dict(leaves)) == len(leaves):
            records_by_date[response["load_date"]].append(
                {path: by_hand.text(value) for path, value in leaves}
            )
    headers = {
        load_date: sorted(set().union(*records))
        for load_date, records in records_by_date.items()
    }
    return {
        d: (
            header,
            [[row.get(path, "") for path in header] for row in records_by_date[d]],
        )
        for d, header in headers.items()
        if header
    }


def test_export_column_statistics(spark, data_dir):
    expected = []
    for load_date, (header, rows) in expected_exports(data_dir).items():
        for position, (path, cells) in enumerate(zip(header, zip(*rows)), 1):
            non_empty = list(filter(None, cells))
            size_bytes = len("".join(non_empty).encode())
            expected.append(
                (
                    load_date,
                    path,
                    position,
                    len(rows),
                    len(non_empty),
                    len(set(non_empty)),
                    size_bytes,
                )
            )
    assert_rows_equal(flat_export.export_flat_csv(spark, data_dir), expected)


def test_export_round_trips_through_independent_csv_reader(spark, odd_dir, tmp_path):
    for _ in range(2):
        flat_export.export_flat(
            read_responses(spark, odd_dir),
            f"{tmp_path}/flat",
            f"{tmp_path}/rejects",
            "export",
        )
    for load_date, (header, rows) in expected_exports(odd_dir).items():
        parts = [
            by_hand.csv_rows(file.read_bytes().decode())
            for file in tmp_path.glob(f"flat/ETL_{load_date}/*.csv")
        ]
        assert all(part[0] == header for part in parts)
        assert sorted(row for part in parts for row in part[1:]) == sorted(rows)
    reject_counts = (
        read_quarantine(spark, f"{tmp_path}/rejects")
        .filter("pos IS NOT NULL")
        .groupBy("reason")
        .count()
    )
    assert_rows_equal(reject_counts, [("not_object", 8), ("path_collision", 1)])
    assert PASSWORD not in read_parquet_as_text(tmp_path)


def test_wide_record_round_trips_alongside_other_records(spark, tmp_path):
    body = make_document(
        record(id=1, email='a,"b"\n'), record(id=2, readings=list(range(25_000)))
    )
    responses = make_df(spark, [make_response(1, body)], RESPONSES_SCHEMA)
    flat_export.export_flat(
        responses, f"{tmp_path}/flat", f"{tmp_path}/rejects", "export"
    )
    readings = flat_export.describe_exports(spark, f"{tmp_path}/flat").filter(
        "path LIKE 'readings.%'"
    )
    assert_rows_equal(readings.groupBy("csv_rows", "filled").count(), [(2, 1, 25_000)])
    users = flat_import.import_flat(
        read_flat_files(spark, f"{tmp_path}/flat"), f"{tmp_path}/imported"
    )
    assert_rows_equal(
        users.select("export_date", "users_id", "users_email"),
        [(day(0), 1, 'a,"b"\n'), (day(0), 2, None)],
    )


def test_strict_export_allows_missing_columns_but_rejects_new_ones(spark, tmp_path):
    def export(*records):
        responses = make_df(
            spark, [make_response(1, make_document(*records))], RESPONSES_SCHEMA
        )
        return flat_export.export_flat(
            responses, f"{tmp_path}/flat", f"{tmp_path}/rejects", "export", strict=True
        )

    with pytest.raises(flat_export.UnknownColumnError, match="'c'"):
        export({"a": 1, "b": 2}, {"a": 3, "c": 4})
    assert not (tmp_path / "flat").exists()
    assert list(export({"a": 1, "b": 2}, {"a": 3})) == [day(0)]


def test_import_matches_reference(spark, data_dir):
    fields = get_user_fields(
        "id",
        "age",
        "weight",
        "gender",
        "email",
        "address.address",
        "address.city",
        "userAgent",
    )
    expected = []
    for file in table(data_dir, "flat_files"):
        header, *rows = by_hand.csv_rows(file["body"]) or [[]]
        for row_no, row in enumerate(rows, 1):
            if len(row) == len(header):
                cells = [
                    row[header.index(field.path)] if field.path in header else ""
                    for field in fields
                ]
                values = [
                    c or None if f.type == TEXT else by_hand.try_cast_number(c, f.type)
                    for c, f in zip(cells, fields)
                ]
                expected.append((file["file_id"], row_no, file["export_date"], *values))
    assert_rows_equal(flat_import.import_flat_csv(spark, data_dir), expected)


def test_import_quarantines_ragged_rows_without_passwords(spark, odd_dir, tmp_path):
    flat_import.import_flat(read_input(spark, odd_dir, "flat_files"), f"{tmp_path}/out")
    rejects = spark.read.parquet(f"{tmp_path}/out/outcome=quarantined")
    assert_rows_equal(
        rejects.select("row_no", "reason"),
        [(2, "too_few_cells"), (3, "too_many_cells")],
    )
    assert PASSWORD not in read_parquet_as_text(tmp_path)


def test_import_from_files_tolerates_malformed_quoting(spark, tmp_path):
    (tmp_path / "ETL_2025-02-27.csv").write_text(
        'id,email\n1,5" disk\n2,b\n3,"never closed\n'
    )
    users = flat_import.import_flat(
        read_flat_files(spark, str(tmp_path)), f"{tmp_path}/out"
    ).filter("users_id < 3")
    assert_rows_equal(
        users.select("export_date", "users_id", "users_email"),
        [(day(0), 1, '5" disk'), (day(0), 2, "b")],
    )
