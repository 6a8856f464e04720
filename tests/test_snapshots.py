"""Tests for reading, flattening and monitoring raw JSON snapshots."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

from rollbook.model import INT, PUBLIC_FIELDS, RESPONSES_SCHEMA, Field, get_user_fields
from rollbook.operators.documents import (
    parse_documents,
    project_fields,
    explode_records,
)
from rollbook.plans.snapshots import completeness, landing, records, shapes
from rollbook.sources.tables import read_responses, read_table
from rollbook.sources.text_files import read_snapshot_files
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, table
from tests.support.made_up import (
    PASSWORD,
    day,
    make_document,
    make_df,
    record,
    make_response,
)


def test_document_status(spark):
    cases = {
        None: "malformed",
        " ": "malformed",
        '{"users":[1]} {}': "malformed",
        '{"users":[1,]}': "malformed",
        '{"users":[NaN]}': "malformed",
        "{'users':[1]}": "malformed",
        '{"users":[1],"users":[2]}': "malformed",
        "null": "missing_array",
        '[{"users":[1]}]': "missing_array",
        '{"USERS":[1]}': "missing_array",
        '{"users":null}': "not_array",
        '{"users":"[1]"}': "not_array",
        '{"users":[]}': "empty_array",
        '\n{ "users" :\r\n[null] }\n': "ok",
    }
    documents = make_df(spark, [(body,) for body in cases], "body string")
    assert_rows_equal(
        parse_documents(documents).select("body", "status"), cases.items()
    )


def test_validates_snapshot_files_and_quarantines_invalid_bodies(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/data_2025-02-27_1.json").write_text(
        json.dumps({"users": [1, 2]}, indent=2)
    )
    (tmp_path / "in/data_2025-02-28_2.json").write_text('{"users": [')
    (tmp_path / "in/notes.txt").write_text("not a snapshot")
    (tmp_path / "in/data_2025-02-28_3.json").touch()
    expected = make_df(
        spark, [make_response(1, None), make_response(3, None, on=1)], RESPONSES_SCHEMA
    )
    status = records.write_document_status(
        read_snapshot_files(spark, f"{tmp_path}/in"), f"{tmp_path}/out", expected
    )
    assert_rows_equal(
        status,
        [
            (1, day(0), "ok", 2),
            (2, day(1), "malformed", None),
            (3, day(1), "malformed", None),
        ],
    )
    quarantined = spark.read.parquet(f"{tmp_path}/out/outcome=quarantined")
    assert_rows_equal(
        quarantined.select("status", "body"),
        [("malformed", '{"users": ['), ("malformed", None)],
    )


def test_landing_overwrites_only_matching_date_partition(spark, tmp_path):
    landing.land(
        make_df(
            spark,
            [make_response(1, "a"), make_response(2, "b", on=1)],
            RESPONSES_SCHEMA,
        ),
        f"{tmp_path}/raw",
    )
    landing.land(
        make_df(spark, [make_response(3, None, on=1)], RESPONSES_SCHEMA),
        f"{tmp_path}/raw",
    )
    stored = read_table(spark, f"{tmp_path}/raw", landing.RAW_STORE_SCHEMA)
    assert_rows_equal(stored.select("response_id", "body"), [(1, "a"), (3, None)])


def test_upsert_of_late_arriving_pages_is_idempotent(spark, tmp_path):
    on_time = [
        make_response(1, "a"),
        make_response(2, "b", url="again"),
        make_response(3, "c", url="again", hours=10),
    ]
    late = [
        make_response(4, "d"),
        make_response(5, "stale", url="again", hours=9),
        make_response(6, "e", on=1),
    ]
    landing.land(make_df(spark, on_time, RESPONSES_SCHEMA), f"{tmp_path}/raw")
    for batch in (late, late, on_time):
        landing.upsert_responses(
            make_df(spark, batch, RESPONSES_SCHEMA), f"{tmp_path}/raw"
        )
    stored = read_table(spark, f"{tmp_path}/raw", landing.RAW_STORE_SCHEMA)
    assert_rows_equal(
        stored.select("body", "replaced"), [("a", 0), ("c", 2), ("d", 0), ("e", 0)]
    )


def test_unnested_records_match_source_elements(spark, data_dir):
    rows = records.unnest_records(spark, data_dir).collect()
    assert not any("\n" in row.record or "\r" in row.record for row in rows)
    assert sorted(
        (*row[:5], by_hand.try_parse_json(row.record)) for row in rows
    ) == sorted(
        (
            r["response_id"],
            pos,
            r["load_date"],
            by_hand.kind(e),
            len(e) if isinstance(e, dict) else None,
            e,
        )
        for r, pos, e in by_hand.extract_user_elements(table(data_dir, "api_responses"))
    )


def test_projection(spark, data_dir):
    expected = [
        (
            r["response_id"],
            pos,
            *(by_hand.analysis_value(item, field) for field in PUBLIC_FIELDS),
        )
        for r, pos, item in by_hand.extract_user_objects(
            table(data_dir, "api_responses")
        )
    ]
    assert_rows_equal(records.project_users(spark, data_dir), expected)


def test_projection_accepts_custom_fields(spark, odd_dir):
    projected = records.project_users(
        spark, odd_dir, [Field("año de alta", "first.year", INT)]
    )
    assert projected.columns == ["response_id", "pos", "first.year"]
    assert_rows_equal(
        projected.dropna(subset="`first.year`").drop("response_id"), [(2, 1)]
    )


def test_coercion(spark, data_dir):
    fields = get_user_fields("id", "age", "height", "weight")

    def is_defaulted(item, field):
        value = by_hand.lookup(item, field.path)
        return (
            value is not by_hand.MISSING
            and not isinstance(value, bool)
            and by_hand.try_cast_number(value, field.type) is None
        )

    expected = [
        (
            r["response_id"],
            pos,
            *(by_hand.stored_value(item, field) for field in fields),
            [field.path for field in fields if is_defaulted(item, field)],
        )
        for r, pos, item in by_hand.extract_user_objects(
            table(data_dir, "api_responses")
        )
    ]
    assert_rows_equal(records.coerce_values(spark, data_dir), expected)


def test_coercion_examples(spark):
    ages = ["29", 30.9, "x", None, True, 2**31]
    responses = make_df(
        spark,
        [make_response(1, make_document(*(record(age=age) for age in ages), {}))],
        RESPONSES_SCHEMA,
    )
    coerced = records.coerce_numbers(responses).orderBy("pos").collect()
    assert [row.users_age for row in coerced] == [29, 30, 0, 0, 1, 0, None]
    assert [row.defaulted for row in coerced] == [
        [],
        [],
        ["age"],
        ["age"],
        [],
        ["age"],
        [],
    ]


def test_every_record_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    written = records.partition_records_by_completeness(
        read_responses(spark, odd_dir), f"{tmp_path}/out"
    )
    responses = table(odd_dir, "api_responses")
    valid_keys = {
        (row["response_id"], row["pos"])
        for row in by_hand.expected_loaded_users(responses)
    }
    record_keys = [
        (r["response_id"], pos)
        for r, pos, _ in by_hand.extract_user_elements(responses)
    ]
    assert_rows_equal(
        written.selectExpr(
            "response_id",
            "pos",
            "outcome = 'accepted'",
            "record IS NOT NULL",
            "payload IS NULL",
        ),
        [(*key, *[key in valid_keys] * 3) for key in record_keys],
    )
    assert written.filter(written.payload.contains(PASSWORD)).isEmpty()


def test_age_report_from_snapshots(spark, data_dir):
    users = by_hand.expected_loaded_users(table(data_dir, "api_responses"))
    counts = Counter(
        (by_hand.get_age_band(row["users_age"]), row["users_gender"]) for row in users
    )
    assert_rows_equal(
        records.age_report_from_snapshots(spark, data_dir),
        [(*key, n) for key, n in counts.items()],
    )


def test_flatten_json(spark, data_dir):
    expected = [
        (r["response_id"], pos, path, by_hand.text(value))
        for r, pos, item in by_hand.extract_user_objects(
            table(data_dir, "api_responses")
        )
        for path, value in by_hand.leaves(item)
    ]
    assert_rows_equal(shapes.flatten_json(spark, data_dir), expected)


def test_deeply_nested_or_oversized_record_does_not_invalidate_page(spark):
    nested = '{"k":[' * 1500 + '"]é\\"",1.50' + "]}" * 1500
    deep_body = f'{{"users":[{{"id":1,"phone":{nested}}},{nested}]}}'
    large_body = make_document({"id": 2}, {"note": "x" * 21_000_000})
    responses = make_df(
        spark,
        [
            make_response(1, deep_body),
            make_response(2, large_body),
            make_response(3, deep_body.replace("1.50", "1.")),
        ],
        RESPONSES_SCHEMA,
    )
    assert_rows_equal(
        parse_documents(responses).select("response_id", "status"),
        [(1, "ok"), (2, "ok"), (3, "malformed")],
    )
    deepest_leaves = [
        (1, f"{prefix}{'k.0.' * 1499}k.{n}", 3)
        for prefix in ("phone.", "")
        for n in (0, 1)
    ]
    leaves = shapes.explode_leaves(responses).selectExpr(
        "response_id", "path", "length(value)"
    )
    assert_rows_equal(
        leaves, [(1, "id", 1), *deepest_leaves, (2, "id", 1), (2, "note", 21_000_000)]
    )
    users = project_fields(
        explode_records(parse_documents(responses)),
        get_user_fields("id", "phone"),
        stand_ins=True,
    )
    assert_rows_equal(
        users, [(0, 1, ""), (1, None, None), (0, 2, None), (1, None, None)]
    )


def test_deeply_nested_record_is_written_intact_as_one_json_line(spark, tmp_path):
    nested = '{"k":[\n' * 1500 + '"a\\n\\"",1e999' + "]}" * 1500
    records.write_json_lines(
        make_df(spark, [make_response(1, f'{{"users":[{nested}]}}')], RESPONSES_SCHEMA),
        f"{tmp_path}/lines",
    )
    (line,) = records.read_json_lines(spark, f"{tmp_path}/lines").collect()
    assert (line.kind, line.key_count, line.record.replace(" ", "")) == (
        "object",
        1,
        nested.replace("\n", ""),
    )


def test_numbers_are_formatted_as_integers_or_doubles(spark):
    cases = {
        "1.50": "1.5",
        "1e2": "100.0",
        "0.00001": "1.0E-5",
        "10000000.0": "1.0E7",
        "1e999": "Infinity",
    }
    cases |= {digits: digits for digits in ("10000000", "9" * 38, "-" + "9" * 1200)}
    responses = make_df(
        spark,
        [make_response(1, f'{{"users":[{{"n":[{", ".join(cases)}]}}]}}')],
        RESPONSES_SCHEMA,
    )
    assert [row.value for row in shapes.explode_leaves(responses).collect()] == list(
        cases.values()
    )


def test_infer_flat_columns(spark, data_dir):
    user_objects = by_hand.extract_user_objects(table(data_dir, "api_responses"))
    first_key = min(
        ((r["response_id"], pos) for r, pos, _ in user_objects), default=None
    )
    record_keys = defaultdict(set)
    json_types = defaultdict(set)
    dates = defaultdict(set)
    for r, pos, item in user_objects:
        for path, value in by_hand.leaves(item):
            record_keys[path].add((r["response_id"], pos))
            json_types[path].add(by_hand.kind(value))
            dates[path].add(r["load_date"])
    expected = [
        (
            path,
            n,
            len(record_keys[path]),
            sorted(json_types[path]),
            min(dates[path]),
            max(dates[path]),
            first_key in record_keys[path],
        )
        for n, path in enumerate(sorted(record_keys), 1)
    ]
    assert_rows_equal(shapes.infer_flat_columns(spark, data_dir), expected)


def test_first_record_header(spark, data_dir):
    paths_by_response = defaultdict(list)
    for r, _, item in by_hand.extract_user_elements(table(data_dir, "api_responses")):
        paths_by_response[r["response_id"]].append(
            set(dict(by_hand.leaves(item))) if isinstance(item, dict) else set()
        )
    expected = []
    for response_id, paths in paths_by_response.items():
        header = paths[0]
        unknown_paths = sorted(set().union(*paths) - header)
        extra_count = sum(bool(p - header) for p in paths)
        missing_count = sum(bool(header - p) for p in paths)
        expected.append(
            (
                response_id,
                len(header),
                len(paths),
                extra_count,
                missing_count,
                unknown_paths,
                not unknown_paths,
            )
        )
    assert_rows_equal(shapes.check_first_record_header(spark, data_dir), expected)


def test_schema_drift(spark, data_dir):
    field_counts = defaultdict(lambda: defaultdict(Counter))
    for r, _, item in by_hand.extract_user_objects(table(data_dir, "api_responses")):
        leaves = by_hand.leaves(item, index=lambda _: "*")
        field_counts[r["feed_id"]][r["load_date"]].update(
            {(path, by_hand.kind(v)) for path, v in leaves if v is not None}
        )
    expected = []
    for feed, daily_counts in field_counts.items():
        for previous_date, load_date in zip(
            sorted(daily_counts), sorted(daily_counts)[1:]
        ):
            for change, present_on, absent_on in (
                ("added", load_date, previous_date),
                ("removed", previous_date, load_date),
            ):
                fields = (
                    daily_counts[present_on].keys() - daily_counts[absent_on].keys()
                )
                expected += [
                    (
                        feed,
                        load_date,
                        *field,
                        previous_date,
                        change,
                        daily_counts[present_on][field],
                    )
                    for field in fields
                ]
    assert_rows_equal(shapes.detect_schema_drift(spark, data_dir), expected)


def test_page_coverage_and_gaps(spark, data_dir):
    snapshots = defaultdict(list)
    for r in table(data_dir, "api_responses"):
        users, skip, total = (
            by_hand.lookup(by_hand.try_parse_json(r["body"]), key)
            for key in ("users", "skip", "total")
        )
        is_page = isinstance(users, list) and all(
            type(n) is int and n >= 0 for n in (skip, total)
        )
        snapshots[r["feed_id"], r["load_date"]] += (
            [(range(skip, skip + len(users)), total)] if is_page else []
        )
    coverage, gaps = [], []
    for key, pages in snapshots.items():
        if not pages:
            coverage.append((*key, 0, None, None, None, None))
            continue
        reported_total = max(total for _, total in pages)
        missing = set(range(reported_total)).difference(
            *(covered for covered, _ in pages)
        )
        first_missing = min(missing, default=None)
        coverage.append(
            (
                *key,
                len(pages),
                reported_total,
                reported_total - len(missing),
                len(missing),
                first_missing,
            )
        )
        starts, ends = (
            sorted(n for n in missing if n + step not in missing) for step in (-1, 1)
        )
        gaps += [(*key, start, end - start + 1) for start, end in zip(starts, ends)]
    dates = sorted(load_date for _, load_date in snapshots)
    for feed in {feed for feed, _ in snapshots}:
        totals_by_date = {
            row[1]: row[3] for row in sorted(coverage) if row[0] == feed and row[2]
        }
        for missing_date in {
            dates[0] + timedelta(n) for n in range((dates[-1] - dates[0]).days + 1)
        } - totals_by_date.keys():
            reference_date = max(
                (d for d in totals_by_date if d < missing_date),
                default=min(totals_by_date, default=None),
            )
            gaps.append((feed, missing_date, 0, totals_by_date.get(reference_date)))
    assert_rows_equal(completeness.page_coverage(spark, data_dir), coverage)
    assert_rows_equal(completeness.missing_page_ranges(spark, data_dir), gaps)


def test_coverage_does_not_enumerate_positions(spark):
    max_long = 2**63 - 1
    pages = [
        make_response(1, make_document(1, 2, skip=0, total=max_long)),
        make_response(2, make_document(1, 2, 3, skip=max_long - 1, total=5)),
    ]
    assert_rows_equal(
        completeness.measure_coverage(make_df(spark, pages, RESPONSES_SCHEMA)),
        [(1, day(0), 2, max_long, 3, max_long - 3, 2)],
    )
