"""Tests for query plan properties that affect performance on large tables."""

import re

import pytest

from rollbook.model import DELIVERIES_SCHEMA, TEXT, USER_FIELDS, Field
from rollbook.operators.documents import (
    parse_documents,
    project_fields,
    explode_records,
)
from rollbook.plans.archive import parsing
from rollbook.plans.reports import breakdowns, tallies
from rollbook.plans.reports.demographics import REPORT_COLUMNS
from rollbook.plans.snapshots import completeness, records, shapes
from rollbook.plans.users import history, loading, profile
from rollbook.sources.tables import read_input, read_users
from rollbook.streaming.users import deduplicate_deliveries
from tests.support.compare import force_large_data_plan, assert_rows_equal
from tests.support.made_up import make_delivery, make_document, make_df


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with force_large_data_plan(spark):
        yield explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def count_body_parses(plan):
    """Count how often the plan parses each body, excluding fallback parses, which only run on bodies that failed."""
    return len(re.findall(r"coalesce\(from_json\((?:(?!from_json).)*?body#", plan))


def test_all_reports_use_one_column_pruned_scan_and_one_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(tallies.build_all_reports(read_users(spark, sample_dir)))
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert tuple(re.findall(r"(\w+):", columns)) == REPORT_COLUMNS
    assert extract_operators(plan).count("Exchange") == 1


def test_flattening_needs_no_shuffle(spark, sample_dir, plan_of):
    assert "Exchange" not in extract_operators(
        plan_of(shapes.explode_leaves(read_input(spark, sample_dir, "api_responses")))
    )


def test_status_filter_does_not_reparse_json(spark, sample_dir, plan_of):
    valid_documents = parse_documents(
        read_input(spark, sample_dir, "api_responses")
    ).filter("status = 'ok'")
    assert (
        count_body_parses(plan_of(valid_documents.selectExpr("explode(records)"))) == 1
    )


def test_loader_shuffles_records_once(spark, sample_dir, plan_of, tmp_path):
    loader = loading.UserLoader(
        loading.get_users_table(spark, str(tmp_path)), str(tmp_path)
    )
    plan = plan_of(
        loader._typed_and_hashed(read_input(spark, sample_dir, "api_responses"))
    )
    assert extract_operators(plan).count("Exchange") == 1


def test_projection_extracts_each_parent_object_once(spark, plan_of):
    body = make_document(
        {"a": {"b": 1.5, "B": None}, "A": "x"}, {"a": '{"b": 1}'}, {"a": None}, [1]
    )
    elements = explode_records(
        parse_documents(make_df(spark, [(body,)], "body string"))
    ).drop("pos")
    parent_paths = {field.path.rpartition(".")[0] for field in USER_FIELDS}
    assert plan_of(project_fields(elements, USER_FIELDS)).count(
        "variant_get(record#"
    ) == len(parent_paths)
    fields = [
        Field(path, f"column{n}", TEXT)
        for n, path in enumerate(["a", "A", "a.b", "a.B", "a.b"])
    ]
    expected = [
        ("", "x", "1.5", "null", "1.5"),
        *((a, None, None, None, None) for a in ('{"b": 1}', "null", None)),
    ]
    assert_rows_equal(project_fields(elements, fields, stand_ins=True), expected)


def test_deduplication_shuffles_only_the_incoming_batch(spark, plan_of, tmp_path):
    batch = make_df(spark, [make_delivery(1), make_delivery(2)], DELIVERIES_SCHEMA)
    batch.write.parquet(f"{tmp_path}/stored", partitionBy="load_date")
    plan = plan_of(deduplicate_deliveries(batch, f"{tmp_path}/stored"))
    assert (
        extract_operators(plan).count("Exchange") == 1
        and "GreaterThanOrEqual(record_id,1)" in plan
    )


def test_top_cities_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    assert (
        extract_operators(
            plan_of(breakdowns.top_cities_by_state(spark, sample_dir))
        ).count("WindowGroupLimit")
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        tallies.cumulative_reports,
        tallies.current_user_reports,
        breakdowns.demographic_cube,
        records.project_users,
        records.coerce_values,
        records.age_report_from_snapshots,
        shapes.flatten_json,
        shapes.check_first_record_header,
        completeness.reconcile_loads,
        completeness.rejection_reasons,
        completeness.missed_runs,
        history.daily_user_changes,
        profile.profile_user_columns,
        parsing.check_archived_reports,
        parsing.report_trends,
    ],
)
def test_plans_are_parallel_jvm_only_and_parse_at_most_once(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search("SinglePartition|Cartesian|Broadcast|Python|Arrow", plan)
    assert count_body_parses(plan) <= 1
