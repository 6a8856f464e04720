"""Tests for the summary file, custom report rules, the counts table and approximate aggregates."""

import bisect
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rollbook.model import DELIVERIES_SCHEMA, USERS_SCHEMA
from rollbook.plans.reports import demographics, estimates, summary, tallies
from rollbook.plans.reports.counts_table import ReportCounts
from rollbook.rules import ReportRules
from rollbook.sources.tables import read_table, read_users
from tests.support import by_hand
from tests.support.compare import force_large_data_plan, assert_rows_equal, table
from tests.support.made_up import day, make_delivery, make_df, make_user

PEOPLE = [
    (0, "male", "Austin", "Mozilla/5.0 (Windows NT 10.0; Win64)"),
    (10, "female", "Austin", "mozilla/5.0 (windows nt 6.1)"),
    (11, "female", "Boston", "Mozilla/5.0 (Windows Phone 10.0; Android 6.0)"),
    (20, "female", "Boston", "Mozilla/5.0 (Macintosh; Intel Mac OS X)"),
    (21, "male", "austin", "Mozilla/5.0 (Linux; Android 14)"),
    (90, "Male", "Washington, D.C.", "Mozilla/5.0 (Android 14; Mobile)"),
    (91, "male", None, "Mozilla/5.0 (iPhone; CPU iPhone OS 17 like Mac OS X)"),
    (-1, "male", "Boston", "Mozilla/5.0 (iPad; CPU OS 17 like Mac OS X)"),
    (None, None, "Austin", None),
    (30, "male", "Austin", "curl/8.0"),
]
EXPECTED_SUMMARY = """registers
10

users_gender,Total
female,3
male,5
other,0

AgeRange,users_gender,Total
00-10,female,1
00-10,male,1
11-20,female,2
21-30,male,2
81-90,Male,1
91+,null,1
91+,male,2

city,male,female,other
null,1,0,0
Austin,2,1,0
Boston,1,2,0
"Washington, D.C.",0,0,0
austin,1,0,0

SO,Total
Other,2
Windows NT,2
Android,1
Linux,1
Macintosh,1
Windows,1
iPad,1
iPhone,1

"""


@pytest.fixture
def people(spark):
    rows = [
        make_user(n, age=a, gender=g, address_city=c, useragent=u)
        for n, (a, g, c, u) in enumerate(PEOPLE)
    ]
    return make_df(spark, rows, USERS_SCHEMA)


def test_summary_overwrites_existing_file_with_expected_content(people, tmp_path):
    summary.write_summary(people.limit(1), str(tmp_path), day(0))
    summary.write_summary(people, str(tmp_path))
    assert [file.name for file in tmp_path.glob("[!.]*")] == ["summary_2025-02-27.csv"]
    assert (
        tmp_path / "summary_2025-02-27.csv"
    ).read_bytes() == EXPECTED_SUMMARY.encode()


def test_summary_lines(spark, data_dir):
    expected = by_hand.expected_summary(table(data_dir, "stored_users"))
    assert_rows_equal(
        summary.write_summary_report(spark, data_dir),
        [(n, *line) for n, line in enumerate(expected, 1)],
    )


def test_summary_file_preserves_order_across_partitions(spark, odd_dir, tmp_path):
    with force_large_data_plan(spark):
        summary.write_summary(read_users(spark, odd_dir), str(tmp_path), day(9))
    expected = "".join(
        line + "\n"
        for _, line in by_hand.expected_summary(table(odd_dir, "stored_users"))
    )
    assert (tmp_path / f"summary_{day(9)}.csv").read_bytes() == expected.encode()


def test_custom_report_rules(people):
    rules = ReportRules(
        ("female", "n.a."),
        ((0, 17, "minor"),),
        "rest",
        ("Android", "curl/8.", "(\\E"),
        "none",
    )
    labelled = demographics.with_labels(people, rules).filter("id IN (2, 4, 8, 9)")
    assert_rows_equal(
        labelled.select("age_range", "os", "gender_counted"),
        [
            ("minor", "Android", True),
            ("rest", "Android", False),
            ("rest", "none", False),
            ("rest", "curl/8.", False),
        ],
    )
    gender_report = tallies.build_all_reports(people, rules).filter("report = 'gender'")
    assert_rows_equal(
        gender_report.select("gender", "total"), [("female", 3), ("n.a.", 0)]
    )


def test_counts_table_merges_out_of_order_dates_idempotently(spark, tmp_path):
    def merge(*records):
        ReportCounts(spark, str(tmp_path)).merge(
            make_df(spark, records, DELIVERIES_SCHEMA)
        )

    counts = ReportCounts(spark, str(tmp_path))
    for _ in range(2):
        counts.start(make_df(spark, [make_user(1, age=5)], USERS_SCHEMA))
    merge(make_delivery(1, on=2, age=5), make_delivery(1, on=2, age=5))
    merge(make_delivery(1, on=2, age=5), make_delivery(2, on=1, age=15))
    assert_rows_equal(
        counts.read().select("age_range", "total", "added"),
        [("00-10", 2, 1), ("11-20", 1, 1)],
    )


def test_distinct_users_per_city(spark, data_dir):
    ids_by_city = defaultdict(list)
    for row in table(data_dir, "stored_users"):
        ids_by_city[row["users_address_city"]].append(row["users_id"])
    rows = estimates.approx_distinct_users(spark, data_dir).collect()
    assert Counter((row.city, row.registers) for row in rows) == Counter(
        (c, len(ids)) for c, ids in ids_by_city.items()
    )
    for row in rows:
        assert row.approx_users == pytest.approx(
            len(set(ids_by_city[row.city]) - {None}), rel=0.05, abs=2
        )


def test_merges_daily_sketches_with_overlapping_users(spark, tmp_path):
    users = spark.range(300_000).selectExpr(
        "id % 120000 AS users_id",
        "'Aville' AS users_address_city",
        "date_add('2025-01-01', int(id / 100000))",
    )
    estimates.write_city_sketches(
        users.toDF(*users.columns[:2], "date_insertion"), str(tmp_path)
    )
    city = estimates.estimate_city_users(
        read_table(spark, str(tmp_path), estimates.CITY_SKETCHES_SCHEMA)
    ).first()
    assert (city.registers, city.approx_users) == (
        300_000,
        pytest.approx(120_000, rel=0.03),
    )


def test_percentiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for row in table(data_dir, "stored_users"):
        for measure in ("age", "height", "weight"):
            if 0 < (row[f"users_{measure}"] or 0) < math.inf:
                groups[row["users_gender"], measure].append(row[f"users_{measure}"])
    rows = estimates.approx_measure_quantiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (*key, pct) for key in groups for pct in (5, 25, 50, 75, 95)
    )
    for gender, measure, pct, n, estimate in rows:
        values = sorted(groups[gender, measure])
        ranks = range(
            bisect.bisect_left(values, estimate) + 1,
            bisect.bisect_right(values, estimate) + 1,
        )
        assert n == len(values)
        assert any(abs(rank - n * pct / 100) <= 0.01 * n + 1 for rank in ranks)


def test_frequent_user_agents(spark, data_dir):
    agent_counts = Counter(
        row["users_useragent"] for row in table(data_dir, "stored_users")
    )
    del agent_counts[None]
    expected = [
        (agent, by_hand.system(agent), n)
        for agent, n in agent_counts.items()
        if n * 200 >= agent_counts.total()
    ]
    assert_rows_equal(estimates.frequent_user_agents(spark, data_dir), expected)


def test_detects_user_agent_at_exact_threshold_in_high_cardinality_data(spark):
    agent = F.expr("IF(id % 200 = 7, 'Linux', string(id))").alias("users_useragent")
    assert_rows_equal(
        estimates.dominant_agents(spark.range(0, 40_000, 1, 7).select(agent)),
        [("Linux", "Linux", 200)],
    )
