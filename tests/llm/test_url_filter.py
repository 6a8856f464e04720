"""Test URL filtering and its underlying range join against brute-force rule matching. All URLs are synthetic."""

import random
import re

from rollbook.llm.prefix_join import prefix_join
from rollbook.llm.url_filter import (
    EXAMPLE_RULES,
    drop_blocked,
    filter_urls,
    apply_url_rules,
)
from tests.llm.corpora import (
    max_partition_fraction,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support.compare import (
    force_large_data_plan,
    assert_matches_sql,
    assert_rows_equal,
    settings,
)
from tests.support.made_up import make_df


def expected_verdict(page_id, url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if (host == domain or host.endswith("." + domain))
        and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


def run_url_filter(spark, pages, rules, **kwargs):
    pages = with_conflicting_columns(
        make_df(spark, pages, "page_id long, url string"),
        ["host", "path", "key", "rule"],
    )
    return apply_url_rules(
        pages,
        make_df(spark, rules, "host string, path string, verdict string"),
        **kwargs,
    )


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    assert_matches_sql(filter_urls, spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Broadcast|Cartesian",
        get_physical_plan(filter_urls(spark, sample_dir)),
    )


def test_handles_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "http://a.NET?x=/en/",
        "http://planet/",
    ]
    urls += [
        "http://EXAMPLE.net/en/#/de/",
        "http://example.net/EN/",
        "http://myexample.net/en/",
        "x://É.org/fr/é",
    ]
    urls += [
        "http://example.net:80/",
        "http://net./",
        "http://a.org/?to=http://b.net/",
        "http://a\n.net/\n",
    ]
    urls += ["http://" + "a." * 20_000 + "example.com/de/" + "x" * 200_000]
    pages = [*enumerate(urls), (None, urls[5]), (5, urls[5]), (5, urls[8])]
    assert_rows_equal(
        run_url_filter(spark, pages, EXAMPLE_RULES),
        {expected_verdict(*page, EXAMPLE_RULES) for page in pages},
    )


def test_matches_nested_rules_across_partitions(spark):
    rng = random.Random(3)

    def make_host_and_path(max_labels, max_path_chars):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(
            rng.choices("/1a\U0010ffff", k=rng.randint(0, max_path_chars))
        )

    rules = [
        (*make_host_and_path(3, 4), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    pages = [(n, "https://" + "".join(make_host_and_path(4, 5))) for n in range(2000)]
    with force_large_data_plan(spark), settings(spark, shuffle_partitions=16):
        assert_rows_equal(
            run_url_filter(spark, pages, rules),
            [expected_verdict(*page, rules) for page in pages],
        )


def test_handles_edge_case_rules_and_empty_tables(spark):
    pages = [(1, "http://a.net/x")]
    rules = [
        ("A.net", None, "allow"),
        ("a.net", "", "block"),
        (None, "/x", "allow"),
        ("a.net", "/x", None),
    ]
    assert_rows_equal(
        run_url_filter(spark, pages, [*rules, ("a.net", "/x#", "allow")]),
        [(1, "a.net", "/x", "a.net", "block")],
    )
    assert_rows_equal(
        run_url_filter(spark, pages, [], default="block"),
        [(1, "a.net", "/x", None, "block")],
    )
    assert run_url_filter(spark, [], rules).isEmpty()


def test_drops_blocked_pages_and_preserves_other_rows(spark):
    rows = [
        (1, "http://a.net/", "x"),
        (None, "http://b.net/", "y"),
        (2, None, "z"),
        (2, None, "z"),
    ]
    rules_df = make_df(spark, EXAMPLE_RULES, "host string, path string, verdict string")
    assert_rows_equal(
        drop_blocked(
            make_df(spark, rows, "page_id long, url string, verdict string"), rules_df
        ),
        rows[2:],
    )


def test_hot_prefix_does_not_skew_partitions(spark):
    keys_df = spark.range(6000).selectExpr(
        "concat(IF(id % 3 = 0, 'cold', 'hot'), '/', id) AS key"
    )
    with force_large_data_plan(spark), settings(spark, shuffle_partitions=16):
        joined_df = prefix_join(
            keys_df, make_df(spark, [("h",), ("hot/",), ("x",)], "prefix string")
        )
        assert_rows_equal(
            joined_df.groupBy("prefix").count(),
            [("h", 4000), ("hot/", 4000), (None, 2000)],
        )
        assert max_partition_fraction(joined_df) < 0.2
