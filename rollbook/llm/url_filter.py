"""Filter URLs against host and path allowlists and blocklists using sort-merge range joins.

Reversing the labels of `www.example.net` gives `net.example.www.`, so a host and its subdomains
share a prefix. A first prefix join finds the rule hosts that match each URL. A second, keyed on the
matched host plus the path, finds that host's longest matching rule. The lists may be of any size, and
a skewed host with most of the URLs or most of the rules is spread across many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import lower_ascii
from rollbook.llm.corpus import anti_join_ids
from rollbook.llm.prefix_join import prefix_join
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_input

EXAMPLE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

_HOST_AND_PATH = "://([^/?#]*+)([^?#]*+)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Apply (host, path, verdict) rules to (page_id, url) pages and return (page_id, host, path, rule, verdict).

    The host follows the first `://` and includes any port; the path ends before `?` or `#`. Both are
    empty if the URL is null or has no `://`. A rule matches its host and all subdomains, ignoring ASCII
    case, if its path is a prefix of the URL's path. The longest rule wins, then the one with the longer host,
    then the verdict that sorts last, so 'block' overrides 'allow'. If no rule matches, `rule` is null and
    the verdict is `default`. A rule with a null path matches all paths; one with a null host or verdict is
    ignored. The output is deduplicated on (page_id, host, path).
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed_urls = pages.select(
        "page_id", lower_ascii(host).alias("host"), path.alias("path")
    )
    rules = scratch.hold(_deduplicate_rules(rules))

    host_prefixes = rules.select(F.col("site").alias("prefix")).distinct()
    host_matches = prefix_join(
        parsed_urls.withColumn("key", _build_join_key(_reverse_host(F.col("host")))),
        host_prefixes,
    )
    host_matches = scratch.hold(
        host_matches.select(*parsed_urls.columns, F.col("prefix").alias("site"))
    )

    path_prefixes = rules.selectExpr("concat(site, '?', path) AS prefix", "choice")
    probes = host_matches.filter("site IS NOT NULL").withColumn(
        "key", _build_join_key(F.col("site"))
    )
    path_matches = prefix_join(probes, path_prefixes, longest_only=True)
    return (
        path_matches.unionByName(
            host_matches.filter("site IS NULL"), allowMissingColumns=True
        )
        .groupBy(*parsed_urls.columns)
        .agg(F.max("choice").alias("choice"))
        .select(
            *parsed_urls.columns,
            "choice.rule",
            F.coalesce("choice.verdict", F.lit(default)).alias("verdict")
        )
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Drop all rows whose `page_id` has any URL with the verdict 'block', preserving all columns."""
    blocked_ids = (
        apply_url_rules(pages, rules, default)
        .filter("verdict = 'block'")
        .select("page_id")
        .distinct()
    )
    return anti_join_ids(
        pages, Scratch(pages.sparkSession, "blocked").hold(blocked_ids), "page_id"
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one (site, path, choice) row per rule that can match a URL. `choice` sorts by rule precedence."""
    normalised = rules.select(
        lower_ascii(F.col("host")).alias("host"), "path", "verdict"
    ).fillna({"path": ""})
    return (
        normalised.filter(
            "NOT host RLIKE '[/?#]' AND NOT path RLIKE '[?#]' AND verdict IS NOT NULL"
        )
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", F.concat("host", "path"))
        .select(
            _reverse_host(F.col("host")).alias("site"),
            "path",
            F.expr(
                "struct(length(rule) AS length, length(host) AS host_length, verdict, rule) AS choice"
            ),
        )
    )


def _build_join_key(reversed_host: Column) -> Column:
    """Build the prefix join key. Hosts contain no `?` and paths no `#`, so a match cannot overrun a delimiter."""
    return F.concat(reversed_host, F.lit("?"), F.concat_ws("#", "path", "page_id"))


def _reverse_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the example rules to every page's URL, allowing URLs that match no rule."""
    rules = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in EXAMPLE_RULES)))
    )
    return apply_url_rules(
        read_input(spark, data_dir, "pages"), rules.toDF("host", "path", "verdict")
    )
