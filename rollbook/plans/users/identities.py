"""Identity resolution: find rows that belong to the same person, regardless of their directory ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import normalize_text
from rollbook.operators.components import connected_components
from rollbook.operators.groups import SMALL_GROUP_ROWS, skew_join, with_group_aggregates
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_users

IDENTIFIER_COLUMNS = ("users_email", "users_phone", "users_ssn")


def group_people(
    users: DataFrame,
    columns: Sequence[str] = IDENTIFIER_COLUMNS,
    small: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Link rows by shared identifiers and return each `id` with the minimum id and size of its connected component.

    Matching ignores surrounding spaces and ASCII case; nulls, '' and 'null' never match. Rows with identical
    identifiers collapse into one node, which deduplicates daily reloads. Each node links only to the lowest
    node sharing a value, so a placeholder shared by millions of nodes adds just one edge per node.
    """
    normalized = users.select(
        "id", *(normalize_text(F.col(name)).alias(name) for name in columns)
    )
    rows = normalized.selectExpr(
        "id", *(f"coalesce(nullif({name}, 'null'), '') AS {name}" for name in columns)
    )
    with Scratch(users.sparkSession, "links") as scratch:
        nodes = scratch.hold(
            rows.groupBy(*columns).agg(
                F.min("id").alias("node"), F.count("*").alias("rows")
            )
        )
        node_count, row_count = nodes.selectExpr(
            "count(*)", "coalesce(sum(rows), 0)"
        ).first()
        identifiers = nodes.select("node", F.posexplode(F.array(*columns))).filter(
            "col <> ''"
        )
        edges = with_group_aggregates(
            identifiers,
            ["pos", "col"],
            {"least": F.min("node")},
            node_count * len(columns),
            small,
        )
        components = connected_components(edges.select("node", "least"), scratch, small)
        labeled_nodes = nodes.join(components, "node", "left").selectExpr(
            *columns, "rows", "coalesce(root, node) AS group_id"
        )
        nodes_with_group_size = Scratch(users.sparkSession, "people").hold(
            with_group_aggregates(
                labeled_nodes,
                ["group_id"],
                {"group_rows": F.sum("rows")},
                node_count,
                small,
            )
        )
    # Rows with no identifiers share one node, but each must form its own group.
    has_no_identifiers = f"concat({', '.join(columns)}) = ''"
    return skew_join(
        rows, nodes_with_group_size, columns, "rows", row_count, small
    ).selectExpr(
        "id",
        f"IF({has_no_identifiers}, id, group_id) AS group_id",
        f"IF({has_no_identifiers}, 1, group_rows) AS group_rows",
    )


def resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored rows by person, matching on email, phone or social security number."""
    return group_people(read_users(spark, data_dir))
