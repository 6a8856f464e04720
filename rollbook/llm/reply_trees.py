"""Select the top-scoring root-to-leaf paths in reply trees using pointer-jumping self-joins.

After round k, each message has a pointer to its 2**k-th ancestor and the sum of scores up to it. A
tree of depth d therefore takes log2(d) rounds, and a message drops out once it reaches its root.
Branches are ranked at their leaves, and only the selected ones are expanded into full paths, reusing
the ancestor tables. Message text is not carried through any of these steps.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.groups import SMALL_GROUP_ROWS, find_hot_keys
from rollbook.sources.scratch import Scratch


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to trees in which each message replies to the previous one.

    Every row becomes a message, including duplicates. Null turns sort last, and ties on turn are
    broken by role, text prefix and a hash of the full text. Null roles and texts become empty strings.
    """
    filled = turns.selectExpr(
        "conv_id AS tree_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    # Sorting by the full text would prevent pruning that column when only the tree structure is needed.
    sort_keys = (
        F.asc_nulls_last("turn"),
        "role",
        F.substring("text", 1, 32),
        F.xxhash64("text"),
    )
    row_number = F.row_number().over(Window.partitionBy("tree_id").orderBy(*sort_keys))
    numbered = filled.select("tree_id", row_number.alias("message_id"), "role", "text")
    return numbered.withColumns(
        {"parent_id": F.expr("nullif(message_id - 1, 0)"), "score": F.lit(0.0)}
    )


def select_top_branches(
    messages: DataFrame, num_branches: int = 1, small: int = SMALL_GROUP_ROWS
) -> DataFrame:
    """Return (tree_id, rank, score, position, role, text) for messages on each tree's top `num_branches` paths.

    `messages` has tree_id, message_id, parent_id, score, role and text. A path's `score` is the mean
    over its messages, treating null and NaN as 0; ties go to the longer path, then to the smaller leaf id.
    A message whose parent is null or missing is a root. Rows with a null tree or message id, and messages
    in or below a cycle, are excluded. Rows that share both ids are merged into one message with the
    minimum parent, maximum score and minimum (role, text). Ranks and positions are 1-based.
    """
    scratch = Scratch(messages.sparkSession, "reply-trees")
    messages = messages.filter("tree_id IS NOT NULL AND message_id IS NOT NULL")
    edges = messages.groupBy("tree_id", F.col("message_id").alias("node")).agg(
        F.min("parent_id").alias("up"),
        F.expr("max(coalesce(nanvl(double(score), 0D), 0D)) AS total"),
        F.lit(1).cast("long").alias("depth"),
    )
    ancestor_tables = _build_ancestor_tables(scratch.hold(edges), scratch)
    path_nodes = scratch.hold(
        _expand_paths(
            _select_top_leaves(ancestor_tables, num_branches), ancestor_tables
        )
    )
    is_hot_key = find_hot_keys(
        ancestor_tables[0].groupBy("tree_id").count(),
        ["tree_id"],
        "count",
        ancestor_tables[0].count(),
        small,
    )

    # Co-partition texts and path nodes by tree, as downstream formatting needs, so texts are shuffled only once.
    # Skewed trees are matched by message instead, so only their selected messages end up in one partition.
    texts = messages.select(
        "tree_id", "message_id", F.struct("role", "text").alias("said")
    )
    by_tree = _attach_message_texts(
        path_nodes.repartition("tree_id"), texts.repartition("tree_id")
    )
    if is_hot_key is None:
        return by_tree
    return by_tree.filter(~is_hot_key).union(
        _attach_message_texts(
            path_nodes.filter(is_hot_key), texts.filter(is_hot_key)
        ).repartition("tree_id")
    )


def _attach_message_texts(path_nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add role and text to each path node using a window. A join would reshuffle inputs partitioned by tree."""
    content = F.min("said").over(Window.partitionBy("tree_id", "message_id"))
    combined = texts.unionByName(path_nodes, allowMissingColumns=True).withColumn(
        "said", content
    )
    return combined.filter("position IS NOT NULL").select(
        "tree_id", "rank", "score", "position", "said.*"
    )


def _build_ancestor_tables(edges: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Return a table of active nodes per round: `up` is the ancestor 2**round levels up, or null past the root.

    `total` and `depth` are the score sum and message count from `node` up to but excluding `up`.
    A tree has nodes at every depth, so if no node reaches its root in a round, only cycles remain.
    """
    tables, prev_num_active = [edges], None
    while (num_active := tables[-1].filter("up IS NOT NULL").count()) not in (
        0,
        prev_num_active,
    ):
        all_nodes = reduce(
            DataFrame.union,
            [table.filter("up IS NULL") for table in tables[:-1]],
            tables[-1],
        )
        ancestors = all_nodes.toDF(
            "tree_id", "up", "next_up", "more_total", "more_depth"
        )
        joined = (
            tables[-1]
            .filter("up IS NOT NULL")
            .join(ancestors, ["tree_id", "up"], "left")
        )
        sum_exprs = (
            f"{name} + coalesce(more_{name}, 0) AS {name}"
            for name in ("total", "depth")
        )
        tables.append(
            scratch.hold(
                joined.selectExpr("tree_id", "node", "next_up AS up", *sum_exprs)
            )
        )
        prev_num_active = num_active
    return tables


def _select_top_leaves(
    ancestor_tables: list[DataFrame], num_branches: int
) -> DataFrame:
    """Select each tree's top leaves. Spark applies the rank limit before the shuffle, so wide trees stay cheap."""
    parents = ancestor_tables[0].selectExpr("tree_id", "up AS node").distinct()
    leaves = (
        reduce(DataFrame.union, ancestor_tables)
        .filter("up IS NULL")
        .join(parents, ["tree_id", "node"], "left_anti")
    )
    rank = F.row_number().over(
        Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("depth"), "node")
    )
    scored = leaves.selectExpr("tree_id", "node", "depth", "total / depth AS score")
    return scored.withColumn("rank", rank).filter(F.col("rank") <= num_branches)


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its root-to-leaf path. Taking the longest jumps first doubles the nodes each round."""
    path_nodes = leaves
    for level in reversed(range(len(ancestor_tables) - 1)):
        jumps = (
            ancestor_tables[level]
            .filter("up IS NOT NULL")
            .select("tree_id", "node", "up")
        )
        stack_expr = f"stack(2, node, depth, up, depth - {1 << level}) AS (node, depth)"
        joined = path_nodes.join(jumps, ["tree_id", "node"], "left")
        path_nodes = joined.selectExpr("tree_id", "rank", "score", stack_expr).filter(
            "depth > 0"
        )
    return path_nodes.selectExpr(
        "tree_id", "node AS message_id", "rank", "score", "depth AS position"
    )
