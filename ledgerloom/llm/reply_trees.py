"""Select the top-scoring root-to-leaf paths of reply trees using self-joins.

The messages table has `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`. The joins
use only ids and scores. Message text is shuffled once, by tree, and is never materialised.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.staging import settle
from ledgerloom.operators.keyed import (
    broadcast_if_small,
    first_per_key,
    lookup,
    top_per_key,
    union_all,
    semi_join,
    anti_join,
)

LARGE_TREE_ROWS = 1024

_MESSAGE_KEY = ["tree_id", "message_id"]
_NODE_KEY_TEMPLATE = "named_struct('tree_id', tree_id, 'id', {})"


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert flat turns (`conv_id`, `turn`, `role`, `text`) to linear reply chains.

    Every row becomes a message, including duplicates. Rows are ordered by turn, then role, then
    text, with nulls last. Rows with a null `conv_id` form one conversation.
    """
    sort_keys = map(F.asc_nulls_last, ("turn", "role", "text"))
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    numbered = turns.select("conv_id", row_number.alias("message_id"), "role", "text")
    return numbered.selectExpr(
        "conv_id AS tree_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_paths(
    messages: DataFrame, num_branches: int = 1, crowded_tree_rows: int = LARGE_TREE_ROWS
) -> DataFrame:
    """Return the messages on the top `num_branches` root-to-leaf paths of each tree.

    Output columns are `tree_id`, `branch` (1 is the best), `leaf_id`, `path_score`, `position`
    (0-based), `role` and `text`. A path's score is the mean of its message scores, with null and
    NaN treated as 0. Ties go to the longer path, then to the smaller leaf id.

    A message whose parent is null or missing is a root. Messages whose ancestors form a cycle have
    no root and are excluded. Rows are deduplicated by tree and message id (null-safe), keeping the
    highest score. Other columns are ignored, and empty input gives empty output.

    The result is partitioned by tree. To limit skew, trees with more than `crowded_tree_rows` rows
    are first filtered, across all tasks, to the messages on their selected paths. This threshold
    does not affect the result.
    """
    # Deduplication keeps each message's minimum `version`, which has the highest score.
    versions = messages.selectExpr(
        *_MESSAGE_KEY,
        "struct(-coalesce(nanvl(double(score), 0D), 0D) AS cost, parent_id, role, text) AS version",
    )
    edges = versions.groupBy(*_MESSAGE_KEY).agg(
        F.expr("min(struct(version.cost, version.parent_id)) AS link"),
        F.expr("count(*) AS copies"),
    )
    nodes = edges.selectExpr(
        f"{_NODE_KEY_TEMPLATE.format('message_id')} AS node",
        f"if(link.parent_id IS NULL, NULL, {_NODE_KEY_TEMPLATE.format('link.parent_id')}) AS parent",
        "-link.cost AS score",
        "copies",
    )
    nodes = settle(nodes)
    tree_sizes = nodes.groupBy("node.tree_id").agg(F.sum("copies").alias("size"))
    large_trees = settle(
        tree_sizes.filter(F.col("size") > crowded_tree_rows).select("tree_id")
    )
    return _attach_message_texts(
        settle(_select_best_path_steps(nodes, num_branches)), versions, large_trees
    )


def _attach_message_texts(
    steps: DataFrame, versions: DataFrame, large_trees: DataFrame
) -> DataFrame:
    """Add the message role and text to each path step.

    A join would shuffle the text by message, and grouping by path would shuffle it again. Instead,
    both sides are partitioned by tree and matched with a window function over their union.
    """
    version_dfs = [versions]
    if not large_trees.isEmpty():
        large_trees = broadcast_if_small(large_trees)
        deduplicated = first_per_key(
            semi_join(versions, large_trees), _MESSAGE_KEY, ["version"]
        )
        version_dfs = [
            anti_join(versions, large_trees),
            semi_join(deduplicated, steps.select(*_MESSAGE_KEY)),
        ]
    return (
        union_all(df.repartition("tree_id") for df in (steps, *version_dfs))
        .withColumn("version", F.min("version").over(Window.partitionBy(*_MESSAGE_KEY)))
        .filter("position IS NOT NULL")
        .select(*steps.drop("message_id").columns, "version.role", "version.text")
    )


def _select_best_path_steps(nodes: DataFrame, num_branches: int) -> DataFrame:
    """Return each tree's top paths as one row per `position`, with its `message_id`."""
    paths, jump_tables = _walk_to_roots(nodes)

    parents = nodes.selectExpr("parent AS node").distinct()
    leaves = paths.join(parents, "node", "left_anti").selectExpr(
        "node",
        "node.tree_id",
        "node.id AS leaf_id",
        "total / length AS path_score",
        "length",
    )
    sort_keys = [F.desc("path_score"), F.desc("length"), "leaf_id"]
    steps = top_per_key(
        leaves, ["tree_id"], sort_keys, num_branches, "branch"
    ).selectExpr(
        "struct(tree_id, branch, leaf_id, path_score) AS path",
        "node",
        "length - 1 AS position",
    )
    # Binary lifting: every distance from the leaf is a unique sum of distinct jump lengths, so each
    # message is reached exactly once.
    for jump_table in reversed(jump_tables):
        steps = (
            lookup(steps, jump_table, "node")
            .selectExpr(
                "path",
                "stack(2, node, position, ancestor, position - length) AS (node, position)",
            )
            .filter("position >= 0")
        )
    return steps.selectExpr("path.*", "position", "node.id AS message_id")


def _walk_to_roots(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each rooted `node` with its path `length` and `total` score, plus the jump tables.

    Uses pointer jumping: each iteration joins every unfinished path to the path starting at its
    ancestor, doubling its length, and materialises only those paths. If an iteration finishes no
    path, the remaining ones all lead into cycles and are dropped.
    """
    paths = nodes.selectExpr(
        "node", "parent AS ancestor", "1L AS length", "score AS total"
    )
    finished = paths.filter("ancestor IS NULL")
    unfinished = paths.filter("ancestor IS NOT NULL")
    jump_tables, prev_unfinished_count = [], None
    while (unfinished_count := unfinished.count()) not in (0, prev_unfinished_count):
        ancestor_paths = union_all([finished, unfinished]).selectExpr(
            "node AS ancestor", "struct(ancestor, length, total) AS onward"
        )
        doubled = lookup(unfinished, ancestor_paths, "ancestor").selectExpr(
            "node",
            "onward.ancestor",
            "length + coalesce(onward.length, 0) AS length",
            "total + coalesce(onward.total, 0) AS total",
        )
        jump_tables.append(unfinished.drop("total"))
        paths = settle(doubled)
        prev_unfinished_count = unfinished_count
        finished = union_all([finished, paths.filter("ancestor IS NULL")])
        unfinished = paths.filter("ancestor IS NOT NULL")
    return finished, jump_tables
