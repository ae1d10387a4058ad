"""Convert reply trees into training conversations using self-joins, entirely in the JVM.

Each self-join doubles the distance covered towards the root (pointer jumping), so depth d takes
log2(d) joins. The joins run on narrow *node* rows, where a 64-bit hash, `content`, replaces role and
text. The texts are shuffled once, at the end, to the task that formats their tree. A tree too large
for one task is first filtered, in parallel, to the texts on its selected paths.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    desc,
    first,
    inline,
    lit,
    nanvl,
    nullif,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from plumeline.llm.chat_template import TURN_END, escape_markers, turn_header
from plumeline.llm.columns import null_to_empty
from plumeline.operators.frames import last_per_key
from plumeline.operators.joins import materialise_lookup, split_off_large_groups
from plumeline.workspace import materialize_parquet

# Trees with more text than this are filtered to their selected paths before going to a single task.
TREE_BYTES = 8 * 2**20

_NODE_KEY = ["tree", "node"]
_CONTENT_KEY = ["tree", "content"]
_PATH_KEY = ["tree", "branch", "leaf_id", "score"]


def format_reply_trees(
    messages: DataFrame, branches: int = 1, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of each `conv_id`.

    Messages have `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are ranked
    by highest mean message score, then greatest length, then smallest leaf id. Returns
    `conv_id`, `branch` (1-based), `leaf_id`, `score`, `formatted` and `loss_spans`, which are the
    UTF-8 byte ranges of the texts from `loss_roles`.

    A message with a null or missing parent is a root. Messages with a null id or a cycle among their
    ancestors are dropped. Rows with the same id are deduplicated, keeping the highest score. Null
    scores become 0, null roles and texts become empty, and a null `conv_id` forms its own tree.
    Trees can be any size, but each path must fit in a row. Other columns are ignored, and
    empty input produces empty output.
    """
    rows = _with_content(
        messages.filter("message_id IS NOT NULL"),
        col("message_id").alias("node"),
        col("parent_id").alias("parent"),
        zeroifnull(nanvl(col("score").cast("double"), lit(0.0))).alias("score"),
    )
    nodes = last_per_key(rows.drop("role", "text"), _NODE_KEY, ["score", "parent"])
    return _format_paths(
        _with_texts(_select_best_paths(nodes, branches), rows), loss_roles
    )


def format_reply_chains(
    turns: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Like `format_reply_trees`, for rows of `conv_id`, `turn`, `role` and `text`, all scored 0.

    Each row, including duplicates, is a reply to the previous one, and messages are numbered from 1.
    Null turns sort last, and ties are broken by role, then text.
    """
    rows = _with_content(turns, col("turn"), xxhash64("conv_id", "turn").alias("seat"))
    tied_turns = materialise_lookup(rows.groupBy("seat").count().filter("count > 1"))
    # Include the text in the sort key only for rows that share a turn.
    tie_breaker = when(col("count") > 1, struct("role", "text"))
    turn_window = Window.partitionBy("tree").orderBy(
        asc_nulls_last("turn"), tie_breaker
    )
    numbered = rows.join(tied_turns, "seat", "left").withColumn(
        "node", row_number().over(turn_window)
    )
    parent = nullif(col("node") - 1, lit(0)).alias("parent")
    nodes = numbered.select(*_NODE_KEY, "content", parent, lit(0.0).alias("score"))
    return _format_paths(_with_texts(_select_best_paths(nodes, 1), rows), loss_roles)


def _with_content(messages: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `tree`, `role`, `text` and `extra_cols`, and add the `content` hash."""
    # Wrap the id in a struct to make the join key null-safe.
    tree = struct("conv_id").alias("tree")
    rows = messages.select(
        tree,
        *(null_to_empty(name).alias(name) for name in ("role", "text")),
        *extra_cols,
    )
    return rows.withColumn("content", xxhash64("role", "text"))


def _select_best_paths(nodes: DataFrame, branches: int) -> DataFrame:
    """Return one row per node of each selected path, with `content` and `height` above the leaf."""
    nodes = materialize_parquet(nodes)
    root_paths, jump_tables = _compute_paths_to_root(nodes)
    leaves = materialize_parquet(_select_best_leaves(nodes, root_paths, branches))
    # In a single-leaf tree, every node connected to a root is on that leaf's path.
    linear_paths = leaves.filter("is_only").select(
        *_PATH_KEY, col("length").alias("depth")
    )
    height = (col("depth") - col("length")).alias("height")
    path_nodes = root_paths.join(linear_paths.hint("merge"), "tree").select(
        *_PATH_KEY, height, "content"
    )

    branch_leaves = leaves.filter("NOT is_only")
    if max_length := branch_leaves.agg(F.max("length")).first()[0]:
        traced = _trace_paths(
            branch_leaves, jump_tables[: (max_length - 1).bit_length()]
        )
        traced = traced.join(nodes.select(*_NODE_KEY, "content"), _NODE_KEY).drop(
            "node"
        )
        path_nodes = path_nodes.unionByName(traced)
    return materialize_parquet(path_nodes)


def _compute_paths_to_root(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each root path's `length` and `total` score, and jump tables of 2^k-th ancestors."""
    frontier = nodes.select(
        *_NODE_KEY,
        "content",
        col("parent").alias("up"),
        lit(1).cast("long").alias("length"),
        col("score").alias("total"),
    )
    resolved, jump_tables = [], []
    num_pending = frontier.filter("up IS NOT NULL").count()
    prev_num_pending = None
    # In a tree, some node reaches its root in every iteration. No progress means only cycles remain.
    while num_pending not in (0, prev_num_pending):
        all_paths = functools.reduce(DataFrame.union, resolved, frontier).drop(
            "content"
        )
        # Later iterations have few rows, but broadcasting would gain little and load one machine.
        ancestor_paths = all_paths.toDF("tree", "up", "beyond", "more", "rest").hint(
            "merge"
        )
        resolved.append(frontier.filter("up IS NULL"))
        joined = frontier.filter("up IS NOT NULL").join(
            ancestor_paths, ["tree", "up"], "left"
        )
        extended = joined.select(
            *_NODE_KEY,
            "content",
            col("beyond").alias("up"),
            (col("length") + zeroifnull("more")).alias("length"),
            (col("total") + zeroifnull("rest")).alias("total"),
            when(col("more").isNotNull(), col("up")).alias("ancestor"),
        )
        observation = Observation()
        extended = materialize_parquet(
            extended.observe(observation, count("up").alias("left"))
        )
        jump_tables.append(
            extended.filter("ancestor IS NOT NULL").select(*_NODE_KEY, "ancestor")
        )
        frontier, num_pending, prev_num_pending = (
            extended.drop("ancestor"),
            observation.get["left"],
            num_pending,
        )
    return (
        materialize_parquet(
            functools.reduce(DataFrame.union, resolved, frontier.filter("up IS NULL"))
        ),
        jump_tables,
    )


def _select_best_leaves(
    nodes: DataFrame, root_paths: DataFrame, branches: int
) -> DataFrame:
    """Return each tree's top leaves. Spark limits the rank map-side, so wide trees cause no skew."""
    parents = nodes.select("tree", col("parent").alias("node")).dropna().distinct()
    leaves = root_paths.join(parents.hint("merge"), _NODE_KEY, "left_anti").withColumns(
        {"leaf_id": col("node"), "score": col("total") / col("length")}
    )
    rank_window = Window.partitionBy("tree").orderBy(
        desc("score"), desc("length"), "node"
    )
    ranked = leaves.withColumn("branch", row_number().over(rank_window))
    is_only_leaf = count("*").over(Window.partitionBy("tree")) == 1
    top_leaves = ranked.filter(col("branch") <= max(branches, 2)).withColumn(
        "is_only", is_only_leaf
    )
    return top_leaves.filter(col("branch") <= branches).select(
        *_PATH_KEY, "node", "length", "is_only"
    )


def _trace_paths(leaves: DataFrame, jump_tables: Sequence[DataFrame]) -> DataFrame:
    """Return every `node` on the paths to `leaves`. Each path skips jumps that overshoot its root."""

    def get_start_nodes(level: int) -> DataFrame:
        level_leaves = leaves.filter(col("length").between(2**level // 2 + 1, 2**level))
        return level_leaves.select(
            *_PATH_KEY, "node", lit(0).cast("long").alias("height")
        )

    path_nodes = get_start_nodes(len(jump_tables))
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        path_nodes = _with_ancestors(path_nodes, jump_table, 2**level).unionByName(
            get_start_nodes(level)
        )
    return path_nodes


def _with_ancestors(
    path_nodes: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """Add a row for each path node's ancestor `distance` levels up, if there is one."""
    ancestor_height = (col("height") + distance).alias("height")
    ancestor = struct(col("ancestor").alias("node"), ancestor_height)
    node_and_ancestor = inline(array(struct("node", "height"), ancestor))
    return (
        path_nodes.join(jump_table, _NODE_KEY, "left")
        .select(*_PATH_KEY, node_and_ancestor)
        .filter("node IS NOT NULL")
    )


def _with_texts(path_nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Add `role` and `text` to each path node, and repartition by tree."""
    size = F.sum(octet_length("role") + octet_length("text") + 64)
    texts = rows.select(*_CONTENT_KEY, "role", "text")
    texts, large_tree_texts = split_off_large_groups(texts, ["tree"], size > TREE_BYTES)
    if large_tree_texts is not None:
        selected_texts = large_tree_texts.dropDuplicates(_CONTENT_KEY).join(
            path_nodes, _CONTENT_KEY, "left_semi"
        )
        texts = texts.unionByName(selected_texts)
    # Use a window instead of a join to avoid a shuffle by content before the shuffle by tree.
    combined = path_nodes.unionByName(texts, allowMissingColumns=True).repartition(
        "tree"
    )
    content_window = Window.partitionBy(*_CONTENT_KEY)
    filled_cols = {
        name: first(name, ignorenulls=True).over(content_window)
        for name in ("role", "text")
    }
    return combined.withColumns(filled_cols).filter("branch IS NOT NULL")


def _format_paths(path_nodes: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    parts = path_nodes.withColumns(
        {"head": turn_header("role"), "body": escape_markers("text")}
    )
    body_size = octet_length("body")
    path_window = Window.partitionBy("tree", "branch").orderBy(desc("height"))
    body_end = F.sum(octet_length("head") + body_size + len(TURN_END)).over(
        path_window
    ) - len(TURN_END)
    turn = struct(
        struct((body_end - body_size).alias("start"), body_end.alias("end")).alias(
            "span"
        ),
        col("role").isin(*loss_roles).alias("has_loss"),
        concat("head", "body", lit(TURN_END)).alias("piece"),
    )
    paths = parts.withColumn("turn", turn).groupBy(*_PATH_KEY)
    return paths.agg(sort_array(collect_list("turn")).alias("turns")).select(
        "tree.conv_id",
        "branch",
        "leaf_id",
        "score",
        array_join("turns.piece", "").alias("formatted"),
        F.filter("turns", lambda turn: turn["has_loss"])["span"].alias("loss_spans"),
    )
