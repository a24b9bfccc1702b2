"""Build conversations from reply trees using only built-in Spark functions.

Iterative self-joins enumerate every leaf-to-root path. Each join doubles the distance covered (pointer jumping),
so a thread a thousand replies deep needs ten joins. Each tree's paths are ranked by message score. These steps
don't read the message texts, which are then attached to the selected paths and formatted in a single shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.chat_template import ChatTemplate
from reelrank.llm.spread import salted_lookup_join
from reelrank.operators.ranking import top_k
from reelrank.sources.scratch import materialize

MESSAGE_KEY = ["conv_id", "message_id"]
MESSAGE_COLUMNS = (*MESSAGE_KEY, "parent_id", "role", "text", "score")

LARGE_TREE_MESSAGES = 10_000
MAX_BROADCAST_TREES = 100_000


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows, treating each turn as a reply to the previous one.

    The output schema matches ``format_best_branches``, with the last turn as ``leaf_id``. No rows are dropped:
    turn numbers may have gaps, null turns sort last, and rows with the same turn are ordered by role and text.
    Rows with a null ``conv_id`` form a single conversation.
    """
    texts = turns.select("conv_id", "turn", "role", "text").toDF(
        *MESSAGE_KEY, "role", "text"
    )
    prev_id = F.lag("message_id").over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("message_id"))
    )
    links = (
        texts.select(MESSAGE_KEY)
        .distinct()
        .withColumns({"parent_id": prev_id, "score": F.lit(None).cast("double")})
    )
    return _format_trees(links, texts, 1, template)


def format_best_branches(
    messages: DataFrame, branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths per ``conv_id``, producing one conversation per path.

    ``messages`` must contain ``MESSAGE_COLUMNS``; other columns are ignored. The output has ``conv_id``, ``rank``
    (1-based), ``leaf_id``, ``score``, ``n_turns``, ``text`` and ``loss_mask``. A path's score is the mean of its
    message scores, ignoring nulls and NaNs; unscored paths rank last. Ties are broken by longest path, then by
    smallest leaf id.

    A message whose parent is null or missing is a root. Messages in or descending from a cycle have no root and
    are dropped. Messages are deduplicated by id, keeping the highest score. Null is a valid id but can't be
    referenced as a parent. Null roles and texts are treated as empty strings, and empty input returns an empty
    result. Each conversation is a single row and must fit in one task's memory; a whole tree doesn't have to.
    """
    if not 1 <= branches <= 1000:
        raise ValueError("branches must be between 1 and 1000")
    score = F.nanvl(F.col("score").cast("double"), F.lit(None))
    cleaned = messages.select(*MESSAGE_COLUMNS).withColumn("score", score)
    dedup_order = [F.desc("score"), "parent_id"]
    links = top_k(cleaned.drop("role", "text"), MESSAGE_KEY, dedup_order, 1)
    texts = top_k(cleaned, MESSAGE_KEY, [*dedup_order, "role", "text"], 1).select(
        *MESSAGE_KEY, "role", "text"
    )
    return _format_trees(links, texts, branches, template)


def _format_trees(
    links: DataFrame, texts: DataFrame, branches: int, template: ChatTemplate
) -> DataFrame:
    """Format the top paths. Each message has one ``links`` row (parent and score) and one or more ``texts`` rows."""
    # Use struct join keys because struct fields are compared null-safely.
    parent_id = F.col("parent_id").cast(links.schema["message_id"].dataType)
    parent = F.when(
        parent_id.isNotNull(), F.struct("conv_id", parent_id.alias("message_id"))
    )
    nodes = materialize(
        links.select(
            F.struct(*MESSAGE_KEY).alias("node"), parent.alias("parent"), "score"
        )
    )
    path_positions = _best_path_positions(nodes, branches)

    large_trees = _find_large_trees(nodes)
    if not large_trees.isEmpty():
        path_positions = materialize(path_positions)
        texts = _prune_large_trees(texts, large_trees, path_positions)

    # Both windows and the formatting step reuse this partitioning, avoiding further shuffles.
    combined = texts.unionByName(
        path_positions.select("node.*", "place"), allowMissingColumns=True
    ).repartition("conv_id")
    window = Window.partitionBy(MESSAGE_KEY).orderBy(
        F.asc_nulls_last("role"), F.asc_nulls_last("text")
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    enriched = combined.withColumns(
        {
            "part": F.row_number().over(window),
            "places": F.collect_list("place").over(full_window),
        }
    )
    turns = enriched.filter(F.col("place").isNull()).select(
        "conv_id", "part", "role", "text", F.inline("places")
    )
    position = F.struct((-F.col("height")).alias("depth"), "part")
    return template.format(
        turns.withColumn("position", position), ["conv_id", "rank", "leaf_id", "score"]
    )


def _best_path_positions(nodes: DataFrame, branches: int) -> DataFrame:
    """Return each ``node`` on a tree's top paths with a ``place`` struct: path rank, leaf id, score and node height."""
    paths = root_to_leaf_paths(nodes.select("node", "parent"))
    scores = nodes.filter(F.col("score").isNotNull()).select("node", "score")
    if scores.isEmpty():
        scored = paths.withColumn("score", F.lit(None).cast("double"))
    else:
        scored = salted_lookup_join(paths, scores, "node", "leaf", "left")
    # Decimal sums are order-independent, so branches with equal scores tie exactly.
    mean_score = (
        F.avg(F.col("score").try_cast("decimal(28, 9)")).cast("double").alias("score")
    )
    path_stats = scored.groupBy("leaf").agg(mean_score, F.count("*").alias("length"))
    keyed = path_stats.withColumns(
        {"conv_id": F.col("leaf.conv_id"), "leaf_id": F.col("leaf.message_id")}
    )
    top_paths = top_k(
        keyed,
        ["conv_id"],
        [F.desc("score"), F.desc("length"), F.asc_nulls_last("leaf_id")],
        branches,
    )
    return paths.join(top_paths, "leaf").select(
        "node", F.struct("rank", "leaf_id", "score", "height").alias("place")
    )


def _find_large_trees(nodes: DataFrame) -> DataFrame:
    """Return the largest trees' keys, capped for broadcast. Any other tree is small or a tiny fraction of the data."""
    sizes = (
        nodes.groupBy(F.struct("node.conv_id").alias("tree"))
        .count()
        .filter(F.col("count") > LARGE_TREE_MESSAGES)
    )
    return materialize(
        sizes.orderBy(F.desc("count")).limit(MAX_BROADCAST_TREES).select("tree")
    )


def _prune_large_trees(
    texts: DataFrame, large_trees: DataFrame, places: DataFrame
) -> DataFrame:
    """Drop texts in large trees that aren't on a selected path, so no task receives an entire large tree."""
    keyed = texts.withColumns(
        {"tree": F.struct("conv_id"), "node": F.struct(*MESSAGE_KEY)}
    )
    large_df, other_df = (
        keyed.join(F.broadcast(large_trees), "tree", how)
        for how in ("left_semi", "left_anti")
    )
    return other_df.unionByName(large_df.join(places, "node", "left_semi")).select(
        texts.columns
    )


def root_to_leaf_paths(links: DataFrame) -> DataFrame:
    """Return every ``node`` on the path from each ``leaf`` to its root, with its ``height`` above the leaf.

    ``links`` must have one row per ``node``, with its ``parent``.
    """
    replies = links.filter(F.col("parent").isNotNull())
    valid_parents = links.select(F.col("node").alias("parent"))
    # Each jump pointer maps ``origin`` to its ancestor ``stride`` levels up.
    jumps = materialize(
        salted_lookup_join(replies, valid_parents, "parent", "node")
        .select("node", "parent")
        .toDF("origin", "node")
    )
    leaves = links.join(jumps.select("node").distinct(), "node", "left_anti")
    paths = [
        materialize(
            leaves.select("node", "node", F.lit(0).cast("bigint")).toDF(
                "origin", "node", "height"
            )
        )
    ]

    frontier = paths[0]
    stride = 1
    n_jumps = jumps.count()
    prev_n_jumps = None
    # The number of jump pointers shrinks on every iteration, unless only those leading into cycles remain.
    while n_jumps not in (0, prev_n_jumps):
        # A single join extends the paths and doubles the jump pointers (the rows with a null height).
        combined = frontier.unionByName(jumps, allowMissingColumns=True)
        joined = materialize(
            salted_lookup_join(combined, jumps.toDF("node", "target"), "node", "origin")
        )
        jumps = joined.filter(F.col("height").isNull()).select(
            "origin", F.col("target").alias("node")
        )
        matched = joined.filter(F.col("height").isNotNull())
        paths.append(
            matched.select("origin", "target", F.col("height") + stride).toDF(
                *frontier.columns
            )
        )
        # Drop unmatched nodes: with no ancestor at this stride, they have none at a longer one.
        frontier = matched.select(frontier.columns).union(paths[-1])
        stride, n_jumps, prev_n_jumps = 2 * stride, jumps.count(), n_jumps

    all_paths = reduce(DataFrame.union, paths)
    rooted_paths = (
        all_paths.join(jumps.select("origin"), "origin", "left_anti")
        if n_jumps
        else all_paths
    )
    return rooted_paths.withColumnRenamed("origin", "leaf")
