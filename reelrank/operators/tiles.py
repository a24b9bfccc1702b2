"""Top-k scoring of queries against the items in their assigned cells, using tiled matrix multiplication.

Each cell is split into item slices and query shards. A tile is one (slice, shard) pair, which a single task
scores as a matrix product. This bounds a task's input regardless of cell skew, avoids broadcasting vectors,
and lets a tile emit ``k`` rows per query instead of one per pair.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from reelrank.functions.matrices import (
    chunked_dot_products,
    kth_largest_lower_bound,
    rank_within_groups,
)
from reelrank.operators.passes import batch_id_for_key, materialize_sequentially
from reelrank.operators.ranking import top_k
from reelrank.operators.skew import (
    deal_out,
    explode_shards,
    join_lookup,
    shard_id_for_value,
    task_count,
)
from reelrank.sources.scratch import create_local_df, materialize

VECTORS_PER_TASK = 2**17

# (min, max): fewer pairs than min don't justify a task's overhead; more than max justify another wave of tasks.
PAIRS_PER_TASK = (2**16, 2**28)
MAX_COPIES_IN_PLACE = 8
COPIES_PER_PASS = 2**21


@dataclass(frozen=True)
class Ranking:
    """Top-k settings: keep each query's ``k`` highest scores greater than ``above``, breaking ties by lower item id.

    If ``decimals`` is set, scores are rounded for comparison. ``with_ties`` keeps all ties with the k-th score.
    """

    k: int
    decimals: int | None = None
    above: float = -math.inf
    with_ties: bool = False

    @property
    def margin(self) -> float:
        """Tolerance within which two scores may tie after rounding."""
        return 0.0 if self.decimals is None else 2 * 10.0**-self.decimals


@dataclass(frozen=True)
class Routed:
    """Queries or items with their assigned cells in a ``cells`` array column, plus the row count per cell."""

    rows: DataFrame
    sizes: Mapping[int, int]

    @classmethod
    def counted(cls, df: DataFrame) -> "Routed":
        return cls(
            df,
            dict(
                df.select(F.explode("cells").alias("cell"))
                .groupBy("cell")
                .count()
                .collect()
            ),
        )

    @classmethod
    def to_cells(cls, df: DataFrame, cells: Column) -> "Routed":
        """Materialize the cell assignments so that the counts stay valid for every later read."""
        return cls.counted(materialize(df.withColumn("cells", cells)))

    def pairs_with(self, other: "Routed") -> int:
        return sum(size * other.sizes.get(cell, 0) for cell, size in self.sizes.items())


class _Grid(NamedTuple):
    """Tile layout of one cell. Tile ids are consecutive across cells."""

    cell: int
    first_tile: int
    n_shards: int
    n_slices: int


def score_in_tiles(
    queries: Routed,
    items: Routed,
    ranking: Ranking,
    tile_rows: int,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return (query_id, item_id, score, rank) for the top items that share a cell with each query.

    A query and an item must share at most one cell. Pairs in ``excluded`` are skipped, as are scores
    below a query's ``floor`` if that column is present.

    Vector replication grows with queries times items, so large query sets are scored in sequential passes.
    Each pass frees its copies before the next one starts.
    """
    shared_cells = queries.sizes.keys() & items.sizes.keys()
    n_copies = sum(
        _estimate_vector_copies(queries.sizes[cell], items.sizes[cell], tile_rows)
        for cell in shared_cells
    )
    n_passes = math.ceil(n_copies / max(COPIES_PER_PASS, 2 * sum(items.sizes.values())))
    if n_passes <= 1:
        return _score_single_pass(queries, items, ranking, tile_rows, excluded)
    pass_sizes = {
        cell: math.ceil(size / n_passes) for cell, size in queries.sizes.items()
    }

    def score_pass(pass_id: int) -> DataFrame:
        in_pass = batch_id_for_key("query_id", n_passes) == pass_id
        pass_queries = queries.rows.filter(in_pass)
        pass_excluded = None if excluded is None else excluded.filter(in_pass)
        return _score_single_pass(
            Routed(pass_queries, pass_sizes), items, ranking, tile_rows, pass_excluded
        )

    return materialize_sequentially(
        queries.rows.sparkSession, map(score_pass, range(n_passes))
    )


def _estimate_vector_copies(n_queries: int, n_items: int, tile_rows: int) -> float:
    """Estimate the vector count across a cell's tiles. Every query and item is copied at least once."""
    n_pairs = n_queries * n_items
    shard_rows = min(tile_rows, PAIRS_PER_TASK[1] / min(n_items, tile_rows))
    return max(n_queries, n_pairs / tile_rows) + max(n_items, n_pairs / shard_rows)


def _score_single_pass(
    queries: Routed,
    items: Routed,
    ranking: Ranking,
    tile_rows: int,
    excluded: DataFrame | None,
) -> DataFrame:
    spark = queries.rows.sparkSession
    n_pairs = queries.pairs_with(items)
    n_tasks = task_count(spark, n_pairs, *PAIRS_PER_TASK)
    grids = _plan_grids(queries.sizes, items.sizes, tile_rows, n_pairs / n_tasks)
    # Also limit vectors per task: a task sorts all its tiles, and tiles with few queries hold many vectors per pair.
    n_copies = sum(
        items.sizes[grid.cell] * grid.n_shards
        + queries.sizes[grid.cell] * grid.n_slices
        for grid in grids
    )
    n_tasks = max(n_tasks, math.ceil(n_copies / VECTORS_PER_TASK))
    layout = F.broadcast(
        create_local_df(
            spark, grids, "cell int, first_tile bigint, n_shards int, n_slices int"
        )
    )
    query_shard = shard_id_for_value("query_id")
    item_slice = shard_id_for_value("item_id", "n_slices")

    def explode_cells(df: DataFrame) -> DataFrame:
        return df.withColumn("cell", F.explode("cells")).join(layout, "cell")

    def prepare_for_replication(
        df: DataFrame, id_column: str, replication_factors: Iterable[int]
    ) -> DataFrame:
        """Explode cells, repartitioning first to parallelize a high fan-out, as a small input may be a single file."""
        is_high_fanout = max(replication_factors, default=0) > MAX_COPIES_IN_PLACE
        return explode_cells(
            df.repartition(n_tasks, id_column) if is_high_fanout else df
        )

    def group_by_tile(df: DataFrame, *columns: str) -> GroupedData:
        tile = (
            F.col("first_tile")
            + F.col("shard").cast("bigint") * F.col("n_slices")
            + F.col("slice")
        )
        return deal_out(df.select(tile.alias("tile"), *columns), "tile", n_tasks)

    items_df = prepare_for_replication(
        items.rows, "item_id", (grid.n_shards for grid in grids)
    )
    items_df = items_df.withColumn("slice", item_slice).withColumn(
        "shard", explode_shards()
    )
    queries_df = prepare_for_replication(
        queries.rows, "query_id", (grid.n_slices for grid in grids)
    )
    queries_df = queries_df.withColumn("shard", query_shard).withColumn(
        "slice", explode_shards("n_slices")
    )
    queries_df = queries_df.withColumn("item_id", F.lit(None).cast("bigint"))
    if "floor" not in queries_df.columns:
        queries_df = queries_df.withColumn("floor", F.lit(-math.inf))
    if excluded is not None:
        # Route each excluded pair to its tile as a query-side row with a non-null item_id.
        exclusions = explode_cells(
            join_lookup(excluded, items.rows.select("item_id", "cells"), "item_id")
        )
        # Use an empty vector rather than null: Spark converts a run of null lists to Arrow in quadratic time.
        empty_vector = (
            F.create_map()
            if isinstance(queries_df.schema["vector"].dataType, MapType)
            else F.array()
        )
        exclusions = exclusions.withColumns(
            {"shard": query_shard, "slice": item_slice, "vector": empty_vector}
        )
        queries_df = queries_df.unionByName(exclusions, allowMissingColumns=True)

    id_type = queries.rows.schema["query_id"].dataType.simpleString()
    matches = (
        group_by_tile(queries_df, "query_id", "vector", "floor", "item_id")
        .cogroup(group_by_tile(items_df, "item_id", "vector"))
        .applyInArrow(
            lambda left, right: _top_k_in_tile(left, right, ranking),
            f"query_id {id_type}, item_id bigint, score double, rank int",
        )
    )
    one_tile_per_query = [grid.n_slices for grid in grids] == [1]
    return (
        matches
        if one_tile_per_query and not ranking.with_ties
        else merge_matches(matches, ranking)
    )


def merge_matches(matches: DataFrame, ranking: Ranking) -> DataFrame:
    """Merge per-tile matches into the overall top k for each query."""
    score = (
        F.col("score")
        if ranking.decimals is None
        else F.round("score", ranking.decimals)
    )
    order = [score.desc()] if ranking.with_ties else [score.desc(), "item_id"]
    return top_k(
        matches.drop("rank"), ["query_id"], order, ranking.k, ranking.with_ties
    )


def _plan_grids(
    n_queries: Mapping[int, int],
    n_items: Mapping[int, int],
    tile_rows: int,
    pairs_per_tile: float,
) -> list[_Grid]:
    """Plan a tile grid for each cell that has both queries and items."""
    grids, first_tile = [], 0
    for cell in sorted(n_queries.keys() & n_items.keys()):
        n_slices = math.ceil(n_items[cell] / tile_rows)
        shard_rows = min(
            tile_rows, math.ceil(pairs_per_tile * n_slices / n_items[cell])
        )
        n_shards = math.ceil(n_queries[cell] / shard_rows)
        grids.append(_Grid(cell, first_tile, n_shards, n_slices))
        first_tile += n_shards * n_slices
    return grids


def _top_k_in_tile(
    query_side: pa.Table, item_side: pa.Table, ranking: Ranking
) -> pa.Table:
    is_query = query_side["item_id"].is_null()
    queries = query_side.filter(is_query)
    excluded = query_side.filter(pc.invert(is_query))
    items = item_side.sort_by("item_id")
    # An excluded pair whose query wasn't routed to this cell gets row index -1, which falls outside every chunk.
    excluded_rows = (
        pc.index_in(excluded["query_id"], queries["query_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    excluded_columns = pc.index_in(
        excluded["item_id"], items["item_id"].combine_chunks()
    ).to_numpy()
    row_order = np.argsort(excluded_rows)
    excluded_rows = excluded_rows[row_order]
    excluded_columns = excluded_columns[row_order]
    min_scores = np.maximum(
        queries["floor"].to_numpy() - ranking.margin,
        np.nextafter(ranking.above, np.inf),
    )

    chunk_results = [
        (np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0, np.int32))
    ]
    for start, scores in chunked_dot_products(
        queries["vector"].combine_chunks(), items["vector"].combine_chunks()
    ):
        stop = start + len(scores)
        in_chunk = slice(*np.searchsorted(excluded_rows, [start, stop]))
        scores[excluded_rows[in_chunk] - start, excluded_columns[in_chunk]] = -np.inf
        rows, columns, ranks = _top_k_per_row(scores, min_scores[start:stop], ranking)
        chunk_results.append((rows + start, columns, scores[rows, columns], ranks))

    rows, columns, top_scores, ranks = map(np.concatenate, zip(*chunk_results))
    return pa.table(
        [
            queries["query_id"].take(rows),
            items["item_id"].take(columns),
            top_scores,
            ranks,
        ],
        names=["query_id", "item_id", "score", "rank"],
    )


def _top_k_per_row(
    scores: np.ndarray, min_scores: np.ndarray, ranking: Ranking
) -> tuple[np.ndarray, ...]:
    """Return the row index, column index and rank of each row's top scores. Columns must be sorted by item id."""
    thresholds = np.maximum(
        min_scores, kth_largest_lower_bound(scores, ranking.k) - ranking.margin
    )
    rows, columns = np.divmod(
        np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1]
    )
    candidate_scores = scores[rows, columns]
    if ranking.decimals is not None:
        candidate_scores = candidate_scores.round(ranking.decimals)
    order = np.lexsort((-candidate_scores, rows))
    ranks = rank_within_groups(rows[order])
    keep_mask = (ranks <= ranking.k) | ranking.with_ties
    return rows[order[keep_mask]], columns[order[keep_mask]], ranks[keep_mask]
