"""Approximate nearest neighbour search by inner product, using windows on multiple shifted Hilbert curves.

Items and queries are sorted together along each curve using range partitioning. A query's candidates are the
items in a window around its position on each curve; they are scored with the original vectors and merged. The
window is the smallest that meets the target recall, measured against brute force on a sample of queries.
Clustered vectors get narrow windows. Unstructured vectors need wide ones, making the search about as
expensive as brute force.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelrank.functions.matrices import (
    kth_largest_lower_bound,
    rank_within_groups,
    to_list_array,
)
from reelrank.llm.batches import chunked_udf
from reelrank.llm.hilbert import generate_curves, augment_items, augment_queries
from reelrank.llm.running_totals import with_running_total
from reelrank.llm.spread import salted_lookup_join, repartition_for_compute
from reelrank.llm.vectors import (
    bounded_sample,
    select_embeddings,
    is_valid_vector,
    vectors_to_matrix,
    infer_dimension,
)
from reelrank.operators.ranking import top_k
from reelrank.operators.skew import explode_shards, shard_count, shard_id_for_value
from reelrank.sources.scratch import create_local_df, materialize

QUERIES_PER_BATCH = 128
_MATCH_SCHEMA = "query_id bigint, id bigint, score double"


@dataclass(frozen=True)
class CurveSearchSettings:
    """Settings for curve generation and window size calibration.

    The curves are fitted on at most ``sample_size`` items, but all items are indexed. Windows are sized to
    reach ``target_recall`` on a sample of at most ``calibration_queries`` queries. A task holds about
    ``tile_rows`` items and as many queries at a time.
    """

    curves: int = 8
    target_recall: float = 0.96
    calibration_queries: int = 256
    sample_size: int = 4096
    tile_rows: int = 16384
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.curves, self.calibration_queries, self.sample_size, self.tile_rows)
            < 1
        ):
            raise ValueError(
                "curves, calibration_queries, sample_size and tile_rows must be positive"
            )
        if not 0 < self.target_recall <= 1:
            raise ValueError("target_recall must be above 0 and at most 1")


@dataclass(frozen=True)
class CurveSearchResult:
    """The ``neighbours`` found, the items per ``window`` on each curve, and the recall of the sampled queries."""

    neighbours: DataFrame
    window: int
    sample_recall: float


def search_curves(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: CurveSearchSettings = CurveSearchSettings(),
) -> CurveSearchResult:
    """Find the approximate top ``k`` items by inner product for each query, or all items if there are fewer.

    Each neighbour row has ``query_id``, a 1-based ``rank``, the item id and the exact ``score``; ties are broken
    by ascending id. Ids must be integers, and a query never matches the item with its own id. Rows are dropped
    if the id is null, or if the vector is null, zero, differs from the inferred item dimension, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other
    columns are ignored. The result is empty if there are no items or no queries.
    """
    if not 1 <= k <= 1000:
        raise ValueError("k must be between 1 and 1000")
    items, queries = (
        select_embeddings(df, id_column, vector_column) for df in (items, queries)
    )
    dimension = infer_dimension(items)
    items, queries = (_deduplicate_vectors(df, dimension) for df in (items, queries))
    norm = F.aggregate("vector", F.lit(0.0), F.hypot)
    (n_items, max_norm), n_queries = (
        items.agg(F.count("*"), F.max(norm)).first(),
        queries.count(),
    )

    matches = create_local_df(items.sparkSession, [], _MATCH_SCHEMA)
    window_size = 0
    recall = 1.0
    if n_items and n_queries:
        item_sample = vectors_to_matrix(
            bounded_sample(items, "id", n_items, settings.sample_size)["vector"],
            dimension,
        )
        positions = _compute_curve_positions(
            items, queries, item_sample, max_norm, n_items, settings
        )
        query_sample = bounded_sample(
            queries, "id", n_queries, settings.calibration_queries
        )
        required_sizes = _required_window_sizes(
            _top_k_matches(_brute_force_search(items, query_sample, dimension, k), k),
            positions,
        )
        window_size = min(
            n_items,
            max(
                2 * k + 2,
                int(
                    np.quantile(required_sizes, settings.target_recall, method="higher")
                ),
            ),
        )
        recall = float(np.mean(np.minimum(required_sizes, n_items) <= window_size))
        matches = _score_windows(
            items,
            queries,
            positions,
            n_items,
            window_size,
            dimension,
            k,
            settings.tile_rows,
        )
    neighbours = _top_k_matches(matches.distinct(), k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )
    return CurveSearchResult(neighbours, window_size, recall)


def _deduplicate_vectors(df: DataFrame, dimension: int) -> DataFrame:
    valid_rows = df.filter(F.col("id").isNotNull() & is_valid_vector(dimension))
    return materialize(
        valid_rows.groupBy(F.col("id").cast("bigint").alias("id")).agg(
            F.min("vector").alias("vector")
        )
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k(matches, ["query_id"], [F.desc("score"), "id"], k)


def _compute_curve_positions(
    items: DataFrame,
    queries: DataFrame,
    item_sample: np.ndarray,
    max_norm: float,
    n_items: int,
    settings: CurveSearchSettings,
) -> DataFrame:
    """Compute the ``position`` (number of preceding items) of every item and query on each ``curve``."""
    curves = generate_curves(
        augment_items(item_sample, max_norm), settings.curves, settings.seed
    )
    dimension = item_sample.shape[1]

    def explode_curve_keys(df: DataFrame, is_item: int) -> DataFrame:
        def compute_keys(vectors: pa.Array) -> pa.Array:
            matrix = vectors_to_matrix(vectors, dimension)
            points = (
                augment_items(matrix, max_norm) if is_item else augment_queries(matrix)
            )
            return to_list_array(
                np.column_stack([curve.keys(points) for curve in curves])
            )

        keys = chunked_udf(lambda: compute_keys, "array<bigint>")("vector")
        return df.select(
            F.posexplode(keys).alias("curve", "key"),
            F.lit(is_item).alias("is_item"),
            "id",
        )

    curve_keys = materialize(
        explode_curve_keys(items, 1).union(explode_curve_keys(queries, 0))
    )
    positions = with_running_total(
        curve_keys, curve_keys.columns, "is_item", "position"
    ).drop("key")
    return positions.withColumn(
        "position", F.col("position") - F.col("curve").cast("bigint") * n_items
    )


def _brute_force_search(
    items: DataFrame, query_sample: pa.Table, dimension: int, k: int
) -> DataFrame:
    """Scan all items and return the top ``k`` matches per item batch for each query in a bounded sample."""
    query_ids = query_sample["id"].to_numpy()
    query_vectors = vectors_to_matrix(query_sample["vector"], dimension)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.zeros(len(query_ids), np.int64)
        for batch in batches:
            item_ids = batch["id"].to_numpy()
            item_vectors = vectors_to_matrix(batch["vector"], dimension)
            yield from _top_k_in_windows(
                query_ids, query_vectors, starts, len(batch), item_ids, item_vectors, k
            )

    return items.mapInArrow(score_batches, _MATCH_SCHEMA)


def _required_window_sizes(
    true_neighbours: DataFrame, positions: DataFrame
) -> np.ndarray:
    """For each true neighbour of the sampled queries, return the smallest window that contains it on any curve."""
    curve_positions = positions.select("curve", "id", "position")
    query_positions = curve_positions.filter(F.col("is_item") == 0).toDF(
        "curve", "query_id", "query_position"
    )
    # Both broadcasts are bounded by (sampled queries * k * curves) rows.
    query_neighbours = query_positions.join(
        F.broadcast(materialize(true_neighbours)), "query_id"
    )
    pairs = curve_positions.filter(F.col("is_item") == 1).join(
        F.broadcast(materialize(query_neighbours)), ["curve", "id"]
    )
    offset = F.col("position") - F.col("query_position")
    required_sizes = pairs.groupBy("query_id", "id").agg(
        F.min(2 * F.greatest(offset + 1, -offset)).alias("window")
    )
    return np.array([row.window for row in required_sizes.collect()] or [0])


def _score_windows(
    items: DataFrame,
    queries: DataFrame,
    positions: DataFrame,
    n_items: int,
    window_size: int,
    dimension: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` matches in every curve segment (``stretch``) that its window overlaps.

    To limit skew, a hot segment's items are replicated to several shards (``lane``) and its queries are split
    across them.
    """

    def segment_id(position_expr: str) -> Column:
        return F.col("curve").cast("bigint") * (n_items // tile_rows + 1) + F.expr(
            f"({position_expr}) DIV {tile_rows}"
        )

    start = F.least(
        F.greatest(F.col("position") - window_size // 2, F.lit(0)),
        F.lit(n_items - window_size),
    )
    segments = F.explode(
        F.sequence(segment_id("start"), segment_id(f"start + {window_size - 1}"))
    ).alias("stretch")
    query_segments = (
        positions.filter(F.col("is_item") == 0)
        .withColumn("start", start)
        .select("id", "start", segments)
    )
    shard_counts = materialize(
        query_segments.groupBy("stretch").agg(
            shard_count(F.count("*"), tile_rows).alias("n_shards")
        )
    )
    query_segments = salted_lookup_join(
        query_segments, shard_counts, "stretch", "id"
    ).withColumn("lane", shard_id_for_value("id"))
    item_segments = positions.filter(F.col("is_item") == 1).select(
        "id", "position", segment_id("position").alias("stretch")
    )
    item_segments = item_segments.join(shard_counts, "stretch").withColumn(
        "lane", explode_shards()
    )

    def group_by_tile(
        df: DataFrame, vectors: DataFrame, position_column: str
    ) -> GroupedData:
        with_vectors = df.join(vectors, "id").select(
            "stretch", "lane", "id", "vector", position_column
        )
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        return repartition_for_compute(
            with_vectors.toDF(*with_vectors.columns), "stretch", "lane"
        ).groupBy("stretch", "lane")

    def score_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        tile_queries, tile_items = tile_queries.sort_by("start"), tile_items.sort_by(
            "position"
        )
        starts = tile_queries["start"].to_numpy() - tile_items["position"][0].as_py()
        query_ids = tile_queries["id"].to_numpy()
        item_ids = tile_items["id"].to_numpy()
        query_vectors, item_vectors = (
            vectors_to_matrix(side["vector"], dimension)
            for side in (tile_queries, tile_items)
        )
        return pa.Table.from_batches(
            _top_k_in_windows(
                query_ids, query_vectors, starts, window_size, item_ids, item_vectors, k
            )
        )

    tiles = group_by_tile(query_segments, queries, "start").cogroup(
        group_by_tile(item_segments, items, "position")
    )
    return tiles.applyInArrow(score_tile, _MATCH_SCHEMA)


def _top_k_in_windows(
    query_ids: np.ndarray,
    queries: np.ndarray,
    starts: np.ndarray,
    window_size: int,
    item_ids: np.ndarray,
    items: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` among the ``window_size`` items from its start. ``starts`` must be ascending.

    Candidates are selected with a matrix product. Its rounding depends on the matrix shapes, so candidates are
    rescored by summing left to right. A pair then scores the same in every task, and equal vectors tie exactly.
    """
    tolerance = (
        4
        * items.shape[1]
        * np.finfo(float).eps
        * (np.abs(queries) @ np.abs(items).max(axis=0))
    )
    for offset in range(0, len(queries), QUERIES_PER_BATCH):
        chunk = slice(offset, offset + QUERIES_PER_BATCH)
        low = max(starts[offset], 0)
        high = min(starts[chunk][-1] + window_size, len(items))
        positions = np.arange(low, high)
        start = starts[chunk, None]
        eligible = (
            (positions >= start)
            & (positions < start + window_size)
            & (item_ids[low:high] != query_ids[chunk, None])
        )
        approx_scores = np.where(eligible, queries[chunk] @ items[low:high].T, -np.inf)
        thresholds = kth_largest_lower_bound(approx_scores, k) - tolerance[chunk]
        rows, columns = (eligible & ~(approx_scores < thresholds[:, None])).nonzero()
        rows, columns = rows + offset, columns + low

        scores = np.zeros(len(rows))
        for axis in range(items.shape[1]):
            scores += queries[rows, axis] * items[columns, axis]
        order = np.lexsort((item_ids[columns], -scores, rows))
        top_indices = order[rank_within_groups(rows[order]) <= k]
        columns = [
            query_ids[rows[top_indices]],
            item_ids[columns[top_indices]],
            scores[top_indices],
        ]
        yield pa.record_batch(columns, names=["query_id", "id", "score"])
