"""Maximum inner product search: find the items with the highest dot product for each query vector.

``queries`` has ``query_id`` and ``vector``; ``items`` has a bigint ``item_id`` and ``vector``. Ids are unique
and never null. Results are (query_id, item_id, score, rank). For cosine similarity, pass unit vectors.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.concurrency import run_concurrently
from reelrank.functions.matrices import (
    nearest_centroid_indices,
    fit_centroids,
    to_matrix,
    true_column_indices,
)
from reelrank.functions.vectors import array_literal, dot
from reelrank.operators.cells import (
    BOUND_TOLERANCE,
    MAX_CELLS,
    CellKind,
    DirectionCells,
    LengthBands,
    Vectors,
)
from reelrank.operators.skew import join_lookup
from reelrank.operators.tiles import Ranking, Routed, merge_matches, score_in_tiles
from reelrank.sources import filesystem
from reelrank.sources.scratch import materialize, materialize_and_clean_shuffle
from reelrank.sources.store import Version

INDEX_TYPES = {
    index_type.__name__: index_type for index_type in (LengthBands, DirectionCells)
}

MAX_QUERY_GROUPS = 256
QUERIES_PER_GROUP = 2048
SAMPLES_PER_GROUP = 256


@dataclass(frozen=True)
class SearchSizes:
    """Tuning parameters for partitioning a search. None of them affects exact results.

    A task processes at most ``tile_rows`` rows from either side. The index has one cell per ``cell_rows`` items,
    and is partitioned only if that gives at least ``min_cells`` cells. For a one-off exact search of up to
    ``direct_pairs`` pairs, brute force is faster than building an index. If the fraction of pairs left after
    pruning exceeds ``most_pairs_left``, the second pass treats all cells as one to reduce query replication.
    """

    tile_rows: int = 32_768
    cell_rows: int = 4096
    min_cells: int = 8
    direct_pairs: int = 2**30
    most_pairs_left: float = 0.75


@dataclass(frozen=True)
class SearchIndex:
    """A reusable index of items (``placed``) partitioned into ``cells``. Small inputs use a single cell."""

    cells: LengthBands | DirectionCells | None
    placed: Routed

    @classmethod
    def build(
        cls,
        items: DataFrame | Vectors,
        kind: CellKind,
        sizes: SearchSizes = SearchSizes(),
    ) -> "SearchIndex":
        """Build an index, deriving the number of cells from the item count alone."""
        vectors = (
            items if isinstance(items, Vectors) else Vectors.store(items, "item_id")
        )
        n_cells = min(MAX_CELLS, vectors.count // sizes.cell_rows)
        return (
            cls(*kind.build(vectors, n_cells))
            if n_cells >= sizes.min_cells
            else cls(None, vectors.in_first_cell())
        )

    def save(self, version: Version, name: str) -> None:
        """Write the index with items partitioned by cell, so that a search reads only the cells it probes."""
        items = self.placed.rows.select(
            "item_id", "vector", F.col("cells")[0].alias("cell")
        )
        version.write_and_free(
            name, items.hint("rebalance", "cell"), partition_by="cell"
        )
        metadata = {
            "sizes": list(self.placed.sizes.items()),
            "kind": self.cells and type(self.cells).__name__,
            "cells": self.cells and self.cells.describe(),
        }
        filesystem.create_text(
            version.spark, f"{version.path}/{name}.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, version: Version, name: str) -> "SearchIndex":
        metadata = json.loads(
            filesystem.read_text(version.spark, f"{version.path}/{name}.json")
        )
        cells = metadata["kind"] and INDEX_TYPES[metadata["kind"]].described_by(
            metadata["cells"]
        )
        items = version.read(name).select(
            "item_id", "vector", F.array("cell").alias("cells")
        )
        return cls(cells, Routed(items, dict(metadata["sizes"])))

    def search(
        self,
        queries: DataFrame | Vectors,
        ranking: Ranking,
        *,
        excluded: DataFrame | None = None,
        tolerance: float = 0.0,
        sizes: SearchSizes = SearchSizes(),
    ) -> DataFrame:
        """Return the exact top-k items for each query, omitting the ``excluded`` (query_id, item_id) pairs.

        Each query first probes its most promising cells, then only those whose upper bound reaches the k-th
        score from that pass. With a ``tolerance``, the bound must exceed that score by at least that amount.
        This prunes far more cells while keeping the score at every rank within the tolerance of the exact one.
        """
        query_vectors = (
            queries
            if isinstance(queries, Vectors)
            else Vectors.store(queries, "query_id")
        )
        if self.cells is None:
            return score_in_tiles(
                query_vectors.in_first_cell(),
                self.placed,
                ranking,
                sizes.tile_rows,
                excluded,
            )
        excluded = None if excluded is None else materialize_and_clean_shuffle(excluded)

        def probe_cells(probes: Routed) -> DataFrame:
            candidates = Routed(
                self.placed.rows.filter(F.col("cells")[0].isin(list(probes.sizes))),
                self.placed.sizes,
            )
            return score_in_tiles(
                probes, candidates, ranking, sizes.tile_rows, excluded
            )

        first_probes = self.cells.first_visits(query_vectors)
        matches = materialize_and_clean_shuffle(probe_cells(first_probes))
        kth_score = F.when(F.count("*") >= ranking.k, F.min("score"))
        pending = first_probes.rows.join(
            matches.groupBy("query_id").agg(kth_score.alias("floor")),
            "query_id",
            "left",
        )
        pending = pending.fillna({"floor": -math.inf})
        candidate_cells = self.cells.able_to_reach(
            F.col("floor") + (tolerance - ranking.margin)
        )
        second_probes = Routed.to_cells(
            pending, F.array_except(candidate_cells, "cells")
        )

        n_items = sum(self.placed.sizes.values())
        if (
            tolerance
            or second_probes.pairs_with(self.placed)
            <= sizes.most_pairs_left * query_vectors.count * n_items
        ):
            return merge_matches(
                matches.unionByName(probe_cells(second_probes)), ranking
            )
        # Fall back to a full scan. The first-pass score thresholds still filter out nearly all tile output.
        # Relax them slightly, since the items that set them are scored again.
        relaxed = second_probes.rows.withColumn(
            "floor", F.col("floor") - BOUND_TOLERANCE * (1 + F.abs("floor"))
        )
        sides = Vectors(relaxed, "query_id", query_vectors.count), Vectors(
            self.placed.rows, "item_id", n_items
        )
        return score_in_tiles(
            *(side.in_first_cell() for side in sides),
            ranking,
            sizes.tile_rows,
            excluded,
        )


def search_top_k(
    queries: DataFrame,
    items: DataFrame,
    ranking: Ranking,
    index: CellKind,
    *,
    excluded: DataFrame | None = None,
    tolerance: float = 0.0,
    sizes: SearchSizes = SearchSizes(),
) -> DataFrame:
    """Run a one-off ``SearchIndex.search`` over ``items``, using the index type given by ``index``."""
    return _search(
        *_materialize_vectors(queries, items),
        ranking,
        index,
        sizes,
        excluded,
        tolerance,
    )


def _materialize_vectors(queries: DataFrame, items: DataFrame) -> list[Vectors]:
    return run_concurrently(
        queries.sparkSession,
        lambda: Vectors.store(queries, "query_id"),
        lambda: Vectors.store(items, "item_id"),
    )


def _search(
    queries: Vectors,
    items: Vectors,
    ranking: Ranking,
    kind: CellKind,
    sizes: SearchSizes,
    excluded: DataFrame | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    # Assigning the items to cells can cost as much as one query per cell.
    should_index = (
        queries.count * items.count > sizes.direct_pairs
        and queries.count >= 4 * sizes.min_cells
    )
    flat_index = SearchIndex(None, items.in_first_cell())
    index = (
        SearchIndex.build(items, kind, sizes)
        if should_index or tolerance
        else flat_index
    )
    return index.search(
        queries, ranking, excluded=excluded, tolerance=tolerance, sizes=sizes
    )


def approx_search_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    recall: float,
    sizes: SearchSizes = SearchSizes(),
) -> DataFrame:
    """Return the approximate top ``k`` items for each dense query, targeting the given ``recall``.

    In high dimensions, bounds prune little, but similar queries still share the same few top items. Queries are
    therefore clustered, and each cluster is scored only against a shortlist: the items whose score against its
    centroid meets a threshold. Thresholds are calibrated on the exact results of a sample. If the vectors have
    no cluster structure, the shortlists grow towards the full item set. Scores are always exact dot products.
    """
    query_vectors, item_vectors = _materialize_vectors(queries, items)
    if not query_vectors.count or not item_vectors.count:
        return _search(query_vectors, item_vectors, Ranking(k), LengthBands, sizes)
    centroids, thresholds = _calibrate_shortlists(
        query_vectors, item_vectors, k, recall, sizes
    )

    @F.arrow_udf("int")
    def assign_cluster(vectors: pa.Array) -> pa.Array:
        return pa.array(nearest_centroid_indices(to_matrix(vectors), centroids))

    @F.arrow_udf("array<int>")
    def assign_shortlists(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        rounding_margin = 1e-9 * (np.abs(matrix) @ np.abs(centroids).T)
        return true_column_indices(matrix @ centroids.T + rounding_margin >= thresholds)

    clustered_queries, shortlisted_items = run_concurrently(
        queries.sparkSession,
        lambda: Routed.to_cells(query_vectors.rows, F.array(assign_cluster("vector"))),
        lambda: Routed.to_cells(item_vectors.rows, assign_shortlists("vector")),
    )
    return score_in_tiles(
        clustered_queries, shortlisted_items, Ranking(k), sizes.tile_rows
    )


def _calibrate_shortlists(
    queries: Vectors, items: Vectors, k: int, recall: float, sizes: SearchSizes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query cluster centroids and, for each, the threshold that retains ``recall`` of its exact matches.

    Each threshold is capped to retain one query's full top-k list, so every shortlist has at least ``k`` items.
    """
    n_clusters = min(MAX_QUERY_GROUPS, math.ceil(queries.count / QUERIES_PER_GROUP))
    sample = queries.sample(SAMPLES_PER_GROUP * n_clusters)
    points = to_matrix(sample["vector"].combine_chunks())
    # Training queries lie unusually close to their centroids, so calibrate on the other end of the sample.
    split_size = SAMPLES_PER_GROUP * n_clusters // 2
    centroids = fit_centroids(points[:split_size], n_clusters)
    offset = max(0, len(sample) - split_size)
    holdout = sample[offset:].append_column(
        "cell", pa.array(nearest_centroid_indices(points[offset:], centroids))
    )
    holdout_df = queries.rows.sparkSession.createDataFrame(holdout)

    exact = _search(
        Vectors(holdout_df.drop("cell"), "query_id", len(holdout)),
        items,
        Ranking(k),
        LengthBands,
        sizes,
    )
    centroid_score = dot(
        "vector",
        F.get(array_literal(centroids.tolist(), "array<array<double>>"), "cell"),
    )
    thresholds_df = (
        join_lookup(exact, items.rows, "item_id")
        .join(F.broadcast(holdout_df.drop("vector")), "query_id")
        .groupBy("cell", "query_id")
        .agg(F.collect_list(centroid_score).alias("values"))
        .select(
            "cell",
            F.array_min("values").alias("least"),
            F.explode("values").alias("value"),
        )
        .groupBy("cell")
        .agg(F.least(F.percentile_approx("value", 1 - recall), F.max("least")))
    )
    cells, thresholds = zip(*sorted(thresholds_df.collect()))
    return centroids[list(cells)], np.array(thresholds)
