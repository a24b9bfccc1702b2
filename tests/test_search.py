"""Tests comparing vector search with brute force, using small size limits to exercise cells, slices and shards."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators import search
from reelrank.operators.cells import DirectionCells, LengthBands
from reelrank.operators.search import (
    SearchIndex,
    SearchSizes,
    search_top_k,
    approx_search_top_k,
)
from reelrank.operators.tiles import Ranking
from reelrank.plans.content import approx_audience
from reelrank.sources.scratch import create_local_df
from reelrank.sources.store import Store
from tests.odd_tables import NOON
from tests.support import assert_same_rows, ranked_lists, to_tuples, write_inputs

SMALL_CELLS = SearchSizes(tile_rows=37, cell_rows=30, direct_pairs=0, most_pairs_left=1)
LAYOUTS = {
    "one_tile": {"index": DirectionCells},
    "grid": {"index": DirectionCells, "sizes": SearchSizes(tile_rows=37)},
    "directions": {"index": DirectionCells, "sizes": SMALL_CELLS},
    "lengths": {"index": LengthBands, "sizes": SMALL_CELLS},
    "cells_given_up": {
        "index": LengthBands,
        "sizes": replace(SMALL_CELLS, most_pairs_left=0),
    },
}


def item_id(row_index):
    """Map a row index to a 64-bit id. Ids decrease as the index increases and may be negative."""
    return (300 - row_index) * 2**33


def dense_tables(spark, queries, items):
    item_rows = [(item_id(i), vector) for i, vector in enumerate(items.tolist())]
    return (
        create_local_df(
            spark,
            list(enumerate(queries.tolist())),
            "query_id bigint, vector array<double>",
        ),
        create_local_df(spark, item_rows, "item_id bigint, vector array<double>"),
    )


def sparse_tables(spark, queries, items):
    def create_sparse_df(id_column, ids, matrix):
        maps = [
            [(f"key {dim}", row[dim]) for dim in np.flatnonzero(row)] for row in matrix
        ]
        vectors = pa.array(maps, pa.map_(pa.string(), pa.float64()))
        return spark.createDataFrame(pa.table({id_column: ids, "vector": vectors}))

    return create_sparse_df(
        "query_id", np.arange(len(queries)), queries
    ), create_sparse_df("item_id", item_id(np.arange(len(items))), items)


def brute_force_matches(queries, items, ranking, excluded=()):
    rows = []
    for query_id, scores in enumerate((queries @ items.T).tolist()):
        candidates = [
            (-round(score, ranking.decimals or 300), item_id(i), score)
            for i, score in enumerate(scores)
            if score > ranking.above and (query_id, item_id(i)) not in excluded
        ]
        sort_keys = sorted(sort_key for sort_key, _, _ in candidates)
        for i, (sort_key, candidate_id, score) in enumerate(sorted(candidates)):
            rank = 1 + (sort_keys.index(sort_key) if ranking.with_ties else i)
            if rank <= ranking.k:
                rows.append((query_id, candidate_id, score, rank))
    return rows


@pytest.fixture
def scored_pairs(monkeypatch):
    """Record the number of query-item pairs scored in each search pass."""
    counts, score_in_tiles = [], search.score_in_tiles

    def count_and_score(queries, items, *args):
        counts.append(queries.pairs_with(items))
        return score_in_tiles(queries, items, *args)

    monkeypatch.setattr(search, "score_in_tiles", count_and_score)
    return counts


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "ranking", [Ranking(7), Ranking(90), Ranking(3, above=0.0, with_ties=True)], ids=str
)
def test_dense_search_is_exact(spark, layout, ranking):
    rng = np.random.default_rng(1)
    queries = rng.integers(-3, 4, (60, 4)) / 4
    items = rng.integers(-3, 4, (500, 4)) / 4
    queries[0] = items[0] = 0
    items[100:270] = items[99]
    excluded = {
        (int(query_id), item_id(int(i)))
        for query_id, i in rng.integers((70, 520), size=(4000, 2))
    }
    excluded |= {(1, item_id(i)) for i in range(498)} | {
        (2, item_id(i)) for i in range(500)
    }
    excluded_df = create_local_df(
        spark, list(excluded), "query_id bigint, item_id bigint"
    )
    matches = search_top_k(
        *dense_tables(spark, queries, items),
        ranking,
        excluded=excluded_df,
        **LAYOUTS[layout],
    )
    assert_same_rows(
        to_tuples(matches), brute_force_matches(queries, items, ranking, excluded)
    )


@pytest.mark.parametrize("layout", ["one_tile", "grid", "directions"])
@pytest.mark.parametrize("n_keys", [6, 700])
def test_sparse_search_is_exact_for_any_number_of_keys(spark, layout, n_keys):
    rng = np.random.default_rng(2)
    vectors = rng.integers(1, 3, (460, n_keys)) * (
        rng.random((460, n_keys)) < max(0.02, 2 / n_keys)
    )
    vectors[[0, 100]] = 0
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    queries = vectors[:60]
    items = vectors[60:]
    ranking = Ranking(10, decimals=9)
    matches = search_top_k(
        *sparse_tables(spark, queries, items), ranking, **LAYOUTS[layout]
    )
    assert_same_rows(to_tuples(matches), brute_force_matches(queries, items, ranking))


@pytest.mark.parametrize("n_queries, n_items", [(0, 5), (5, 0), (300, 0), (300, 2)])
def test_search_handles_empty_inputs_and_fewer_than_k_items(spark, n_queries, n_items):
    queries = np.ones((n_queries, 3))
    items = np.ones((n_items, 3))
    tables = dense_tables(spark, queries, items)
    expected = brute_force_matches(queries, items, Ranking(4))
    assert_same_rows(
        to_tuples(search_top_k(*tables, Ranking(4), LengthBands)), expected
    )
    assert_same_rows(to_tuples(approx_search_top_k(*tables, k=4, recall=0.9)), expected)


def test_bounds_prune_most_pairs_and_tolerance_prunes_more(spark, scored_pairs):
    vectors = np.random.default_rng(3).normal(size=(8400, 5))
    queries, items = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [400]
    )
    true_scores = -np.sort(-(queries @ items.T), axis=1)
    scored_fraction = {}
    for tolerance in (0.0, 0.05):
        tables = dense_tables(spark, queries, items)
        sizes = SearchSizes(cell_rows=80, direct_pairs=0)
        matches = to_tuples(
            search_top_k(
                *tables, Ranking(5), DirectionCells, tolerance=tolerance, sizes=sizes
            )
        )
        assert len(matches) == 5 * len(queries)
        assert all(
            score >= true_scores[query_id, rank - 1] - tolerance - 1e-12
            for query_id, _, score, rank in matches
        )
        scored_fraction[tolerance] = sum(scored_pairs[-2:]) / true_scores.size
    assert scored_fraction[0.05] < scored_fraction[0.0] < 0.35


@pytest.mark.parametrize("kind", [LengthBands, DirectionCells])
def test_saved_index_prunes_partitions_and_returns_exact_matches(
    spark, output_dir, kind
):
    rng = np.random.default_rng(5)
    query = rng.uniform(1, 2, (1, 4))
    items = rng.uniform(1, 2, (800, 4)) * rng.uniform(1, 5, (800, 1))
    query_df, items_df = dense_tables(spark, query, items)
    with Store(spark, output_dir).publish("model") as version:
        SearchIndex.build(items_df, kind, SearchSizes(cell_rows=50)).save(
            version, "index"
        )
    worst_match = (
        version.read("index")
        .filter(f"item_id = {item_id(int((items @ query[0]).argmin()))}")
        .first()
    )
    for file in Path(version.table_path("index")).glob(
        f"cell={worst_match.cell}/*.parquet"
    ):
        file.write_text("damage that is made up for the test")
    matches = SearchIndex.load(
        Store(spark, output_dir).current("model"), "index"
    ).search(query_df, Ranking(5))
    assert_same_rows(to_tuples(matches), brute_force_matches(query, items, Ranking(5)))


def test_audience_search_for_single_movie_prunes_most_users(
    spark, sample_dir, tmp_path, output_dir, scored_pairs
):
    for request_id in range(2):
        input_dir = write_inputs(
            tmp_path / str(request_id),
            new_movie_requests=[(request_id, "", "Horror|War", NOON)],
        )
        assert (
            approx_audience(
                spark, [input_dir, sample_dir], output_dir=output_dir
            ).count()
            == 10
        )
    (index_version,) = Store(spark, output_dir).history("taste_index")
    assert sum(scored_pairs[-2:]) < 0.3 * index_version.read("taste_index").count()


def test_length_bands_prune_most_pairs_when_high_norm_items_dominate(
    spark, scored_pairs
):
    rng = np.random.default_rng(9)
    queries = rng.uniform(1, 2, (50, 20))
    items = rng.uniform(1, 2, (2000, 20)) * rng.uniform(1, 5, (2000, 1))
    sizes = SearchSizes(cell_rows=100, direct_pairs=0)
    matches = search_top_k(
        *dense_tables(spark, queries, items), Ranking(5), LengthBands, sizes=sizes
    )
    assert_same_rows(
        to_tuples(matches), brute_force_matches(queries, items, Ranking(5))
    )
    assert sum(scored_pairs) < 0.2 * len(queries) * len(items)


@pytest.mark.parametrize(
    "offset, most_work", [(1.0, 0.25), (0.0, 1.2)], ids=["shared_taste", "no_structure"]
)
def test_approx_search_maintains_recall_across_distributions(
    spark, scored_pairs, offset, most_work
):
    queries, items = np.split(
        offset + np.random.default_rng(4).uniform(-1, 1, (8000, 20)), [5000]
    )
    scores = queries @ items.T
    tenth_best = np.sort(scores, axis=1)[:, -10]
    matches_by_query = ranked_lists(
        approx_search_top_k(*dense_tables(spark, queries, items), k=10, recall=0.95),
        "query_id",
    )
    assert [
        len({row.item_id for row in rows}) for rows in matches_by_query.values()
    ] == [10] * len(queries)
    rows = [row for rows in matches_by_query.values() for row in rows]
    assert np.allclose(
        [row.score for row in rows],
        [scores[row.query_id, 300 - row.item_id // 2**33] for row in rows],
    )
    assert (
        np.mean([row.score >= tenth_best[row.query_id] - 1e-9 for row in rows]) > 0.92
    )
    assert sum(scored_pairs) < most_work * scores.size
