"""Tests that searches with heavy vector replication run in passes, free shuffle files and return the same results."""

import numpy as np

from reelrank.operators import tiles
from reelrank.operators.cells import Vectors
from tests.disk_use import record_writes, remaining_shuffles, shuffles_on_disk
from tests.support import assert_same_rows, to_tuples
from tests.test_search import dense_tables


def test_multi_pass_search_frees_shuffle_files_and_matches_single_pass(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    queries, items = dense_tables(
        spark, rng.normal(size=(90, 4)), rng.normal(size=(100, 4))
    )
    inputs = (
        Vectors.store(queries, "query_id").in_first_cell(),
        Vectors.store(items, "item_id").in_first_cell(),
    )
    excluded = spark.range(1000).selectExpr(
        "id % 90 AS query_id", "shiftleft(300 - id % 97, 33) AS item_id"
    )
    single_pass_rows = to_tuples(
        tiles.score_in_tiles(*inputs, tiles.Ranking(5), 30, excluded)
    )

    monkeypatch.setattr(tiles, "COPIES_PER_PASS", 200, raising=False)
    shuffles_before = shuffles_on_disk(spark)
    writes = record_writes(spark, monkeypatch)
    assert_same_rows(
        to_tuples(tiles.score_in_tiles(*inputs, tiles.Ranking(5), 30, excluded)),
        single_pass_rows,
    )
    assert len(writes) == 3 and not remaining_shuffles(spark, shuffles_before)


def test_pass_count_accounts_for_replication_across_small_cells(spark, monkeypatch):
    queries = spark.range(60).selectExpr(
        "id AS query_id", "array(id + 1D) AS vector", "sequence(0, 9) AS cells"
    )
    items = spark.range(20).selectExpr(
        "id AS item_id", "array(double(id)) AS vector", "array(int(id % 10)) AS cells"
    )
    monkeypatch.setattr(tiles, "COPIES_PER_PASS", 250)
    writes = record_writes(spark, monkeypatch)
    matches = tiles.score_in_tiles(
        tiles.Routed.counted(queries),
        tiles.Routed.counted(items),
        tiles.Ranking(1),
        1000,
    )
    assert sorted(to_tuples(matches)) == [
        (query_id, 19, 19.0 * (query_id + 1), 1) for query_id in range(60)
    ]
    assert len(writes) == 3
