"""Tests that search parallelism scales with the number of vectors, even with few queries and many items."""

from reelrank.operators import tiles
from reelrank.operators.cells import Vectors
from tests.support import to_tuples


def test_vectors_per_task_are_bounded(spark, monkeypatch):
    task_counts, repartition = [], tiles.deal_out
    monkeypatch.setattr(tiles, "VECTORS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(
        tiles,
        "deal_out",
        lambda df, key, n: task_counts.append(n) or repartition(df, key, n),
    )
    query = Vectors(
        spark.range(1).selectExpr("id AS query_id", "array(1D) AS vector"),
        "query_id",
        1,
    )
    items = Vectors(
        spark.range(1200).selectExpr("id AS item_id", "array(double(id)) AS vector"),
        "item_id",
        1200,
    )
    matches = tiles.score_in_tiles(
        query.in_first_cell(), items.in_first_cell(), tiles.Ranking(2), 50
    )
    assert sorted(to_tuples(matches)) == [(0, 1198, 1198.0, 2), (0, 1199, 1199.0, 1)]
    assert min(task_counts) >= 12
