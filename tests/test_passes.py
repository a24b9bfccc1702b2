"""Tests that multi-pass processing matches a single pass and cleans up the ratings' shuffle files."""

import pytest

from reelrank.operators import factors, passes
from reelrank.operators.embeddings import mean_profiles_in_batches, mean_profiles
from tests.disk_use import frees_shuffles, record_writes
from tests.support import assert_same_rows, to_tuples


@pytest.fixture
def ratings(spark):
    columns = (
        "if(id % 3 = 0, 1, nullif(id % 53, 7)) AS user_id",
        "id % 59 AS movie_id",
        "int(1 + id % 5) AS rating",
    )
    return spark.range(6000).selectExpr(*columns)


def test_profiles_are_aggregated_in_user_batches(spark, ratings, monkeypatch):
    movies = spark.range(50).selectExpr("id AS movie_id", "array(id / 7, 1D) AS vector")
    monkeypatch.setattr(passes, "ROWS_PER_TASK", 1)
    writes = record_writes(spark, monkeypatch, frees_shuffles)
    assert_same_rows(
        to_tuples(mean_profiles_in_batches(ratings, movies, 2)),
        to_tuples(mean_profiles(ratings, movies, 2)),
    )
    assert writes == [True] * passes.MAX_PASSES


@pytest.mark.parametrize("keep_unknown", [False, True])
def test_factors_are_replicated_to_blocks_in_batches(
    spark, ratings, monkeypatch, keep_unknown
):
    user_factors = spark.range(50).selectExpr(
        "id AS user_id", "5L AS n_ratings", "array(id, 1D) AS factors"
    )
    model = factors.RatingModel(
        user_factors, user_factors.withColumnRenamed("user_id", "movie_id"), 3.0
    )
    monkeypatch.setattr(
        factors, "PREDICTIONS_PER_TASK", 2500 / spark.sparkContext.defaultParallelism
    )
    writes = record_writes(spark, monkeypatch, frees_shuffles)
    rows = to_tuples(
        model.predict(ratings, keep_unknown).select("user_id", "movie_id", "prediction")
    )
    pairs = [
        (user, movie, user is not None and max(user, movie) < 50)
        for user, movie, _ in to_tuples(ratings)
    ]
    expected = [
        (user, movie, user * movie + 1.0 if is_known else None)
        for user, movie, is_known in pairs
    ]
    assert_same_rows(
        rows, [row for row in expected if keep_unknown or row[2] is not None]
    )
    assert writes.count(True) > 1
