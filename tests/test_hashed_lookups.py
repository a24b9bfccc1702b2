"""Test that salted joins buffer only each task's partition of a small lookup table, regardless of fact row count."""

import pytest

from reelrank.operators import quality, reports, skew, tastes
from reelrank.sources.scratch import materialize
from tests.disk_use import plan_of
from tests.support import assert_same_rows, session_settings, to_tuples


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_uses_sort_merge_only_when_lookup_is_too_large_to_hash(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    facts = spark.range(5000, numPartitions=1).selectExpr(
        "if(id % 2 = 0, 1, nullif(id % 99, 7)) AS key", "id"
    )
    lookup = materialize(spark.range(80).selectExpr("id % 70 AS key", "id AS value"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = skew.join_salted(facts, lookup, "key", how, hashed=True)
        assert "Sort" not in plan_of(joined)
        assert_same_rows(to_tuples(joined), to_tuples(facts.join(lookup, "key", how)))
        monkeypatch.setattr(skew, "HASHED_BYTES_PER_TASK", 1)
        assert "SortMergeJoin" in plan_of(
            skew.join_salted(facts, lookup, "key", how, hashed=True)
        )


@pytest.fixture
def tables(spark, monkeypatch):
    """Yield a ratings table large enough for several tasks and a movies table, with broadcast joins disabled."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    ratings = spark.range(5000).selectExpr(
        "id AS user_id", "id % 9 AS movie_id", "5 AS rating", "id AS epoch_seconds"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield ratings, materialize(
            spark.range(9).selectExpr("id AS movie_id", "'Drama|War' AS genres")
        )


def sorts_by_movie(df):
    return "Sort [movie_id" in plan_of(df)


def test_genre_weights_does_not_sort_ratings(tables):
    assert not sorts_by_movie(tastes.genre_weights(*tables))


def test_liked_genres_does_not_sort_ratings(tables):
    assert not sorts_by_movie(tastes.liked_genres(*tables, liked_from=4))


def test_known_user_status_does_not_sort_ratings(spark, tables):
    requests = spark.range(3).selectExpr("id AS request_id", "id AS user_id")
    assert not sorts_by_movie(
        quality.known_user_status(requests, spark.range(2).toDF("user_id"), *tables)
    )


def test_monthly_genre_metrics_does_not_sort_ratings(tables):
    assert not sorts_by_movie(reports.monthly_genre_metrics(*tables))
