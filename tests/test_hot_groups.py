"""Test that operators return the same results whether or not they split skewed groups."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import unseen
from reelrank.operators.co_likes import CoLikeSizes, top_k_co_liked
from reelrank.operators.ranking import add_row_numbers, with_positions
from reelrank.plans import content
from reelrank.sources.scratch import create_local_df
from reelrank.streaming import aggregates
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    session_settings,
    to_tuples,
)

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating int"


@pytest.mark.parametrize(
    "sizes",
    [
        CoLikeSizes(),
        CoLikeSizes(pairs_per_tile=300, likes_per_array=25),
        CoLikeSizes(masked_above=20),
        CoLikeSizes(masked_above=0),
        CoLikeSizes(
            pairs_per_tile=300, likes_per_array=25, masked_above=20, max_masked_users=1
        ),
    ],
    ids=["whole", "split_movies", "masked_bots", "63_masked", "everything"],
)
def test_co_likes_match_brute_force(spark, sizes):
    rng = np.random.default_rng(5)
    likes = {
        (int(user), int(movie)) for user, movie in rng.integers((90, 50), size=(250, 2))
    }
    likes |= {(user, 7) for user in range(80)}
    likes |= (
        {(-1, movie) for movie in range(70)}
        | {(-2, movie) for movie in range(30, 85)}
        | {(500, 2**40)}
    )
    users_by_movie = defaultdict(set)
    for user_id, movie_id in likes:
        users_by_movie[movie_id].add(user_id)
    expected = []
    for movie_id, users in users_by_movie.items():
        co_like_counts = {
            other_id: len(users & other_users)
            for other_id, other_users in users_by_movie.items()
            if other_id != movie_id and users & other_users
        }
        scores = {
            other_id: n_both / (len(users) * len(users_by_movie[other_id])) ** 0.5
            for other_id, n_both in co_like_counts.items()
        }
        for rank, other_id in enumerate(
            brute_force.top_k_ids(scores, 4, decimals=9), 1
        ):
            expected.append(
                (movie_id, rank, other_id, co_like_counts[other_id], scores[other_id])
            )
    likes_df = create_local_df(spark, list(likes), "user_id bigint, movie_id bigint")
    assert_same_rows(to_tuples(top_k_co_liked(likes_df, 4, sizes)), expected)


@pytest.mark.parametrize(
    "job", [content.content_recommendations, content.popular_in_preferred_genres]
)
def test_unseen_movies_do_not_depend_on_page_size(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(unseen, "POSITIONS_PER_PAGE", 3)
    assert_matches_sql(job(spark, small_dir), small_dir, job.__name__)


@pytest.mark.parametrize(
    "job", [aggregates.stream_preferred_genres, aggregates.stream_daily_genres]
)
def test_streaming_jobs_match_sql_without_catalog_broadcast(spark, odd_dir, job):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(job(spark, odd_dir), odd_dir, job.__name__)


def test_rows_are_numbered_in_order_across_partitions(spark):
    df = spark.range(5000).select(
        (F.col("id") * 7919 % 5000 - 99).alias("value"),
        (F.col("id") % 3 > 0).alias("key"),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df, n_rows = add_row_numbers(df, "number", ["value"])
        ranked_rows = with_positions(df, "key", [F.desc("value")]).collect()
    assert n_rows == 5000
    assert all(row.number == row.value + 99 for row in numbered_df.collect())
    for key in (False, True):
        positions = [
            row.position
            for row in sorted(ranked_rows, key=lambda row: -row.value)
            if row.key == key
        ]
        assert positions == list(range(1, len(positions) + 1))
