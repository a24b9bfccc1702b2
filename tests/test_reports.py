"""Tests comparing the approximate reports with exact counts."""

from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np

from reelrank.plans import reports
from tests.brute_force import split_genres
from tests.support import to_tuples


def assert_exact_rows_and_approx_users(result, users_by_key):
    """Assert that row counts are exact and distinct user estimates are within tolerance for each key."""
    assert sorted(row[:-1] for row in result) == sorted(
        (*key, len(users)) for key, users in users_by_key.items()
    )
    for *key, _, approx_count in result:
        exact_count = len(set(users_by_key[tuple(key)]))
        assert abs(approx_count - exact_count) <= max(0.05 * exact_count, 2)


def test_genre_reach(case):
    genres = {
        movie_id: set(split_genres(text)) for movie_id, _, text in case.rows("movies")
    }
    users_by_genre_month = defaultdict(list)
    for user_id, movie_id, rating, epoch_seconds in case.rows("ratings"):
        if (rating or 0) >= 4 and 1 <= (epoch_seconds or 0) <= 4_102_444_799:
            for genre in genres.get(movie_id, ()):
                users_by_genre_month[
                    genre, f"{datetime.fromtimestamp(epoch_seconds, UTC):%Y-%m}"
                ].append(user_id)
                users_by_genre_month[genre, "all"].append(user_id)
    assert_exact_rows_and_approx_users(
        to_tuples(reports.approx_genre_reach(case.spark, case.folder)),
        users_by_genre_month,
    )


def test_activity_quantiles(case):
    result = sorted(
        to_tuples(reports.approx_activity_quantiles(case.spark, case.folder))
    )
    ratings = case.rows("ratings")
    expected_keys = [
        (kind, pct) for kind in ("movie", "user") for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert [row[:2] for row in result] == (expected_keys if ratings else [])
    for kind, pct, n_ids, n_ratings in result:
        rating_counts = np.array(
            list(Counter(row[kind == "movie"] for row in ratings).values())
        )
        assert n_ids == len(rating_counts) and n_ratings in rating_counts
        assert (rating_counts < n_ratings).sum() <= (pct + 0.5) / 100 * n_ids + 1
        assert (rating_counts <= n_ratings).sum() >= (pct - 0.5) / 100 * n_ids - 1


def test_heavy_hitter_movies(case):
    ratings = case.rows("ratings")
    users_by_movie = defaultdict(list)
    for user_id, movie_id, *_ in ratings:
        users_by_movie[movie_id].append(user_id)
    heavy_hitters = {
        (movie_id,): users
        for movie_id, users in users_by_movie.items()
        if len(users) / len(ratings) >= 0.0015
    }
    assert_exact_rows_and_approx_users(
        to_tuples(reports.approx_heavy_movies(case.spark, case.folder)), heavy_hitters
    )
