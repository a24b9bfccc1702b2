"""Tests that ratings are prefiltered to the requested users to avoid shuffling the full table."""

import pytest

from reelrank.operators import skew, tastes
from tests.support import assert_same_rows, to_tuples


@pytest.mark.parametrize(("n_words", "most_joined"), [(2**17, 1000), (1, 20_000)])
def test_prefilter_limits_join_input_and_join_drops_false_positives(
    spark, monkeypatch, n_words, most_joined
):
    ratings = spark.range(20_000).selectExpr(
        "nullif(id % 5000 - 9, 3) AS user_id", "id % 2 AS movie_id"
    )
    requests = spark.range(400).selectExpr("int(nullif(id % 200 - 9, 5)) AS user_id")
    join_input_counts = []
    original_join = tastes.join_salted
    monkeypatch.setattr(skew, "SIEVE_WORDS", n_words, raising=False)
    monkeypatch.setattr(
        tastes,
        "join_salted",
        lambda df, *args: join_input_counts.append(df.count())
        or original_join(df, *args),
    )
    expected = to_tuples(ratings.join(requests, "user_id", "left_semi"))
    assert_same_rows(
        to_tuples(tastes.filter_ratings_by_requests(ratings, requests)), expected
    )
    assert join_input_counts[0] <= most_joined
