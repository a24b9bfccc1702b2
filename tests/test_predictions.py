"""Tests for predictions from factor tables that are too large to broadcast."""

import pytest

from reelrank.operators.factors import RatingModel
from tests.support import assert_same_rows, session_settings, to_tuples


@pytest.mark.parametrize("like_training", [False, True])
@pytest.mark.parametrize("keep_unknown", [False, True])
def test_pairs_are_not_shuffled_after_joining_factors(
    spark, keep_unknown, like_training
):
    user_factors = spark.range(50).selectExpr(
        "id AS user_id", "if(id = 1, 900L, 5L) AS n_ratings", "array(id, 1D) AS factors"
    )
    model = RatingModel(
        user_factors, user_factors.withColumnRenamed("user_id", "movie_id"), 3.0
    )
    pairs = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 1, id % 53) AS user_id", "id % 59 AS movie_id"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        predictions = model.predict(pairs, keep_unknown, like_training).select(
            "user_id", "movie_id", "prediction"
        )
        plan = predictions._jdf.queryExecution().executedPlan().toString()
        rows = to_tuples(predictions)
    assert "Exchange" not in plan.split("Join")[1]
    expected = [
        (user, movie, user * movie + 1.0 if max(user, movie) < 50 else None)
        for user, movie in to_tuples(pairs)
    ]
    assert_same_rows(
        rows, [row for row in expected if keep_unknown or row[2] is not None]
    )
