"""Tests that large model fits read factors from checkpoints instead of shuffling a copy to every block."""

import pytest

from reelrank.operators import alternating, factors
from reelrank.settings import FactorSettings
from tests.disk_use import record_writes
from tests.support import to_tuples
from tests.test_plans import FORBIDDEN_PLAN_PATTERN


@pytest.mark.parametrize(
    ("n_movies", "pairs_per_shard", "blocks_per_group"), [(211, 45, 2), (3, 10_000, 24)]
)
def test_checkpoint_reads_avoid_shuffles_and_produce_same_factors(
    spark, monkeypatch, n_movies, pairs_per_shard, blocks_per_group
):
    monkeypatch.setattr(factors, "MIN_PAIRS_PER_BLOCK", 300)
    columns = (
        "id % 997 AS user_id",
        f"int(sqrt(id * 7)) % {n_movies} AS movie_id",
        "int(1 + id % 5) AS rating",
    )
    training_set = factors.build_training_set(
        spark.range(6000).selectExpr(*columns), pairs_per_shard
    )
    settings = FactorSettings(rank=6, iterations=2)
    shuffle_model = factors.fit_factors(training_set, settings)

    monkeypatch.setattr(alternating, "MAX_SHUFFLED_BYTES", 0, raising=False)
    monkeypatch.setattr(
        alternating, "BLOCKS_PER_GROUP", blocks_per_group, raising=False
    )
    plans = record_writes(spark, monkeypatch)
    checkpoint_model = factors.fit_factors(training_set, settings)
    # Only the first step, which has no factors to read yet, repartitions the ratings.
    assert ["Exchange" in plan for plan in plans] == [True, False, False, False]
    assert not any(map(FORBIDDEN_PLAN_PATTERN.search, plans))
    assert sorted(to_tuples(checkpoint_model.user_factors)) == sorted(
        to_tuples(shuffle_model.user_factors)
    )
    assert sorted(to_tuples(checkpoint_model.movie_factors)) == sorted(
        to_tuples(shuffle_model.movie_factors)
    )
