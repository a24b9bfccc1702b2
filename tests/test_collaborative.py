"""Tests for the factors and predictions of the collaborative filtering model."""

import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_training, rmse
from reelrank.operators.factors import fit_factors, build_training_set
from reelrank.settings import DEFAULTS, FactorSettings
from reelrank.sources.tables import read_table
from tests.support import to_tuples


def test_sharding_hot_keys_across_blocks_preserves_factors(spark, sample_dir):
    ratings = read_table(spark, sample_dir, "ratings").filter(
        is_training(DEFAULTS.split)
    )
    # Two synthetic bots add skew: one repeats a single rating, and the other rates many distinct movies.
    repeat_ratings = spark.range(36_000).selectExpr(
        "-1L AS user_id", "-1L AS movie_id", "5 AS rating"
    )
    crawler_ratings = spark.range(18_000).selectExpr(
        "-2L AS user_id", "id DIV 3 AS movie_id", "5 AS rating"
    )
    training_df = (
        ratings.select(repeat_ratings.columns)
        .union(repeat_ratings)
        .union(crawler_ratings)
    )
    settings = FactorSettings(rank=10, iterations=10)
    unsharded = build_training_set(training_df)
    sharded = build_training_set(training_df, pairs_per_shard=500)

    def get_max_shard_size(side):
        return max(
            np.diff(np.load(io.BytesIO(block.content))["offsets"]).max()
            for block in side.blocks.collect()
        )

    assert get_max_shard_size(unsharded.sides[0]) == 6000
    assert get_max_shard_size(sharded.sides[0]) < 1.2 * max(
        500, 6000 / sharded.sides[0].n_blocks
    )
    assert all(side.has_split_ids for side in sharded.sides)

    unsharded_model = fit_factors(unsharded, settings)
    sharded_model = fit_factors(sharded, settings)
    for table in ("user_factors", "movie_factors"):
        expected, actual = (
            sorted(to_tuples(getattr(model, table)))
            for model in (unsharded_model, sharded_model)
        )
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        assert (
            np.abs(
                np.array([row[2] for row in actual]) - [row[2] for row in expected]
            ).max()
            < 1e-4
        )
    assert (
        sharded_model.predict(repeat_ratings).agg(rmse(F.col("prediction"))).first()[0]
        < 0.2
    )
