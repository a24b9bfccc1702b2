"""Test that training frees disk space as it iterates and that its optimizations do not change the factors."""

from pathlib import Path

import numpy as np
import pytest

from reelrank.functions.matrices import ridge_non_negative
from reelrank.operators import alternating
from reelrank.operators.factors import fit_factors, build_training_set
from reelrank.settings import FactorSettings
from reelrank.sources.scratch import get_checkpoint_dir
from tests.support import to_tuples


@pytest.fixture
def ratings(spark):
    columns = (
        "id % 997 AS user_id",
        "id * id % 211 AS movie_id",
        "int(1 + id % 5) AS rating",
    )
    return spark.range(30_000).selectExpr(*columns)


def test_checkpoint_and_shuffle_files_do_not_accumulate(spark, ratings):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    training_set = build_training_set(ratings, pairs_per_shard=100)

    def list_shuffle_files():
        return {
            file
            for local_dir in disk_block_manager.localDirsString()
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    def list_checkpoints():
        return {
            file.parent for file in Path(get_checkpoint_dir(spark)).rglob("*.parquet")
        }

    def fit_and_count_checkpoints(iterations):
        initial_checkpoints = list_checkpoints()
        fit_factors(training_set, FactorSettings(rank=4, iterations=iterations))
        return len(list_checkpoints() - initial_checkpoints)

    initial_shuffle_files = list_shuffle_files()
    assert fit_and_count_checkpoints(1) == fit_and_count_checkpoints(3) == 2
    # Spark removes shuffle files asynchronously, so files from the last step may still exist.
    assert (
        len(
            {
                file.name.split("_")[1]
                for file in list_shuffle_files() - initial_shuffle_files
            }
        )
        <= 2
    )


def test_factors_do_not_depend_on_checkpoints(ratings, monkeypatch):
    training_set = build_training_set(ratings)
    settings = FactorSettings(rank=40, iterations=3)
    baseline_model = fit_factors(training_set, settings)
    monkeypatch.setattr(alternating, "BYTES_PER_CHECKPOINT", 0)
    checkpointed_model = fit_factors(training_set, settings)
    assert sorted(to_tuples(checkpointed_model.user_factors)) == sorted(
        to_tuples(baseline_model.user_factors)
    )
    assert sorted(to_tuples(checkpointed_model.movie_factors)) == sorted(
        to_tuples(baseline_model.movie_factors)
    )


@pytest.mark.parametrize("n_rows", [1, 7, 12, 30])
@pytest.mark.parametrize("is_guessed", [False, True])
def test_non_negative_ridge_satisfies_kkt_conditions(n_rows, is_guessed):
    rng = np.random.default_rng(3)
    features = rng.normal(0.2, 1, (200, n_rows, 12))
    targets = rng.normal(2, 2, (200, n_rows))
    penalties = 10 ** rng.uniform(-4, 1, 200)
    initial_guess = rng.random((200, 12)) < 0.5
    solutions = ridge_non_negative(
        features, targets, penalties, initial_guess if is_guessed else None
    )
    residuals = np.einsum("pij,pj->pi", features, solutions) - targets
    gradients = (
        np.einsum("pij,pi->pj", features, residuals) + penalties[:, None] * solutions
    )
    assert (
        solutions.min() >= 0 and np.abs(np.minimum(solutions, gradients)).max() < 1e-7
    )
