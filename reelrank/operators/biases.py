"""Model each rating as the global mean plus a user bias and a movie bias."""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.alternating import run_als
from reelrank.operators.factors import KEYS, build_training_set
from reelrank.sources.scratch import create_local_df


@dataclass(frozen=True)
class BiasSolver:
    """Solver that computes each id's bias as ``sum(residuals) / (n_ratings + damping)``."""

    mean: float
    damping: float
    dtype: ClassVar[type] = np.float64
    rank: ClassVar[int] = 1

    def starting_values(self, ids: np.ndarray) -> np.ndarray:
        return np.zeros((len(ids), 1))

    def solve_block(
        self, content: dict, other_factors: np.ndarray, was_positive: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        residuals = content["stars"] - content["counts"] * (
            self.mean + other_factors[content["columns"], 0]
        )
        starts = content["offsets"][:-1]
        sums = np.column_stack(
            [
                np.add.reduceat(x, starts, dtype=float)
                for x in (residuals, content["counts"])
            ]
        )
        return self.solve_sums(sums), sums[content["is_split"]]

    def solve_sums(self, sums: np.ndarray) -> np.ndarray:
        return sums[:, :1] / (sums[:, 1:] + self.damping)


def fit_biases(
    ratings: DataFrame, iterations: int, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Fit biases and return (user_id, n_ratings, adjusted_mean) and the equivalent DataFrame for movies.

    ``adjusted_mean`` is the global mean plus the bias. Each iteration sets the movie biases, then the user biases,
    to the mean residual, smoothed with ``damping`` extra zero-residual ratings. The ratings are partitioned into
    blocks once, which avoids a join in every step.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    training_set = build_training_set(ratings.dropna(subset=KEYS))
    global_mean = training_set.mean_rating or 0.0
    if training_set.mean_rating is None:
        bias_dfs = [
            create_local_df(
                ratings.sparkSession, [], "id bigint, factors array<double>"
            )
            for _ in KEYS
        ]
    else:
        bias_dfs = run_als(
            *training_set.sides, BiasSolver(global_mean, damping), iterations
        )
    adjusted_mean = (global_mean + F.col("factors")[0]).alias("adjusted_mean")
    return tuple(
        counts.join(biases.withColumnRenamed("id", key), key).select(
            key, "n_ratings", adjusted_mean
        )
        for key, counts, biases in zip(KEYS, training_set.counts, bias_dfs)
    )
