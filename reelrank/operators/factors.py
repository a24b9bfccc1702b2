"""Collaborative filtering with non-negative user and movie factors, fitted by alternating least squares (ALS)."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.concurrency import run_concurrently
from reelrank.functions.ratings import has_rating
from reelrank.functions.vectors import dot
from reelrank.operators.alternating import (
    FactorSolver,
    RatingBlocks,
    run_als,
    checkpoint_blocks,
    assign_blocks,
)
from reelrank.operators.candidates import index_movies
from reelrank.operators.passes import MAX_PASSES, materialize_sequentially
from reelrank.operators.search import SearchIndex
from reelrank.operators.skew import (
    Spread,
    is_small_enough_to_broadcast,
    join_salted,
    shard_id_for_value,
)
from reelrank.settings import FactorSettings
from reelrank.sources.scratch import (
    Checkpoints,
    create_local_df,
    materialize,
    scratch_scope,
)
from reelrank.sources.store import Version

KEYS = ("user_id", "movie_id")
MIN_PAIRS_PER_BLOCK = 10_000
MAX_PAIRS_PER_BLOCK = 4_000_000
PAIRS_PER_SHARD = 100_000
PREDICTIONS_PER_TASK = 1_000_000

# Factors are quantized to multiples of 2^-22, roughly their training precision. Their dot products are then
# exactly representable as doubles, so scores don't depend on summation order or batching.
FACTOR_GRID = 2.0**22


@dataclass(frozen=True)
class RatingModel:
    """Factor tables of (user_id or movie_id, n_ratings, factors), and the mean training rating.

    A saved model also includes ``movie_index``, the search index used for serving.
    """

    user_factors: DataFrame
    movie_factors: DataFrame
    mean_rating: float | None
    movie_index: SearchIndex | None = None

    def predict(
        self,
        pairs: DataFrame,
        keep_unknown: bool = False,
        use_training_counts: bool = False,
    ) -> DataFrame:
        """Add the unclipped ``prediction``, the ``mean_rating`` and the user and movie training row counts.

        Pairs whose user or movie has no factors are dropped, or get a null prediction with ``keep_unknown``. Set
        ``use_training_counts`` if the pairs have the same key distribution as the training data: hot keys are then
        detected from the stored counts instead of by sampling.
        """
        how = "left" if keep_unknown else "inner"
        tables = {}
        for side, table in (("user", self.user_factors), ("movie", self.movie_factors)):
            # Quantized factors cast to float losslessly, which halves the join payload.
            projected = table.select(
                f"{side}_id", "n_ratings", F.col("factors").cast("array<float>")
            )
            tables[side] = projected.toDF(
                f"{side}_id", f"n_{side}_ratings", f"{side}_factors"
            )
        users, movies = tables.values()
        count_column = "n_user_ratings" if use_training_counts else None
        if is_small_enough_to_broadcast(movies):
            joined = join_salted(pairs, users, "user_id", how, counted_in=count_column)
            batches = [joined.join(F.broadcast(movies), "movie_id", how)]
        else:
            distribution = Spread.of(
                users if use_training_counts else pairs, "user_id", count_column
            )
            batches = _join_in_blocks(pairs, users, movies, distribution, how)
        scores = {
            "prediction": dot(
                F.col("user_factors").cast("array<double>"), "movie_factors"
            ),
            "mean_rating": F.lit(self.mean_rating).cast("double"),
        }
        scored = [
            batch.withColumns(scores).drop("user_factors", "movie_factors")
            for batch in batches
        ]
        return (
            materialize_sequentially(pairs.sparkSession, scored)
            if len(scored) > 1
            else scored[0]
        )

    def save(self, version: Version) -> None:
        _save_factors(version, self)
        _save_index(version)

    @classmethod
    def load(cls, version: Version) -> "RatingModel":
        tables = version.read("user_factors"), version.read("movie_factors")
        return cls(
            *tables,
            version.notes["mean_rating"],
            SearchIndex.load(version, "movie_index"),
        )


def _save_factors(version: Version, model: RatingModel) -> None:
    version.notes["mean_rating"] = model.mean_rating
    version.write_and_free("user_factors", model.user_factors)
    version.write_and_free("movie_factors", model.movie_factors)


def _save_index(version: Version) -> None:
    with scratch_scope(version.spark):
        index_movies(version.read("movie_factors")).save(version, "movie_index")


def _join_in_blocks(
    pairs: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    distribution: Spread,
    how: str,
) -> list[DataFrame]:
    """Co-partition and join the pairs with both sides, so no pair is shuffled or sorted with factors attached.

    Users are hashed to blocks, with hot users salted across several. Each movie is replicated once to every block
    that references it. The replicas are many times the model's size, so the result is split into batches, each a
    whole number of task waves.
    """
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    n_waves = max(1, math.ceil(distribution.n_rows / PREDICTIONS_PER_TASK / cores))
    n_blocks = cores * n_waves
    blocks_per_batch = cores * math.ceil(n_waves / MAX_PASSES)
    block = (
        shard_id_for_value(F.col("user_id").cast("bigint"), F.lit(n_blocks))
        + F.col("salt")
    ) % n_blocks
    blocked_pairs = materialize(
        distribution.salted(pairs).withColumn("user_block", block).drop("salt")
    )
    users = distribution.copied(users).withColumn("user_block", block).drop("salt")

    def join_batch(first_block: int) -> DataFrame:
        in_batch = F.col("user_block").between(
            first_block, first_block + blocks_per_batch - 1
        )
        movie_blocks = (
            blocked_pairs.filter(in_batch).select("movie_id", "user_block").distinct()
        )
        joined = blocked_pairs.filter(in_batch).repartitionById(
            blocks_per_batch, "user_block"
        )
        for key, table in zip(
            KEYS, (users.filter(in_batch), movie_blocks.join(movies, "movie_id"))
        ):
            partitioned = table.repartitionById(blocks_per_batch, "user_block").hint(
                "shuffle_hash"
            )
            joined = joined.join(partitioned, ["user_block", key], how)
        return joined.drop("user_block")

    return [
        join_batch(first_block) for first_block in range(0, n_blocks, blocks_per_batch)
    ]


@dataclass(frozen=True)
class TrainingSet:
    """Rating blocks and per-id ``n_ratings`` for the user side and the movie side."""

    sides: list[RatingBlocks]
    counts: list[DataFrame]
    mean_rating: float | None
    checkpoints: Checkpoints

    def discard_blocks(self) -> None:
        """Release the rating blocks after the last fit. Fitted models don't depend on them."""
        for side in self.sides:
            self.checkpoints.discard(side.blocks)


def build_training_set(
    ratings: DataFrame, pairs_per_shard: int = PAIRS_PER_SHARD
) -> TrainingSet:
    """Build a reusable training set from all rows that have a rating.

    Duplicate ratings add to the weight of their (user, movie) pair. Each block holds at most roughly
    ``pairs_per_shard`` pairs for any one id, which reduces skew without changing the factors.
    """
    spark = ratings.sparkSession
    totals = F.count("*").alias("n"), F.sum("rating").cast("double").alias("stars")
    checkpoints = Checkpoints(spark)
    pairs = checkpoints.store(ratings.filter(has_rating()).groupBy(*KEYS).agg(*totals))

    def count_by(key: str) -> tuple[DataFrame, int, int]:
        aggregates = F.sum("n").alias("n_ratings"), F.count("*").alias("n_pairs")
        key_counts = checkpoints.store(pairs.groupBy(key).agg(*aggregates))
        return (
            key_counts,
            *key_counts.agg(F.zeroifnull(F.max("n_pairs")), F.count("*")).first(),
        )

    overall = pairs.agg(F.count("*"), F.sum("stars") / F.sum("n"))
    *key_stats, (n_pairs, mean_rating) = run_concurrently(
        spark, *(partial(count_by, key) for key in KEYS), overall.first
    )
    counts, max_pair_counts, n_ids = zip(*key_stats)
    # Every block must read the factors it references, so use as few task waves as memory allows.
    cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_pairs / MAX_PAIRS_PER_BLOCK / cores)
    n_blocks = max(1, min(n_waves * cores, math.ceil(n_pairs / MIN_PAIRS_PER_BLOCK)))

    blocked_pairs = pairs
    for key, table in zip(KEYS, counts):
        blocked_pairs = assign_blocks(
            blocked_pairs, key, table, n_blocks, pairs_per_shard
        )
    blocks = [
        checkpoint_blocks(checkpoints, blocked_pairs, *keys, n_blocks)
        for keys in (KEYS, KEYS[::-1])
    ]
    checkpoints.discard(pairs)
    sides = [
        RatingBlocks(df, n_blocks, max_pairs > pairs_per_shard, n_other_ids)
        for df, max_pairs, n_other_ids in zip(blocks, max_pair_counts, n_ids[::-1])
    ]
    return TrainingSet(sides, list(counts), mean_rating, checkpoints)


def fit_factors(training: TrainingSet, settings: FactorSettings) -> RatingModel:
    """Fit the model. The result is backed by temporary scratch tables, so save it to persist it."""
    if training.mean_rating is None:
        fitted = [
            create_local_df(table.sparkSession, [], "id bigint, factors array<float>")
            for table in training.counts
        ]
    else:
        fitted = run_als(*training.sides, FactorSolver(settings), settings.iterations)
    quantized = F.transform(
        "factors", lambda value: F.rint(value * FACTOR_GRID) / FACTOR_GRID
    ).alias("factors")
    tables = (
        counts.join(factors.withColumnRenamed("id", key), key).select(
            key, "n_ratings", quantized
        )
        for key, counts, factors in zip(KEYS, training.counts, fitted)
    )
    return RatingModel(*tables, training.mean_rating)


def fit_and_save(
    version: Version, ratings: DataFrame, settings: FactorSettings
) -> None:
    """Fit and save a ``RatingModel``, releasing each step's scratch tables as soon as they are no longer needed."""
    with scratch_scope(version.spark):
        training = build_training_set(ratings)
        model = fit_factors(training, settings)
        training.discard_blocks()
        _save_factors(version, model)
    _save_index(version)
