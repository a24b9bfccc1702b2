"""User segmentation by k-means clustering of demographics.

Users with identical demographics have identical features, so models are fitted on the distinct combinations,
weighted by user count. The users table is scanned once, regardless of the number of iterations.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.demographics import GENDERS, OCCUPATIONS, is_encodable
from reelrank.functions.vectors import round_score, array_literal, array_from_template
from reelrank.settings import SegmentSettings
from reelrank.sources.scratch import create_local_df, materialize
from reelrank.sources.store import Version

Centroids = Sequence[Sequence[float]]

SEEDING_POINTS = 2000
SEEDING_TRIALS = 8

# Stop iterating once no run reduces its cost by at least this fraction.
CONVERGENCE_TOLERANCE = 1e-3

# One-hot encodings for each combination of gender index and occupation, dropping the last category of each.
INDICATORS = np.array(
    [
        [*gender[:-1], *occupation[:-1]]
        for gender in np.eye(len(GENDERS))
        for occupation in np.eye(len(OCCUPATIONS))
    ]
)

# A feature vector is the age followed by the one-hot indicators.
N_FEATURES = 1 + INDICATORS.shape[1]


def _indicator_index() -> Column:
    return F.col("gender_index") * len(OCCUPATIONS) + F.col("occupation")


@dataclass(frozen=True)
class Encoding:
    """A demographic feature encoder, fitted on stored users and applied to both existing and new users."""

    commoner_gender: str
    age_scale: float = 1.0

    def apply(self, users: DataFrame) -> DataFrame:
        """Filter to encodable users and add the ``gender_index`` and ``features`` columns."""
        gender_index = (F.col("gender") != self.commoner_gender).cast("int")
        indicators = F.get(
            array_literal(INDICATORS.tolist(), "array<array<double>>"),
            _indicator_index(),
        )
        features = F.array_prepend(indicators, F.col("age") / self.age_scale)
        return (
            users.filter(is_encodable())
            .withColumn("gender_index", gender_index)
            .withColumn("features", features)
        )

    def save(self, version: Version) -> None:
        row = (self.commoner_gender, self.age_scale)
        version.write(
            "encoding",
            create_local_df(
                version.spark, [row], "commoner_gender string, age_scale double"
            ),
        )

    @classmethod
    def load(cls, version: Version) -> "Encoding":
        return cls(*version.read("encoding").first())


@dataclass(frozen=True)
class Segmentation:
    """A segmentation model consisting of a feature encoding and one centroid per segment."""

    encoding: Encoding
    centroids: Centroids

    def assign(self, users: DataFrame) -> DataFrame:
        """Return the encodable users with their ``features``, nearest ``segment`` and ``squared_distance`` to it."""
        encoded = self.encoding.apply(users).filter(F.lit(len(self.centroids) > 0))
        return encoded.withColumn("nearest", self.nearest()).select(
            *encoded.columns, "nearest.*"
        )

    def nearest(self) -> Column:
        """Return a (squared_distance, segment) struct for the nearest centroid. Ties go to the lower segment.

        Age is the only continuous feature, so the categorical part of the distance is precomputed.
        """
        lookup = [
            {"age": age, "rest": ((INDICATORS - rest) ** 2).sum(axis=1).tolist()}
            for age, *rest in self.centroids
        ]

        def compute_distance(centroid: Column, segment: Column) -> Column:
            age_diff = F.col("age") / self.encoding.age_scale - centroid["age"]
            distance = age_diff * age_diff + F.get(centroid["rest"], _indicator_index())
            return F.struct(
                round_score(distance).alias("squared_distance"),
                segment.alias("segment"),
            )

        centroids = array_literal(
            lookup, "array<struct<age: double, rest: array<double>>>"
        )
        return F.array_min(F.transform(centroids, compute_distance))

    def centroid_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark,
            list(enumerate(self.centroids)),
            "segment int, centroid array<double>",
        )

    def save(self, version: Version) -> None:
        self.encoding.save(version)
        version.write("centroids", self.centroid_table(version.spark))

    @classmethod
    def load(cls, version: Version) -> "Segmentation":
        centroids = [
            centroid for _, centroid in sorted(version.read("centroids").collect())
        ]
        return cls(Encoding.load(version), centroids)


def demographic_groups(users: DataFrame) -> DataFrame:
    """Aggregate the encodable users into (gender, age, occupation, n_users) rows."""
    groups = users.filter(is_encodable()).groupBy("gender", "age", "occupation")
    return materialize(
        groups.agg(F.count("*").alias("n_users")).sortWithinPartitions(
            "age", "gender", "occupation"
        )
    )


def fit_encoding(groups: DataFrame, age_scale: float = 1.0) -> Encoding:
    """Fit an encoding on the demographic groups. Ties for the most frequent gender go to the first gender code."""
    counts = dict(groups.groupBy("gender").sum("n_users").collect())
    return Encoding(max(GENDERS, key=lambda gender: counts.get(gender, 0)), age_scale)


def fit_segmentation(
    groups: DataFrame, encoding: Encoding, settings: SegmentSettings
) -> Segmentation:
    """Fit k-means segments, numbered by ascending age. Return fewer than requested only if there are too few groups.

    With ages in a few bands, a single run often converges to a poor local optimum, so the best of several is kept.
    """
    # Weighted sampling: ordering by an exponential draw divided by the weight samples in proportion to user count.
    uniform = (
        F.pmod(
            F.xxhash64("gender", "age", "occupation", F.lit(settings.seed)),
            F.lit(2**52),
        )
        + 1
    ) / 2**52
    sample = (
        encoding.apply(groups)
        .orderBy(-F.log(uniform) / F.col("n_users"))
        .take(SEEDING_POINTS)
    )
    if len(sample) <= settings.count:
        return Segmentation(encoding, sorted(group.features for group in sample))
    points = np.array([group.features for group in sample])
    weights = np.array([group.n_users for group in sample])
    rng = np.random.default_rng(settings.seed % 2**64)
    runs = [
        Segmentation(encoding, _init_centroids(points, weights, settings.count, rng))
        for _ in range(settings.runs)
    ]
    _, best = min(
        _run_lloyd_iterations(groups, runs, settings.iterations, CONVERGENCE_TOLERANCE),
        key=lambda run: run[0],
    )
    return replace(best, centroids=sorted(best.centroids))


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> Centroids:
    """Initialize centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few distant candidates and adds the one that reduces the cost most.
    """
    centroids = [points[rng.choice(len(points), p=weights / weights.sum())]]
    distances = ((points - centroids[0]) ** 2).sum(axis=1)
    while len(centroids) < n_clusters:
        candidates = points[
            rng.choice(
                len(points),
                SEEDING_TRIALS,
                p=weights * distances / (weights @ distances),
            )
        ]
        new_distances = np.minimum(
            distances, ((points - candidates[:, None]) ** 2).sum(axis=2)
        )
        best = (new_distances @ weights).argmin()
        centroids, distances = [*centroids, candidates[best]], new_distances[best]
    return [centroid.tolist() for centroid in centroids]


def refine_centroids(
    groups: DataFrame, initial_model: Segmentation, iterations: int
) -> Segmentation:
    """Iteratively update each centroid to the mean of its users. Centroids of empty segments are unchanged."""
    ((_, refined),) = _run_lloyd_iterations(groups, [initial_model], iterations)
    return refined


def _run_lloyd_iterations(
    groups: DataFrame,
    runs: list[Segmentation],
    iterations: int,
    tolerance: float = -math.inf,
) -> list[tuple[float, Segmentation]]:
    """Run Lloyd's algorithm from several initializations at once, returning (cost, segmentation) for each.

    Costs are measured before the final centroid update. Each iteration is a single aggregation that collects
    one row per run and segment.
    """
    encoded = runs[0].encoding.apply(groups)
    costs = np.full(len(runs), math.inf)
    cost = F.sum(F.col("n_users") * F.col("nearest.squared_distance")).alias("cost")
    for _ in range(iterations):
        assigned = encoded.select(
            "*",
            F.posexplode(F.array(*(run.nearest() for run in runs))).alias(
                "run", "nearest"
            ),
        )
        centroids, new_costs = [list(run.centroids) for run in runs], np.zeros(
            len(runs)
        )
        for row in (
            assigned.groupBy("run", "nearest.segment")
            .agg(_mean_features(), cost)
            .collect()
        ):
            centroids[row.run][row.segment] = row.mean
            new_costs[row.run] += row.cost
        within_tolerance = (costs - new_costs < tolerance * (1 + new_costs)).all()
        has_converged = within_tolerance or centroids == [run.centroids for run in runs]
        runs, costs = [
            replace(run, centroids=updated) for run, updated in zip(runs, centroids)
        ], new_costs
        if has_converged:
            break
    return list(zip(costs, runs))


def fit_single_segment(groups: DataFrame, encoding: Encoding) -> Segmentation:
    """Fit one segment at the global mean, as the baseline for a segmentation's explained variance."""
    return refine_centroids(
        groups, Segmentation(encoding, [[0.0] * N_FEATURES]), iterations=1
    )


def _mean_features() -> Column:
    return array_from_template(
        "sum(n_users * features[{axis}]) / sum(n_users)", N_FEATURES
    ).alias("mean")


def compute_segment_costs(groups: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Return (segment, n_users, cost) for each non-empty segment, where cost is the sum of squared distances."""
    cost = F.sum(F.col("n_users") * F.col("squared_distance"))
    return (
        segmentation.assign(groups)
        .groupBy("segment")
        .agg(F.sum("n_users").alias("n_users"), cost.alias("cost"))
    )
