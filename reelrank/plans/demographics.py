"""Jobs that segment users by demographics and serve cold-start recommendations from those segments."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.concurrency import run_concurrently
from reelrank.functions.demographics import AGE_BANDS
from reelrank.operators import cold_start, segments
from reelrank.operators.segments import N_FEATURES, Centroids, Encoding, Segmentation
from reelrank.plans.recommender import Recommender
from reelrank.plans.stages import saved_segmentation
from reelrank.plans.workspace import Workspace
from reelrank.settings import DEFAULTS, Settings
from reelrank.sources.scratch import create_local_df
from reelrank.sources.store import Version
from reelrank.sources.tables import Folders, read_table, read_tables

MAX_AGE_BAND = float(AGE_BANDS[-1])

# Initial centroids that differ only in age: children, 18 to 34, 35 to 44, 45 to 55, and older.
AGE_CENTROIDS = tuple(
    (age / MAX_AGE_BAND, *[0.0] * (N_FEATURES - 1)) for age in (1, 21.5, 35, 47.5, 56)
)


def encode_users(
    spark: SparkSession, input_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Encode existing users' demographics as feature vectors, and save the encoding for new users."""
    workspace = Workspace(spark, input_dir, output_dir)
    return (
        _get_or_fit_encoding(workspace)
        .apply(workspace.table("users"))
        .select("user_id", "gender_index", "features")
    )


def encode_new_users(
    spark: SparkSession, input_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Encode new users' demographics with the encoding fitted on existing users."""
    workspace = Workspace(spark, input_dir, output_dir)
    requests = workspace.table("new_user_requests").drop("requested_at").distinct()
    return (
        _get_or_fit_encoding(workspace).apply(requests).select("request_id", "features")
    )


def _get_or_fit_encoding(workspace: Workspace) -> Encoding:
    def build_encoding(version: Version) -> None:
        segments.fit_encoding(
            segments.demographic_groups(workspace.table("users"))
        ).save(version)

    return Encoding.load(
        workspace.stage("encoding", build_encoding, workspace.paths("users"))
    )


def segment_users(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster users into demographic segments, and save the model for new users.

    Age isn't scaled, so it dominates the clustering. See ``refine_segments`` for the scaled variant.
    """
    return saved_segmentation(Workspace(spark, input_dir, output_dir), settings).read(
        "user_segments"
    )


def fit_segment_centroids(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save the demographic centroids, and report each segment's size and within-cluster cost."""
    workspace = Workspace(spark, input_dir, output_dir)
    version = saved_segmentation(workspace, settings)
    costs = segments.compute_segment_costs(
        segments.demographic_groups(workspace.table("users")),
        Segmentation.load(version),
    )
    return version.read("centroids").join(costs, "segment", "left").fillna(0)


def choose_segment_count(
    spark: SparkSession,
    input_dir: Folders,
    *,
    settings: Settings = DEFAULTS,
    counts: Sequence[int] = range(2, 9),
) -> DataFrame:
    """Compare the explained variance across candidate segment counts."""
    groups = segments.demographic_groups(read_table(spark, input_dir, "users"))
    encoding = segments.fit_encoding(groups)

    def sum_users_and_cost(
        segmentation: Segmentation,
    ) -> tuple[int | None, float | None]:
        return (
            segments.compute_segment_costs(groups, segmentation)
            .agg(F.sum("n_users"), F.sum("cost"))
            .first()
        )

    def evaluate_k(k: int) -> tuple:
        segmentation = segments.fit_segmentation(
            groups, encoding, replace(settings.segments, count=k)
        )
        _, cost = sum_users_and_cost(segmentation)
        return (
            k,
            n_users,
            total_cost,
            cost,
            1 - cost / total_cost if total_cost else None,
            segmentation.centroids,
        )

    n_users, total_cost = sum_users_and_cost(
        segments.fit_single_segment(groups, encoding)
    )
    rows = (
        run_concurrently(spark, *(partial(evaluate_k, k) for k in counts))
        if n_users
        else []
    )
    return create_local_df(
        spark,
        rows,
        "k int, n_users bigint, total_cost double, cost double, explained double, centroids array<array<double>>",
    )


def refine_segments(
    spark: SparkSession,
    input_dir: Folders,
    *,
    settings: Settings = DEFAULTS,
    start: Centroids = AGE_CENTROIDS,
) -> DataFrame:
    """Refine segments from initial centroids, scaling age so that it doesn't dominate gender and occupation."""
    if not start or any(len(centroid) != N_FEATURES for centroid in start):
        raise ValueError(f"start must hold centroids of {N_FEATURES} numbers each")
    users = read_table(spark, input_dir, "users")
    groups = segments.demographic_groups(users)
    initial = Segmentation(segments.fit_encoding(groups, age_scale=MAX_AGE_BAND), start)
    refined = segments.refine_centroids(groups, initial, settings.segments.iterations)
    return refined.assign(users).select("user_id", "segment", "squared_distance")


def recommend_cold_start(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend the top-rated movies in each new user's demographic segment, and save the result."""
    recommender = Recommender(spark, input_dir, output_dir, settings)
    workspace = recommender.work
    return workspace.stored_table(
        "cold_start_lists",
        lambda: recommender.for_new_users(workspace.table("new_user_requests")),
        reads=workspace.paths("new_user_requests"),
        depends_on=[recommender.segment_lists, settings.lists.length],
    )


def segment_new_users(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign new users to the saved segments. A large distance indicates an outlier that fits no segment."""
    workspace = Workspace(spark, input_dir, output_dir)
    segmentation = Segmentation.load(saved_segmentation(workspace, settings))
    assignments = segmentation.assign(
        workspace.table("new_user_requests").drop("requested_at").distinct()
    )
    return assignments.select("request_id", "segment", "squared_distance")


def segment_movie_means(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each movie's average rating per fitted segment."""
    workspace = Workspace(spark, input_dir, output_dir)
    user_segments = saved_segmentation(workspace, settings).read("user_segments")
    means = cold_start.group_means(
        workspace.table("ratings"), user_segments, workspace.table("movies"), "segment"
    )
    return means.select("segment", "movie_id", "n_ratings", "avg_rating")


def age_band_movie_means(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute each movie's average rating per age band."""
    ratings, users, movies = read_tables(spark, input_dir, "ratings", "users", "movies")
    means = cold_start.group_means(
        ratings, cold_start.with_age_band(users), movies, "age_band", count_users=True
    )
    return means.select("age_band", "movie_id", "n_ratings", "n_users", "avg_rating")


def cold_start_by_age_band(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend movies to new users by age band, with a minimum rating count so that one rating can't top a list."""
    requests, ratings, users, movies = read_tables(
        spark, input_dir, "new_user_requests", "ratings", "users", "movies"
    )
    recommendations = cold_start.age_band_lists(ratings, users, movies, settings)
    return cold_start.answer_by_group(
        cold_start.with_age_band(requests), recommendations, "age_band"
    )
