"""Assemble one feature row per user. No models are fitted here."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.embeddings import mean_profiles
from reelrank.operators.segments import Segmentation
from reelrank.operators.tastes import liked_genre_lists


def build_user_features(
    users: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    segmentation: Segmentation,
    vector_size: int,
    like_threshold: int,
) -> DataFrame:
    """Return demographics, segment, taste profile and liked genres for anyone in ``users`` or who rated a known movie.

    ``movies`` is the catalogue with a ``vector`` of ``vector_size`` elements per movie. Users who can't be encoded
    get a null ``segment``. Users without ratings get a null ``profile`` and empty ``preferred_genres``.
    """
    demographics = users.select("user_id", "gender", "age", "occupation")
    features = (
        demographics.join(
            segmentation.assign(demographics).select("user_id", "segment"),
            "user_id",
            "left",
        )
        .join(
            _build_taste_features(movies, ratings, vector_size, like_threshold),
            "user_id",
            "full",
        )
        .fillna({"n_ratings": 0})
    )
    return features.withColumn(
        "preferred_genres", F.coalesce("preferred_genres", F.array())
    )


def _build_taste_features(
    movies: DataFrame, ratings: DataFrame, vector_size: int, like_threshold: int
) -> DataFrame:
    return mean_profiles(ratings, movies, vector_size).join(
        liked_genre_lists(ratings, movies, like_threshold), "user_id", "left"
    )
