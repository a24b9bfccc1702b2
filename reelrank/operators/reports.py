"""Aggregate rating metrics by genre, time, demographics and activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.demographics import has_valid_gender
from reelrank.functions.ratings import (
    has_valid_timestamp,
    has_rating,
    is_liked,
    rated_on,
)
from reelrank.operators.catalogue import genre_sets, rating_counts
from reelrank.operators.cold_start import with_age_band
from reelrank.operators.skew import join_salted, aggregate_by_key
from reelrank.sources.scratch import materialize

ALL = "all"

# 2^14 HyperLogLog registers give a standard error under 1%, and are nearly exact at low cardinality.
SKETCH_BITS = 14

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the number of ids.
QUANTILE_ACCURACY = 2_000


def _explode_by_genre(
    ratings: DataFrame, movies: DataFrame, hashed: bool = False
) -> DataFrame:
    """Explode each rating into one row per distinct genre of its movie; ``place`` is 0 for exactly one of them."""
    with_genres = join_salted(ratings, genre_sets(movies), "movie_id", hashed=hashed)
    return with_genres.select(
        *ratings.columns, F.posexplode("genre_set").alias("place", "genre")
    )


def monthly_genre_metrics(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count, mean rating, monthly share and previous month's count per genre and month."""
    dated = ratings.filter(has_rating() & has_valid_timestamp()).withColumn(
        "month_start", F.trunc(rated_on(), "month")
    )
    monthly = (
        _explode_by_genre(dated, movies, hashed=True)
        .groupBy("genre", "month_start")
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg("rating").alias("avg_rating"),
            F.count_if(F.col("place") == 0).alias("n_rows"),
        )
    )
    genre_window = Window.partitionBy("genre").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(genre_window) == F.add_months(
        "month_start", -1
    )
    return monthly.select(
        "genre",
        "month_start",
        "n_ratings",
        "avg_rating",
        (
            F.col("n_ratings") / F.sum("n_rows").over(Window.partitionBy("month_start"))
        ).alias("month_share"),
        F.when(is_consecutive_month, F.lag("n_ratings").over(genre_window))
        .otherwise(0)
        .alias("n_previous"),
    )


def genre_metrics_by_demographics(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, like_threshold: int
) -> DataFrame:
    """Compute rating and user counts, mean rating and like share by genre, gender and age band, with subtotals.

    Each user belongs to a single demographic group, so after pre-aggregating by user and genre, distinct user
    counts are additive. Subtotals are rolled up from the few aggregated groups instead of the raw ratings.
    """
    metrics = {
        "n_ratings": F.lit(1),
        "stars": F.col("rating"),
        "n_liked": is_liked(like_threshold).cast("int"),
    }
    genre_ratings = _explode_by_genre(ratings.filter(has_rating()), movies).withColumns(
        metrics
    )
    per_user = aggregate_by_key(
        genre_ratings, ["user_id", "genre"], ratings, **dict.fromkeys(metrics, F.sum)
    )
    per_user = per_user.withColumn("n_users", F.lit(1))
    profiles = with_age_band(users.filter(has_valid_gender())).select(
        "user_id", "gender", F.col("age_band").cast("string")
    )
    sums = [
        F.sum(column).alias(column)
        for column in ("n_ratings", "n_users", "stars", "n_liked")
    ]
    per_group = (
        per_user.join(profiles, "user_id")
        .groupBy("genre", "gender", "age_band")
        .agg(*sums)
    )
    grouping_sets = [
        ("genre", "gender", "age_band"),
        ("genre", "gender"),
        ("genre", "age_band"),
        ("genre",),
    ]
    totals = per_group.groupingSets(grouping_sets, "genre", "gender", "age_band").agg(
        *sums
    )
    return totals.fillna(ALL, ["gender", "age_band"]).select(
        "genre",
        "gender",
        "age_band",
        "n_ratings",
        "n_users",
        (F.col("stars") / F.col("n_ratings")).alias("avg_rating"),
        (F.col("n_liked") / F.col("n_ratings")).alias("liked_share"),
    )


def genre_reach(
    ratings: DataFrame, movies: DataFrame, like_threshold: int
) -> DataFrame:
    """Count likes (exact) and the distinct users who gave them (approximate) per genre, monthly and overall.

    Only fixed-size HyperLogLog sketches are shuffled. The overall estimate is the union of the monthly sketches.
    """
    likes = ratings.filter(is_liked(like_threshold) & has_valid_timestamp()).withColumn(
        "month", F.trunc(rated_on(), "month")
    )
    monthly = (
        _explode_by_genre(likes, movies)
        .groupBy("genre", "month")
        .agg(
            F.count("*").alias("n_liked"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )
    totals = monthly.groupingSets(
        [("genre", "month"), ("genre",)], "genre", "month"
    ).agg(
        F.sum("n_liked").alias("n_liked"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
    )
    month_label = F.coalesce(
        F.substring(F.col("month").cast("string"), 1, 7), F.lit(ALL)
    )
    return totals.select(
        "genre", month_label.alias("month_label"), "n_liked", "n_users"
    )


def activity_quantiles(
    ratings: DataFrame, entity_type: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return (kind, pct, n_ids, n_ratings): approximate quantiles of the row count per 'user' or per 'movie'."""
    activity = ratings.groupBy(f"{entity_type}_id").count()
    quantiles = F.percentile_approx(
        "count", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    summary = activity.agg(F.count("*").alias("n_ids"), quantiles.alias("n_ratings"))
    exploded = summary.select(
        "n_ids",
        F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "n_ratings")),
    )
    return exploded.select(
        F.lit(entity_type).alias("kind"), "pct", "n_ids", "n_ratings"
    )


def find_heavy_hitter_movies(ratings: DataFrame, min_share: float) -> DataFrame:
    """Return (movie_id, n_ratings, n_users) for movies with at least ``min_share`` of all rows.

    At most 1 / ``min_share`` movies can qualify, so they are broadcast. ``n_users`` is estimated with a
    HyperLogLog sketch, built only for those movies.
    """
    if not 1e-5 <= min_share <= 1:
        raise ValueError(f"min_share must be between 0.00001 and 1, not {min_share}")
    counts = materialize(rating_counts(ratings))
    popular = counts.filter(
        F.col("n_ratings") / counts.agg(F.sum("n_ratings")).scalar() >= min_share
    )
    n_users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS))
    return (
        ratings.join(F.broadcast(popular), "movie_id")
        .groupBy("movie_id", "n_ratings")
        .agg(n_users.alias("n_users"))
    )
