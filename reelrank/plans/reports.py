"""Jobs that summarise the ratings for analysts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import reports
from reelrank.settings import DEFAULTS, Settings
from reelrank.sources.tables import Folders, read_table, read_tables


def genre_trends(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Report monthly rating volume and average rating for each genre."""
    return reports.monthly_genre_metrics(
        *read_tables(spark, input_dir, "ratings", "movies")
    )


def genre_demographics(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each genre's ratings by gender and age band, with subtotals."""
    tables = read_tables(spark, input_dir, "ratings", "users", "movies")
    return reports.genre_metrics_by_demographics(*tables, settings.liked_from)


def approx_genre_reach(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct users who liked each genre, per month and overall."""
    return reports.genre_reach(
        *read_tables(spark, input_dir, "ratings", "movies"), settings.liked_from
    )


def approx_activity_quantiles(
    spark: SparkSession,
    input_dir: Folders,
    *,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of rating counts per user and per movie, for tuning popularity and history thresholds."""
    ratings = read_table(spark, input_dir, "ratings")
    user_quantiles = reports.activity_quantiles(ratings, "user", percents)
    return user_quantiles.unionByName(
        reports.activity_quantiles(ratings, "movie", percents)
    )


def approx_heavy_movies(
    spark: SparkSession, input_dir: Folders, *, min_share: float = 0.0015
) -> DataFrame:
    """Find heavy-hitter movies by share of all ratings, and report whether a few users cause the skew."""
    return reports.find_heavy_hitter_movies(
        read_table(spark, input_dir, "ratings"), min_share
    )
