"""Jobs that mine frequent genre itemsets and association rules from movies and user likes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.genres import genre_set, canonical_genre_string
from reelrank.operators.catalogue import popular_movies
from reelrank.operators.rules import (
    FrequentItemsets,
    mine_frequent_itemsets,
    infer_missing_genres,
    mine_bounded_itemsets,
)
from reelrank.operators.tastes import liked_genres
from reelrank.settings import DEFAULTS, Settings
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import Folders, read_table, read_tables


def popular_baskets(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return popular movies with their distinct genres as baskets for itemset mining."""
    popular_df = popular_movies(
        *read_tables(spark, input_dir, "ratings", "movies"), settings.popular_above
    )
    return popular_df.select(
        "movie_id", "title", "n_ratings", genre_set().alias("basket")
    )


def frequent_genre_sets(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the frequent genre itemsets among popular movies, with their support."""
    itemsets = _mine_movie_itemsets(spark, input_dir, settings)
    return itemsets.sets.select(
        canonical_genre_string("genres").alias("genre_set"),
        F.size("genres").alias("n_genres"),
        F.col("n_holding").alias("n_movies"),
        (F.col("n_holding") / itemsets.n_baskets).alias("support"),
    )


def mine_genre_rules(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mine genre association rules from popular movies."""
    rules = _mine_movie_itemsets(spark, input_dir, settings).rules(
        settings.rules.min_confidence
    )
    return rules.withColumn(
        "antecedent", canonical_genre_string("antecedent")
    ).withColumnRenamed("n_holding", "n_movies")


def suggest_genres(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the mined association rules to the full catalogue to suggest potentially missing genres."""
    rules = _mine_movie_itemsets(spark, input_dir, settings).rules(
        settings.rules.min_confidence
    )
    return infer_missing_genres(
        read_table(spark, input_dir, "movies"), materialize(rules)
    )


def preferred_genre_rules(
    spark: SparkSession,
    input_dir: Folders,
    *,
    settings: Settings = DEFAULTS,
    max_antecedent: int = 2
) -> DataFrame:
    """Mine association rules from per-user baskets of liked genres, capping antecedent size at ``max_antecedent``."""
    user_genres = liked_genres(
        *read_tables(spark, input_dir, "ratings", "movies"), settings.liked_from
    )
    itemsets = mine_bounded_itemsets(
        user_genres, "user_id", settings.rules.min_support, max_antecedent + 1
    )
    rules = itemsets.rules(settings.rules.min_confidence)
    return rules.withColumn(
        "antecedent", canonical_genre_string("antecedent")
    ).withColumnRenamed("n_holding", "n_users")


def _mine_movie_itemsets(
    spark: SparkSession, input_dir: Folders, settings: Settings
) -> FrequentItemsets:
    return mine_frequent_itemsets(
        popular_baskets(spark, input_dir, settings=settings), settings.rules.min_support
    )
