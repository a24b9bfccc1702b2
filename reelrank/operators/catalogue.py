"""Movie catalogue transformations and joins with ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.genres import (
    STANDARD_GENRES,
    genre_list,
    genre_set,
    release_year,
)
from reelrank.operators.ranking import add_row_numbers
from reelrank.operators.skew import join_lookup, join_salted


def with_genres_and_year(movies: DataFrame) -> DataFrame:
    """Return (movie_id, title, genre_list, release_year) for each movie."""
    return movies.select(
        "movie_id",
        "title",
        genre_list().alias("genre_list"),
        release_year().alias("release_year"),
    )


def genre_sets(movies: DataFrame) -> DataFrame:
    """Return (movie_id, genre_set) for movies with non-null genres."""
    return movies.filter(F.col("genres").isNotNull()).select(
        "movie_id", genre_set().alias("genre_set")
    )


def audit_genre_spellings(movies: DataFrame) -> DataFrame:
    """Match genres to their standard names, ignoring case and surrounding spaces.

    Returns (genre, n_movies, standard_name, is_standard).
    """
    by_genre = movies.select(F.explode(genre_set()).alias("genre")).groupBy("genre")
    matches = F.filter(
        F.lit(list(STANDARD_GENRES)),
        lambda name: F.lower(name) == F.lower(F.trim("genre")),
    )
    genre_counts = by_genre.agg(F.count("*").alias("n_movies")).withColumn(
        "standard_name", F.get(matches, 0)
    )
    return genre_counts.withColumn(
        "is_standard", F.col("genre").eqNullSafe(F.col("standard_name"))
    )


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` from the catalogue. Call this last to avoid carrying titles through the ranking."""
    return join_lookup(df, movies.select("movie_id", "title"), "movie_id")


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Return (movie_id, n_ratings). The count includes rows with a null rating."""
    return ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings"))


def popular_movies(
    ratings: DataFrame, movies: DataFrame, popularity_threshold: int
) -> DataFrame:
    """Return catalogue movies with more than ``popularity_threshold`` rating rows, adding ``n_ratings``."""
    return movies.join(
        rating_counts(ratings).filter(F.col("n_ratings") > popularity_threshold),
        "movie_id",
    )


def rating_facts(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Enrich ratings with user demographics and movie details, dropping rows with unmatched ids."""
    catalogue = with_genres_and_year(movies)
    facts = join_salted(
        join_salted(ratings, users, "user_id"), catalogue, "movie_id", sampled=ratings
    )
    return facts.select(
        *dict.fromkeys(ratings.columns + users.columns + catalogue.columns)
    )


def assign_new_movie_ids(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Add a sequential ``new_movie_id`` in ``request_id`` order, starting after the catalogue's maximum id."""
    max_movie_id = movies.agg(F.coalesce(F.max("movie_id"), F.lit(0))).scalar()
    numbered, _ = add_row_numbers(requests, "new_movie_id", ["request_id"])
    return numbered.withColumn("new_movie_id", F.col("new_movie_id") + max_movie_id + 1)


def find_duplicate_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return movies with duplicate titles, ignoring case and spacing, along with each group's totals."""
    normalized_title = F.trim(F.regexp_replace(F.lower("title"), " +", " "))
    entries = (
        movies.select("movie_id", normalized_title.alias("plain_title"))
        .filter(F.col("plain_title") != "")
        .join(rating_counts(ratings), "movie_id", "left")
        .fillna({"n_ratings": 0})
    )
    groups = entries.groupBy("plain_title").agg(
        F.min("movie_id").alias("first_movie_id"),
        F.count("*").alias("n_entries"),
        F.sum("n_ratings").alias("n_group_ratings"),
    )
    duplicates = join_lookup(
        entries, groups.filter(F.col("n_entries") > 1), "plain_title"
    )
    return duplicates.select(
        "movie_id", "first_movie_id", "n_entries", "n_ratings", "n_group_ratings"
    )
