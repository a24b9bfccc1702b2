"""Interpretable taste profiles with one dimension per genre. No training is involved.

The only values collected into a single row are a user's genres, after aggregation to one entry per genre.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.genres import genre_counts, genre_list
from reelrank.functions.ratings import is_liked
from reelrank.functions.vectors import sparse_l2_normalise
from reelrank.operators.catalogue import genre_sets
from reelrank.operators.skew import (
    is_small_enough_to_broadcast,
    join_salted,
    bloom_prefilter,
    aggregate_by_key,
)


def requested_users(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values in ``requests``."""
    return requests.select("user_id").dropna().distinct()


def filter_ratings_by_requests(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ratings of the users in ``requests``. Most other rows are dropped before any shuffle."""
    users = requested_users(requests)
    candidates = (
        ratings
        if is_small_enough_to_broadcast(users)
        else bloom_prefilter(ratings, users, "user_id")
    )
    return join_salted(candidates, users, "user_id", "left_semi")


def genre_weights(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return (user_id, genre, weight), splitting each rating's weight of 1 evenly across its movie's genre list.

    ``n_rows`` counts each rating once, under its movie's first genre, so it sums to the user's exact rating count.
    """
    genre_lists = movies.filter(F.col("genres").isNotNull()).select(
        "movie_id", genre_list().alias("pieces")
    )
    exploded = join_salted(ratings, genre_lists, "movie_id", hashed=True).select(
        "user_id",
        (1 / F.size("pieces")).alias("weight"),
        F.posexplode("pieces").alias("place", "genre"),
    )
    with_counts = exploded.withColumn("n_rows", (F.col("place") == 0).cast("int"))
    return aggregate_by_key(
        with_counts, ["user_id", "genre"], ratings, weight=F.sum, n_rows=F.sum
    )


def genre_shares(weights: DataFrame) -> DataFrame:
    """Return (user_id, n_ratings, shares), where ``shares`` maps genres to fractions that sum to 1."""
    user_weights = weights.groupBy("user_id").agg(
        F.sum("n_rows").alias("n_ratings"),
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("genre", "weight")))
        ).alias("weights"),
    )
    shares = F.transform_values(
        "weights", lambda _, weight: weight / F.col("n_ratings")
    )
    return user_weights.select("user_id", "n_ratings", shares.alias("shares"))


def merge_genre_weights(shares: DataFrame, new_weights: DataFrame) -> DataFrame:
    """Incrementally update existing ``genre_shares`` with new ``genre_weights``."""
    existing_weights = shares.select(
        "*", F.posexplode("shares").alias("place", "genre", "share")
    ).select(
        "user_id",
        "genre",
        (F.col("share") * F.col("n_ratings")).alias("weight"),
        F.when(F.col("place") == 0, F.col("n_ratings")).otherwise(0).alias("n_rows"),
    )
    grouped = existing_weights.unionByName(new_weights).groupBy("user_id", "genre")
    return genre_shares(
        grouped.agg(F.sum("weight").alias("weight"), F.sum("n_rows").alias("n_rows"))
    )


def normalized_taste_vectors(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return (user_id, taste), where ``taste`` holds the genre shares as an L2-normalized sparse vector."""
    shares = genre_shares(genre_weights(ratings, movies))
    return shares.select("user_id", sparse_l2_normalise(F.col("shares")).alias("taste"))


def normalized_genre_vector(genres: Column) -> Column:
    """Convert a genre list to a sparse unit vector. Its dot product with a taste vector is their cosine similarity."""
    n_genres = F.array_size(genres)
    # Fast path: nearly all lists have no duplicate genres, and uniform weights are much cheaper to compute.
    uniform = F.map_from_arrays(
        genres, F.array_repeat(F.try_divide(F.lit(1.0), F.sqrt(n_genres)), n_genres)
    )
    return F.when(
        F.array_size(F.array_distinct(genres)) == n_genres, uniform
    ).otherwise(sparse_l2_normalise(genre_counts(genres)))


def liked_genres(ratings: DataFrame, movies: DataFrame, liked_from: int) -> DataFrame:
    """Return the distinct (user_id, genre) pairs across all movies that each user has ever liked."""
    likes = ratings.filter(is_liked(liked_from))
    joined = join_salted(likes, genre_sets(movies), "movie_id", hashed=True)
    return aggregate_by_key(
        joined.select("user_id", F.explode("genre_set").alias("genre")),
        ["user_id", "genre"],
        likes,
    )


def liked_genre_lists(
    ratings: DataFrame, movies: DataFrame, liked_from: int
) -> DataFrame:
    """Return (user_id, preferred_genres) with each user's ``liked_genres`` sorted by code point."""
    user_genres = liked_genres(ratings, movies, liked_from)
    return user_genres.groupBy("user_id").agg(
        F.sort_array(F.collect_list("genre")).alias("preferred_genres")
    )
