"""Recommend movies that a user hasn't rated, without a trained model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.concurrency import run_concurrently
from reelrank.functions.genres import (
    SEPARATOR,
    genre_list,
    genre_set,
    canonical_genre_string,
)
from reelrank.functions.vectors import SCORE_DECIMALS, round_score
from reelrank.operators.catalogue import popular_movies
from reelrank.operators.cells import DirectionCells
from reelrank.operators.ranking import top_k, with_positions
from reelrank.operators.search import search_top_k
from reelrank.operators.skew import join_lookup
from reelrank.operators.tastes import (
    normalized_genre_vector,
    liked_genres,
    filter_ratings_by_requests,
    requested_users,
    normalized_taste_vectors,
)
from reelrank.operators.tiles import Ranking
from reelrank.sources.scratch import materialize

POSITIONS_PER_PAGE = 4096

# Sentinel key for the group of all movies. It can't collide with a genre name.
ALL_GENRES = SEPARATOR


def recommend_by_taste(
    requests: DataFrame, ratings: DataFrame, movies: DataFrame, length: int
) -> DataFrame:
    """Return (user_id, rank, movie_id, similarity) for the unseen movies with the highest positive cosine similarity.

    Movies with the same genres score the same, so they are grouped (the ``shelf`` column) and ordered by id, and
    the search runs over groups. It excludes groups that the user has fully seen, so every match has an unseen
    movie, and the top ``length`` groups, including ties, contain the full result.
    """
    history = materialize(
        filter_ratings_by_requests(ratings, requests).select("user_id", "movie_id")
    )
    group_movies = movies.dropna(subset="genres").select(
        "movie_id", canonical_genre_string(genre_list()).alias("shelf")
    )
    groups = group_movies.groupBy("shelf").agg(
        F.min("movie_id").alias("item_id"), F.count("*").alias("n_movies")
    )
    seen = history.distinct()
    positions, groups, seen_counts = run_concurrently(
        movies.sparkSession,
        lambda: with_positions(group_movies, "shelf", ["movie_id"]),
        lambda: materialize(groups),
        lambda: materialize(_count_seen_per_group(seen, group_movies)),
    )
    fully_seen = join_lookup(seen_counts, groups, "shelf").filter(
        F.col("n_seen") == F.col("n_movies")
    )
    matches = search_top_k(
        normalized_taste_vectors(history, movies).toDF("query_id", "vector"),
        groups.select(
            "item_id", normalized_genre_vector(genre_list("shelf")).alias("vector")
        ),
        Ranking(length, SCORE_DECIMALS, above=0.0, with_ties=True),
        DirectionCells,
        excluded=fully_seen.select(F.col("user_id").alias("query_id"), "item_id"),
    )
    user_groups = join_lookup(matches, groups, "item_id").select(
        F.col("query_id").alias("user_id"), "shelf", F.col("score").alias("similarity")
    )
    candidates = _select_unseen_candidates(
        user_groups, positions, seen, seen_counts, length
    )
    top_movies = top_k(
        candidates, ["user_id"], [round_score("similarity").desc(), "movie_id"], length
    )
    return top_movies.select("user_id", "rank", "movie_id", "similarity")


def most_rated_in_liked_genres(
    requests: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    length: int,
    liked_from: int,
    popular_above: int,
) -> DataFrame:
    """Return (user_id, rank, movie_id, n_ratings) for the most rated unseen popular movies in a user's liked genres.

    Popular movies are grouped by genre (the ``shelf`` column) and ordered by descending rating count. Users with
    no liked genres fall back to the group of all popular movies.
    """
    by_user_movie = filter_ratings_by_requests(ratings, requests).groupBy(
        "user_id", "movie_id"
    )
    history = materialize(by_user_movie.agg(F.max("rating").alias("rating")))
    group_key = F.explode(
        F.array_append(F.coalesce(genre_set(), F.array()), ALL_GENRES)
    ).alias("shelf")
    group_movies = materialize(
        popular_movies(ratings, movies, popular_above).select(
            "movie_id", "n_ratings", group_key
        )
    )
    order = [F.desc("n_ratings"), "movie_id"]
    user_groups = join_lookup(
        requested_users(requests),
        liked_genres(history, movies, liked_from),
        "user_id",
        "left",
    )
    user_groups = user_groups.select(
        "user_id", F.coalesce("genre", F.lit(ALL_GENRES)).alias("shelf")
    )
    seen = history.select("user_id", "movie_id")
    candidates = _select_unseen_candidates(
        user_groups,
        with_positions(group_movies, "shelf", order),
        seen,
        _count_seen_per_group(seen, group_movies),
        length,
    )
    top_movies = top_k(
        candidates.select("user_id", "movie_id", "n_ratings").distinct(),
        ["user_id"],
        order,
        length,
    )
    return top_movies.select("user_id", "rank", "movie_id", "n_ratings")


def _count_seen_per_group(seen: DataFrame, group_movies: DataFrame) -> DataFrame:
    seen_with_groups = join_lookup(
        seen, group_movies.select("movie_id", "shelf"), "movie_id"
    )
    return seen_with_groups.groupBy("user_id", "shelf").agg(
        F.count("*").alias("n_seen")
    )


def _select_unseen_candidates(
    user_groups: DataFrame,
    positions: DataFrame,
    seen: DataFrame,
    seen_counts: DataFrame,
    length: int,
) -> DataFrame:
    """Return at least the first ``length`` unseen movies for each (user_id, shelf) pair, where available.

    They must lie within the first ``length`` + ``n_seen`` positions, so only those are looked up. The cost scales
    with user history rather than group size, and long position ranges are paginated to spread them across tasks.
    """
    max_position = F.zeroifnull("n_seen") + length
    pages = user_groups.join(seen_counts, ["user_id", "shelf"], "left").select(
        *user_groups.columns,
        max_position.alias("depth"),
        F.explode(
            F.sequence(F.lit(1).cast("bigint"), max_position, F.lit(POSITIONS_PER_PAGE))
        ).alias("start"),
    )
    page = F.sequence(
        "start", F.least("depth", F.col("start") + (POSITIONS_PER_PAGE - 1))
    )
    lookup_keys = pages.repartition("user_id", "start").select(
        *user_groups.columns, F.explode(page).alias("position")
    )
    return join_lookup(lookup_keys, positions, ["shelf", "position"]).join(
        seen, ["user_id", "movie_id"], "left_anti"
    )
