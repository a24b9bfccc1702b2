"""Jobs that re-rank and explain caller-supplied candidates. None of them trains a model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import diversity, explanations
from reelrank.operators.candidates import clean_candidates
from reelrank.operators.catalogue import with_titles
from reelrank.operators.hybrid import blend_with_taste
from reelrank.operators.skew import join_lookup
from reelrank.settings import DEFAULTS, Settings
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import Folders, read_tables

TABLES = ("rerank_requests", "rerank_candidates", "ratings", "movies")


def blend_candidates(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Blend candidate scores with each user's genre shares and keep the top ``pool_size`` per request."""
    scored = blend_with_taste(
        *read_tables(spark, input_dir, *TABLES), settings.lists.blend_weight
    )
    top_candidates = diversity.best_scored(
        scored, "request_id", "hybrid_score", settings.lists.pool_size
    )
    return top_candidates.select(
        "request_id", "rank", "movie_id", "score", "similarity", "hybrid_score"
    )


def diversify_candidates(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Re-rank each request's candidates into a top-N list, trading off score against genre overlap."""
    scored = clean_candidates(
        *read_tables(spark, input_dir, "rerank_candidates", "movies")
    )
    return diversity.diversify(scored, "request_id", "score", settings.lists)


def rerank_hybrid(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build hybrid recommendations from supplied candidates: blend scores, truncate, diversify and add titles."""
    requests, candidates, ratings, movies = read_tables(spark, input_dir, *TABLES)
    scored = blend_with_taste(
        requests, candidates, ratings, movies, settings.lists.blend_weight
    )
    recommendations = diversity.diversify(
        scored, "request_id", "hybrid_score", settings.lists
    )
    return with_titles(recommendations, movies).select(
        "request_id", "rank", "movie_id", "title", "hybrid_score"
    )


def explain_candidates(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Give every candidate movie a reason, drawn from what the user liked in the same genres."""
    requests, candidates, ratings, movies = read_tables(spark, input_dir, *TABLES)
    user_candidates = join_lookup(
        candidates.select("request_id", "movie_id").distinct(), requests, "request_id"
    )
    user_candidates = materialize(
        join_lookup(user_candidates, movies, "movie_id").select(
            "request_id", "user_id", "movie_id", "genres"
        )
    )
    likes = explanations.quotable_likes(ratings, movies, requests, settings.liked_from)
    match_counts = explanations.with_match_counts(user_candidates, likes)
    explained = explanations.with_explanation(
        match_counts, likes, settings.explanations
    )
    return explained.select("request_id", "movie_id", "n_matches", "explanation")


def diversity_tradeoff(
    spark: SparkSession,
    input_dir: Folders,
    *,
    settings: Settings = DEFAULTS,
    weight_percents: Sequence[int] = (0, 30, 60, 100),
) -> DataFrame:
    """Compare score, genre diversity and catalogue coverage across diversity weights."""
    scored = clean_candidates(
        *read_tables(spark, input_dir, "rerank_candidates", "movies")
    )
    return diversity.compare_weights(
        scored, "request_id", "score", settings.lists, weight_percents
    )
