"""Generate candidate movies from factor tables, or clean caller-supplied candidates.

Factor tables need only an id and a numeric ``factors`` array, so they can come from any model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.genres import genre_list
from reelrank.functions.vectors import SCORE_DECIMALS, round_score, l2_normalise
from reelrank.operators.cells import DirectionCells, LengthBands, Vectors
from reelrank.operators.search import SearchIndex, search_top_k, approx_search_top_k
from reelrank.operators.skew import join_lookup
from reelrank.operators.tastes import requested_users
from reelrank.operators.tiles import Ranking

DEFAULT_RECALL = 0.97

_RESULT_COLUMN_MAPPING = {
    "query_id": "user_id",
    "item_id": "movie_id",
    "score": "cf_score",
}
_RESULT_COLUMNS = ("user_id", "rank", "movie_id", "cf_score")


def _factors_to_vectors(factors: DataFrame, key: str, id_alias: str) -> DataFrame:
    return factors.select(
        F.col(key).cast("bigint"), F.col("factors").cast("array<double>")
    ).toDF(id_alias, "vector")


def _prepare_search_inputs(
    user_factors: DataFrame, movie_factors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return _factors_to_vectors(
        user_factors, "user_id", "query_id"
    ), _factors_to_vectors(movie_factors, "movie_id", "item_id")


def index_movies(movie_factors: DataFrame) -> SearchIndex:
    """Build a search index from a materialized movie factor table, for reuse across ``top_k_predictions`` calls."""
    items = Vectors(
        _factors_to_vectors(movie_factors, "movie_id", "item_id"),
        "item_id",
        movie_factors.count(),
    )
    return SearchIndex.build(items, LengthBands)


def top_k_predictions(
    user_factors: DataFrame,
    movies: DataFrame | SearchIndex,
    k: int,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return each user's exact top ``k`` as (user_id, rank, movie_id, cf_score), breaking ties by lower movie id.

    ``movies`` is a factor table or its search index. Pairs in ``seen`` are excluded before taking the top ``k``,
    so already rated movies don't use up result slots.
    """
    excluded = None
    if seen is not None:
        excluded = seen.select(
            F.col("user_id").alias("query_id"), F.col("movie_id").alias("item_id")
        ).distinct()
    if isinstance(movies, SearchIndex):
        matches = movies.search(
            _factors_to_vectors(user_factors, "user_id", "query_id"),
            Ranking(k),
            excluded=excluded,
        )
    else:
        matches = search_top_k(
            *_prepare_search_inputs(user_factors, movies),
            Ranking(k),
            LengthBands,
            excluded=excluded
        )
    return matches.withColumnsRenamed(_RESULT_COLUMN_MAPPING).select(*_RESULT_COLUMNS)


def top_k_predictions_for_requests(
    requests: DataFrame,
    user_factors: DataFrame,
    movies: DataFrame | SearchIndex,
    k: int,
) -> DataFrame:
    """Return ``top_k_predictions`` for each distinct user in ``requests`` who has factors."""
    return top_k_predictions(
        user_factors.join(requested_users(requests), "user_id", "left_semi"), movies, k
    )


def approximate_top_k_predictions(
    user_factors: DataFrame,
    movie_factors: DataFrame,
    k: int,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Approximate ``top_k_predictions`` at much lower cost, targeting the given ``recall`` of the exact results."""
    matches = approx_search_top_k(
        *_prepare_search_inputs(user_factors, movie_factors), k, recall
    )
    return matches.withColumnsRenamed(_RESULT_COLUMN_MAPPING).select(*_RESULT_COLUMNS)


def find_nearest_movies(movie_factors: DataFrame, k: int) -> DataFrame:
    """Return each movie's top ``k`` neighbours by cosine similarity as (movie_id, rank, other_movie_id, similarity)."""
    movie_id = F.col("movie_id")
    unit_vector = l2_normalise(F.col("factors")).alias("vector")
    matches = search_top_k(
        movie_factors.select(movie_id.alias("query_id"), unit_vector),
        movie_factors.select(movie_id.alias("item_id"), unit_vector),
        Ranking(k, SCORE_DECIMALS),
        DirectionCells,
        excluded=movie_factors.select(
            movie_id.alias("query_id"), movie_id.alias("item_id")
        ),
    )
    return matches.select(
        F.col("query_id").alias("movie_id"),
        "rank",
        F.col("item_id").alias("other_movie_id"),
        round_score("score").alias("similarity"),
    )


def clean_candidates(candidates: DataFrame, movies: DataFrame) -> DataFrame:
    """Filter candidates to catalogue movies with finite scores and deduplicate per request, keeping the highest score.

    The result includes ``genre_list`` and all other columns of ``movies``.
    """
    valid_candidates = candidates.filter(F.abs("score") < float("inf"))
    deduplicated = valid_candidates.groupBy("request_id", "movie_id").agg(
        F.max("score").alias("score")
    )
    return join_lookup(
        deduplicated, movies.withColumn("genre_list", genre_list()), "movie_id"
    )
