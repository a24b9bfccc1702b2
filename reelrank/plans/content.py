"""Content-based jobs that represent and match movies and users by genre alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.vectors import round_score
from reelrank.operators import audiences, tastes, unseen
from reelrank.operators.catalogue import with_titles
from reelrank.operators.embeddings import with_genre_embeddings
from reelrank.operators.search import SearchIndex
from reelrank.plans.recommender import Recommender
from reelrank.plans.stages import (
    saved_genre_vectors,
    get_or_build_movie_vectors,
    get_or_build_profiles,
)
from reelrank.plans.workspace import Workspace
from reelrank.settings import DEFAULTS, Settings
from reelrank.sources.store import Version
from reelrank.sources.tables import Folders, read_tables


def fit_genre_vectors(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save a low-dimensional embedding for each genre from genre co-occurrence."""
    return saved_genre_vectors(Workspace(spark, input_dir, output_dir), settings).read(
        "genre_vectors"
    )


def embed_movies(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute and save each movie's content embedding as the mean of its genre embeddings."""
    saved_version = get_or_build_movie_vectors(
        Workspace(spark, input_dir, output_dir), settings
    )
    return saved_version.read("movie_vectors").select("movie_id", "n_genres", "vector")


def embed_new_movies(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Embed new movies using the catalogue's genre embeddings, without refitting."""
    workspace = Workspace(spark, input_dir, output_dir)
    genre_vectors = saved_genre_vectors(workspace, settings).read("genre_vectors")
    embedded = with_genre_embeddings(
        workspace.table("new_movie_requests"),
        genre_vectors,
        settings.genre_vectors.size,
    )
    return embedded.select("request_id", "n_genres", "n_known", "vector")


def build_taste_profiles(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute and save each user's taste profile as the mean content embedding of the movies they rated."""
    return get_or_build_profiles(
        Workspace(spark, input_dir, output_dir), settings
    ).read("taste_profiles")


def recommend_new_movie(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find and save the users whose taste profiles best match each new movie, with an explanation per match."""
    recommender = Recommender(spark, input_dir, output_dir, settings)
    workspace = recommender.work
    return workspace.stored_table(
        "audiences",
        lambda: recommender.for_new_movies(workspace.table("new_movie_requests")),
        reads=workspace.paths("new_movie_requests"),
        depends_on=[
            recommender.profiles,
            settings.audience_size,
            settings.liked_from,
            settings.explanations,
        ],
    )


def preferred_genres(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Collect the genres of the movies that each user liked."""
    return tastes.liked_genre_lists(
        *read_tables(spark, input_dir, "ratings", "movies"), settings.liked_from
    )


def genre_share_profiles(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute each genre's share of each user's ratings."""
    shares = tastes.genre_shares(
        tastes.genre_weights(*read_tables(spark, input_dir, "ratings", "movies"))
    )
    return shares.select(
        "user_id", F.explode_outer("shares").alias("genre", "genre_share")
    )


def audience_by_genre_shares(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each new movie's most similar users by genre shares, without a trained model."""
    tables = read_tables(spark, input_dir, "new_movie_requests", "ratings", "movies")
    return audiences.audiences_by_taste(*tables, settings.audience_size).drop("genres")


def approx_audience(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    tolerance: float = 0.05,
) -> DataFrame:
    """Find each new movie's most similar users with an approximate nearest neighbour search.

    At every rank, the similarity is guaranteed to be within ``tolerance`` of the exact result. The user index is
    saved, so later requests read only their candidate cells.
    """
    workspace = Workspace(spark, input_dir, output_dir)

    def build_index(version: Version) -> None:
        version.write("genres", audiences.catalogued_genres(workspace.table("movies")))
        audiences.index_tastes(
            workspace.table("ratings"), workspace.table("movies")
        ).save(version, "taste_index")

    saved_version = workspace.model(
        "taste_index", build_index, ("ratings", "movies"), [], settings
    )
    requests = workspace.table("new_movie_requests")
    index = SearchIndex.load(saved_version, "taste_index")
    genres = saved_version.read("genres")
    matches = audiences.likely_audiences_by_taste(
        requests, genres, index, settings.audience_size, tolerance
    )
    return matches.withColumn("similarity", round_score("similarity")).drop("genres")


def content_recommendations(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Search the full catalogue for the unseen movies most similar to each requested user's genre shares."""
    requests, ratings, movies = read_tables(
        spark, input_dir, "known_user_requests", "ratings", "movies"
    )
    recommendations = unseen.recommend_by_taste(
        requests, ratings, movies, settings.lists.length
    )
    return with_titles(recommendations, movies).select(
        "user_id", "rank", "movie_id", "title", "similarity"
    )


def popular_in_preferred_genres(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build fallback recommendations from the most rated unseen movies in each requested user's liked genres."""
    requests, ratings, movies = read_tables(
        spark, input_dir, "known_user_requests", "ratings", "movies"
    )
    recommendations = unseen.most_rated_in_liked_genres(
        requests,
        ratings,
        movies,
        settings.lists.length,
        settings.liked_from,
        settings.popular_above,
    )
    return with_titles(recommendations, movies).select(
        "user_id", "rank", "movie_id", "title", "n_ratings"
    )
