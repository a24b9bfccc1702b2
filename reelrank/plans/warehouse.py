"""Jobs that prepare, join and validate the warehouse tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_liked
from reelrank.operators import catalogue, quality
from reelrank.operators.skew import join_salted
from reelrank.operators.tastes import filter_ratings_by_requests
from reelrank.plans.workspace import Workspace
from reelrank.settings import DEFAULTS, Settings
from reelrank.sources.tables import Folders, read_table, read_tables

STAR_SCHEMA_TABLES = ("ratings", "users", "movies")


def prepare_catalogue(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Add the genre list and release year to each movie."""
    return catalogue.with_genres_and_year(read_table(spark, input_dir, "movies"))


def genre_vocabulary(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List every raw genre spelling in the catalogue with its most likely canonical name."""
    return catalogue.audit_genre_spellings(read_table(spark, input_dir, "movies"))


def movie_popularity(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count ratings and distinct users for each movie in the catalogue, including unrated movies."""
    ratings, movies = read_tables(spark, input_dir, "ratings", "movies")
    counts = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"), F.count_distinct("user_id").alias("n_users")
    )
    movies_with_counts = (
        movies.select("movie_id", "title")
        .join(counts, "movie_id", "left")
        .fillna(0, ["n_ratings", "n_users"])
    )
    return movies_with_counts.withColumn(
        "is_popular", F.col("n_ratings") > settings.popular_above
    )


def allocate_movie_ids(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Assign the next available ids to a batch of new movies, without modifying the catalogue."""
    requests, movies = read_tables(spark, input_dir, "new_movie_requests", "movies")
    requests_with_ids = catalogue.assign_new_movie_ids(
        requests.drop("requested_at"), movies
    )
    return requests_with_ids.select("request_id", "new_movie_id", "title", "genres")


def duplicate_movies(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find duplicate catalogue entries and report how ratings are split across them."""
    return catalogue.find_duplicate_titles(
        *read_tables(spark, input_dir, "movies", "ratings")
    )


def build_rating_facts(
    spark: SparkSession, input_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table of ratings joined with user demographics and catalogue data."""
    work = Workspace(spark, input_dir, output_dir)
    return work.stored_table(
        "rating_facts",
        lambda: catalogue.rating_facts(*map(work.table, STAR_SCHEMA_TABLES)),
        work.paths(*STAR_SCHEMA_TABLES),
    )


def profile_rating_facts(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Report the row count, column types and null counts of the rating fact table."""
    ratings, users, movies = read_tables(spark, input_dir, *STAR_SCHEMA_TABLES)
    ratings = quality.mask_values(ratings, "user_id", "movie_id")
    users = quality.mask_values(users, "user_id")
    return quality.profile_columns(catalogue.rating_facts(ratings, users, movies))


def user_histories(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rating history, with titles, of every user who requested recommendations."""
    requests, ratings, movies = read_tables(
        spark, input_dir, "known_user_requests", "ratings", "movies"
    )
    history = join_salted(
        filter_ratings_by_requests(ratings, requests),
        movies,
        "movie_id",
        sampled=ratings,
    )
    return history.select(
        *ratings.columns,
        "title",
        "genres",
        is_liked(settings.liked_from).alias("liked")
    )


def liked_ratings(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ratings that meet the like threshold, with each movie's title and genres."""
    ratings, movies = read_tables(spark, input_dir, "ratings", "movies")
    likes = ratings.filter(is_liked(settings.liked_from))
    enriched_likes = join_salted(
        likes, catalogue.with_genres_and_year(movies), "movie_id"
    )
    return enriched_likes.select(*ratings.columns, "title", "genre_list")


def audit_tables(
    spark: SparkSession, input_dir: Folders, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count violations of the documented data quality rules, including rows that joins would silently drop."""
    return quality.audit(
        *read_tables(spark, input_dir, *STAR_SCHEMA_TABLES), settings.active_from
    )


def triage_requests(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Report whether each request can be served from the available data, with the reason if it cannot."""
    ratings, users, movies = read_tables(spark, input_dir, *STAR_SCHEMA_TABLES)
    known_user_requests, new_user_requests, new_movie_requests = read_tables(
        spark,
        input_dir,
        "known_user_requests",
        "new_user_requests",
        "new_movie_requests",
    )
    statuses = {
        "known_user": quality.known_user_status(
            known_user_requests, users, ratings, movies
        ),
        "new_user": quality.new_user_status(new_user_requests),
        "new_movie": quality.new_movie_status(new_movie_requests, movies),
    }
    labelled_dfs = (
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in statuses.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
