"""Streaming jobs that maintain rating aggregates against a static movie catalogue."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import (
    has_valid_timestamp,
    has_rating,
    is_liked,
    rated_on,
)
from reelrank.functions.vectors import round_score
from reelrank.operators import tastes
from reelrank.operators.catalogue import genre_sets
from reelrank.operators.merges import RATING_PRECEDENCE, RATING_KEY, get_latest_ratings
from reelrank.operators.skew import join_lookup, join_salted, aggregate_by_key
from reelrank.operators.upserts import WRITTEN_IN, KeyedTable
from reelrank.plans.workspace import Workspace
from reelrank.settings import DEFAULTS, Settings
from reelrank.sources.store import Version
from reelrank.sources.tables import Folders, stream_table
from reelrank.streaming.runner import deduplicate_stream, run_stream


def stream_latest_ratings(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain a table of the latest rating for each user and movie.

    The table resolves conflicts by event time, regardless of write order. The stream can therefore be stateless,
    which avoids a second copy of all ratings in the state store.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    table = KeyedTable(workspace.store, "latest_ratings", RATING_KEY, RATING_PRECEDENCE)

    def process_batch(version: Version, batch_df: DataFrame) -> None:
        table.upsert(version, get_latest_ratings(batch_df))

    run_stream(
        _ratings(workspace, settings),
        workspace.store,
        table.dataset,
        process_batch,
        settings.streams,
    )
    return table.read().drop(WRITTEN_IN)


def stream_popular_movies(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain a table of popular movies with their rating counts, like counts and average ratings."""
    workspace = Workspace(spark, input_dir, output_dir)
    popular_movies = (
        _ratings(workspace, settings)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_if(is_liked(settings.liked_from)).alias("n_liked"),
            F.avg("rating").alias("avg_rating"),
        )
        # Counts only increase, so a movie that passes the threshold never needs to be deleted.
        .filter(F.col("n_ratings") > settings.popular_above)
        .join(workspace.table("movies"), "movie_id")
        .select("movie_id", "title", "n_ratings", "n_liked", "avg_rating")
    )
    return _upsert_stream(
        popular_movies,
        KeyedTable(workspace.store, "popular_movies", ("movie_id",)),
        settings,
    )


def stream_preferred_genres(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the like count and latest like timestamp for each user and genre."""
    workspace = Workspace(spark, input_dir, output_dir)
    table = KeyedTable(workspace.store, "liked_genres", ("user_id", "genre"))
    genres = genre_sets(workspace.table("movies"))
    aggs = {"n_liked": F.sum, "last_epoch_seconds": F.max}

    def process_batch(version: Version, batch_df: DataFrame) -> None:
        genre_likes = join_salted(batch_df, genres, "movie_id").withColumn(
            "genre", F.explode("genre_set")
        )
        updates = aggregate_by_key(genre_likes, table.keys, batch_df, **aggs)
        if (existing := table.read(only=updates)) is not None:
            updates = aggregate_by_key(
                updates.unionByName(existing.select(updates.columns)),
                table.keys,
                batch_df,
                **aggs,
            )
        table.upsert(version, updates)

    likes = _ratings(workspace, settings).filter(is_liked(settings.liked_from))
    increments = likes.withColumns(
        {"n_liked": F.lit(1), "last_epoch_seconds": F.col("epoch_seconds")}
    )
    run_stream(
        increments, workspace.store, table.dataset, process_batch, settings.streams
    )
    return table.read().drop(WRITTEN_IN)


def stream_daily_genres(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count and average deduplicated ratings per genre and day, updating past days when late data arrives."""
    workspace = Workspace(spark, input_dir, output_dir)
    table = KeyedTable(workspace.store, "daily_genres", ("rated_on", "genre"))
    genres = genre_sets(workspace.table("movies"))

    def sum_ratings(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("n_ratings").alias("n_ratings"), F.sum("stars").alias("stars")
        )

    def process_batch(version: Version, batch_df: DataFrame) -> None:
        movie_totals = version.write(
            "added", sum_ratings(batch_df, "rated_on", "movie_id")
        )
        updates = _increment_genre_totals(movie_totals, genres, table, sum_ratings)
        table.upsert(
            version,
            updates.withColumn("avg_rating", F.col("stars") / F.col("n_ratings")),
        )

    ratings = deduplicate_stream(
        _ratings(workspace, settings).filter(has_rating() & has_valid_timestamp())
    )
    increments = ratings.withColumns(
        {"rated_on": rated_on(), "n_ratings": F.lit(1), "stars": F.col("rating")}
    )
    run_stream(
        increments, workspace.store, table.dataset, process_batch, settings.streams
    )
    return table.read().select(*table.keys, "n_ratings", "avg_rating")


def stream_taste_profiles(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain a table of genre shares per user, and return each user's top genre.

    A new rating changes all of a user's shares, so each batch rewrites the entire row of every affected user.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    table = KeyedTable(workspace.store, "genre_shares", ("user_id",))
    movies = workspace.table("movies")

    def process_batch(version: Version, batch_df: DataFrame) -> None:
        weights = tastes.genre_weights(batch_df, movies)
        existing = table.read(only=batch_df)
        table.upsert(
            version,
            (
                tastes.genre_shares(weights)
                if existing is None
                else tastes.merge_genre_weights(existing, weights)
            ),
        )

    def descending_share_key(entry: Column) -> Column:
        return F.struct(
            (-round_score(entry["value"])).alias("order"), entry.alias("entry")
        )

    run_stream(
        _ratings(workspace, settings).select(*RATING_KEY),
        workspace.store,
        table.dataset,
        process_batch,
        settings.streams,
    )
    profiles = table.read().withColumn(
        "top", F.array_min(F.transform(F.map_entries("shares"), descending_share_key))
    )
    return profiles.select(
        "user_id",
        "n_ratings",
        F.size("shares").alias("n_genres"),
        F.col("top.entry.key").alias("top_genre"),
        F.col("top.entry.value").alias("top_share"),
    )


def _ratings(workspace: Workspace, settings: Settings) -> DataFrame:
    return stream_table(
        workspace.spark, workspace.input_dir, "ratings", settings.streams
    )


def _increment_genre_totals(
    movie_totals: DataFrame,
    genres: DataFrame,
    table: KeyedTable,
    sum_ratings: Callable[..., DataFrame],
) -> DataFrame:
    """Return the updated genre totals for a batch. It is pre-aggregated by movie, so duplicates never reach the join."""
    exploded_df = join_lookup(movie_totals, genres, "movie_id").withColumn(
        "genre", F.explode("genre_set")
    )
    increments = sum_ratings(exploded_df, *table.keys)
    existing = table.read(only=increments)
    return (
        increments
        if existing is None
        else sum_ratings(
            increments.unionByName(existing.select(increments.columns)), *table.keys
        )
    )


def _upsert_stream(
    aggregated_df: DataFrame, table: KeyedTable, settings: Settings
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation on each micro-batch, and return the full table."""
    run_stream(
        aggregated_df,
        table.store,
        table.dataset,
        table.upsert,
        settings.streams,
        mode="update",
    )
    return table.read().drop(WRITTEN_IN)
