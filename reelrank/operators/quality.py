"""Data quality checks for the input tables, and validation of recommendation requests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.demographics import (
    AGE_BANDS,
    has_valid_gender,
    has_valid_occupation,
)
from reelrank.functions.genres import genre_list, has_only_standard_genres, release_year
from reelrank.functions.ratings import has_valid_timestamp, has_rating
from reelrank.operators.catalogue import rating_counts
from reelrank.operators.skew import join_lookup, join_salted


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and null count, plus the table's shape, in one pass. NaN is not null."""
    positional_df = df.toDF(
        *(f"column_{position}" for position in range(len(df.columns)))
    )
    non_null_counts = F.array(*map(F.count, positional_df.columns))
    totals = positional_df.agg(
        F.count("*").alias("n_rows"), non_null_counts.alias("n_filled")
    )
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            (F.col("n_rows") - F.col("n_filled")[position]).alias("n_null"),
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    )
    return totals.select(
        F.inline(F.array(*column_stats)),
        "n_rows",
        F.lit(len(df.columns)).alias("n_columns"),
    )


def mask_values(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Replace numbers and strings outside ``keep_cols`` with 0 to reduce shuffle size, preserving types and nulls."""
    masks = {
        name: F.when(F.col(name).isNotNull(), F.lit(0).cast(dtype))
        for name, dtype in df.drop(*keep_cols).dtypes
    }
    return df.withColumns(masks)


def audit(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, min_user_ratings: int
) -> DataFrame:
    """Return (check_name, n_failed, n_checked) for each documented check. A null fails the check on its column.

    Ratings are pre-aggregated by user and by movie before they are joined to the other tables.
    """
    return _audit_by_user(ratings, users, min_user_ratings).unionByName(
        _audit_by_movie(ratings, movies)
    )


def _audit_by_user(
    ratings: DataFrame, users: DataFrame, min_user_ratings: int
) -> DataFrame:
    user_stats = ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_if(F.col("rating").between(1, 5)).alias("n_good_ratings"),
        F.count_if(has_valid_timestamp()).alias("n_good_times"),
    )
    n_ratings = F.col("n_ratings")
    return _count_failures(
        user_stats.join(users.withColumn("is_stored", F.lit(True)), "user_id", "full"),
        failed_ratings={
            "unknown_user": F.when(F.col("is_stored").isNull(), n_ratings),
            "bad_rating": n_ratings - F.col("n_good_ratings"),
            "bad_time": n_ratings - F.col("n_good_times"),
            "repeated_pair": n_ratings - F.col("n_movies"),
        },
        requirements={
            "few_ratings": F.zeroifnull(n_ratings) >= min_user_ratings,
            "bad_gender": has_valid_gender(),
            "bad_age": F.col("age").isin(*AGE_BANDS),
            "bad_occupation": has_valid_occupation(),
        },
    )


def _audit_by_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    movie_flags = movies.select(
        "movie_id",
        F.lit(True).alias("is_stored"),
        release_year().isNotNull().alias("has_year"),
        has_only_standard_genres().alias("has_standard_genres"),
    )
    return _count_failures(
        rating_counts(ratings).join(movie_flags, "movie_id", "full"),
        failed_ratings={
            "unknown_movie": F.when(F.col("is_stored").isNull(), F.col("n_ratings"))
        },
        requirements={
            "unrated_movie": F.col("n_ratings").isNotNull(),
            "no_year": F.col("has_year"),
            "bad_genres": F.col("has_standard_genres"),
        },
    )


def _count_failures(
    stats_by_id: DataFrame,
    failed_ratings: Mapping[str, Column],
    requirements: Mapping[str, Column],
) -> DataFrame:
    """Sum the failed ratings across ids, and count the stored ids that fail each requirement."""
    checks = [
        (name, F.zeroifnull(F.sum(n_failed)), F.sum("n_ratings"))
        for name, n_failed in failed_ratings.items()
    ]
    checks += [
        (
            name,
            F.count_if(F.col("is_stored") & ~condition.eqNullSafe(True)),
            F.count("is_stored"),
        )
        for name, condition in requirements.items()
    ]
    results = (
        F.struct(
            F.lit(name).alias("check_name"),
            n_failed.alias("n_failed"),
            F.zeroifnull(total).alias("n_checked"),
        )
        for name, n_failed, total in checks
    )
    return stats_by_id.agg(F.array(*results).alias("reports")).select(
        F.inline("reports")
    )


def known_user_status(
    requests: DataFrame, users: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return (request_id, status): 'ok' if the user has rated a catalogued movie, otherwise the failure reason."""
    valid_ratings = join_salted(
        ratings.filter(has_rating()), movies.select("movie_id"), "movie_id", hashed=True
    )
    users_with_history = valid_ratings.select("user_id").distinct()
    flagged = requests.select("request_id", "user_id").distinct()
    flagged = join_lookup(
        flagged,
        users_with_history.withColumn("has_history", F.lit(True)),
        "user_id",
        "left",
    )
    flagged = join_lookup(
        flagged,
        users.select("user_id", F.lit(True).alias("is_stored")),
        "user_id",
        "left",
    )
    status = (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(F.col("has_history"), "ok")
        .when(F.col("is_stored"), "no_history")
        .otherwise("unknown_user")
    )
    return flagged.select("request_id", status.alias("status"))


def new_user_status(requests: DataFrame) -> DataFrame:
    """Return (request_id, status), reporting the first demographic field that can't be encoded, or 'ok'."""
    status = (
        F.when(F.col("age").isNull(), "bad_age")
        .when(~has_valid_gender(), "bad_gender")
        .when(~has_valid_occupation(), "bad_occupation")
        .otherwise("ok")
    )
    return requests.select("request_id", status.alias("status")).distinct()


def new_movie_status(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Return (request_id, status), reporting whether any of the movie's genres exists in the catalogue."""
    known_genres = movies.select(
        F.explode(genre_list()).alias("genre"), F.lit(True).alias("is_known")
    ).distinct()
    exploded = requests.select(
        "request_id", F.explode_outer(genre_list()).alias("genre")
    )
    status = (
        F.when(F.count("genre") == 0, "no_genres")
        .when(F.count("is_known") == 0, "unknown_genres")
        .otherwise("ok")
    )
    return (
        join_lookup(exploded, known_genres, "genre", "left")
        .groupBy("request_id")
        .agg(status.alias("status"))
    )
