"""Deduplicate incoming rows and upsert them into stored tables.

Merged rows get an ``outcome`` (inserted, updated or kept) and an ``is_changed`` flag marking the rows to write.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import has_rating
from reelrank.operators.ranking import max_row_per_key

RATING_KEY = ("user_id", "movie_id")

# Deduplication order for a user's ratings of a movie: latest timestamp, then highest rating within the same second.
RATING_PRECEDENCE = ("epoch_seconds", "rating")

# Deduplication order for user and movie records: latest arrival, then highest line id.
ARRIVAL_PRECEDENCE = ("received_at", "line_id")


def get_latest_records(delivered: DataFrame, key: str) -> DataFrame:
    """Return the most recently received record for each key, without the ingestion metadata columns."""
    return max_row_per_key(delivered.drop("file_name"), [key], ARRIVAL_PRECEDENCE).drop(
        *ARRIVAL_PRECEDENCE
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest non-null rating for each (user, movie) pair."""
    rated = ratings.filter(has_rating()).select(*RATING_KEY, "rating", "epoch_seconds")
    return max_row_per_key(rated, RATING_KEY, RATING_PRECEDENCE)


def merge_records(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Upsert the latest incoming record for each key. Nulls overwrite stored values, and no rows are deleted.

    A merged row keeps the ``ARRIVAL_PRECEDENCE`` columns of the latest record, even if its values are unchanged.
    An older record is therefore ignored whether it appears in the same merge or a later one.
    """
    latest = max_row_per_key(delivered.drop("file_name"), [key], ARRIVAL_PRECEDENCE)
    values = F.struct(*latest.drop(key, *ARRIVAL_PRECEDENCE).columns)
    arrival = F.struct(*ARRIVAL_PRECEDENCE)
    # Rows that have never been upserted have null arrival columns, which sort lowest.
    old = stored.unionByName(latest.limit(0), allowMissingColumns=True).select(
        key, values, arrival
    )
    joined = old.toDF(key, "old", "old_line").join(
        latest.select(key, values, arrival).toDF(key, "new", "line"), key, "full"
    )
    is_newer = F.coalesce(F.col("line") > F.col("old_line"), F.col("old").isNull())
    resolved = {
        "new": F.when(is_newer, F.col("new")).otherwise(F.col("old")),
        "line": F.greatest("line", "old_line"),
    }
    merged = joined.withColumns({**resolved, "is_changed": is_newer})
    return merged.select(
        key, "new.*", "line.*", _upsert_outcome().alias("outcome"), "is_changed"
    )


def merge_opinions(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert ratings, keeping the latest for each (user, movie) pair by event time rather than arrival time.

    One aggregation finds both the latest overall and the latest stored rating, so there is one shuffle and no join.
    """
    rating_struct = F.struct(*RATING_PRECEDENCE).alias("opinion")
    combined = stored.filter(has_rating()).select(
        *RATING_KEY, rating_struct, F.lit(True).alias("is_stored")
    )
    combined = combined.unionByName(
        delivered.select(*RATING_KEY, rating_struct, F.lit(False).alias("is_stored"))
    )
    merged = combined.groupBy(*RATING_KEY).agg(
        F.max("opinion").alias("new"),
        F.max(F.when(F.col("is_stored"), F.col("opinion"))).alias("old"),
    )
    is_changed = (_upsert_outcome() != "kept").alias("is_changed")
    return merged.select(
        *RATING_KEY,
        "new.rating",
        "new.epoch_seconds",
        _upsert_outcome().alias("outcome"),
        is_changed
    )


def _upsert_outcome() -> Column:
    old, new = F.col("old"), F.col("new")
    return (
        F.when(old.isNull(), "inserted")
        .when(old.eqNullSafe(new), "kept")
        .otherwise("updated")
    )


def movie_totals(ratings: DataFrame, delivered: bool) -> DataFrame:
    """Return additive per-movie aggregates: row counts by source, and the count and sum of non-null ratings."""
    n_rows = F.count("*")
    zero = F.lit(0).cast("bigint")
    return ratings.groupBy("movie_id").agg(
        (zero if delivered else n_rows).alias("n_stored"),
        (n_rows if delivered else zero).alias("n_delivered"),
        F.count("rating").alias("n_starred"),
        F.sum("rating").alias("stars"),
    )


def merge_totals(totals: DataFrame, other_totals: DataFrame) -> DataFrame:
    """Sum two outputs of ``movie_totals`` by movie."""
    sums = (
        F.sum(column).alias(column) for column in totals.columns if column != "movie_id"
    )
    return totals.unionByName(other_totals).groupBy("movie_id").agg(*sums)
