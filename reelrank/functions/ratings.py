"""Column expressions for ratings. All are independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.settings import SplitSettings

SECONDS_PER_DAY = 86_400
MAX_VALID_EPOCH_SECONDS = (
    4_102_444_799  # 2099-12-31 23:59:59 UTC; larger values are usually milliseconds
)


def has_rating() -> Column:
    """Check whether ``rating`` is non-null."""
    return F.col("rating").isNotNull()


def is_liked(min_rating: int) -> Column:
    """Check whether ``rating`` is at least ``min_rating``; false for null."""
    return has_rating() & (F.col("rating") >= min_rating)


def has_valid_timestamp() -> Column:
    """Check whether ``epoch_seconds`` falls between 1970 and 2099; false for null."""
    return F.col("epoch_seconds").isNotNull() & F.col("epoch_seconds").between(
        1, MAX_VALID_EPOCH_SECONDS
    )


def rated_at() -> Column:
    """Convert ``epoch_seconds`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + epoch_seconds * INTERVAL '1' SECOND"
    )


def rated_on() -> Column:
    """Convert ``epoch_seconds`` to a UTC date. Assumes the timestamp is in the valid range."""
    return F.date_from_unix_date(
        F.floor(F.col("epoch_seconds") / SECONDS_PER_DAY).cast("int")
    )


def split_bucket(
    seed: int, key_columns: Sequence[str] = ("user_id", "movie_id")
) -> Column:
    """Hash the seed and key columns (user and movie ids by default) into a deterministic bucket from 0 to 99.

    Unlike a random split, this is stable across retries and repartitioning. All ratings for a user-movie pair
    share a bucket, so duplicate ratings can't leak from the training set into the test set.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), *key_columns))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def is_training(
    split: SplitSettings, key_columns: Sequence[str] = ("user_id", "movie_id")
) -> Column:
    """Check whether the row is in the training set. Splitting on a single id holds out entire users or movies."""
    return split_bucket(split.seed, key_columns) < split.train_percent


def rmse(prediction: Column) -> Column:
    """Aggregate the root mean squared error over rows with a prediction; null if there are none."""
    return F.sqrt(F.avg(F.pow(prediction - F.col("rating"), 2)))
