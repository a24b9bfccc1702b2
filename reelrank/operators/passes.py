"""Process data in sequential batches, so that only one batch has shuffle files on disk at a time."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.skew import ROWS_PER_TASK, shard_id_for_value
from reelrank.sources.scratch import Checkpoints

# Every batch scans the full input, so capping the batch count keeps the total scan cost linear in the input size.
MAX_PASSES = 8


def batch_id_for_key(key: str, n_batches: int) -> Column:
    """Return the batch id for a key, hashed independently of its shard id."""
    return shard_id_for_value(F.struct(key, F.lit("pass")), F.lit(n_batches))


def materialize_sequentially(
    spark: SparkSession, parts: Iterable[DataFrame]
) -> DataFrame:
    """Checkpoint and union ``parts``, releasing each one's shuffle files before the next starts."""
    return reduce(DataFrame.unionByName, map(Checkpoints(spark).store, parts))


def compute_in_batches(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to a stored table in batches and union the results. Rows with the same key share a batch.

    Each batch is large enough to keep all cores busy, so a small table is processed as a single batch.
    """
    spark = df.sparkSession
    n_batches = min(
        MAX_PASSES,
        df.count() // (ROWS_PER_TASK * spark.sparkContext.defaultParallelism),
    )
    if n_batches <= 1:
        return transform(df)
    return materialize_sequentially(
        spark,
        (
            transform(df.filter(batch_id_for_key(key, n_batches) == batch_id))
            for batch_id in range(n_batches)
        ),
    )
