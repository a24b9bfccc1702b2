"""Ranking and row numbering that avoid shuffling an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.vectors import array_literal
from reelrank.operators.skew import join_lookup
from reelrank.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` column.

    For ``k`` up to 1,000, which the settings enforce, Spark applies the limit in every input partition
    before the shuffle, so even a hot key shuffles only ``k`` rows per partition.
    """
    rank = (F.rank() if with_ties else F.row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def collect_in_rank_order(value: Column | str) -> Column:
    """Aggregate the values of a group limited by ``top_k`` into an array sorted by rank."""
    ranked = F.named_struct(F.lit("rank"), "rank", F.lit("value"), value)
    return F.sort_array(F.collect_list(ranked))["value"]


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls sort lowest."""
    values = F.struct(*(column for column in df.columns if column not in keys))
    max_rows = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("winner")
    )
    return max_rows.select(*keys, "winner.*")


def add_row_numbers(
    df: DataFrame, col_name: str, order_by: SortOrder = ()
) -> tuple[DataFrame, int]:
    """Return the rows numbered consecutively from 0, by ``order_by`` or in their existing order, and the row count.

    Ids are generated per partition and materialized so that task retries cannot change them, then offset by
    the sizes of the preceding partitions. Only one row per partition is collected to the driver.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        df.withColumns(
            {"part": F.spark_partition_id(), col_name: F.monotonically_increasing_id()}
        )
    )
    offsets, n_rows = [], 0
    for partition_id, min_id, size in sorted(
        with_ids.groupBy("part").agg(F.min(col_name), F.count("*")).collect()
    ):
        offsets += [0] * (partition_id - len(offsets)) + [n_rows - min_id]
        n_rows += size
    offset = F.get(array_literal(offsets, "array<bigint>"), "part")
    return with_ids.withColumn(col_name, F.col(col_name) + offset).drop("part"), n_rows


def with_positions(df: DataFrame, key: str, order_by: SortOrder) -> DataFrame:
    """Add each row's 1-based ``position`` in its group. Unlike a window, this distributes a group across tasks."""
    numbered, _ = add_row_numbers(df, "position", [key, *order_by])
    group_offsets = numbered.groupBy(key).agg(F.min("position").alias("first"))
    position = F.col("position") - F.col("first") + 1
    return materialize(
        join_lookup(numbered, group_offsets, key)
        .withColumn("position", position)
        .drop("first")
    )
