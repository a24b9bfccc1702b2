"""Compute global running totals without moving all rows to a single partition."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.functions.vectors import array_literal
from reelrank.llm.batches import offsets_from_sizes
from reelrank.sources.scratch import materialize


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight_column: str, output_column: str
) -> DataFrame:
    """Add a running total of ``weight_column``, ordered by ``order_by`` and excluding the current row.

    Prefix sums are computed within each range partition and materialized so that task retries can't change
    them, then offset by the total of all preceding partitions.
    """

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            prefix_sums = total + offsets_from_sizes(batch[weight_column].to_numpy())
            total = prefix_sums[-1]
            yield batch.append_column(output_column, pa.array(prefix_sums[:-1]))

    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_sums = ordered.mapInArrow(
        add_prefix_sums, StructType(list(df.schema)).add(output_column, "long")
    )
    staged = materialize(local_sums.withColumn("part", F.spark_partition_id()))
    return staged.withColumn(
        output_column,
        F.col(output_column)
        + partition_offset(compute_partition_offsets(staged, weight_column)),
    ).drop("part")


def compute_partition_offsets(df: DataFrame, weight_column: str) -> list[int]:
    """Return the total weight of all preceding partitions, indexed by the Spark partition id in column ``part``."""
    totals = dict(df.groupBy("part").agg(F.sum(weight_column)).collect())
    return offsets_from_sizes(
        [totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))]
    ).tolist()


def partition_offset(offsets: list[int]) -> Column:
    return F.get(array_literal(offsets, "array<bigint>"), "part")
