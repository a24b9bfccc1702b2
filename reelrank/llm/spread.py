"""Skew-resistant joins and grouping that distribute hot keys across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.skew import shard_count, shard_id_for_value, shuffle_partitions
from reelrank.sources.scratch import materialize

TILE_COLUMNS = ["key", "block", "other_key", "other_block"]


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with unique keys, salting the join key by ``salt_by``.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys need no extra copies
    and no sampling is required. ``df`` is scanned twice.
    """
    salted = df.withColumn(
        "salt", shard_id_for_value(salt_by, F.lit(shuffle_partitions(df.sparkSession)))
    )
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], how).drop("salt")


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so AQE doesn't coalesce small but compute-heavy partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def group_into_blocks(entries: DataFrame, block_rows: int) -> DataFrame:
    """Group each bucket's entries into ``n_blocks`` rows, each with up to roughly ``block_rows`` ``members``.

    ``entries`` must have a bucket ``key`` and a ``node`` that is unique within the bucket, and may have other
    columns. It is scanned twice.
    """
    n_salts = min(shuffle_partitions(entries.sparkSession), block_rows)
    block_counts = entries.groupBy("key").agg(
        shard_count(F.count("*"), block_rows).alias("n_blocks")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    hot_keys = materialize(
        block_counts.filter(F.col("n_blocks") > 1).withColumn("salt", all_salts)
    )

    with_counts = entries.withColumn(
        "salt", shard_id_for_value("node", F.lit(n_salts))
    ).join(hot_keys, ["key", "salt"], "left")
    with_block_ids = with_counts.fillna({"n_blocks": 1}).withColumn(
        "block", shard_id_for_value("node", "n_blocks")
    )
    members = F.collect_list(F.struct(*entries.drop("key").columns)).alias("members")
    return (
        repartition_for_compute(with_block_ids, "key", "block")
        .groupBy("key", "block", "n_blocks")
        .agg(members)
    )


def join_block_members(block_pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``members`` and ``other_members`` to block pairs identified by ``TILE_COLUMNS``."""
    blocks = blocks.select("key", "block", "members")
    other_blocks = blocks.toDF("other_key", "other_block", "other_members")
    return repartition_for_compute(
        block_pairs.join(blocks, TILE_COLUMNS[:2]).join(other_blocks, TILE_COLUMNS[2:]),
        *TILE_COLUMNS
    )
