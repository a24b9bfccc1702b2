"""Utilities for data skew caused by hot keys, such as a blockbuster, a bot or a request sent in a loop."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from reelrank.sources import filesystem
from reelrank.sources.scratch import create_local_df

SAMPLE_FRACTION = 0.01
MAX_WAVES = 16
MAX_MEASURED_FILES = 64
MAX_HOT_KEYS = 4096

# Ratings compress to a few bytes each, so a default-sized partition takes gigabytes to sort or aggregate.
ROWS_PER_TASK = 500_000

# A hash join's build side can't spill, so cap the lookup's on-disk bytes per task.
HASHED_BYTES_PER_TASK = 2**21

# The Bloom filter is broadcast, so cap it at this many 64-bit words (one per row) regardless of key count.
SIEVE_WORDS = 2**17


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup that has a bounded number of rows per join key.

    Spark broadcasts the lookup if it is small at runtime, and otherwise splits skewed fact partitions.
    AQE only splits them if both sides come straight from a shuffle and no later step relies on the join's
    partitioning. A lookup that was just aggregated by the key, or a downstream aggregate or window on it,
    would silently leave the hot key in one task. Hiding the partitioning from the planner prevents both.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return _hide_partitioning(
        facts.join(_hide_partitioning(lookup, join_keys), join_keys, how), join_keys
    )


def _hide_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression so that the planner can't reuse their partitioning."""
    return rows.withColumns({key: F.greatest(key, F.lit(None)) for key in keys})


@dataclass(frozen=True)
class Spread:
    """Salting and partitioning plan for about ``n_rows`` rows by ``key``. ``hot`` lists (hot key, salt count) pairs."""

    key: str
    n_rows: float
    hot: list[tuple]

    @classmethod
    def of(cls, rows: DataFrame, key: str, counted_in: str | None = None) -> "Spread":
        """Detect hot keys (over one partition's share of rows) from a sample or the ``counted_in`` count column."""
        if counted_in:
            key_counts = rows.rollup(key).agg(F.sum(counted_in).alias("count"))
        else:
            key_counts = (
                rows.select(key)
                .dropna()
                .sample(SAMPLE_FRACTION, seed=0)
                .rollup(key)
                .count()
            )
        # The rollup's grand total sorts first.
        (_, total), *top_counts = key_counts.orderBy(F.desc("count"), key).take(
            1 + MAX_HOT_KEYS
        ) or [(None, 0)]
        n_rows = total if counted_in else total / SAMPLE_FRACTION
        n_partitions = max(
            shuffle_partitions(rows.sparkSession), n_rows / ROWS_PER_TASK
        )
        salt_counts = (
            (value, math.ceil(n_partitions * count / total))
            for value, count in top_counts
        )
        return cls(key, n_rows, [row for row in salt_counts if row[1] > 1])

    def salted(self, facts: DataFrame) -> DataFrame:
        """Add a ``salt`` based on the partition id rather than row order, so it is stable across task retries."""
        return self._with_salt(facts, F.spark_partition_id() % F.col("n_salts"))

    def copied(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per ``salt`` of its key."""
        return self._with_salt(lookup, explode_shards("n_salts"))

    def dealt(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys`` to about ``ROWS_PER_TASK`` rows per task. Smaller inputs are returned unchanged."""
        if self.n_rows <= ROWS_PER_TASK:
            return rows
        cores = rows.sparkSession.sparkContext.defaultParallelism
        return rows.repartition(
            cores * math.ceil(self.n_rows / ROWS_PER_TASK / cores), *keys
        )

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        schema = (
            f"{self.key} {rows.schema[self.key].dataType.simpleString()}, n_salts int"
        )
        joined = rows.join(
            F.broadcast(create_local_df(rows.sparkSession, self.hot, schema)),
            self.key,
            "left",
        )
        return joined.fillna({"n_salts": 1}).withColumn("salt", salt).drop("n_salts")


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    sampled: DataFrame | None = None,
    counted_in: str | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Salted variant of ``join_lookup`` for raw facts that may contain any number of exact duplicates.

    Spark detects skew by compressed size, and duplicates compress to almost nothing. So unless the lookup is
    small enough to broadcast, sampling finds the keys with more than one partition's share of the rows. Their
    fact rows are salted, and their lookup rows are replicated per salt. There are fewer such keys than
    partitions. ``sampled`` is a cheaper table to sample, such as the facts before an earlier join. If ``counted_in``
    names a lookup column of per-key row counts, sampling is skipped. The task count scales with the row count.

    If ``hashed`` is set and each task's part of the lookup is small, a shuffle hash join avoids sorting the facts.
    Unsorted rows compress less, so this suits narrow lookups.
    """
    if is_small_enough_to_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    salt_plan = Spread.of(
        lookup if counted_in else facts if sampled is None else sampled, key, counted_in
    )
    join_keys = [key, "salt"]
    n_full_tasks = salt_plan.n_rows // ROWS_PER_TASK
    salted_lookup = salt_plan.dealt(
        _hide_partitioning(salt_plan.copied(lookup), join_keys), *join_keys
    )
    if (
        hashed
        and n_full_tasks
        and _estimate_source_bytes(lookup) <= n_full_tasks * HASHED_BYTES_PER_TASK
    ):
        salted_lookup = salted_lookup.hint("shuffle_hash")
    joined = salt_plan.dealt(salt_plan.salted(facts), *join_keys).join(
        salted_lookup, join_keys, how
    )
    return _hide_partitioning(joined, join_keys).drop("salt")


def bloom_prefilter(facts: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter facts to the keys in ``keys_df`` with a Bloom filter, without shuffling the facts.

    Each key sets the one bit that it hashes to. False positives are possible, so an exact join must follow.
    """
    key_hash = F.xxhash64(F.col(key).try_cast("bigint"))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(SIEVE_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bit_mask).alias("sieve_bits")
    )
    might_contain = (word_index == F.col("sieve_word")) & (
        bit_mask.bitwiseAND(F.col("sieve_bits")) != 0
    )
    return facts.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    sampled: DataFrame,
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Aggregate by high-cardinality ``keys``, where map-side aggregation would only waste memory.

    ``agg_funcs`` maps columns to aggregate functions, such as sum or max, that can merge their own partial results.
    Rows are repartitioned by the first key, whose ``Spread`` is estimated from ``sampled``, and the result stays
    partitioned by it. Hot keys are pre-aggregated per salt.
    """

    def aggregate(df: DataFrame, *group_cols: str) -> DataFrame:
        agg_exprs = [
            agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
        ]
        return (
            df.groupBy(*group_cols).agg(*agg_exprs)
            if agg_exprs
            else df.select(*group_cols).distinct()
        )

    salt_plan = Spread.of(sampled, keys[0])
    if salt_plan.hot and salt_plan.n_rows > ROWS_PER_TASK:
        rows = aggregate(
            salt_plan.dealt(salt_plan.salted(rows), keys[0], "salt"), *keys, "salt"
        )
    return aggregate(salt_plan.dealt(rows, keys[0]), *keys)


def _estimate_source_bytes(rows: DataFrame) -> float:
    """Return an upper bound on the input file size, measuring parent directories if there are many files."""
    paths = set(rows.inputFiles())
    if len(paths) > MAX_MEASURED_FILES:
        paths = {path.rpartition("/")[0] for path in paths}
    if not 0 < len(paths) <= MAX_MEASURED_FILES:
        return math.inf
    return sum(
        filesystem.size_in_bytes(rows.sparkSession, unquote(path)) for path in paths
    )


def is_small_enough_to_broadcast(rows: DataFrame) -> bool:
    """Return whether a lookup reads only a few files whose total size is within the broadcast threshold."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?[0-9]+)\s*([kmgtp]?)", setting.lower()).groups()
    threshold = int(number) * 1024 ** ["", *"kmgtp"].index(unit)
    if not 0 < len(files) <= MAX_MEASURED_FILES:
        return False
    return (
        sum(filesystem.size_in_bytes(spark, unquote(file)) for file in files)
        <= threshold
    )


def shard_count(n_rows: Column, rows_per_shard: float) -> Column:
    """Return the number of shards for a group of ``n_rows`` rows. Only hot groups get more than one."""
    return F.ceil(n_rows / rows_per_shard).cast("int")


def shard_id_for_value(
    value: Column | str, n_shards: Column | str = "n_shards"
) -> Column:
    """Hash a value to a shard id that is stable across retries."""
    return F.pmod(F.xxhash64(value), n_shards).cast("int")


def explode_shards(n_shards: str = "n_shards") -> Column:
    """Return a generator column that replicates the row once per shard id."""
    return F.explode(F.sequence(F.lit(0), F.col(n_shards) - 1))


def with_shards(
    rows: DataFrame, key: str, shard_by: str, rows_per_shard: int
) -> DataFrame:
    """Add ``n_shards`` and ``shard``, limiting each (key, shard) group to roughly ``rows_per_shard`` rows.

    ``shard_by`` must be distinct within each key. ``rows`` is read twice.
    """
    shard_counts = rows.groupBy(key).agg(
        shard_count(F.count("*"), rows_per_shard).alias("n_shards")
    )
    return join_lookup(rows, shard_counts, key).withColumn(
        "shard", shard_id_for_value(shard_by)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(
    spark: SparkSession, work: float, least_per_task: float, most_per_task: float
) -> int:
    """Return the task count for compute-bound work: a multiple of the core count, if there is enough work."""
    cores = spark.sparkContext.defaultParallelism
    waves = min(
        math.ceil(work / most_per_task / cores),
        max(MAX_WAVES, shuffle_partitions(spark) // cores),
    )
    return max(1, min(waves * cores, math.ceil(work / least_per_task)))


def deal_out(rows: DataFrame, number: str, n_tasks: int) -> GroupedData:
    """Group rows by the sequential id column ``number`` and assign the groups to tasks round-robin.

    With so few large groups, hash partitioning would give some tasks several and others none.
    """
    with_task_id = rows.withColumn("task", (F.col(number) % n_tasks).cast("int"))
    return with_task_id.repartitionById(n_tasks, "task").groupBy("task", number)
