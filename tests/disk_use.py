"""Helpers for tracking DataFrame writes and leftover shuffle and checkpoint files."""

import time
from pathlib import Path

from reelrank.sources.scratch import SHUFFLE_CLEANUP_SETTING, get_checkpoint_dir


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def frees_shuffles(rows):
    return rows.sparkSession.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"


def record_writes(spark, monkeypatch, describe=plan_of):
    """Return a list that records ``describe(df)`` just before each DataFrame write."""
    entries, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: entries.append(describe(df)) or get_writer(df)),
    )
    return entries


def shuffles_on_disk(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file.name.split("_")[1]
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def remaining_shuffles(spark, baseline_ids):
    """Return the on-disk shuffle ids not in ``baseline_ids``, allowing time for Spark's asynchronous cleanup."""
    deadline = time.monotonic() + 3
    while (
        remaining := shuffles_on_disk(spark) - baseline_ids
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return remaining


def scratch_files(spark):
    return set(Path(get_checkpoint_dir(spark)).rglob("*.parquet"))
