"""Tests that consecutive model fits reuse Python workers."""

import os

import pyarrow as pa

from reelrank.sources.scratch import Checkpoints


def test_checkpoint_instances_reuse_python_workers(spark):
    def emit_parent_pid(batches):
        for _ in batches:
            yield pa.record_batch({"process": [os.getppid()]})

    df = spark.range(1, numPartitions=1).mapInArrow(emit_parent_pid, "process bigint")
    assert Checkpoints(spark).store(df).first() == Checkpoints(spark).store(df).first()
