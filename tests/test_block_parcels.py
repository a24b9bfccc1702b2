"""Test that ratings are shuffled to their blocks in compressed batches without data loss."""

import io
import re
from collections import Counter

import numpy as np

from reelrank.operators import factors
from tests.disk_use import record_writes


def test_batched_shuffle_preserves_all_ratings(spark, monkeypatch):
    n_rows = 300_000
    plans = record_writes(spark, monkeypatch)
    columns = (
        "shiftleft(id % 997 - 5, 33) AS user_id",
        "id % 293 AS movie_id",
        "int(1 + id % 5) AS rating",
    )
    users, _ = factors.build_training_set(
        spark.range(n_rows).selectExpr(*columns).coalesce(1)
    ).sides
    packing_plans = [plan for plan in plans if "_pack_block" in plan]
    assert len(packing_plans) == 2 and all(
        re.search(r"Exchange.*\n.*MapInArrow", plan) for plan in packing_plans
    )

    expected, actual = Counter(), []
    for row_id in range(n_rows):
        expected[row_id % 997 - 5 << 33, row_id % 293] += 1 + row_id % 5
    for block in users.blocks.collect():
        arrays = np.load(io.BytesIO(block.content))
        pairs = zip(
            arrays["ids"].repeat(np.diff(arrays["offsets"])),
            arrays["other_ids"][arrays["columns"]],
        )
        actual += zip(pairs, arrays["stars"])
    assert len(actual) == len(expected) and dict(actual) == expected
