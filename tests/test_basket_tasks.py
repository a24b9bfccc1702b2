"""Test that the partition count for basket aggregation scales with the number of input rows."""

import re

from reelrank.operators import skew
from reelrank.operators.rules import mine_bounded_itemsets
from tests.disk_use import record_writes
from tests.support import session_settings


def test_basket_items_are_repartitioned_before_aggregation(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    basket_items = spark.range(1200).selectExpr(
        "id DIV 2 AS user_id", "string(id % 4) AS genre"
    )
    plans = record_writes(spark, monkeypatch)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        itemsets = mine_bounded_itemsets(basket_items, "user_id", 0.5, 2).sets.collect()
    assert {"".join(genres): count for genres, count in itemsets} == dict.fromkeys(
        ["0", "1", "2", "3", "01", "23"], 300
    )
    assert (
        min(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(user_id#[^)]*, ([0-9]+)\)", "".join(plans)
                ),
            )
        )
        >= 12
    )
