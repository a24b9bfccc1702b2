"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from reelrank.cli import JOBS
from reelrank.operators.ranking import top_k
from reelrank.operators.skew import join_lookup, join_salted
from reelrank.settings import FactorSettings, Settings
from tests.support import session_settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Matches Cartesian products, nested loop joins, row-at-a-time Python UDFs and single-partition sorts.
FORBIDDEN_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition"
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "name",
    [
        "run_recommender",
        "allocate_movie_ids",
        "approx_audience",
        "approx_heavy_movies",
        "content_recommendations",
        "diversity_tradeoff",
        "explain_candidates",
        "popular_in_preferred_genres",
        "refresh_user_features",
        "rerank_hybrid",
        "suggest_genres",
    ],
)
def test_job_plans_contain_no_forbidden_operators(spark, small_dir, monkeypatch, name):
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_executed_plan(df)) or get_writer(df)),
    )
    options = (
        {"settings": Settings(factors=FactorSettings(rank=2, iterations=1))}
        if name == "run_recommender"
        else {}
    )
    with session_settings(spark, NO_BROADCASTS):
        plans.append(get_executed_plan(JOBS[name](spark, small_dir, **options)))
    assert not [
        match.group()
        for plan in plans
        if (match := FORBIDDEN_PLAN_PATTERN.search(plan))
    ]


def test_predicate_pushdown_and_column_pruning(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(JOBS["preferred_genres"](spark, small_dir))
    assert "GreaterThanOrEqual(rating,4)" in plan
    assert "epoch_seconds" not in plan and "title" not in plan


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(10_000).withColumn("key", F.col("id") % 2)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_executed_plan(top_k(df, ["key"], ["id"], 1000)),
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    ids = spark.range(300_000, numPartitions=12)
    facts = ids.selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS value"
    )
    lookup = facts.groupBy("key").count()
    skew_settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with session_settings(spark, NO_BROADCASTS | skew_settings):
        baseline = facts.join(lookup, "key").groupBy("key").max()
        skew_optimized = join_lookup(facts, lookup, "key").groupBy("key").max()
        assert sorted(baseline.collect()) == sorted(skew_optimized.collect())
    assert "skew=true" in get_executed_plan(skew_optimized)
    assert "skew=true" not in get_executed_plan(baseline)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_spreads_duplicate_rows_across_partitions(spark, how):
    key_expr = "CASE id % 6 WHEN 0 THEN 1 WHEN 1 THEN 1 WHEN 2 THEN 2 WHEN 3 THEN 2 ELSE nullif(id % 1001, 7) END AS key"
    facts = spark.range(120_000, numPartitions=12).selectExpr(key_expr)
    lookup = spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS value")
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, NO_BROADCASTS | settings):
        baseline = facts.join(lookup, "key", how)
        salted = join_salted(facts, lookup, "key", how)
        assert salted.columns == baseline.columns
        assert (
            salted.exceptAll(baseline).isEmpty()
            and baseline.exceptAll(salted).isEmpty()
        )
        assert max_partition_share(salted) < max_partition_share(baseline) / 2


def test_salted_join_detects_hot_keys_from_counts_without_sampling(spark, monkeypatch):
    facts = spark.range(120_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 1, id % 1001) AS key"
    )
    monkeypatch.setattr(type(facts), "sample", None)
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, NO_BROADCASTS | settings):
        salted = join_salted(
            facts, facts.groupBy("key").count(), "key", counted_in="count"
        )
        assert salted.count() == 120_000 and max_partition_share(salted) < 1 / 6
