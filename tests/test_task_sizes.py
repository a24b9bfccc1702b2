"""Tests that large joins and aggregations scale their partition count with row count without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from reelrank.cli import JOBS
from reelrank.operators import skew
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    session_settings,
    to_tuples,
)


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 4000, raising=False)
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        yield


def test_salted_join_bounds_partition_size_despite_few_shuffle_partitions(spark):
    facts_df = spark.range(120_000, numPartitions=12).selectExpr("id % 5000 AS key")
    joined_df = skew.join_salted(facts_df, spark.range(5000).toDF("key"), "key")
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 6000


def test_hot_key_aggregates_are_merged_across_salts(spark):
    df = spark.range(60_000, numPartitions=12)
    df = df.selectExpr(
        "if(id % 2 = 0, 1, nullif(id % 999, 7)) AS key",
        "id % 3 AS kind",
        "id AS a",
        "id AS b",
    )
    expected_df = df.groupBy("key", "kind").agg(F.sum("a"), F.max("b"))
    assert_same_rows(
        to_tuples(skew.aggregate_by_key(df, ["key", "kind"], df, a=F.sum, b=F.max)),
        to_tuples(expected_df),
    )


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("genre_demographics", "user_id"),
        ("genre_share_profiles", "user_id"),
        ("preferred_genres", "user_id"),
        ("stream_preferred_genres", "user_id"),
        ("triage_requests", "movie_id"),
        ("genre_trends", "movie_id"),
        ("age_band_movie_means", "movie_id"),
    ],
)
def test_ratings_are_shuffled_into_enough_partitions(
    spark, sample_dir, monkeypatch, name, key
):
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    result_df = JOBS[name](spark, sample_dir)
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in (*written_dfs, result_df)
    )
    assert (
        max(map(int, re.findall(rf"hashpartitioning\({key}#[^)]*, ([0-9]+)\)", plans)))
        >= 8
    )
    assert_matches_sql(result_df, sample_dir, name)
