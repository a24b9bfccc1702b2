"""Tests for streaming jobs with multiple micro-batches, out-of-order input and crashes around commits."""

import os
import re
import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from reelrank.settings import FactorSettings, ListSettings, Settings, StreamSettings
from reelrank.sources.store import Store
from reelrank.streaming import aggregates, runner
from tests import brute_force
from tests.odd_tables import lines
from tests.support import (
    Stopped,
    read_input,
    crash_after_commit,
    crash_before_commit,
    write_inputs,
)

ONE_FILE_PER_BATCH = Settings(
    streams=StreamSettings(max_files=1), factors=FactorSettings(rank=8, iterations=5)
)


def run_with_restarts(spark, job, input_dir, table, dataset, tmp_path):
    """Stream a table in random order as four files, crashing once just before a commit and once just after."""
    rows = read_input(input_dir, table)
    batches = [
        rows.take(indices)
        for indices in np.array_split(
            np.random.default_rng(8).permutation(len(rows)), 4
        )
    ]
    stream_dir = str(tmp_path / "inbox")

    def run_job(*new_batches):
        for batch in new_batches:
            write_inputs(stream_dir, **{table: batch})
        return job(
            spark,
            [stream_dir, input_dir],
            output_dir=str(tmp_path / "output"),
            settings=ONE_FILE_PER_BATCH,
        )

    run_job(batches[0])
    with crash_before_commit(dataset), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_job(batches[1])
    with crash_after_commit(dataset), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_job(batches[2])
    run_job(batches[3])
    return run_job()


def test_rejects_output_from_another_checkpoint(spark, odd_dir, output_dir):
    with Store(spark, output_dir).publish(
        "latest_ratings", query_id="another", batch_id=9
    ):
        pass
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        aggregates.stream_latest_ratings(spark, odd_dir, output_dir=output_dir)


def expected_recommendations(case, version, requests):
    """Compute (request_id, user_id, movie_ids, hybrid_scores) rows by brute force from a stored model version."""

    def load_vectors(table, key_col, vector_col):
        return {
            row[key_col]: np.array(row[vector_col])
            for row in version.read(table).collect()
        }

    user_factors = load_vectors("user_factors", "user_id", "factors")
    movie_factors = load_vectors("movie_factors", "movie_id", "factors")
    profiles = load_vectors("taste_profiles", "user_id", "profile")
    content_vectors = load_vectors("movie_vectors", "movie_id", "vector")
    genres = {
        movie_id: brute_force.split_genres(text)
        for movie_id, _, text in case.rows("movies")
    }
    expected_rows = []
    for request_id, user_id, _ in set(requests):
        recs = []
        if user_id in user_factors and user_id in profiles:
            scores = brute_force.predictions(user_factors[user_id], movie_factors)
            recs = brute_force.hybrid_list(
                scores, profiles[user_id], content_vectors, genres, ListSettings()
            )
        expected_rows.append(
            (request_id, user_id, [rec[0] for rec in recs], [rec[3] for rec in recs])
        )
    return expected_rows


def test_retries_are_deduplicated_within_partitions_before_shuffle(spark, monkeypatch):
    columns = "if(id % 3 = 0, -1, id) AS request_id", "int(NULL) AS age"
    requests_df = spark.range(30_000, numPartitions=6).selectExpr(*columns)
    assert runner.deduplicate_stream(requests_df, ["request_id"]).count() == 20_001
    monkeypatch.setattr(type(requests_df), "dropDuplicates", lambda df, keys: df)
    assert (
        runner.deduplicate_stream(requests_df, ["request_id"])
        .filter("request_id = -1")
        .count()
        == 6
    )
