"""Tests for dataset versioning, keyed tables, stage caching and scratch tables."""

import random
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from reelrank.plans import warehouse
from reelrank.plans.workspace import Workspace
from reelrank.sources import filesystem
from reelrank.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from reelrank.sources.store import Store
from tests.odd_tables import MOVIES, RATINGS, USERS
from tests.support import Stopped, assert_matches_sql, write_inputs


def test_uncommitted_version_is_not_visible(spark, output_dir):
    store = Store(spark, output_dir)
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    with store.publish("numbers") as version:
        version.write("numbers", spark.range(1))
    with pytest.raises(Stopped), store.publish("numbers") as version:
        version.write("numbers", spark.range(20))
        raise Stopped
    assert store.read("numbers").count() == 1

    with store.publish("numbers", remark="héllo") as version:
        version.write("numbers", spark.range(300))
    assert store.read("numbers").count() == 300
    assert store.read_appended("numbers", "numbers").count() == 301
    history = [(version.number, version.notes) for version in store.history("numbers")]
    assert history == [(3, {"remark": "héllo"}), (1, {})]


def test_store_detects_versions_published_by_another_instance(spark, output_dir):
    reader = Store(spark, output_dir)
    writer = Store(spark, output_dir)
    for expected in (2, 4):
        for _ in range(2):
            with writer.publish("models"):
                pass
        assert reader.current("models").number == expected


def test_read_appended_reads_only_latest_commit_marker(spark, output_dir):
    for i in range(12):
        with Store(spark, output_dir).publish("log") as version:
            if i % 4:
                version.write("numbers", spark.range(1, numPartitions=1))
    with patch.object(filesystem, "read_text", wraps=filesystem.read_text) as read_text:
        assert Store(spark, output_dir).read_appended("log", "numbers").count() == 9
    assert {call.args[1] for call in read_text.call_args_list} == {
        f"{version.path}/_COMPLETE"
    }


def test_stage_is_rebuilt_only_when_inputs_or_settings_change(
    spark, tmp_path, output_dir
):
    input_dir = write_inputs(tmp_path / "input", users=USERS[:2])
    build_calls = []

    def run_stage(setting):
        workspace = Workspace(spark, input_dir, output_dir)
        return workspace.stage(
            "anything", build_calls.append, workspace.paths("users"), [setting]
        ).number

    assert [run_stage("a"), run_stage("a"), run_stage("b")] == [1, 1, 2]
    write_inputs(input_dir, movies=MOVIES)
    assert run_stage("b") == 2
    write_inputs(input_dir, users=USERS[2:])
    assert run_stage("b") == len(build_calls) == 3


def test_rerun_with_changed_input_replaces_output(spark, tmp_path, output_dir):
    input_dir = write_inputs(tmp_path / "input", users=USERS, movies=MOVIES)
    for ratings in (RATINGS[:10], RATINGS[10:]):
        write_inputs(input_dir, ratings=ratings)
        facts_df = warehouse.build_rating_facts(spark, input_dir, output_dir=output_dir)
        assert_matches_sql(facts_df, input_dir, "build_rating_facts")


def test_scratch_tables_use_checkpoint_dir_and_scope_deletes_only_its_own_tables(spark):
    def get_file_path(df):
        return Path(urlparse(df.select(F.input_file_name()).first()[0]).path)

    unscoped_path = get_file_path(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_path = get_file_path(materialize(spark.range(3)))
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in (unscoped_path, scoped_path)
    )
    assert unscoped_path.exists() and not scoped_path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
