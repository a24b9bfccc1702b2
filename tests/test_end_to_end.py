"""End-to-end tests for the pipeline and the CLI."""

import pytest

from reelrank import cli
from reelrank.plans.content import recommend_new_movie
from reelrank.plans.demographics import recommend_cold_start
from reelrank.plans.end_to_end import run_recommender
from reelrank.settings import DEFAULTS, FactorSettings, ListSettings, Settings
from reelrank.sources.store import Store
from tests.odd_tables import NOON, EDGE_CASE_TABLES
from tests.support import (
    Stopped,
    assert_matches_sql,
    read_input,
    crash_before_commit,
    to_tuples,
    write_inputs,
)

FAST_SETTINGS = Settings(factors=FactorSettings(rank=4, iterations=3), popular_above=5)
REQUEST_TABLES = ("known_user_requests", "new_user_requests", "new_movie_requests")

ROW_COUNT_SOURCES = {
    "n_users": ("loaded", "users"),
    "n_movies": ("loaded", "movies"),
    "n_ratings": ("loaded", "ratings"),
    "n_facts": ("rating_facts",),
    "n_profiles": ("taste_profiles",),
    "n_preferred": ("preferred_genres",),
    "n_rules": ("genre_rules",),
    "n_hybrid": ("hybrid_lists",),
    "n_cold_start": ("cold_start_lists",),
    "n_audience": ("audiences",),
}


def committed_datasets(tmp_path):
    """Return the sorted dataset names in the output directory, with one entry per committed version."""
    return sorted(
        marker.parts[-3] for marker in (tmp_path / "output").glob("*/v*/_COMPLETE")
    )


def test_pipeline_on_text_files_resumes_after_crash_and_reruns_incrementally(
    spark, small_dir, tmp_path, output_dir
):
    input_dir = write_inputs(
        tmp_path / "input",
        **{table: read_input(small_dir, table) for table in REQUEST_TABLES},
    )
    for entity in ("user", "movie", "rating"):
        raw_lines = read_input(small_dir, f"{entity}_lines")["raw_line"].to_pylist()
        (tmp_path / "input" / f"{entity}s.dat").write_text(
            "".join(f"{line}\n" for line in raw_lines), "UTF-8"
        )

    with crash_before_commit("hybrid_lists"), pytest.raises(Stopped):
        run_recommender(spark, input_dir, output_dir=output_dir, settings=FAST_SETTINGS)
    summary = run_recommender(
        spark, input_dir, output_dir=output_dir, settings=FAST_SETTINGS
    ).first()
    datasets = committed_datasets(tmp_path)
    store = Store(spark, output_dir)
    assert len(datasets) == len(set(datasets))
    assert {"segmentation", "genre_vectors", "rating_model"} <= set(datasets)
    for column, table in ROW_COUNT_SOURCES.items():
        assert store.read(*table).count() == summary[column]
    assert summary.rmse == store.read("rating_model_errors").first().rmse
    loaded_dir = store.current("loaded").path
    assert_matches_sql(store.read("rating_facts"), loaded_dir, "build_rating_facts")
    assert_matches_sql(
        store.read("rating_facts_profile"), loaded_dir, "profile_rating_facts"
    )
    assert_matches_sql(store.read("preferred_genres"), loaded_dir, "preferred_genres")

    write_inputs(
        input_dir,
        new_movie_requests=[(10**9, "Made Up (2024)", "Action|Sci-Fi|Thriller", NOON)],
    )
    rerun_summary = run_recommender(
        spark, input_dir, output_dir=output_dir, settings=FAST_SETTINGS
    ).first()
    assert rerun_summary.asDict() == summary.asDict() | {
        "n_audience": summary.n_audience + 10
    }
    assert committed_datasets(tmp_path) == sorted(
        [*datasets, "audiences", "run_summary"]
    )


def test_pipeline_ingests_only_raw_lines_and_keeps_latest_record_per_id(
    spark, odd_dir, output_dir
):
    summary = run_recommender(
        spark, odd_dir, output_dir=output_dir, settings=FAST_SETTINGS
    ).first()
    store = Store(spark, output_dir)
    assert (summary.n_users, summary.n_movies, summary.n_ratings) == (5, 9, 12)
    titles = {
        row.movie_id: row.title for row in store.read("loaded", "movies").collect()
    }
    assert (titles[1], titles[20]) == ("Alpha (1995)", "Second line of one file")
    assert_matches_sql(store.read("loaded", "quarantine"), odd_dir, "quarantine_lines")


def test_requests_without_source_data_yield_no_recommendations(
    spark, empty_dir, tmp_path
):
    requests_dir = write_inputs(
        tmp_path, **{table: EDGE_CASE_TABLES[table] for table in REQUEST_TABLES}
    )
    assert to_tuples(run_recommender(spark, [requests_dir, empty_dir])) == [
        (*[0] * 7, None, 0, 0, 0)
    ]


def test_cli_runs_job_with_overrides_and_writes_result(spark, odd_dir, output_dir):
    cli.main(
        [
            "diversify_candidates",
            "--input",
            odd_dir,
            "--result",
            output_dir,
            "--set",
            "lists.length=2",
        ]
    )
    assert {row.rank for row in spark.read.parquet(output_dir).collect()} == {1, 2}


def test_overrides_apply_to_nested_settings():
    overrides = ["lists.exclude_seen=true", "lists.blend_weight=0.5", "encoding=cp1252"]
    expected = Settings(
        lists=ListSettings(exclude_seen=True, blend_weight=0.5), encoding="cp1252"
    )
    assert cli.apply_overrides(DEFAULTS, overrides) == expected


@pytest.mark.parametrize(
    "override",
    [
        "lists.length=0",
        "lists.length=2.5",
        "lists.blend_weight=2",
        "lists.size=3",
        "lists=3",
        "liked_from=x",
    ],
)
def test_invalid_overrides_fail_fast(override, capsys):
    with pytest.raises(SystemExit):
        cli.main(["rerank_hybrid", "--input", "nowhere", "--set", override])
    assert "--set" in capsys.readouterr().err
