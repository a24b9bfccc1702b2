"""Restartable end-to-end recommender pipeline."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelrank.concurrency import run_concurrently
from reelrank.operators.quality import profile_columns
from reelrank.plans.collaborative import recommend_hybrid
from reelrank.plans.content import (
    build_taste_profiles,
    preferred_genres,
    recommend_new_movie,
)
from reelrank.plans.demographics import recommend_cold_start
from reelrank.plans.evaluation import train_rating_model
from reelrank.plans.patterns import mine_genre_rules
from reelrank.plans.recommender import Recommender
from reelrank.plans.warehouse import STAR_SCHEMA_TABLES, build_rating_facts
from reelrank.settings import DEFAULTS, Settings
from reelrank.sources.scratch import create_local_df
from reelrank.sources.tables import Folders, table_path


def run_recommender(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save every model from the three raw text deliveries, then serve all three request types.

    Writes a one-row summary with table row counts and the rating model's RMSE. Every step is a workspace
    stage, so each model is fitted once and shared across jobs, and a rerun skips completed stages.
    """
    # Fail fast on a missing request table instead of after hours of training.
    for request_table in (
        "known_user_requests",
        "new_user_requests",
        "new_movie_requests",
    ):
        table_path(spark, input_dir, request_table)
    work = Recommender.from_deliveries(spark, input_dir, output_dir, settings).work
    input_paths = work.paths(*STAR_SCHEMA_TABLES)

    def bind_job(job: Callable[..., DataFrame]) -> Callable[[], DataFrame]:
        """Bind the arguments of a job that writes its own output."""
        return partial(
            job, spark, work.input_dir, output_dir=work.store.root, settings=settings
        )

    def wrap_as_stage(
        dataset: str, job: Callable[..., DataFrame], *depends_on: object
    ) -> Callable[[], DataFrame]:
        """Wrap a job that only returns a DataFrame in a stage that writes it to ``dataset``."""
        compute = partial(job, spark, work.input_dir, settings=settings)
        return partial(work.stored_table, dataset, compute, input_paths, depends_on)

    facts = build_rating_facts(spark, work.input_dir, output_dir=work.store.root)
    work.stored_table(
        "rating_facts_profile", lambda: profile_columns(facts), input_paths
    )
    profiles, genre_preferences, rules, metrics, cold_start_recs = run_concurrently(
        spark,
        bind_job(build_taste_profiles),
        wrap_as_stage("preferred_genres", preferred_genres, settings.liked_from),
        wrap_as_stage(
            "genre_rules", mine_genre_rules, settings.popular_above, settings.rules
        ),
        bind_job(train_rating_model),
        bind_job(recommend_cold_start),
    )
    # These two jobs depend on the profiles and the rating model saved above.
    hybrid_recs, audiences = run_concurrently(
        spark, bind_job(recommend_hybrid), bind_job(recommend_new_movie)
    )

    inputs = {
        f"n_{table}": work.table(table) for table in ("users", "movies", "ratings")
    }
    analyses = {
        "n_facts": facts,
        "n_profiles": profiles,
        "n_preferred": genre_preferences,
        "n_rules": rules,
    }
    recommendations = {
        "n_hybrid": hybrid_recs,
        "n_cold_start": cold_start_recs,
        "n_audience": audiences,
    }
    tables = inputs | analyses | recommendations
    row_counts = run_concurrently(spark, *(df.count for df in tables.values()))
    schema = ", ".join([*(f"{name} bigint" for name in tables), "rmse double"])
    summary_row = (*row_counts, metrics.first().rmse)
    summary = create_local_df(spark, [summary_row], schema)
    summary = summary.select(*inputs, *analyses, "rmse", *recommendations)
    return work.stored_table(
        "run_summary", lambda: summary, reads=[], depends_on=summary_row
    )
