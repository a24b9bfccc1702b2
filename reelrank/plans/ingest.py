"""Ingestion jobs that load raw text deliveries, merge them into stored tables, or quarantine invalid lines.

Each dataset tracks its processed lines and commits that record atomically with the data. Every line is
therefore applied exactly once, even if it is redelivered or a run is interrupted.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.concurrency import run_concurrently
from reelrank.functions.ratings import rated_at
from reelrank.operators.merges import (
    merge_totals,
    merge_opinions,
    merge_records,
    movie_totals,
)
from reelrank.operators.upserts import WRITTEN_IN, KeyedTable
from reelrank.plans.workspace import Workspace
from reelrank.settings import DEFAULTS, Settings
from reelrank.sources.arrivals import read_incremental_batch
from reelrank.sources.deliveries import (
    LINE_FORMATS,
    MOVIES,
    RATINGS,
    USERS,
    LineFormat,
    all_invalid_lines,
    delivery_path,
    invalid_lines,
    parse_valid_lines,
)
from reelrank.sources.scratch import scratch_scope
from reelrank.sources.store import Version
from reelrank.sources.tables import Folders


def load_ratings(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append valid lines from new rating files to a typed table and quarantine the rest."""
    ratings = _load(Workspace(spark, input_dir, output_dir), RATINGS, settings)
    return ratings.select("user_id", "movie_id", "rating", rated_at().alias("rated_at"))


def load_movies(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append valid lines from new catalogue files to a typed table, preserving titles verbatim."""
    return _load(Workspace(spark, input_dir, output_dir), MOVIES, settings)


def load_users(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append valid lines from new demographic files to a typed table and quarantine the rest."""
    return _load(Workspace(spark, input_dir, output_dir), USERS, settings)


def quarantine_lines(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine every invalid line in the three deliveries, with its source and rejection reason."""
    work = Workspace(spark, input_dir, output_dir)
    paths = [delivery_path(spark, input_dir, kind) for kind in LINE_FORMATS]
    compute = partial(all_invalid_lines, spark, input_dir, settings.encoding)
    return work.stored_table("quarantine", compute, paths, [settings.encoding])


def merge_ratings(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert incoming ratings into a copy of the ratings table, keeping the latest per user and movie."""
    return _merge(
        Workspace(spark, input_dir, output_dir), RATINGS, merge_opinions, settings
    )


def merge_movies(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert new and updated movies into a copy of the catalogue."""
    return _merge(
        Workspace(spark, input_dir, output_dir),
        MOVIES,
        partial(merge_records, key="movie_id"),
        settings,
    )


def merge_users(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert new users and demographic changes into a copy of the users table."""
    return _merge(
        Workspace(spark, input_dir, output_dir),
        USERS,
        partial(merge_records, key="user_id"),
        settings,
    )


def refresh_movie_stats(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update per-movie totals with incoming ratings and flag movies that became popular.

    Only the first run scans the rating history, to initialise the totals.
    """
    work = Workspace(spark, input_dir, output_dir)
    dataset = "movie_totals"
    if work.store.current(dataset) is None:
        with work.store.publish(dataset) as initial_version:
            initial_version.write(
                dataset, movie_totals(work.table("ratings"), delivered=False)
            )

    def update_totals(version: Version, batch_df: DataFrame) -> None:
        version.write(
            dataset,
            merge_totals(
                work.store.read(dataset), movie_totals(batch_df, delivered=True)
            ),
        )

    _apply_new_lines(work, dataset, RATINGS, update_totals, settings)
    n_before = F.col("n_stored")
    n_after = F.col("n_stored") + F.col("n_delivered")
    return work.store.read(dataset).select(
        "movie_id",
        n_before.alias("n_before"),
        n_after.alias("n_after"),
        F.try_divide("stars", "n_starred").alias("avg_rating"),
        (
            (n_before <= settings.popular_above) & (n_after > settings.popular_above)
        ).alias("became_popular"),
    )


def _load(work: Workspace, kind: LineFormat, settings: Settings) -> DataFrame:
    dataset = f"loaded_{kind.table}"

    def append_batch(version: Version, batch_df: DataFrame) -> None:
        version.write(kind.table, batch_df.select(*kind.columns))

    _apply_new_lines(work, dataset, kind, append_batch, settings)
    return work.store.read_appended(dataset, kind.table)


def _merge(
    work: Workspace,
    kind: LineFormat,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    settings: Settings,
) -> DataFrame:
    """Upsert new lines and return the full table, with each row's merge ``outcome`` for the latest delivery.

    The first run copies the input table. Later runs look up only the incoming keys and write only changed rows.
    """
    target = KeyedTable(work.store, f"merged_{kind.table}", kind.keys)

    def upsert_batch(version: Version, batch_df: DataFrame) -> None:
        existing_df = target.read(only=batch_df)
        if existing_df is None:
            target.upsert(
                version, merge_fn(work.table(kind.table), batch_df).drop("is_changed")
            )
        else:
            target.upsert(
                version,
                merge_fn(existing_df, batch_df).filter("is_changed").drop("is_changed"),
            )

    _apply_new_lines(work, target.dataset, kind, upsert_batch, settings)
    in_latest_version = F.col(WRITTEN_IN) == work.store.current(target.dataset).number
    return target.read().select(
        *kind.columns,
        F.when(in_latest_version, F.col("outcome")).otherwise("kept").alias("outcome"),
    )


def _apply_new_lines(
    work: Workspace,
    dataset: str,
    kind: LineFormat,
    process_batch: Callable[[Version, DataFrame], None],
    settings: Settings,
) -> None:
    """Apply unprocessed lines, publishing the data, quarantined lines and ingestion ledgers as one version."""
    with scratch_scope(work.spark):
        batch = read_incremental_batch(
            work.store, dataset, work.input_dir, kind, settings.encoding
        )
        if batch is None:
            return
        quarantine = invalid_lines(batch.lines, kind)
        with work.store.publish(dataset) as version:
            run_concurrently(
                work.spark,
                lambda: process_batch(version, parse_valid_lines(batch.lines, kind)),
                lambda: version.write_all(
                    quarantine=quarantine,
                    sources=batch.sources,
                    receipts=batch.receipts,
                ),
            )
