"""Daily incremental refresh of user features, without retraining.

A single dataset holds the merged ``users``, ``movies`` and ``ratings``, the ``features``, and each delivery's ledgers
and quarantine, so they are committed atomically. Its metadata records the model versions behind the features.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.concurrency import run_concurrently
from reelrank.operators.embeddings import with_genre_embeddings
from reelrank.operators.features import build_user_features
from reelrank.operators.merges import merge_opinions, merge_records
from reelrank.operators.segments import Segmentation
from reelrank.operators.skew import join_lookup
from reelrank.operators.upserts import WRITTEN_IN, KeyedTable
from reelrank.plans.stages import (
    saved_genre_vectors,
    saved_segmentation,
    read_upstream_table,
)
from reelrank.plans.workspace import Workspace
from reelrank.settings import DEFAULTS, Settings
from reelrank.sources.arrivals import IncrementalBatch, read_incremental_batch
from reelrank.sources.deliveries import (
    LINE_FORMATS,
    MOVIES,
    RATINGS,
    USERS,
    LineFormat,
    invalid_lines,
    delivery_exists,
    parse_valid_lines,
)
from reelrank.sources.scratch import create_local_df, materialize, scratch_scope
from reelrank.sources.store import Version
from reelrank.sources.tables import SCHEMAS, Folders

DATASET = "user_features"

# Metadata pinned by the first run, so that refreshed users' features stay comparable with the rest.
FIXED_METADATA_KEYS = ("segmentation", "genre_vectors", "vector_size", "liked_from")

MERGE_FUNCTIONS = {
    USERS: partial(merge_records, key="user_id"),
    MOVIES: partial(merge_records, key="movie_id"),
    RATINGS: merge_opinions,
}


def refresh_user_features(
    spark: SparkSession,
    input_dir: Folders,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest all three deliveries and refresh each user's segment, taste profile and liked genres.

    The first run bootstraps all features from the stored tables, using models fitted on those tables only. Updates
    never retrain, and rewrite only users whose record or ratings changed, or who ever rated a new or updated movie.
    Only the latest rating per user and movie is used. Each delivery is optional.
    """
    work = Workspace(spark, input_dir, output_dir)
    metadata = work.once(DATASET, partial(_bootstrap_dataset, work, settings)).notes
    kinds = [kind for kind in LINE_FORMATS if delivery_exists(spark, input_dir, kind)]

    def read_batch(kind: LineFormat) -> IncrementalBatch | None:
        return read_incremental_batch(
            work.store,
            DATASET,
            input_dir,
            kind,
            settings.encoding,
            ledger_prefix=f"{kind.table}_",
        )

    with scratch_scope(spark):
        batches = run_concurrently(
            spark, *(partial(read_batch, kind) for kind in kinds)
        )
        if batches_by_kind := {
            kind: batch for kind, batch in zip(kinds, batches) if batch
        }:
            with work.store.publish(
                DATASET, **{key: metadata[key] for key in FIXED_METADATA_KEYS}
            ) as version:
                changed_keys = run_concurrently(
                    spark,
                    *(
                        partial(_ingest_delivery, work, version, *item)
                        for item in batches_by_kind.items()
                    ),
                )
                _write_features(
                    work,
                    version,
                    _affected_users(
                        work, version, dict(zip(batches_by_kind, changed_keys))
                    ),
                )
    return _features_table(work).read().drop(WRITTEN_IN)


def _features_table(work: Workspace) -> KeyedTable:
    return KeyedTable(work.store, DATASET, USERS.keys, name="features")


def _merged(work: Workspace, kind: LineFormat) -> KeyedTable:
    return KeyedTable(work.store, DATASET, kind.keys, name=kind.table)


def _bootstrap_dataset(work: Workspace, settings: Settings, version: Version) -> None:
    """Copy each stored table by merging it with an empty batch, then write features for all users."""
    segmentation_version, genre_version = run_concurrently(
        work.spark,
        partial(saved_segmentation, work, settings),
        partial(saved_genre_vectors, work, settings),
    )
    pinned_values = (
        segmentation_version.number,
        genre_version.number,
        settings.genre_vectors.size,
        settings.liked_from,
    )
    version.notes.update(zip(FIXED_METADATA_KEYS, pinned_values))

    def copy_table(kind: LineFormat) -> None:
        empty_df = parse_valid_lines(
            create_local_df(work.spark, [], SCHEMAS[kind.lines_table]), kind
        )
        _write_merged(
            work, version, kind, MERGE_FUNCTIONS[kind](work.table(kind.table), empty_df)
        )

    run_concurrently(work.spark, *(partial(copy_table, kind) for kind in LINE_FORMATS))
    _write_features(work, version)


def _ingest_delivery(
    work: Workspace, version: Version, kind: LineFormat, arrival: IncrementalBatch
) -> DataFrame:
    """Upsert one delivery, write its ledgers and quarantine, and return the keys whose values changed."""
    batch_df = parse_valid_lines(arrival.lines, kind)
    changes = materialize(
        MERGE_FUNCTIONS[kind](_merged(work, kind).read(only=batch_df), batch_df).filter(
            "is_changed"
        )
    )
    quarantine = invalid_lines(arrival.lines, kind)
    audit_tables = {
        "quarantine": quarantine,
        "sources": arrival.sources,
        "receipts": arrival.receipts,
    }
    version.write_all(
        **{f"{kind.table}_{name}": df for name, df in audit_tables.items()}
    )
    _write_merged(work, version, kind, changes)
    return changes.filter(F.col("outcome") != "kept").select(*kind.keys)


def _write_merged(
    work: Workspace, version: Version, kind: LineFormat, merged_df: DataFrame
) -> None:
    """Upsert merged rows. Movies are stored with their embeddings, so only new or updated ones need embedding."""
    upsert_df = merged_df.drop("outcome", "is_changed")
    if kind is MOVIES:
        upsert_df = with_genre_embeddings(
            upsert_df,
            read_upstream_table(work, version, "genre_vectors"),
            version.notes["vector_size"],
        )
    _merged(work, kind).upsert(version, upsert_df)


def _affected_users(
    work: Workspace, version: Version, changed_keys: dict[LineFormat, DataFrame]
) -> DataFrame:
    """Return the distinct ``user_id`` of users whose record or ratings changed, or who rated a changed movie."""
    rating_keys = _merged(work, RATINGS).written_keys(pending=version)
    affected_dfs = (
        join_lookup(rating_keys, keys, "movie_id") if kind is MOVIES else keys
        for kind, keys in changed_keys.items()
    )
    return materialize(
        reduce(
            DataFrame.union, (df.select("user_id") for df in affected_dfs)
        ).distinct()
    )


def _write_features(
    work: Workspace, version: Version, only: DataFrame | None = None
) -> None:
    """Compute and upsert features from the pending version's tables, for all users or just those in ``only``."""
    users = _merged(work, USERS).read(only, pending=version)
    movies, ratings = (
        _merged(work, kind).read(pending=version) for kind in (MOVIES, RATINGS)
    )
    if only is not None:
        ratings = materialize(
            join_lookup(
                ratings.select("user_id", "movie_id", "rating"), only, "user_id"
            )
        )
    metadata = version.notes
    segmentation = Segmentation.load(
        work.store.require("segmentation", metadata["segmentation"])
    )
    features = build_user_features(
        users,
        movies,
        ratings,
        segmentation,
        metadata["vector_size"],
        metadata["liked_from"],
    )
    _features_table(work).upsert(version, features)
