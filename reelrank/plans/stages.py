"""Shared pipeline stages. Jobs with the same output directory reuse the same fitted models."""

from dataclasses import asdict

from pyspark.sql import DataFrame

from reelrank.concurrency import run_concurrently
from reelrank.functions.ratings import is_training
from reelrank.operators.audiences import index_profiles
from reelrank.operators.cold_start import best_rated
from reelrank.operators.embeddings import (
    mean_profiles_in_batches,
    with_genre_embeddings,
    fit_genre_vectors,
)
from reelrank.operators.factors import fit_and_save
from reelrank.operators.merges import get_latest_records
from reelrank.operators.segments import (
    demographic_groups,
    fit_encoding,
    fit_segmentation,
)
from reelrank.plans.workspace import Workspace
from reelrank.settings import Settings
from reelrank.sources.deliveries import (
    LINE_FORMATS,
    MOVIES,
    RATINGS,
    USERS,
    all_invalid_lines,
    delivery_path,
    read_lines,
    parse_valid_lines,
)
from reelrank.sources.store import Version

# The dataset whose current version points to the ``live`` rating model.
PROMOTIONS = "rating_model_promotions"


def get_or_load_deliveries(work: Workspace, settings: Settings) -> Version:
    """Get or load the typed ``users``, ``movies`` and ``ratings`` tables, and the ``quarantine``.

    Users and movies are deduplicated by id, keeping the latest record.
    """

    def build(version: Version) -> None:
        lines = {
            kind: read_lines(work.spark, work.input_dir, kind, settings.encoding)
            for kind in LINE_FORMATS
        }
        version.write_all(
            users=get_latest_records(parse_valid_lines(lines[USERS], USERS), "user_id"),
            movies=get_latest_records(
                parse_valid_lines(lines[MOVIES], MOVIES), "movie_id"
            ),
            ratings=parse_valid_lines(lines[RATINGS], RATINGS).select(*RATINGS.columns),
            quarantine=all_invalid_lines(work.spark, work.input_dir, settings.encoding),
        )

    paths = [delivery_path(work.spark, work.input_dir, kind) for kind in LINE_FORMATS]
    return work.stage("loaded", build, paths, [settings.encoding])


def saved_genre_vectors(work: Workspace, settings: Settings) -> Version:
    """Get or fit the genre embeddings, stored in the ``genre_vectors`` table."""

    def build(version: Version) -> None:
        version.write(
            "genre_vectors",
            fit_genre_vectors(work.table("movies"), settings.genre_vectors),
        )

    return work.model(
        "genre_vectors", build, ["movies"], [settings.genre_vectors], settings
    )


def get_or_build_movie_vectors(work: Workspace, settings: Settings) -> Version:
    """Get or build ``movie_vectors``, the catalogue with an embedding per movie."""
    genre_version = saved_genre_vectors(work, settings)

    def build(version: Version) -> None:
        movie_vectors = with_genre_embeddings(
            work.table("movies"),
            genre_version.read("genre_vectors"),
            settings.genre_vectors.size,
        )
        version.write("movie_vectors", movie_vectors)
        version.notes["genre_vectors"] = genre_version.number

    return work.model("movie_vectors", build, ["movies"], [genre_version], settings)


def get_or_build_profiles(work: Workspace, settings: Settings) -> Version:
    """Get or build ``taste_profiles``, its ``profile_index`` and a copy of the ``genre_vectors`` it is based on."""
    movie_version = get_or_build_movie_vectors(work, settings)

    def build(version: Version) -> None:
        profiles = mean_profiles_in_batches(
            work.table("ratings"),
            movie_version.read("movie_vectors"),
            settings.genre_vectors.size,
        )
        version.write_and_free("taste_profiles", profiles)
        version.write(
            "genre_vectors", read_upstream_table(work, movie_version, "genre_vectors")
        )
        index_profiles(version.read("taste_profiles")).save(version, "profile_index")
        version.notes.update(
            movie_vectors=movie_version.number, vector_size=settings.genre_vectors.size
        )

    return work.model("taste_profiles", build, ["ratings"], [movie_version], settings)


def read_upstream_table(work: Workspace, version: Version, dataset: str) -> DataFrame:
    """Read the upstream table snapshot that ``version`` was built from, even if a newer one exists."""
    return work.store.version(dataset, version.notes[dataset]).read(dataset)


def saved_segmentation(work: Workspace, settings: Settings) -> Version:
    """Get or fit a ``Segmentation`` of the stored users, with their assignments in ``user_segments``."""

    def build(version: Version) -> None:
        users = work.table("users")
        groups = demographic_groups(users)
        segmentation = fit_segmentation(groups, fit_encoding(groups), settings.segments)
        user_segments = segmentation.assign(users).select(
            "user_id", "gender", "age", "occupation", "segment"
        )
        run_concurrently(
            work.spark,
            lambda: segmentation.save(version),
            lambda: version.write("user_segments", user_segments),
        )

    return work.model("segmentation", build, ["users"], [settings.segments], settings)


def get_or_build_segment_lists(work: Workspace, settings: Settings) -> Version:
    """Get or build ``segment_lists``, the top-rated movies per segment, recording the ``segmentation`` version."""
    segmentation_version = saved_segmentation(work, settings)
    top_n = settings.lists.length
    min_ratings = settings.cold_start.segment_min_ratings

    def build(version: Version) -> None:
        ratings = work.table("ratings")
        user_segments = segmentation_version.read("user_segments")
        movies = work.table("movies")
        version.write_and_free(
            "segment_lists",
            best_rated(ratings, user_segments, movies, "segment", top_n, min_ratings),
        )
        version.notes["segmentation"] = segmentation_version.number

    return work.model(
        "segment_lists",
        build,
        ["ratings", "movies"],
        [segmentation_version, top_n, min_ratings],
        settings,
    )


def get_or_fit_rating_model(work: Workspace, settings: Settings) -> Version:
    """Get or fit a ``RatingModel`` on the training split only, so it can be evaluated on held-out ratings."""

    def build(version: Version) -> None:
        fit_on_training_split(version, work.table("ratings"), settings)

    return work.model(
        "rating_model", build, ["ratings"], [settings.split, settings.factors], settings
    )


def fit_on_training_split(
    version: Version, ratings: DataFrame, settings: Settings
) -> None:
    """Fit and save a ``RatingModel`` on the training split, recording the ``split`` settings in the metadata."""
    fit_and_save(version, ratings.filter(is_training(settings.split)), settings.factors)
    version.notes["split"] = asdict(settings.split)


def get_serving_rating_model(work: Workspace, settings: Settings) -> Version:
    """Return the ``RatingModel`` version used for serving.

    Once a promotion has been attempted, only another promotion or a restore changes it.
    """
    if promotion := work.store.current(PROMOTIONS):
        return work.store.require(*promotion.notes["live"])
    return get_or_fit_rating_model(work, settings)


def get_or_fit_full_rating_model(work: Workspace, settings: Settings) -> Version:
    """Get or fit a ``RatingModel`` on all ratings."""

    def build(version: Version) -> None:
        fit_and_save(version, work.table("ratings"), settings.factors)

    return work.model(
        "full_rating_model", build, ["ratings"], [settings.factors], settings
    )
