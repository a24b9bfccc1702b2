"""Tests comparing the daily incremental feature refresh with a full recompute from the merged tables."""

import numpy as np
import pytest

from reelrank.operators.segments import Segmentation
from reelrank.plans.refresh import DATASET, refresh_user_features
from tests import brute_force
from tests.odd_tables import NOON, EDGE_CASE_TABLES
from tests.support import (
    SQL_FILES,
    Case,
    Stopped,
    query_duckdb,
    assert_same_rows,
    crash_before_commit,
    to_tuples,
    write_inputs,
)

BASE_TABLES = ("users", "movies", "ratings")
DELIVERY_TABLES = ("user_lines", "movie_lines", "rating_lines")


def assert_features_are_current(case, result):
    merged = (
        to_tuples(query_duckdb(case.folder, SQL_FILES[f"merge_{table}"].read_text()))
        for table in BASE_TABLES
    )
    users, movies, ratings = merged
    demographics_by_user = {row[0]: row[1:4] for row in users}
    genres = {row[0]: row[2] for row in movies}
    genre_vectors = case.vectors("genre_vectors", "genre_vectors", "genre", "vector")
    movie_vectors = {
        movie_id: brute_force.mean_vector(text, genre_vectors)
        for movie_id, text in genres.items()
    }
    profiles = brute_force.profiles(ratings, movie_vectors)
    rated_movies = brute_force.movies_by_user(ratings)
    liked_movies = brute_force.movies_by_user(row for row in ratings if row[2] >= 4)
    model = Segmentation.load(case.store.current("segmentation"))

    expected = []
    for user_id in demographics_by_user.keys() | profiles.keys():
        demographics = demographics_by_user.get(user_id, (None, None, None))
        point = brute_force.features(*demographics, model.encoding.commoner_gender)
        segment = (
            None
            if point is None
            else int(((point - model.centroids) ** 2).sum(axis=1).round(9).argmin())
        )
        profile = profiles[user_id].tolist() if user_id in profiles else None
        preferred_genres = sorted(
            {
                genre
                for movie_id in liked_movies[user_id]
                for genre in brute_force.split_genres(genres.get(movie_id))
            }
        )
        expected.append(
            (
                user_id,
                *demographics,
                segment,
                len(rated_movies[user_id] & genres.keys()),
                profile,
                preferred_genres,
            )
        )
    assert_same_rows(to_tuples(result), expected)


def test_refreshed_features_match_full_recompute(case):
    assert_features_are_current(case, case.run(refresh_user_features))


def test_refresh_handles_out_of_order_files_redelivery_and_crashes(
    spark, tmp_path, output_dir
):
    case = Case(
        spark,
        write_inputs(
            tmp_path / "input",
            **{table: EDGE_CASE_TABLES[table] for table in BASE_TABLES},
        ),
        output_dir,
    )
    rows_before = to_tuples(case.run(refresh_user_features))

    # Deliver the files out of order, newest first.
    for is_newest in (True, False):
        deliveries = {
            name: [
                row for row in EDGE_CASE_TABLES[name] if (row[2] == NOON) == is_newest
            ]
            for name in DELIVERY_TABLES
        }
        write_inputs(case.folder, **deliveries)
        if is_newest:
            with crash_before_commit(DATASET), pytest.raises(Stopped):
                case.run(refresh_user_features)
            assert_same_rows(
                to_tuples(
                    refresh_user_features(
                        spark, tmp_path / "nothing", output_dir=output_dir
                    )
                ),
                rows_before,
            )
        assert_features_are_current(case, case.run(refresh_user_features))

    latest_version = case.store.current(DATASET)
    redelivery_dir = write_inputs(
        tmp_path / "again", **{name: EDGE_CASE_TABLES[name] for name in DELIVERY_TABLES}
    )
    assert_features_are_current(
        case, refresh_user_features(spark, redelivery_dir, output_dir=output_dir)
    )
    assert case.store.current(DATASET) == latest_version
    assert [
        case.store.current(model).number for model in ("segmentation", "genre_vectors")
    ] == [1, 1]
    n_quarantined = sum(
        case.store.read_appended(DATASET, f"{table}_quarantine").count()
        for table in BASE_TABLES
    )
    assert n_quarantined == len(
        query_duckdb(case.folder, SQL_FILES["quarantine_lines"].read_text())
    )


def test_movie_update_rewrites_only_users_who_rated_it(spark, tmp_path, output_dir):
    input_dir = write_inputs(
        tmp_path / "input",
        users=[(user_id, "F", 25, user_id, None) for user_id in range(1, 5)],
        movies=[(1, "Alpha", "Drama|War"), (2, "Beta", "Comedy")],
        ratings=[(1, 1, 5, 10), (2, 2, 5, 10), (9, 3, 4, 10)],
        movie_lines=[
            (line_id, "day.dat", NOON, line)
            for line_id, line in enumerate(
                ["1::Alpha::Drama", "2::Beta::Comedy", "3::Gamma::Unheard"]
            )
        ],
    )
    case = Case(spark, input_dir, output_dir)
    features = {row.user_id: row for row in case.run(refresh_user_features).collect()}
    assert sorted(
        row.user_id for row in case.store.read(DATASET, "features").collect()
    ) == [1, 9]
    assert features[1].preferred_genres == ["Drama"]
    assert tuple(features[9]) == (
        9,
        None,
        None,
        None,
        None,
        1,
        list(np.zeros(5)),
        ["Unheard"],
    )
