"""Tests for genre embeddings and the movie vectors, user profiles and audiences derived from them."""

from collections import Counter

import numpy as np
import pytest

from reelrank.operators.embeddings import fit_genre_vectors
from reelrank.plans import content
from reelrank.settings import ExplanationSettings, GenreVectorSettings, Settings
from reelrank.sources.tables import read_table
from tests import brute_force
from tests.brute_force import mean_vector, split_genres
from tests.support import (
    SQL_FILES,
    query_duckdb,
    assert_same_rows,
    ranked_lists,
    to_tuples,
)


def load_genre_vectors(case):
    return case.vectors("genre_vectors", "genre_vectors", "genre", "vector")


def assert_one_distinct_vector_per_genre(rows, movies):
    counts = Counter(genre for _, _, genres in movies for genre in split_genres(genres))
    assert sorted(row[:2] for row in rows) == sorted(counts.items())
    assert len({tuple(row.vector) for row in rows}) == len(rows)
    for row in rows:
        assert (
            len(row.vector) == 5 and np.isfinite(row.vector).all() and any(row.vector)
        )


def test_each_genre_has_distinct_vector(case):
    assert_one_distinct_vector_per_genre(
        case.run(content.fit_genre_vectors).collect(), case.rows("movies")
    )


def test_exceeding_max_vocabulary_raises(spark, odd_dir):
    with pytest.raises(ValueError, match="can be learned for 4"):
        fit_genre_vectors(
            read_table(spark, odd_dir, "movies"),
            GenreVectorSettings(),
            max_vocabulary=4,
        )


@pytest.mark.parametrize("partitions", [1, 3])
def test_co_occurring_genres_have_similar_vectors(spark, partitions):
    genre_group_expr = "CASE WHEN id % 2 = 0 THEN array('A', 'B', 'C', 'D') ELSE array('W', 'X', 'Y', 'Z') END"
    movies = spark.range(4000).selectExpr(
        f"array_join(shuffle({genre_group_expr}, 1), '|') AS genres"
    )
    vectors_df = fit_genre_vectors(movies, GenreVectorSettings(partitions=partitions))
    vectors = {row.genre: np.array(row.vector) for row in vectors_df.collect()}
    in_group_similarity = np.mean(
        [
            brute_force.cosine(vectors[a], vectors[b])
            for a, b in ("AB", "CD", "AC", "WX", "YZ", "WY")
        ]
    )
    cross_group_similarity = np.mean(
        [brute_force.cosine(vectors[a], vectors[b]) for a in "ABCD" for b in "WXYZ"]
    )
    assert in_group_similarity > cross_group_similarity + 0.3


def test_movie_vectors_are_means_of_genre_vectors(case):
    actual = to_tuples(case.run(content.embed_movies))
    vectors = load_genre_vectors(case)
    expected = [
        (movie_id, len(split_genres(genres)), mean_vector(genres, vectors).tolist())
        for movie_id, _, genres in case.rows("movies")
    ]
    assert_same_rows(actual, expected)


def test_new_movies_use_zero_vectors_for_unknown_genres(case):
    actual = to_tuples(case.run(content.embed_new_movies))
    vectors = load_genre_vectors(case)
    expected = []
    for request_id, _, genres, _ in case.rows("new_movie_requests"):
        n_known = sum(genre in vectors for genre in split_genres(genres))
        expected.append(
            (
                request_id,
                len(split_genres(genres)),
                n_known,
                mean_vector(genres, vectors).tolist(),
            )
        )
    assert_same_rows(actual, expected)


def profiles_from_stored_genre_vectors(case):
    genre_vectors = case.vectors("taste_profiles", "genre_vectors", "genre", "vector")
    movie_vectors = {
        movie_id: mean_vector(genres, genre_vectors)
        for movie_id, _, genres in case.rows("movies")
    }
    return brute_force.profiles(case.rows("ratings"), movie_vectors)


def test_profiles_are_means_over_all_rating_rows(case):
    actual = to_tuples(case.run(content.build_taste_profiles))
    catalog_movie_ids = {row[0] for row in case.rows("movies")}
    counts = Counter(
        row[0] for row in case.rows("ratings") if row[1] in catalog_movie_ids
    )
    profiles = profiles_from_stored_genre_vectors(case)
    assert_same_rows(
        actual,
        [
            (user_id, counts[user_id], profile.tolist())
            for user_id, profile in profiles.items()
        ],
    )


def test_audiences_and_explanations_match_brute_force(case):
    actual = to_tuples(case.run(content.recommend_new_movie))
    profiles = profiles_from_stored_genre_vectors(case)
    vectors = load_genre_vectors(case)
    explainer = brute_force.ReferenceExplainer(
        case.rows("ratings"), case.rows("movies")
    )
    expected = []
    for request_id, _, genres, _ in case.rows("new_movie_requests"):
        vector = mean_vector(genres, vectors)
        scores = {
            user_id: brute_force.cosine(vector, profile)
            for user_id, profile in profiles.items()
        }
        for rank, user_id in enumerate(
            [] if genres is None else brute_force.top_k_ids(scores, 10, decimals=9), 1
        ):
            expected.append(
                (
                    request_id,
                    rank,
                    user_id,
                    scores[user_id],
                    explainer.of(user_id, genres),
                )
            )
    assert_same_rows(actual, expected)


def test_audience_size_and_explanation_templates_are_configurable(odd):
    explanation_settings = ExplanationSettings(
        max_titles=1, with_evidence="100% like {titles}!", without_evidence="a hunch"
    )
    audiences = odd.run(
        content.recommend_new_movie,
        settings=Settings(audience_size=1000, explanations=explanation_settings),
    )
    explanations = {
        row.user_id: row.explanation
        for row in ranked_lists(audiences, "request_id")[50]
    }
    assert explanations[1] == "100% like Alpha (1995)!"
    assert explanations[2] == "a hunch"
    assert odd.store.current("genre_vectors").number == 1


def test_approximate_audiences_are_within_tolerance_at_every_rank(case):
    audiences = ranked_lists(
        content.approx_audience(case.spark, case.folder), "request_id"
    )
    full_ranking_sql = (
        SQL_FILES["audience_by_genre_shares"]
        .read_text()
        .replace("QUALIFY rank <= 10", "")
    )
    exact_rows = to_tuples(query_duckdb(case.folder, full_ranking_sql))
    exact_by_rank = {
        (request_id, rank): similarity
        for request_id, rank, _, similarity in exact_rows
        if rank <= 10
    }
    exact_by_user = {
        (request_id, user_id): similarity
        for request_id, _, user_id, similarity in exact_rows
    }
    assert sum(map(len, audiences.values())) == len(exact_by_rank)
    for request_id, rows in audiences.items():
        assert len({row.user_id for row in rows}) == len(rows)
        assert [row.similarity for row in rows] == sorted(
            (row.similarity for row in rows), reverse=True
        )
        for row in rows:
            assert row.similarity == pytest.approx(
                exact_by_user[request_id, row.user_id], abs=1e-9
            )
            assert row.similarity >= exact_by_rank[request_id, row.rank] - 0.05
