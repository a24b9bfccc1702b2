"""Tests for user segmentation and segment-based cold-start recommendations."""

from collections import defaultdict

import numpy as np
import pytest

from reelrank.operators.segments import Segmentation
from reelrank.plans import demographics
from reelrank.settings import ColdStartSettings, SegmentSettings, Settings
from tests import brute_force
from tests.support import assert_same_rows, to_tuples, write_inputs


def encoded_users(case):
    """Return the user rows that can be encoded and their feature matrix."""
    users = [
        row[:4]
        for row in case.rows("users")
        if brute_force.features(*row[1:4], "F") is not None
    ]
    genders = [gender for _, gender, _, _ in users]
    majority_gender = "M" if genders.count("M") > genders.count("F") else "F"
    return users, np.array(
        [brute_force.features(*user[1:], majority_gender) for user in users]
    ).reshape(-1, 22)


def nearest(points, centroids):
    """Return the index of each point's nearest centroid and the squared distance to it."""
    if len(points) == 0:
        return np.zeros(0, int), np.zeros(0)
    distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def assert_converged(points, centroids):
    segments, distances = nearest(points, centroids)
    clusters = [points[segments == segment] for segment in set(segments)]
    within_cluster_sse = sum(
        cluster.var(axis=0).sum() * len(cluster) for cluster in clusters
    )
    assert within_cluster_sse >= 0.95 * distances.sum() - 1e-9


def test_users_are_assigned_to_nearest_centroid(case):
    result = to_tuples(case.run(demographics.segment_users))
    users, points = encoded_users(case)
    centroids = Segmentation.load(case.store.current("segmentation")).centroids
    assert_same_rows(
        result,
        [
            (*user, int(segment))
            for user, segment in zip(users, nearest(points, centroids)[0])
        ],
    )
    assert_converged(points, centroids)


def test_centroids_are_ordered_by_age_and_report_size_and_cost(case):
    rows = sorted(case.run(demographics.fit_segment_centroids).collect())
    _, points = encoded_users(case)
    assert [row.segment for row in rows] == list(
        range(min(5, len(np.unique(points, axis=0))))
    )
    assert [row.centroid for row in rows] == sorted(row.centroid for row in rows)
    segments, distances = nearest(points, [row.centroid for row in rows])
    for row in rows:
        assert row.n_users == (segments == row.segment).sum()
        assert row.cost == pytest.approx(
            distances[segments == row.segment].sum(), abs=1e-5
        )


def test_five_segments_explain_most_of_the_variance(sample):
    _, points = encoded_users(sample)
    cost = sum(
        row.cost for row in sample.run(demographics.fit_segment_centroids).collect()
    )
    assert cost < points.var(axis=0).sum() * len(points) / 3


def test_kmeans_restarts_share_spark_jobs(spark, sample_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "segmenting")
    try:
        demographics.segment_users(
            spark, sample_dir, settings=Settings(segments=SegmentSettings(runs=8))
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("segmenting")) < 30


@pytest.mark.parametrize(
    "ages, n_segments",
    [
        ([25] * 9, 1),
        ([18, 18, 56], 2),
        ([1, 18, 25, 35, 300, 100_000, 2_000_000_000], 5),
    ],
    ids=["all_alike", "two_kinds", "wild_ages"],
)
def test_segment_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, ages, n_segments
):
    input_dir = write_inputs(
        tmp_path,
        users=[(user_id, "F", age, 1, None) for user_id, age in enumerate(ages)],
    )
    sizes = [
        row.n_users
        for row in demographics.fit_segment_centroids(spark, input_dir).collect()
    ]
    assert (len(sizes), sum(sizes)) == (n_segments, len(ages))


def test_choose_segment_count_reports_exact_cost_for_each_k(case):
    rows = sorted(demographics.choose_segment_count(case.spark, case.folder).collect())
    _, points = encoded_users(case)
    assert [row.k for row in rows] == (list(range(2, 9)) if len(points) else [])
    for row in rows:
        total_sum_squares = points.var(axis=0).sum() * len(points)
        cost = nearest(points, row.centroids)[1].sum()
        assert len(row.centroids) == min(row.k, len(np.unique(points, axis=0)))
        assert row[1:5] == pytest.approx(
            (len(points), total_sum_squares, cost, 1 - cost / total_sum_squares),
            abs=1e-5,
        )
        assert_converged(points, row.centroids)


@pytest.mark.parametrize("min_ratings", [1, 4])
def test_cold_start_recommends_top_rated_movies_in_segment(case, min_ratings):
    settings = Settings(cold_start=ColdStartSettings(segment_min_ratings=min_ratings))
    result = to_tuples(case.run(demographics.recommend_cold_start, settings=settings))
    model = Segmentation.load(case.store.current("segmentation"))
    users, points = encoded_users(case)
    segment_by_user = dict(
        zip((user[0] for user in users), nearest(points, model.centroids)[0])
    )
    titles = {movie_id: title for movie_id, title, _ in case.rows("movies")}
    segment_ratings = defaultdict(lambda: defaultdict(list))
    for user_id, movie_id, rating in brute_force.ratings_in_buckets(
        case.rows("ratings")
    ):
        if user_id in segment_by_user and movie_id in titles:
            segment_ratings[segment_by_user[user_id]][movie_id].append(rating)
    expected = []
    for request_id, age, gender, occupation, _ in set(case.rows("new_user_requests")):
        point = brute_force.features(
            gender, age, occupation, model.encoding.commoner_gender
        )
        if point is not None:
            segment = int(nearest(point[None], model.centroids)[0][0])
            means = {
                key: sum(ratings) / len(ratings)
                for key, ratings in segment_ratings[segment].items()
                if len(ratings) >= min_ratings
            }
            for rank, key in enumerate(brute_force.top_k_ids(means, 5), 1):
                expected.append(
                    (
                        request_id,
                        rank,
                        segment,
                        key,
                        titles[key],
                        means[key],
                        len(segment_ratings[segment][key]),
                    )
                )
    assert_same_rows(result, expected)


def test_new_users_are_assigned_to_nearest_saved_centroid(case):
    result = to_tuples(case.run(demographics.segment_new_users))
    model = Segmentation.load(case.store.current("segmentation"))
    expected = []
    for request_id, age, gender, occupation, _ in set(case.rows("new_user_requests")):
        point = brute_force.features(
            gender, age, occupation, model.encoding.commoner_gender
        )
        if point is not None:
            expected.append(
                (
                    request_id,
                    *(value.item() for value in nearest(point[None], model.centroids)),
                )
            )
    assert_same_rows(result, expected)


def test_mean_movie_ratings_per_segment(case):
    result = to_tuples(case.run(demographics.segment_movie_means))
    segment_by_user = {
        row.user_id: row.segment
        for row in case.run(demographics.segment_users).collect()
    }
    movie_ids = {row[0] for row in case.rows("movies")}
    segment_ratings = defaultdict(list)
    for user_id, movie_id, rating in brute_force.ratings_in_buckets(
        case.rows("ratings")
    ):
        if user_id in segment_by_user and movie_id in movie_ids:
            segment_ratings[segment_by_user[user_id], movie_id].append(rating)
    assert_same_rows(
        result,
        [
            (*key, len(ratings), sum(ratings) / len(ratings))
            for key, ratings in segment_ratings.items()
        ],
    )


def test_refinement_starts_from_initial_centroids(spark, tmp_path):
    users = [
        (1, "F", 25, 0, None),
        (2, "F", 35, 0, None),
        (3, "F", 25, 1, None),
        (4, "F", 35, 1, None),
    ]
    input_dir = write_inputs(tmp_path, users=users)
    occupation_centroids = [
        [0.5, 1, 0, 1, *[0] * 18],
        [0.5, 1, 1, 0, *[0] * 18],
        [9.0] * 22,
    ]
    result = to_tuples(
        demographics.refine_segments(spark, input_dir, start=occupation_centroids)
    )
    assert_same_rows(
        result,
        [
            (user_id, 1 - occupation, (5 / 56) ** 2)
            for user_id, _, _, occupation, _ in users
        ],
    )
    with pytest.raises(ValueError, match="22 numbers"):
        demographics.refine_segments(spark, input_dir, start=[[1.0, 2.0]])
