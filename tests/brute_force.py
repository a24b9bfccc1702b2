"""Brute-force reference implementations for verifying jobs whose results depend on learned parameters."""

import hashlib
from collections import defaultdict

import numpy as np


def split_genres(genres):
    return [] if genres is None else genres.split("|")


def hash_bucket(*ids):
    return (
        int(hashlib.md5(":".join(map(str, (42, *ids))).encode()).hexdigest()[:8], 16)
        % 100
    )


def ratings_in_buckets(ratings, buckets=range(100)):
    """Return (user_id, movie_id, rating) for the non-null ratings in the given split buckets."""
    return [
        row[:3]
        for row in ratings
        if row[2] is not None and hash_bucket(*row[:2]) in buckets
    ]


def movies_by_user(ratings):
    seen = defaultdict(set)
    for user_id, movie_id, *_ in ratings:
        seen[user_id].add(movie_id)
    return seen


def root_mean_square(errors):
    errors = list(errors)
    return float(np.sqrt(np.mean(np.square(errors)))) if errors else None


def cosine(left, right):
    norm_product = np.linalg.norm(left) * np.linalg.norm(right)
    return float(left @ right / norm_product) if norm_product else 0.0


def top_k_ids(scores, k, decimals=None):
    """Return the ``k`` highest-scoring ids, breaking ties by ascending id."""
    sort_scores = (
        scores
        if decimals is None
        else {key: round(score, decimals) for key, score in scores.items()}
    )
    return sorted(scores, key=lambda key: (-sort_scores[key], key))[:k]


def predictions(user_vector, movie_factors, allowed_ids=None):
    movie_ids = (
        movie_factors if allowed_ids is None else allowed_ids & movie_factors.keys()
    )
    return {
        movie_id: float(user_vector @ movie_factors[movie_id]) for movie_id in movie_ids
    }


def mean_vector(genres, genre_vectors):
    known_vectors = [
        genre_vectors[genre] for genre in split_genres(genres) if genre in genre_vectors
    ]
    return (
        sum(known_vectors) / len(split_genres(genres)) if known_vectors else np.zeros(5)
    )


def profiles(ratings, movie_vectors):
    vectors_by_user = defaultdict(list)
    for user_id, movie_id, *_ in ratings:
        if movie_id in movie_vectors:
            vectors_by_user[user_id].append(movie_vectors[movie_id])
    return {
        user_id: np.mean(vectors, axis=0)
        for user_id, vectors in vectors_by_user.items()
    }


def diversify(candidates, scores, genres, length, weight):
    """Greedily re-rank candidate ids for genre diversity. Candidates must be sorted by descending score."""
    overlap = np.array(
        [
            [
                len({*genres[a]} & {*genres[b]}) / len(genres[a]) if genres[a] else 1.0
                for b in candidates
            ]
            for a in candidates
        ]
    )
    selected = [0] if candidates else []
    for _ in range(min(length, len(candidates)) - 1):
        mmr = (1 - weight) * np.array([scores[key] for key in candidates]) + weight * (
            1 - overlap[:, selected].max(axis=1)
        )
        mmr[selected] = -np.inf
        selected.append(int(mmr.round(9).argmax()))
    return [candidates[index] for index in selected]


def hybrid_list(cf_scores, profile, movie_vectors, genres, settings):
    """Return one user's ranked recommendations as (movie_id, cf_score, similarity, hybrid_score)."""
    candidates = [
        movie_id
        for movie_id in top_k_ids(cf_scores, settings.n_candidates)
        if movie_id in movie_vectors
    ]
    similarities = {
        movie_id: cosine(profile, movie_vectors[movie_id]) for movie_id in candidates
    }
    weight = settings.blend_weight
    hybrid = {
        movie_id: weight * cf_scores[movie_id] + (1 - weight) * similarities[movie_id]
        for movie_id in candidates
    }
    ranked_ids = diversify(
        top_k_ids(hybrid, 2 * settings.length, 9),
        hybrid,
        genres,
        settings.length,
        settings.diversity_weight,
    )
    return [
        (movie_id, cf_scores[movie_id], similarities[movie_id], hybrid[movie_id])
        for movie_id in ranked_ids
    ]


class ReferenceExplainer:
    def __init__(self, ratings, movies):
        self.titles = {
            movie_id: title for movie_id, title, _ in movies if title is not None
        }
        self.genres = {
            movie_id: set(split_genres(genres)) for movie_id, _, genres in movies
        }
        self.likes = defaultdict(dict)
        for user_id, movie_id, rating in sorted(ratings_in_buckets(ratings)):
            if rating >= 4 and movie_id in self.titles:
                self.likes[user_id][movie_id] = rating

    def of(self, user_id, genres, recommended_id=None):
        matching = {
            movie_id: rating
            for movie_id, rating in self.likes[user_id].items()
            if movie_id != recommended_id
            and self.genres[movie_id].intersection(split_genres(genres))
        }
        if not matching:
            return "based on your general preferences"
        titles = ", ".join(self.titles[movie_id] for movie_id in top_k_ids(matching, 2))
        return f"because you liked films such as {titles} in the same genre"


def features(gender, age, occupation, majority_gender):
    """Return a user's demographic feature vector, or None if the attributes can't be encoded."""
    if gender not in ("F", "M") or age is None or occupation not in range(21):
        return None
    return np.array(
        [age, gender == majority_gender, *(occupation == code for code in range(20))],
        dtype=float,
    )
