"""Tests for text and embedding near-duplicate detection and connected components, using all-pairs references."""

import re

import numpy as np
import pytest
import xxhash

from reelrank.llm import jobs
from reelrank.llm.components import connected_components
from reelrank.llm.embedding_dedup import (
    EmbeddingDedupSettings,
    find_near_duplicate_vectors,
)
from reelrank.llm.quantisation import fit_quantiser, learn_rotation
from reelrank.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    group_fingerprints,
)
from reelrank.llm.spread import group_into_blocks
from reelrank.llm.vectors import normalise_rows
from reelrank.sources.scratch import create_local_df
from tests.llm.corpora import input_rows, min_component_ids
from tests.support import assert_same_rows, session_settings, to_tuples

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def within_hamming_distance(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def reference_vector_groups(rows, dimension):
    ids = [vec_id for vec_id, _ in rows]
    vectors = [
        vector if vector and len(vector) == dimension else [0] * dimension
        for _, vector in rows
    ]
    matrix = np.array(vectors, float).reshape(-1, dimension)
    with np.errstate(invalid="ignore"):
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
            len(ids), dtype=bool
        )
    results = zip(
        ids, adjacency.sum(axis=1).tolist(), min_component_ids(ids, adjacency)
    )
    return [
        (vec_id, degree, root, vec_id is not None and vec_id == root)
        for vec_id, degree, root in results
    ]


def test_text_groups_match_brute_force(spark, corpus):
    documents = input_rows(corpus, "documents", "doc_id", "text")
    ids = [doc_id for doc_id, _ in documents]
    fingerprints = [reference_simhash(text) for _, text in documents]
    expected = zip(
        ids,
        (f"{bits:016x}" for bits in fingerprints),
        min_component_ids(ids, within_hamming_distance(fingerprints, 3)),
    )
    assert_same_rows(
        to_tuples(jobs.group_near_duplicates(spark, corpus)), list(expected)
    )


@pytest.mark.parametrize("distance, segments", [(3, 2), (7, 3)])
def test_fingerprint_grouping_handles_skewed_buckets_and_transitive_matches(
    spark, distance, segments
):
    rng = np.random.default_rng(0)
    fingerprints = [0, 2**64 - 1, 0x8F3A_55C1_0000_9B27]
    for _ in range(900):
        flipped_bits = rng.choice(
            64, rng.integers(0, distance + 3), replace=False
        ).tolist()
        base = fingerprints[
            rng.integers(len(fingerprints) if rng.random() < 0.6 else 3)
        ]
        fingerprints.append(base ^ sum(1 << bit for bit in flipped_bits))
    ids = rng.permutation(len(fingerprints)).tolist()
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = create_local_df(spark, list(zip(ids, signed)), "id bigint, node bigint")
    with session_settings(spark, NO_BROADCASTS):
        actual = to_tuples(
            group_fingerprints(df, SimHashSettings(3, distance, segments, block_rows=8))
        )
    assert_same_rows(
        actual,
        list(
            zip(
                ids,
                signed,
                min_component_ids(ids, within_hamming_distance(fingerprints, distance)),
            )
        ),
    )


def test_dedup_keeps_one_complete_row_per_group(spark, odd_corpus):
    documents_df = jobs.read_corpus_table(spark, odd_corpus, "documents")
    rows = sorted(to_tuples(documents_df), key=lambda row: (row[0] is None, row[0]))
    first_indices = min_component_ids(
        range(len(rows)),
        within_hamming_distance([reference_simhash(row[1]) for row in rows], 3),
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        to_tuples(deduplicated_df), [rows[index] for index in set(first_indices)]
    )


def test_connected_components_of_chain_and_star_graphs_across_small_tasks(spark):
    chain = [(node, node + 1) for node in range(-40, 40)]
    star = [(1000, node) for node in range(100, 180)]
    edges = [*chain, *star, *star, (5000, 5000)]
    roots_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), edges_per_task=30
    )
    expected = [(node, -40) for node in range(-40, 41)] + [
        (node, 100) for node in [*range(100, 180), 1000]
    ]
    assert sorted(to_tuples(roots_df)) == expected


def test_skewed_bucket_is_split_into_small_blocks(spark):
    entries_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 10) AS key", "id AS node"
    )
    sizes = [
        len(block.members)
        for block in group_into_blocks(entries_df, block_rows=100).collect()
    ]
    assert sum(sizes) == 30_000 and max(sizes) < 150


def test_vector_groups_match_brute_force(spark, corpus):
    rows = input_rows(corpus, "embeddings", "vec_id", "embedding")
    expected = reference_vector_groups(rows, len(rows[0][1]) if rows else 1)
    assert_same_rows(to_tuples(jobs.dedup_embeddings(spark, corpus)), expected)


def test_edges_are_counted_once_in_large_exact_and_near_duplicate_groups(spark):
    rng = np.random.default_rng(1)
    centroid, duplicate = rng.normal(size=(2, 48))
    vectors = [
        *(centroid + 0.1 * rng.normal(size=(300, 48))),
        *[duplicate] * 300,
        duplicate * 3,
        *rng.normal(size=(300, 48)),
    ]
    rows = [
        (vec_id, vector.tolist())
        for vec_id, vector in zip(rng.permutation(len(vectors)).tolist(), vectors)
    ]
    df = create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    with session_settings(spark, NO_BROADCASTS):
        actual = to_tuples(
            find_near_duplicate_vectors(
                df, settings=EmbeddingDedupSettings(block_rows=64)
            )
        )
    assert_same_rows(actual, reference_vector_groups(rows, 48))


@pytest.mark.parametrize("dimension, offset", [(64, 0.0), (200, 1.0), (8, 0.0)])
def test_matches_pairs_just_above_cosine_threshold_but_not_below(
    spark, dimension, offset
):
    rng = np.random.default_rng(2)
    bases = normalise_rows(offset + rng.normal(size=(600, dimension)))
    orthogonal = rng.normal(size=(600, dimension))
    orthogonal = normalise_rows(
        orthogonal - (orthogonal * bases).sum(axis=1, keepdims=True) * bases
    )
    cosines = np.tile([0.9001, 0.8999], 300)[:, None]
    rows = list(
        enumerate(
            np.vstack(
                [bases, cosines * bases + np.sqrt(1 - cosines**2) * orthogonal]
            ).tolist()
        )
    )
    actual = sorted(
        to_tuples(
            find_near_duplicate_vectors(
                create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
            )
        )
    )
    n_actual, n_expected = (
        np.array([row[1] for row in groups])
        for groups in (actual, reference_vector_groups(rows, dimension))
    )
    assert (
        n_actual <= n_expected
    ).all() and n_actual.sum() >= 0.99 * n_expected.sum() >= 590


def test_learned_rotation_reduces_quantisation_error_and_keeps_bits_balanced():
    rng = np.random.default_rng(3)
    unit_vectors = normalise_rows(
        rng.normal(size=(2000, 64)) * np.linspace(0.3, 2, 64) + 0.3
    )
    centred = unit_vectors - unit_vectors.mean(axis=0)
    initial, learned = (
        learn_rotation(centred, 64, steps, np.random.default_rng(0))
        for steps in (0, 20)
    )
    assert np.allclose(learned @ learned.T, np.eye(64))
    assert np.abs(centred @ learned).sum() > 1.02 * np.abs(centred @ initial).sum()
    bits = np.unpackbits(
        fit_quantiser(unit_vectors, len(unit_vectors), 0.9, 0.001, 20, 0).codes(
            unit_vectors
        ),
        axis=1,
    )
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.06
