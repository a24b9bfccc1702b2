"""Near-duplicate embedding detection with learned binary codes, multi-index hashing and exact cosine reranking.

Identical vectors are deduplicated before the search. The hash tables hold only codes; a vector is joined back
only for tiles where its code has a candidate match by Hamming distance. Each pair is assigned to the first table
in which it shares a key, so links can be counted per tile without materializing the full list of pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.matrices import to_list_array
from reelrank.llm.batches import build_binary_array, get_data_bytes, chunked_udf
from reelrank.llm.components import local_components, with_component_ids
from reelrank.llm.quantisation import Quantiser, fit_quantiser
from reelrank.llm.spread import (
    join_block_members,
    group_into_blocks,
    salted_lookup_join,
    repartition_for_compute,
)
from reelrank.llm.vectors import (
    bounded_sample,
    select_embeddings,
    is_valid_vector,
    vectors_to_matrix,
    normalise_rows,
    infer_dimension,
)
from reelrank.sources.scratch import materialize

_TILE_COLUMNS = ["key", "block", "other_block"]


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """Settings for linking vectors whose cosine similarity is at least ``min_cosine``.

    ``miss_rate`` is the approximate false negative rate at that threshold; it is far lower for more similar pairs.
    The rotations are learned from at most ``sample_size`` distinct vectors, but all vectors are indexed.
    """

    min_cosine: float = 0.9
    miss_rate: float = 0.001
    sample_size: int = 4096
    iterations: int = 20
    block_rows: int = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0.7 <= self.min_cosine < 1:
            raise ValueError(
                "min_cosine must be from 0.7, where hash tables start to prune, to below 1"
            )
        if not 0 < self.miss_rate < 1 or min(self.sample_size, self.block_rows) < 1:
            raise ValueError(
                "miss_rate must be between 0 and 1, and sample_size and block_rows positive"
            )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: EmbeddingDedupSettings = EmbeddingDedupSettings(),
) -> DataFrame:
    """Group near-duplicate vectors, returning the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest id in the connected
    component, and ``kept`` flags the row with that id. Pairs below ``min_cosine`` are never linked. A vector has
    no links if it is null, zero, differs from the inferred dimension, or has a null or non-finite component.
    Duplicate rows link to each other and get the same result. A null id never counts as the smallest and is never
    kept. Other columns are ignored, and empty input returns an empty result.
    """
    rows = select_embeddings(embeddings, id_column, vector_column)
    dimension = infer_dimension(rows)
    digest = F.struct(
        F.xxhash64("vector").alias("low"), F.xxhash64(F.lit(1), "vector").alias("high")
    )
    valid_rows = rows.filter(is_valid_vector(dimension)).withColumn("digest", digest)
    deduplicated = valid_rows.groupBy("digest").agg(
        F.first("vector").alias("vector"),
        F.count("*").alias("n_copies"),
        F.min("id").alias("first_id"),
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    n_distinct = nodes.count()
    sample = vectors_to_matrix(
        bounded_sample(nodes, "digest", n_distinct, settings.sample_size)["vector"],
        dimension,
    )
    quantiser = fit_quantiser(
        normalise_rows(sample),
        n_distinct,
        settings.min_cosine,
        settings.miss_rate,
        settings.iterations,
        settings.seed,
    )
    tile_components = materialize(
        _rerank(
            _retrieve_candidates(nodes, quantiser, settings),
            nodes,
            quantiser,
            settings.min_cosine,
        )
    )

    degrees = tile_components.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = with_component_ids(
        nodes.drop("vector"), tile_components.select("node", "root")
    ).join(degrees, "node", "left")
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1
    id_digests = materialize(
        valid_rows.select("id", "digest", F.spark_partition_id().alias("origin"))
    )
    valid_results = salted_lookup_join(
        id_digests, labelled, "digest", F.struct("id", "origin")
    ).select("id", n_links, "component_id")
    invalid_results = rows.filter(~is_valid_vector(dimension)).select(
        "id", F.lit(0), F.col("id").alias("component_id")
    )
    is_canonical = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
    return (
        valid_results.union(invalid_results)
        .withColumn("kept", is_canonical)
        .toDF(id_column, "n_links", "component_id", "kept")
    )


def _encode_vector(vector_column: str, quantiser: Quantiser) -> Column:
    """Encode a vector as its full binary ``code`` and its bucket ``keys``, each prefixed with its hash table index."""

    def encode(vectors: pa.Array) -> pa.Array:
        codes = quantiser.codes(
            normalise_rows(vectors_to_matrix(vectors, len(quantiser.centre)))
        )
        packed = build_binary_array(codes, np.arange(len(codes) + 1) * codes[0].nbytes)
        keys = to_list_array(codes + (np.arange(quantiser.n_tables) << 32))
        return pa.StructArray.from_arrays([packed, keys], ["code", "keys"])

    return chunked_udf(
        lambda: encode, "code binary, keys array<bigint>", slice_size=2**18
    )(vector_column)


def _unpack_codes(packed: pa.Array, quantiser: Quantiser) -> np.ndarray:
    return (
        get_data_bytes(packed)
        .copy()
        .view(quantiser.key_type)
        .reshape(-1, quantiser.n_tables)
    )


def _retrieve_candidates(
    vectors: DataFrame, quantiser: Quantiser, settings: EmbeddingDedupSettings
) -> DataFrame:
    """For each tile (pair of blocks) in each bucket, return the nodes on either side that have a candidate match."""
    codes = materialize(
        vectors.select(
            "node", _encode_vector("vector", quantiser).alias("coded")
        ).select("node", "coded.*")
    )
    blocks = group_into_blocks(
        codes.select(F.explode("keys").alias("key"), "node", "code"),
        settings.block_rows,
    )
    split_buckets = materialize(blocks.filter(F.col("n_blocks") > 1))
    preceding_blocks = F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias(
        "other_block"
    )
    block_pairs = split_buckets.filter(F.col("block") > 0).select(
        "key", "block", F.col("key").alias("other_key"), preceding_blocks
    )
    cross_block_tiles = join_block_members(block_pairs, split_buckets).select(
        *_TILE_COLUMNS, "members", "other_members"
    )
    same_block_tiles = blocks.filter(F.size("members") > 1).select(
        "key", "block", "block", "members", "members"
    )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            left_candidates = []
            right_candidates = []
            for row, key in enumerate(batch["key"].to_pylist()):
                sides = batch["members"][row].values, batch["other_members"][row].values
                is_candidate = quantiser.candidates(
                    *(_unpack_codes(side.field("code"), quantiser) for side in sides),
                    key >> 32
                )
                if batch["block"][row] == batch["other_block"][row]:
                    is_candidate &= np.less.outer(
                        *(side.field("node").to_numpy() for side in sides)
                    )
                if is_candidate.any():
                    rows.append(row)
                    left_candidates.append(sides[0].filter(is_candidate.any(axis=1)))
                    right_candidates.append(sides[1].filter(is_candidate.any(axis=0)))
            for is_other, members in enumerate(
                [left_candidates, right_candidates] if rows else []
            ):
                tiles = batch.select(_TILE_COLUMNS).take(
                    np.repeat(rows, [len(side) for side in members])
                )
                columns = [
                    *tiles.columns,
                    np.full(len(tiles), bool(is_other)),
                    *pa.concat_arrays(members).flatten(),
                ]
                yield pa.record_batch(
                    columns, names=[*_TILE_COLUMNS, "is_other", "node", "code"]
                )

    schema = "key bigint, block int, other_block int, is_other boolean, node bigint, code binary"
    return cross_block_tiles.union(same_block_tiles).mapInArrow(
        filter_candidates, schema
    )


def _rerank(
    candidates: DataFrame, vectors: DataFrame, quantiser: Quantiser, min_cosine: float
) -> DataFrame:
    """Verify candidates by exact cosine and return each linked node's component root and link count per tile."""

    def rerank_tile(tile: pa.Table) -> pa.Table:
        sides = tile.filter(pc.invert(tile["is_other"])), tile.filter(tile["is_other"])
        left_nodes, right_nodes = (side["node"].to_numpy() for side in sides)
        left_vectors, right_vectors = (
            normalise_rows(vectors_to_matrix(side["vector"], len(quantiser.centre)))
            for side in sides
        )
        codes = (
            _unpack_codes(side["code"].combine_chunks(), quantiser) for side in sides
        )
        adjacency = quantiser.candidates(*codes, tile["key"][0].as_py() >> 32) & (
            left_vectors @ right_vectors.T >= min_cosine
        )
        if tile["block"][0] == tile["other_block"][0]:
            adjacency &= np.less.outer(left_nodes, right_nodes)

        rows, columns = adjacency.nonzero()
        linked_nodes, roots = local_components(left_nodes[rows], right_nodes[columns])
        tile_nodes = np.concatenate([left_nodes, right_nodes])
        counts = np.concatenate(
            [
                adjacency @ sides[1]["n_copies"].to_numpy(),
                sides[0]["n_copies"].to_numpy() @ adjacency,
            ]
        )
        n_links = np.zeros(len(linked_nodes), np.int64)
        np.add.at(
            n_links,
            np.searchsorted(linked_nodes, tile_nodes[counts > 0]),
            counts[counts > 0],
        )
        return pa.table({"node": linked_nodes, "root": roots, "n_links": n_links})

    with_vectors = candidates.join(vectors.select("node", "vector", "n_copies"), "node")
    schema = "node bigint, root bigint, n_links bigint"
    return (
        repartition_for_compute(with_vectors, *_TILE_COLUMNS)
        .groupBy(*_TILE_COLUMNS)
        .applyInArrow(rerank_tile, schema)
    )
