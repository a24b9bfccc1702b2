"""Near-duplicate text detection with SimHash, using multi-index hashing for exact Hamming distance search.

Each fingerprint is split into segments. Two fingerprints within distance ``d`` differ by at most ``d // segments``
bits in at least one segment, so probing a Hamming ball of that radius around each segment finds every match
(Norouzi, Punjani and Fleet, 2012). Fingerprints are deduplicated before the search, buckets are compared in
bounded blocks, and each task emits only the edges needed to preserve connectivity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import array_literal
from reelrank.llm.batches import (
    slices_by_size,
    get_offsets,
    concatenate_ranges,
    chunked_udf,
)
from reelrank.llm.components import EDGE_SCHEMA, local_components, with_component_ids
from reelrank.llm.spread import (
    join_block_members,
    group_into_blocks,
    salted_lookup_join,
)
from reelrank.llm.texts import sanitise_text
from reelrank.operators.ranking import top_k
from reelrank.sources.scratch import materialize

HASH_SEED = 42
HASHES_PER_BATCH = 2**15
PAIRS_PER_BATCH = 2**19


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. Texts match if their fingerprints differ by at most ``max_distance`` bits.

    ``shingle_words`` is the shingle size. ``segments`` and ``block_rows`` affect performance only. Two 32-bit
    segments keep buckets small for up to billions of texts; more segments reduce the probe radius, which helps
    at larger distances.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    block_rows: int = 512

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.block_rows) < 1 or not 2 <= self.segments <= 64:
            raise ValueError(
                "shingle_words and block_rows must be positive, and segments between 2 and 64"
            )
        if not 0 <= self.max_distance < 4 * self.segments:
            raise ValueError(
                "max_distance must be below four bits per segment; use more segments"
            )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts without words have a fingerprint of zero.
    """

    def hash_text(content: bytes) -> int:
        words = content.lower().split()
        shifted = (
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
            ),
            "<u8",
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + HASHES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        )

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_text, texts.to_pylist()), pa.int64())

    return chunked_udf(lambda: hash_batch, "bigint")(sanitise_text(text).cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null and empty texts are matched like any others. Duplicate rows and ids are preserved. The minimum ignores
    nulls, so ``component_id`` is null only if all ids in the component are null. Other columns are ignored, and
    empty input produces an empty result.
    """
    fingerprints = documents.select(
        id_column, fingerprint(text_column, settings.shingle_words)
    ).toDF("id", "node")
    return group_fingerprints(fingerprints, settings).toDF(
        id_column, "fingerprint", "component_id"
    )


def group_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with columns ``id`` and ``node`` (the fingerprint)."""
    fingerprints = materialize(
        fingerprints.withColumn("origin", F.spark_partition_id())
    )
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("id").alias("first_id")))
    components = with_component_ids(
        nodes, _build_spanning_edges(nodes.select("node"), settings)
    )
    return salted_lookup_join(
        fingerprints, components, "node", F.struct("id", "origin")
    ).select("id", "node", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last. Ties on id are broken by text hash, and exact duplicates are reduced to one row.
    """
    doc_id = F.col(id_column)
    key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_column).alias("text"),
    )
    groups = find_near_duplicate_groups(
        documents.select(key, text_column).toDF("key", "text"), "key", "text", settings
    )
    canonical_keys = (
        groups.filter(F.col("key") == F.col("component_id")).select("key").distinct()
    )
    # To shuffle the texts only once, both join keys must have exactly the same type. Avoid a semi join too, as
    # the optimizer would push it below the per-key deduplication.
    keyed = documents.select(
        key.cast(canonical_keys.schema["key"].dataType).alias("key"),
        F.struct("*").alias("row"),
    )
    return top_k(keyed, ["key"], ["key"], 1).join(canonical_keys, "key").select("row.*")


def _build_spanning_edges(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Build edges between distinct fingerprints that preserve the connected components of the full match graph."""
    bounds = [
        64 * segment // settings.segments for segment in range(settings.segments + 1)
    ]
    bucket_keys = [
        F.shiftrightunsigned("node", low).bitwiseAND(2 ** (high - low) - 1)
        + (segment << 32)
        for segment, (low, high) in enumerate(pairwise(bounds))
    ]
    entries = fingerprints.select(F.explode(F.array(*bucket_keys)).alias("key"), "node")
    blocks = materialize(group_into_blocks(entries, settings.block_rows))

    radius = settings.max_distance // settings.segments
    masks = array_literal(
        [_hamming_ball(high - low, radius) for low, high in pairwise(bounds)],
        "array<array<bigint>>",
    )
    block_masks = blocks.select(
        "key",
        "block",
        F.explode(F.get(masks, F.shiftright("key", 32).cast("int"))).alias("flip"),
    )
    probes = block_masks.select(
        "key", "block", F.col("key").bitwiseXOR(F.col("flip")).alias("other_key")
    )
    # Probe in one direction only, so each block pair is generated once.
    block_pairs = (
        probes.filter(F.col("other_key") <= F.col("key"))
        .join(
            blocks.select("key", "block").toDF("other_key", "other_block"), "other_key"
        )
        .filter(
            (F.col("other_key") < F.col("key"))
            | (F.col("other_block") < F.col("block"))
        )
    )
    inter_block = join_block_members(block_pairs, blocks).select(
        "members.node", "other_members.node"
    )
    intra_block = blocks.filter(F.size("members") > 1).select(
        "members.node", "members.node"
    )
    tiles = inter_block.toDF("left", "right").union(intra_block.toDF("left", "right"))
    return tiles.mapInArrow(
        lambda batches: _verify_candidates(batches, settings.max_distance), EDGE_SCHEMA
    )


def _hamming_ball(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit XOR masks with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    ]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Filter batches of candidate pairs by full Hamming distance and reduce the matches to node-to-root edges."""
    for batch in batches:
        left, right = (column.flatten().to_numpy() for column in batch.columns)
        left_sizes = np.diff(get_offsets(batch["left"]))
        right_offsets = get_offsets(batch["right"])
        starts = np.repeat(right_offsets[:-1], left_sizes)
        sizes = np.repeat(np.diff(right_offsets), left_sizes)
        for chunk in slices_by_size(sizes, PAIRS_PER_BATCH):
            src = np.repeat(left[chunk], sizes[chunk])
            dst = right[concatenate_ranges(starts[chunk], sizes[chunk])]
            is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            nodes, roots = local_components(src[is_match], dst[is_match])
            yield pa.record_batch(
                [nodes[nodes != roots], roots[nodes != roots]], names=["node", "root"]
            )
