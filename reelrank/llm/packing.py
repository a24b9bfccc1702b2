"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. Chunks are distributed across shards, and each shard is packed
in one streaming pass with a bounded number of open sequences (Csirik and Johnson, 2001). Chunks are processed in
waves, each sorted by descending length, so short chunks can fill the gaps left by long ones before bins close.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import (
    build_list_array,
    offsets_from_sizes,
    get_offsets,
    concatenate_ranges,
    chunked_udf,
)
from reelrank.llm.tokenizing import checksums
from reelrank.sources.scratch import materialize

WAVES_PER_SHARD = 8


class OpenBins:
    """Tracks up to ``max_open`` partly filled bins. Bit ``n`` of a bitset is set if any has exactly ``n`` free."""

    def __init__(self, capacity: int, max_open: int) -> None:
        self.capacity, self.max_open = capacity, max_open
        self.n_open = self.n_started = 0
        self._free_spaces = 0
        self._bins_by_space: defaultdict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting open bin, or a new bin, and return the bin id and offset.

        If this exceeds ``max_open``, the fullest bin is closed.
        """
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self.capacity, self.n_started
            self.n_started += 1
        if free_space > length:
            self._bins_by_space[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self.n_open += 1
        if self.n_open > self.max_open:
            self._take(_lowest_set_bit(self._free_spaces))
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_id = self._bins_by_space[free_space].pop()
        if not self._bins_by_space[free_space]:
            self._free_spaces ^= 1 << free_space
        self.n_open -= 1
        return bin_id


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def split_into_chunks(
    documents: DataFrame,
    capacity: int,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Split each document's token ids into chunks of ``capacity`` tokens; the last chunk may be shorter.

    Each output row has the document id, the chunk index ``piece``, its ``start`` offset in the document,
    ``length``, ``ids`` and ``ids_crc32``. Null or empty token lists produce no chunks. Null document ids and
    duplicate rows get no special handling. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def split_batch(token_lists: pa.Array) -> pa.Array:
        sizes = np.diff(get_offsets(token_lists))
        ids = token_lists.flatten().to_numpy()
        n_chunks = -(-sizes // capacity)
        starts = concatenate_ranges(0, n_chunks) * capacity
        lengths = np.minimum(np.repeat(sizes, n_chunks) - starts, capacity)
        offsets = offsets_from_sizes(lengths)
        spans = {
            "piece": (starts // capacity).astype(np.int32),
            "start": starts,
            "length": lengths,
        }
        chunks = pa.record_batch(
            {
                **spans,
                "ids": build_list_array(ids, offsets),
                "ids_crc32": checksums(ids, offsets),
            }
        )
        return build_list_array(chunks.to_struct_array(), offsets_from_sizes(n_chunks))

    # A scalar UDF can share a Python worker with an upstream tokenizer UDF that computes the ids.
    chunk_type = "struct<piece: int, start: bigint, length: bigint, ids: array<int>, ids_crc32: bigint>"
    chunks_column = chunked_udf(lambda: split_batch, f"array<{chunk_type}>")(
        F.col(ids_column).cast("array<int>")
    )
    chunked = documents.select(id_column, chunks_column).toDF("id", "pieces")
    return chunked.select(
        F.col("id").alias(id_column), F.inline_outer("pieces")
    ).filter(F.col("length") > 0)


def pack_chunks(chunks: DataFrame, capacity: int, max_open: int = 4096) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset``. Sequences fill contiguously from 0.

    Existing columns with those two names are replaced; all others are preserved. Raises ``ValueError`` if a
    length is null or not between 1 and ``capacity``. Duplicate rows are packed separately, and empty input
    returns an empty result. Assignment depends on each row's position in the input, so the same files produce
    the same packing.
    """
    if min(capacity, max_open) < 1:
        raise ValueError("capacity and max_open must be positive")
    chunks = chunks.drop("sequence_id", "offset")
    row_hash = F.xxhash64(F.monotonically_increasing_id())
    staged = materialize(
        chunks.select(
            F.struct("*").alias("row"),
            F.col("length").cast("bigint"),
            row_hash.alias("lot"),
        )
    )
    n_chunks, n_valid = staged.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_chunks:
        raise ValueError(
            f"{n_chunks - n_valid} lengths are null or not between 1 and {capacity}"
        )

    # Only the lengths are sent to Python. Each partition holds one shard, so bin state is scoped to that shard.
    @F.arrow_udf("number bigint, offset bigint")
    def assign_bins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bins = OpenBins(capacity, max_open)
        for lengths in batches:
            assignments = [bins.place(length) for length in lengths.to_pylist()]
            yield pa.array(
                assignments, pa.struct({"number": pa.int64(), "offset": pa.int64()})
            )

    n_waves = max(1, math.ceil(n_chunks / max_open))
    n_shards = math.ceil(n_waves / WAVES_PER_SHARD)
    wave = F.pmod("lot", F.lit(n_waves))
    sharded = staged.withColumn("shard", (wave % n_shards).cast("int")).repartitionById(
        n_shards, "shard"
    )
    # Each assignment depends on the preceding rows, so mark the UDF nondeterministic to prevent filter pushdown.
    ordered = sharded.sortWithinPartitions(wave, F.desc("length"), "lot")
    assigned = ordered.withColumn("place", assign_bins.asNondeterministic()("length"))
    sequence_id = F.shiftleft(F.col("shard").cast("bigint"), 32) + F.col("place.number")
    return assigned.select("row.*", sequence_id.alias("sequence_id"), "place.offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and chunk start ``offsets`` for attention masks."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(chunks["ids"]).alias("ids"), chunks["offset"].alias("offsets")
    )
