"""Compressed token id storage: a single stream ordered by document id and split into independent rANS blocks.

    <folder>/blocks/*.parquet   one row per block: offset, document ids and lengths, and encoded bytes
    <folder>/manifest.json      the shared frequency table and each partition's offset in the stream

Parquet is only a container, used to get Spark's safe commits on any file system. Documents never span blocks,
so any task can decode any block and reads need no shuffle. The manifest is written last.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.batches import (
    SLICE_SIZE,
    build_binary_array,
    build_list_array,
    get_data_bytes,
    slices_by_size,
    offsets_from_sizes,
    get_offsets,
    chunked_udf,
)
from reelrank.llm.rans import (
    MAX_ID,
    RansCodec,
    CorruptBlockError,
    normalise_frequencies,
)
from reelrank.llm.running_totals import partition_offset, compute_partition_offsets
from reelrank.llm.tokenizing import checksums
from reelrank.sources import filesystem
from reelrank.sources.scratch import materialize, scratch_scope

FORMAT = "rans-blocks/1"
BLOCK_SCHEMA = "part int, start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"

# Blocks are large and already compressed, so keep row groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class BlockLayout:
    """Block limits: ``block_tokens`` tokens (or one longer document) and ``lanes`` interleaved rANS coders."""

    block_tokens: int = 2**20
    lanes: int = 512
    checkpoint_tokens: int = 2**18

    def __post_init__(self) -> None:
        if min(self.block_tokens, self.lanes, self.checkpoint_tokens) < 1:
            raise ValueError(
                "block_tokens, lanes and checkpoint_tokens must be positive"
            )


def write_token_files(
    documents: DataFrame,
    folder: str,
    id_column: str = "doc_id",
    ids_column: str = "ids",
    layout: BlockLayout = BlockLayout(),
) -> None:
    """Write the token ids of all documents to a new folder, in ascending order of integer document id.

    A null or empty list is written as a document with no tokens. Null document ids sort last. Rows with duplicate
    ids are all written, ordered deterministically by their tokens. A token id that is null, negative or above
    ``MAX_ID`` raises an error. Other columns are ignored, and empty input produces a readable, empty dataset.
    """
    spark = documents.sparkSession
    packed = chunked_udf(lambda: _pack_token_ids, "binary")(
        F.col(ids_column).cast("array<int>")
    )
    packed_docs = documents.select(F.col(id_column).cast("bigint"), packed).toDF(
        "doc_id", "packed"
    )
    with scratch_scope(spark):
        staged = materialize(
            packed_docs.withColumn("origin", F.spark_partition_id()), compression="zstd"
        )
        frequencies = normalise_frequencies(_count_token_ids(staged))

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec, start = None, 0
            for batch in batches:
                codec = codec or RansCodec(frequencies)
                lengths = _token_counts(batch["packed"])
                for chunk in slices_by_size(lengths, layout.block_tokens):
                    ids = _unpack_token_ids(batch["packed"][chunk])
                    offsets = [0, chunk.stop - chunk.start]
                    doc_columns = build_list_array(
                        batch["doc_id"][chunk], offsets
                    ), build_list_array(lengths[chunk], offsets)
                    block = codec.encode(ids, layout.lanes, layout.checkpoint_tokens)
                    names = ["part", "start", "n_tokens", "doc_ids", "lengths", "block"]
                    yield pa.record_batch(
                        [batch["part"][:1], [start], [len(ids)], *doc_columns, [block]],
                        names=names,
                    )
                    start += len(ids)

        # The source partition id breaks ties, so range partitioning can split large runs of duplicate rows.
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("packed"), "origin"]
        sorted_docs = staged.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        blocks = sorted_docs.withColumn("part", F.spark_partition_id()).mapInArrow(
            encode_partition, BLOCK_SCHEMA
        )
        blocks.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/blocks")

    written_blocks = _read_blocks(spark, folder)
    manifest = {
        "format": FORMAT,
        "n_blocks": written_blocks.count(),
        "part_starts": compute_partition_offsets(written_blocks, "n_tokens"),
        "frequencies": frequencies.tolist(),
    }
    filesystem.create_text(spark, f"{folder}/manifest.json", json.dumps(manifest))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (stream offset), ``n_tokens``, ``ids`` and ``ids_crc32``.

    Missing or corrupt blocks raise an error.
    """
    manifest = json.loads(filesystem.read_text(spark, f"{folder}/manifest.json"))
    if manifest["format"] != FORMAT:
        raise ValueError(
            f"{folder} is in the format {manifest['format']}, not {FORMAT}"
        )
    blocks = _read_blocks(spark, folder)
    frequencies = np.array(manifest["frequencies"])
    if blocks.count() != manifest["n_blocks"]:
        raise CorruptBlockError(
            f"{folder} doesn't hold the {manifest['n_blocks']} blocks that were written"
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RansCodec(frequencies)
        for batch in batches:
            for start, doc_ids, lengths, block in zip(*batch.columns, strict=True):
                ids = codec.decode(block.as_py())
                offsets = offsets_from_sizes(lengths.values.to_numpy())
                if offsets[-1] != len(ids):
                    raise CorruptBlockError(
                        "the lengths of the block's documents don't add up to its tokens"
                    )
                doc_columns = [
                    doc_ids.values,
                    start.as_py() + offsets[:-1],
                    lengths.values,
                ]
                names = ["doc_id", "start", "n_tokens", "ids", "ids_crc32"]
                yield pa.record_batch(
                    [
                        *doc_columns,
                        build_list_array(ids, offsets),
                        checksums(ids, offsets),
                    ],
                    names=names,
                )

    with_global_offsets = blocks.withColumn(
        "start", F.col("start") + partition_offset(manifest["part_starts"])
    )
    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids array<int>, ids_crc32 bigint"
    )
    return with_global_offsets.select(
        "start", "doc_ids", "lengths", "block"
    ).mapInArrow(decode_partition, schema)


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")


def _pack_token_ids(lists: pa.Array) -> pa.Array:
    """Pack each list as 16-bit words: a header with the words per id (1 if all ids fit, else 2), then the ids."""
    flat = lists.flatten()
    ids = flat.fill_null(-1).to_numpy()
    if not 0 <= ids.min(initial=0) <= ids.max(initial=0) <= MAX_ID:
        raise ValueError(f"token ids must be between 0 and {MAX_ID}")
    words_per_id = 1 if ids.max(initial=0) < 2**16 else 2
    offsets = words_per_id * get_offsets(lists)
    words = np.insert(
        ids.astype(f"<u{2 * words_per_id}").view("<u2"), offsets[:-1], words_per_id
    )
    return build_binary_array(words, 2 * (offsets + np.arange(len(offsets))))


def _token_counts(packed: pa.Array) -> np.ndarray:
    offsets = get_offsets(packed)
    return (np.diff(offsets) // 2 - 1) // get_data_bytes(packed)[offsets[:-1]]


def _unpack_token_ids(packed: pa.Array) -> np.ndarray:
    return np.concatenate(
        [np.frombuffer(row, f"<u{2 * row[0]}", offset=2) for row in packed.to_pylist()]
    )


def _count_token_ids(staged: DataFrame) -> np.ndarray:
    """Count each token id across all documents. ``MAX_ID`` bounds the number of counts collected to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for chunk in slices_by_size(_token_counts(batch["packed"]), SLICE_SIZE):
                counts = np.bincount(
                    _unpack_token_ids(batch["packed"][chunk]), minlength=len(totals)
                )
                counts[: len(totals)] += totals
                totals = counts
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], names=["id", "n"]
        )

    partial_counts = staged.select("packed").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    ids, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("id").sum("n").toArrow().columns
    )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts
