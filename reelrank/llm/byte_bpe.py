"""Byte-level BPE: encode texts in overlapping chunks, and decode token ids losslessly to bytes.

Pre-tokenization is sequential, but a scan that starts at the wrong offset quickly resynchronises with the
correct one. Long texts are therefore split into overlapping chunks, pre-tokenized in separate tasks, and
stitched at the first boundary common to adjacent chunks. BPE merges are then applied to the pre-tokens. The
ids match tiktoken's output for the full text, regardless of chunk boundaries.
"""

import base64
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import (
    SLICE_SIZE,
    build_binary_array,
    build_list_array,
    get_data_bytes,
    concatenate_list_groups,
    slices_by_size,
    offsets_from_sizes,
    get_offsets,
    chunked_udf,
)
from reelrank.llm.pair_merging import MergeTable
from reelrank.llm.texts import sanitise_text

# Pre-tokenization pattern for GPT-2 family vocabularies.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A chunk boundary can truncate the last pre-token and change the one before it.
UNSTABLE_BOUNDARY_PIECES = 2


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary and its pre-tokenization pattern, which must match every character and not use lookbehind."""

    merges: MergeTable
    pattern: "regex.Pattern"
    newer_characters: re.Pattern

    def piece_lengths(self, text: str) -> np.ndarray:
        """Return the length of each pre-token in characters."""
        lengths = np.fromiter(
            map(len, self.pattern.findall(self._as_scanned(text))), np.int32
        )
        if lengths.sum() != len(text):
            raise ValueError(
                "the split pattern must match every character, and have no capturing groups"
            )
        return lengths

    def stitch(
        self, text: str, lengths_by_chunk: list[np.ndarray], chunk_chars: int
    ) -> np.ndarray:
        """Combine the pre-token lengths of overlapping chunks into those of the full text.

        A chunk's boundaries are valid from the first one that matches a confirmed boundary. If none matches, such
        as inside a pre-token longer than the overlap, the text is rescanned from the last confirmed boundary.
        """
        confirmed = [np.zeros(1, np.int64)]
        normalised_text = None
        for index, lengths in enumerate(lengths_by_chunk):
            is_last = index == len(lengths_by_chunk) - 1
            bounds = index * chunk_chars + offsets_from_sizes(
                lengths if is_last else lengths[:-UNSTABLE_BOUNDARY_PIECES]
            )
            if bounds[-1] <= confirmed[-1][-1]:
                continue
            common = np.intersect1d(
                confirmed[-1][confirmed[-1] >= bounds[0]],
                bounds[bounds <= confirmed[-1][-1]],
            )
            if len(common):
                confirmed[-1] = confirmed[-1][confirmed[-1] <= common[0]]
            else:
                normalised_text = normalised_text or self._as_scanned(text)
                confirmed.append(
                    np.fromiter(
                        self._scan_until(normalised_text, confirmed[-1][-1], bounds),
                        np.int64,
                    )
                )
            if bounds[-1] > confirmed[-1][-1]:
                confirmed.append(bounds[bounds > confirmed[-1][-1]])
        return np.diff(np.concatenate(confirmed))

    def encode_pieces(self, texts: pa.Array, lengths: list[np.ndarray]) -> pa.Array:
        """Encode texts to token ids given their pre-token lengths, applying BPE merges in bounded-size batches."""
        data = get_data_bytes(texts)
        all_lengths = np.concatenate(lengths)
        ids = [pa.array([], pa.list_(pa.int32()))]
        for batch_slice in slices_by_size(all_lengths, SLICE_SIZE):
            char_offsets = offsets_from_sizes(all_lengths[batch_slice])
            # A UTF-8 character has up to four bytes; all but the first are continuation bytes (10xxxxxx).
            lookahead = data[: 4 * char_offsets[-1]]
            byte_offsets = np.append(
                np.flatnonzero(lookahead & 0xC0 != 0x80), len(lookahead)
            )[char_offsets]
            ids.append(self.merges.encode(build_binary_array(lookahead, byte_offsets)))
            data = data[byte_offsets[-1] :]
        return concatenate_list_groups(
            pa.concat_arrays(ids), offsets_from_sizes([len(sizes) for sizes in lengths])
        )

    def _as_scanned(self, text: str) -> str:
        return (
            text
            if text.isascii()
            else self.newer_characters.sub("\N{REPLACEMENT CHARACTER}", text)
        )

    def _scan_until(self, text: str, start: int, bounds: np.ndarray) -> Iterator[int]:
        """Yield pre-token end offsets from ``start``, stopping after the first that is in or beyond ``bounds``."""
        stop_offsets = set(bounds.tolist())
        for match in self.pattern.finditer(text, int(start)):
            yield match.end()
            if match.end() in stop_offsets or match.end() > bounds[-1]:
                return


def load_rank_file(path: str, pattern: str = GPT2_PATTERN) -> ByteBpe:
    """Load a vocabulary with one base64 token and its rank per line. The file is only needed on the driver."""
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return ByteBpe(
        MergeTable.from_ranks(ranks), regex.compile(pattern), _newer_unicode_pattern()
    )


def encode_texts(
    documents: DataFrame,
    bpe: ByteBpe,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = 2**15,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return one row per document, with its id and the token ``ids`` of its full text, without special tokens.

    Null or empty text produces no tokens. Rows with null or duplicate ids, and duplicate rows, are all preserved.
    Other columns are ignored, and empty input gives empty output. Single-chunk texts are never shuffled.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError("chunk_chars must be positive, and overlap_chars not negative")

    def encode_short_texts(texts: pa.Array) -> pa.Array:
        return bpe.encode_pieces(
            texts, [bpe.piece_lengths(text) for text in texts.to_pylist()]
        )

    def split_texts(texts: pa.Array) -> pa.Array:
        size = chunk_chars + overlap_chars
        chunks = [
            [text[i : i + size] for i in range(0, len(text), chunk_chars)]
            for text in texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    def pretokenize(chunks: pa.Array) -> pa.Array:
        lengths = [bpe.piece_lengths(chunk) for chunk in chunks.to_pylist()]
        return build_list_array(
            np.concatenate(lengths),
            offsets_from_sizes([len(sizes) for sizes in lengths]),
        )

    def stitch_and_encode(chunks_by_text: pa.Array) -> pa.Array:
        texts, lengths = [], []
        for text_chunks in chunks_by_text:
            texts.append(
                "".join(
                    chunk[:chunk_chars]
                    for chunk in text_chunks.values.field("chunk").to_pylist()
                )
            )
            lengths_by_chunk = [
                sizes.values.to_numpy() for sizes in text_chunks.values.field("lengths")
            ]
            lengths.append(bpe.stitch(texts[-1], lengths_by_chunk, chunk_chars))
        return bpe.encode_pieces(pa.array(texts), lengths)

    texts_df = documents.select(id_column, sanitise_text(text_column)).toDF(
        "id", "text"
    )
    is_long = F.octet_length("text") > chunk_chars
    short_df = texts_df.filter(~is_long).select(
        "id", chunked_udf(lambda: encode_short_texts, "array<int>")("text")
    )

    # Key on a content hash, since ids may not be unique. Salt with the source partition id to avoid skew
    # from heavily duplicated rows.
    text_key = ["id", "digest", "origin"]
    keyed_df = texts_df.filter(is_long).withColumns(
        {"digest": F.sha2("text", 256), "origin": F.spark_partition_id()}
    )
    indexed_chunks = F.posexplode(
        chunked_udf(lambda: split_texts, "array<string>")("text")
    ).alias("number", "chunk")
    chunks_df = (
        keyed_df.select(*text_key, indexed_chunks)
        .groupBy(*text_key, "number", "chunk")
        .count()
    )
    pretokenized_df = chunks_df.withColumn(
        "lengths", chunked_udf(lambda: pretokenize, "array<int>")("chunk")
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("number", "chunk", "lengths")))
    grouped_df = (
        pretokenized_df.repartition(*text_key)
        .groupBy(*text_key, "count")
        .agg(sorted_chunks.alias("chunks"))
    )
    ids = chunked_udf(
        lambda: stitch_and_encode, "array<int>", SLICE_SIZE // chunk_chars
    )("chunks")
    long_df = grouped_df.withColumn("ids", ids).select(
        "id", "ids", F.explode(F.sequence(F.lit(1), "count"))
    )
    return short_df.union(long_df.select("id", "ids")).toDF(id_column, "ids")


def decode_to_bytes(ids: Column | str, bpe: ByteBpe) -> Column:
    """Decode token ids to concatenated bytes, which are valid UTF-8 only if the ids end on a character boundary.

    Null input decodes to empty bytes. An out-of-vocabulary id raises an error.
    """
    tokens = bpe.merges.tokens

    def decode(id_lists: pa.Array) -> pa.Array:
        token_bytes = tokens.take(id_lists.flatten())
        if token_bytes.null_count:
            raise IndexError("an id is null or not in the vocabulary")
        return build_binary_array(
            get_data_bytes(token_bytes), get_offsets(token_bytes)[get_offsets(id_lists)]
        )

    return chunked_udf(lambda: decode, "binary")(ids)


@cache
def _newer_unicode_pattern() -> re.Pattern:
    """Build a pattern for letters and digits recognised by ``regex`` but missing from tiktoken's older Unicode tables.

    These characters are pre-tokenized as symbols, so that both libraries split text identically.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    alphanumerics = "".join(
        regex.findall(
            r"[\p{L}\p{N}]+", code_points.tobytes().decode("utf-32-le", "ignore")
        )
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=r"[^\p{L}\p{N}]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    new_code_points = np.array(
        [
            ord(character)
            for character in bytes(probe.encode_ordinary(alphanumerics)).decode()
        ]
    )
    runs = np.split(new_code_points, np.flatnonzero(np.diff(new_code_points) > 1) + 1)
    char_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs if len(run))
    # The first character class lets the search skip Latin-1 text without testing each range.
    return re.compile(f"[^\\x00-\\xff](?<=[{char_ranges}])" if char_ranges else "(?!)")
