"""Tests for tokenisation, token files and sequence packing, using the tokenizers library and round trips."""

import math
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm import jobs, tokenizing
from reelrank.llm.packing import (
    OpenBins,
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
)
from reelrank.llm.rans import RansCodec, CorruptBlockError, normalise_frequencies
from reelrank.llm.token_files import BlockLayout, read_token_files, write_token_files
from reelrank.sources.scratch import create_local_df
from tests.llm.corpora import crc32, input_rows
from tests.support import assert_same_rows, session_settings, to_tuples

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\x85",
    "́",
    "̈́",
    "İ",
    "Σ",
    "'s",
    "The",
    "the",
    "1",
    ".",
    "<|endoftext|>",
    "각",
]


@pytest.mark.parametrize(
    "name, memory", [(jobs.WORD_TOKENIZER_FILE, 2000), ("byte_bpe_50k.json", 0)]
)
def test_encoder_matches_library_even_when_cache_is_full(
    tokenizer_dir, monkeypatch, name, memory
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", memory)
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    encoder = tokenizing.TextEncoder(tokenizer_json, end_id=2)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.one_of(
                st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
            ),
            min_size=1,
        )
    )
    def check(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    check()


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 6000),
    st.sampled_from([1, 2, 300, 70_000]),
    st.integers(1, 9),
    st.integers(50, 7000),
)
def test_rans_codec_round_trip(n_tokens, vocab_size, lanes, checkpoint_tokens):
    ids = np.random.default_rng(n_tokens).zipf(1.2, n_tokens) % vocab_size
    codec = RansCodec(normalise_frequencies(np.bincount(ids)))
    assert (
        codec.decode(codec.encode(ids, lanes, checkpoint_tokens)).tolist()
        == ids.tolist()
    )


def test_compressed_block_size_is_near_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.1, 2**20) % 50_000
    counts, layout = np.bincount(ids), BlockLayout()
    block = RansCodec(normalise_frequencies(counts)).encode(
        ids, layout.lanes, layout.checkpoint_tokens
    )
    assert 8 * len(block) < 1.02 * -np.log2(counts[ids] / len(ids)).sum()


def test_decode_rejects_corrupt_blocks_and_mismatched_frequency_table():
    ids = np.arange(200) % 7
    codec = RansCodec(normalise_frequencies(np.bincount(ids)))
    block = codec.encode(ids, 2, 64)
    # Simulate corruption by flipping one bit in each byte in turn, and by truncating the block.
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [*bit_flipped_blocks, block[:-1], b""]:
        with pytest.raises(CorruptBlockError):
            codec.decode(corrupt_block)
    with pytest.raises(CorruptBlockError, match="frequency table"):
        RansCodec(normalise_frequencies(np.arange(1, 8))).decode(block)


def test_token_stream_contains_all_documents_in_id_order(spark, corpus, library_ids):
    rows = sorted(
        jobs.export_token_stream(spark, corpus).collect(), key=lambda row: row.start
    )
    encoded = [
        (doc_id, [*library_ids(text), 2])
        for doc_id, text in input_rows(corpus, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, len(ids), crc32(ids)) for doc_id, ids in encoded]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows], expected
    )
    assert rows == sorted(
        rows, key=lambda row: math.inf if row.doc_id is None else row.doc_id
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


def test_partitioned_token_files_round_trip_and_missing_file_is_detected(
    spark, output_dir
):
    rng = np.random.default_rng(1)
    documents = [
        (doc_id, rng.integers(0, 300 * doc_id + 1, doc_id % 90).tolist())
        for doc_id in range(400)
    ]
    df = create_local_df(
        spark, [*documents, (400, None)], "doc_id bigint, ids array<int>"
    ).repartition(5)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            df, output_dir, layout=BlockLayout(block_tokens=80, checkpoint_tokens=30)
        )
    starts = [0, *accumulate(len(ids) for _, ids in documents)]
    expected = [
        (doc_id, start, ids)
        for (doc_id, ids), start in zip([*documents, (400, [])], starts)
    ]
    assert (
        sorted(
            to_tuples(
                read_token_files(spark, output_dir).select("doc_id", "start", "ids")
            )
        )
        == expected
    )

    files = sorted(Path(output_dir).glob("blocks/*.parquet"))
    stored_ids = [
        doc_id
        for file in files
        for block in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in block
    ]
    assert len(files) > 1 and stored_ids == list(range(401))
    files[1].unlink()
    with pytest.raises(CorruptBlockError, match="blocks that were written"):
        read_token_files(spark, output_dir)


def validate_and_group_sequences(packed_df, capacity):
    """Group chunks by sequence, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert (
            row.offset
            == sum(chunk.length for chunk in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return list(sequences.values())


def test_packs_all_chunks_with_near_optimal_sequence_count(spark, corpus, library_ids):
    sequences = validate_and_group_sequences(jobs.plan_sequences(spark, corpus), 2048)
    encoded = [
        (doc_id, [*library_ids(text), 0])
        for doc_id, text in input_rows(corpus, "documents", "doc_id", "text")
    ]
    expected = [
        (
            doc_id,
            chunk_index,
            start,
            len(ids[start : start + 2048]),
            crc32(ids[start : start + 2048]),
        )
        for doc_id, ids in encoded
        for chunk_index, start in enumerate(range(0, len(ids), 2048))
    ]
    assert_same_rows([row[:5] for chunks in sequences for row in chunks], expected)
    assert len(sequences) <= 1.01 * sum(chunk[3] for chunk in expected) / 2048 + 1


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_open_bins_match_reference_best_fit(lengths, max_open):
    bins, free_spaces, filled = OpenBins(20, max_open), [], defaultdict(int)
    for length in lengths:
        best_fit = min((space for space in free_spaces if space >= length), default=20)
        if best_fit < 20:
            free_spaces.remove(best_fit)
        free_spaces = sorted(filter(None, [*free_spaces, best_fit - length]))[
            -max_open:
        ]
        bin_id, offset = bins.place(length)
        assert offset == filled[bin_id] == 20 - best_fit and bins.n_open == len(
            free_spaces
        )
        filled[bin_id] += length


def test_packing_distributes_duplicates_across_shards_and_preserves_other_columns(
    spark,
):
    length_expr = "if(id % 3 = 0, 30, 1 + pmod(hash(id), 60)) AS length"
    packed_df = pack_chunks(
        spark.range(6000).selectExpr(length_expr, "'x' AS offset", "'y' AS shard"),
        100,
        max_open=128,
    )
    assert packed_df.columns == ["length", "shard", "sequence_id", "offset"]
    chunks = [
        chunk
        for sequence in validate_and_group_sequences(packed_df, 100)
        for chunk in sequence
    ]
    assert (
        len(chunks) == 6000
        and len({chunk.sequence_id >> 32 for chunk in chunks if chunk.length == 30})
        == 6
    )
    assert (
        len({chunk.sequence_id for chunk in chunks})
        < 1.04 * sum(chunk.length for chunk in chunks) / 100
    )

    # Downstream filters and aggregations must not change chunk placement.
    assert sorted(packed_df.filter("length < 9").collect()) == sorted(
        chunk for chunk in chunks if chunk.length < 9
    )
    counts_df = packed_df.groupBy("sequence_id").count().orderBy("sequence_id")
    assert dict(counts_df.collect()) == Counter(chunk.sequence_id for chunk in chunks)


def test_assembles_sequences_from_chunks(spark):
    documents = [
        (1, [1, 2, 3, 4, 5, 6, 7]),
        (2, [8]),
        (3, []),
        (4, None),
        (5, [9, 9, 9, 9]),
    ]
    chunks_df = split_into_chunks(
        create_local_df(spark, documents, "doc_id bigint, ids array<int>"), 4
    )
    sequences_df = assemble_sequences(pack_chunks(chunks_df, 4)).drop("sequence_id")
    assert sorted(to_tuples(sequences_df)) == [
        ([1, 2, 3, 4], [0]),
        ([5, 6, 7, 8], [0, 3]),
        ([9, 9, 9, 9], [0]),
    ]
    with pytest.raises(ValueError, match="not between 1 and 3"):
        pack_chunks(chunks_df, 3)
