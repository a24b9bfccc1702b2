"""Tests that chunked byte-level BPE matches tiktoken's encoding of whole texts."""

import base64

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from reelrank.llm import byte_bpe, jobs
from reelrank.llm.byte_bpe import (
    GPT2_PATTERN,
    decode_to_bytes,
    encode_texts,
    load_rank_file,
)
from reelrank.sources.scratch import create_local_df
from tests.llm.corpora import input_rows, sha256
from tests.support import assert_same_rows, to_tuples

# With this pattern, scans that start at misaligned digit offsets never resynchronise within a number.
DIGIT_GROUP_PATTERN = r" ?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    "l",
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "the",
    "1",
    "1234567",
    "!",
    "é",
    "映",
    "🙂",
    "a" * 60,
]
TEXTS = st.one_of(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
    st.text(max_size=60),
)


@pytest.fixture(scope="module")
def coders(tokenizer_dir):
    """Map each pattern to the encoder under test and tiktoken's reference encode function."""
    path = tokenizer_dir / jobs.BYTE_RANKS_FILE
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return {
        pattern: (
            load_rank_file(path, pattern),
            tiktoken.Encoding(
                "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            ).encode_ordinary,
        )
        for pattern in (GPT2_PATTERN, DIGIT_GROUP_PATTERN)
    }


def test_round_trip_matches_tiktoken(spark, corpus, coders):
    _, encode = coders[GPT2_PATTERN]
    texts = [
        (doc_id, text or "")
        for doc_id, text in input_rows(corpus, "documents", "doc_id", "text")
    ]
    encoded = [(doc_id, encode(text), text) for doc_id, text in texts]
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(to_tuples(jobs.byte_bpe_round_trip(spark, corpus)), expected)


def test_small_chunks_across_partitions_match_tiktoken(spark, odd_corpus, coders):
    bpe, encode = coders[GPT2_PATTERN]
    documents_df = jobs.read_corpus_table(spark, odd_corpus, "documents").repartition(2)
    expected = [
        (doc_id, encode(text or ""))
        for doc_id, text in input_rows(odd_corpus, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        to_tuples(encode_texts(documents_df, bpe, chunk_chars=31, overlap_chars=20)),
        expected,
    )


@pytest.mark.parametrize("pattern", [GPT2_PATTERN, DIGIT_GROUP_PATTERN])
def test_stitching_is_exact_for_any_chunk_boundary(coders, pattern, monkeypatch):
    monkeypatch.setattr(byte_bpe, "SLICE_SIZE", 30)
    bpe, encode = coders[pattern]

    @settings(max_examples=400, deadline=None, database=None)
    @given(TEXTS, st.integers(1, 20), st.integers(0, 25))
    def check(text, chunk_size, overlap):
        scans = [
            bpe.piece_lengths(text[start : start + chunk_size + overlap])
            for start in range(0, len(text), chunk_size)
        ]
        lengths = bpe.stitch(text, scans, chunk_size)
        assert lengths.tolist() == bpe.piece_lengths(text).tolist()
        assert bpe.encode_pieces(pa.array([text]), [lengths]).to_pylist() == [
            encode(text)
        ]

    check()


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark, coders):
    bpe, encode = coders[GPT2_PATTERN]
    ids = encode("映")
    df = create_local_df(spark, [(ids[:1],), (ids[1:],), (None,)], "ids array<int>")
    prefix, suffix, null_result = (
        row[0] for row in to_tuples(df.select(decode_to_bytes("ids", bpe)))
    )
    assert (prefix + suffix).decode() == "映" and suffix and null_result == b""
    with pytest.raises(PythonException, match="out of bounds"):
        create_local_df(spark, [([10**6],)], "ids array<int>").select(
            decode_to_bytes("ids", bpe)
        ).collect()
