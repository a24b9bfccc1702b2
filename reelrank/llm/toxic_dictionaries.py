"""Discriminative training of zstandard dictionaries for toxic and ordinary (non-toxic) text.

Toxic documents consist mostly of ordinary words. Dictionaries built from each class's most frequent words
therefore differ mainly by sampling noise, which masks the few informative words. Instead, the ordinary dictionary
contains hard negatives: the ordinary words most similar to toxic ones. The toxic dictionary contains the same
hard negatives plus toxic markers, the words and stems that indicate toxic text. A window therefore compresses
better with the toxic dictionary only if it has toxic content.
"""

import math
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import (
    SLICE_SIZE,
    slices_by_size,
    offsets_from_sizes,
    get_offsets,
)
from reelrank.sources.scratch import materialize

N_FOLDS = 2
STEM_BYTES = (4, 5, 6)
MAX_ENTRY_LENGTH = 32
MAX_ENTRIES = 16384
MIN_LIFT = 20

# Matches are at least six bytes, so with two spaces around each word they cover at least four bytes of its prefix or suffix.
WORD_SEPARATOR = b"  "
MIN_MATCH_LENGTH = 6
# zstandard stores short inputs raw unless it can save a few bytes. This padding ensures every window is compressed.
TAIL_PADDING = bytes(24)

_ASCII_PUNCTUATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII punctuation, symbols and emoji.
_UNICODE_PUNCTUATION = re.compile(
    "[\x80-\xbf\u2000-\u2bff\u3000-\u303f\ufe00-\ufe6f\uff00-\uff0f\U0001f000-\U0001faff]"
)

_GROUPS = [
    f"{label}_{fold}" for fold in range(N_FOLDS) for label in ("ordinary", "toxic")
]


def split_words(text: str) -> list[bytes]:
    """Split text into lowercase words, dropping punctuation."""
    cleaned = text if text.isascii() else _UNICODE_PUNCTUATION.sub(" ", text)
    return cleaned.lower().encode().translate(_ASCII_PUNCTUATION_TABLE).split()


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of the toxic and ordinary dictionaries."""

    toxic: bytes
    ordinary: bytes

    def measurer(self, window_words: int) -> Callable[[str], np.ndarray]:
        """Return a function computing each window's gain: bytes saved by the toxic dictionary over the ordinary one."""
        compress_ordinary = _build_compressor(self.ordinary).compress
        compress_toxic = _build_compressor(self.toxic).compress

        def compute_gains(text: str) -> np.ndarray:
            words = split_words(text)
            starts = range(0, len(words), window_words)
            windows = (
                WORD_SEPARATOR.join(
                    [b"", *words[start : start + window_words], TAIL_PADDING]
                )
                for start in starts
            )
            return np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ],
                np.int64,
            )

        return compute_gains


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=21,
        hash_log=16,
        chain_log=16,
        search_log=5,
        min_match=MIN_MATCH_LENGTH,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def count_entries(examples: DataFrame) -> DataFrame:
    """Compute frequency statistics for every word and stem, by ``toxic`` label and ``fold``.

    In addition to the document frequency, two 32-bit sketches track the distinct words before and after each
    entry. They distinguish words used by many authors from words repeated in duplicated text.
    """
    stat_columns = [
        f"{kind}_{group}" for kind in ("texts", "contexts") for group in _GROUPS
    ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_size(
                np.diff(get_offsets(batch["text"])), SLICE_SIZE
            ):
                group_ids = (
                    2 * batch["fold"][chunk].to_numpy()
                    + batch["toxic"][chunk].to_numpy()
                )
                yield pa.record_batch(
                    _count_words(batch["text"][chunk].to_pylist(), group_ids),
                    names=["entry", *stat_columns],
                )

    aggregations = [
        (F.sum if name.startswith("texts") else F.bit_or)(name).alias(name)
        for name in stat_columns
    ]
    schema = ", ".join(["entry binary", *(f"{name} bigint" for name in stat_columns)])
    words = materialize(
        examples.mapInArrow(count_partition, schema).groupBy("entry").agg(*aggregations)
    )
    prefixes = (
        F.when(F.length("entry") >= size, F.substring("entry", 1, size))
        for size in STEM_BYTES
    )
    stems = (
        words.withColumn("entry", F.explode(F.array_compact(F.array(*prefixes))))
        .groupBy("entry")
        .agg(*aggregations)
    )
    return words.withColumn("is_word", F.lit(True)).union(
        materialize(stems).withColumn("is_word", F.lit(False))
    )


def _count_words(
    texts: list[str], group_ids: np.ndarray
) -> list[pa.Array | np.ndarray]:
    words_by_text = [split_words(text) for text in texts]
    offsets = offsets_from_sizes([len(words) for words in words_by_text])
    dict_encoded = (
        pa.array(words_by_text, pa.list_(pa.binary())).flatten().dictionary_encode()
    )
    vocabulary = dict_encoded.dictionary
    word_ids = dict_encoded.indices.to_numpy().astype(np.int64)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))

    n_texts = np.zeros((len(_GROUPS), len(vocabulary)), np.int64)
    text_word_pairs = np.sort(text_ids << 32 | word_ids)
    text_word_pairs = text_word_pairs[np.diff(text_word_pairs, prepend=-1) > 0]
    np.add.at(
        n_texts, (group_ids[text_word_pairs >> 32], text_word_pairs & 0xFFFFFFFF), 1
    )

    word_bits = (
        1
        << np.fromiter(map(zlib.crc32, vocabulary.to_pylist()), np.int64)[word_ids] % 32
    )
    neighbour_bits = np.zeros(len(word_ids), np.int64)
    same_text = text_ids[1:] == text_ids[:-1]
    neighbour_bits[1:] |= word_bits[:-1] * same_text << 32
    neighbour_bits[:-1] |= word_bits[1:] * same_text
    context_sketches = np.zeros_like(n_texts)
    np.bitwise_or.at(context_sketches, (group_ids[text_ids], word_ids), neighbour_bits)
    return [vocabulary, *n_texts, *context_sketches]


def train_dictionaries(entries: DataFrame, folds: Sequence[int]) -> Dictionaries:
    """Train both dictionaries on the given folds. Markers and hard negatives are each capped at ``MAX_ENTRIES``."""
    use_counts = entries.select(
        "entry",
        "is_word",
        _independent_use_count("toxic", folds),
        _independent_use_count("ordinary", folds),
    )
    use_counts = use_counts.filter(F.length("entry") <= MAX_ENTRY_LENGTH)
    markers = _select_toxic_markers(use_counts)
    hard_negatives = _select_hard_negatives(use_counts, markers)
    # Put the hard negatives last in both dictionaries so that matches on them have the same offset and encoding cost.
    return Dictionaries(
        _build_dictionary_content(markers + hard_negatives),
        _build_dictionary_content(hard_negatives),
    )


def _build_dictionary_content(entries: list[bytes]) -> bytes:
    padding = b"\n" * 8
    return b"\n".join([padding, *entries, padding])


def _independent_use_count(label: str, folds: Sequence[int]) -> Column:
    """Estimate an entry's independent uses: its document frequency, capped if either side has few distinct neighbours."""
    n_texts = sum(F.col(f"texts_{label}_{fold}") for fold in folds)
    sketches = reduce(
        lambda left, right: left.bitwiseOR(right),
        (F.col(f"contexts_{label}_{fold}") for fold in folds),
    )
    bit_counts = (
        F.bit_count(shift(sketches, 32))
        for shift in (F.shiftleft, F.shiftrightunsigned)
    )
    # A saturated sketch imposes no cap. The scale factor accounts for common neighbours shared by independent texts.
    caps = (
        F.when(
            n_bits < 32, F.greatest(F.round(-64 * F.log1p(-n_bits / 32)) - 1, F.lit(1))
        )
        for n_bits in bit_counts
    )
    return F.least(n_texts, *caps).cast("bigint").alias(label)


def _select_toxic_markers(use_counts: DataFrame) -> list[bytes]:
    """Select statistically significant entries with a toxic-to-ordinary lift above ``MIN_LIFT``, strongest last."""
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    totals = (
        use_counts.filter("is_word")
        .agg(F.sum(toxic), F.sum(ordinary), F.count_if(toxic > 1))
        .first()
    )
    if not all(totals):
        return []
    total_toxic, total_ordinary, n_tested = totals

    def log_likelihood_term(count: Column, total: int) -> Column:
        expected = (toxic + ordinary) * (total / (total_toxic + total_ordinary))
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0)

    candidates = use_counts.filter(
        toxic / total_toxic > MIN_LIFT * ordinary / total_ordinary
    )
    candidates = candidates.withColumn(
        "evidence",
        log_likelihood_term(toxic, total_toxic)
        + log_likelihood_term(ordinary, total_ordinary),
    )
    significant = candidates.filter(F.col("evidence") > math.log(n_tested + 10))
    ranked = significant.orderBy(F.desc("evidence"), "entry", "is_word")
    return [
        WORD_SEPARATOR + row.entry + WORD_SEPARATOR * row.is_word
        for row in reversed(ranked.take(MAX_ENTRIES))
    ]


def _select_hard_negatives(use_counts: DataFrame, markers: list[bytes]) -> list[bytes]:
    """Select the most frequent ordinary word containing each matchable marker substring, most frequent last."""
    marker_set = set(markers)

    def iter_substrings(entry: bytes) -> Iterator[bytes]:
        for start in range(len(entry)):
            yield from (
                entry[start:end]
                for end in range(start + MIN_MATCH_LENGTH, len(entry) + 1)
            )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marker_substrings = {
            substring for marker in markers for substring in iter_substrings(marker)
        }
        best = {}
        for batch in batches:
            for word, count in zip(
                batch["entry"].to_pylist(), batch["ordinary"].to_pylist(), strict=True
            ):
                entry = WORD_SEPARATOR + word + WORD_SEPARATOR
                if marker_substrings.isdisjoint(
                    [
                        entry[start : start + MIN_MATCH_LENGTH]
                        for start in range(len(word))
                    ]
                ):
                    continue
                # Skip words containing a full marker, so a marker that occurs in ordinary text doesn't cancel its own gain.
                if marker_set.isdisjoint(
                    shared := marker_substrings.intersection(iter_substrings(entry))
                ):
                    best.update(
                        {
                            substring: max(
                                best.get(substring, (0, b"")), (count, entry)
                            )
                            for substring in shared
                        }
                    )
        rows = [
            {"part": substring, "count": count, "entry": entry}
            for substring, (count, entry) in best.items()
        ]
        yield from pa.Table.from_pylist(rows).to_batches()

    words = use_counts.filter(F.col("is_word") & (F.col("ordinary") > 0)).select(
        "entry", "ordinary"
    )
    candidates = words.mapInArrow(
        find_candidates, "part binary, count bigint, entry binary"
    )
    hard_negatives = (
        candidates.groupBy("part")
        .agg(F.max(F.struct("count", "entry")).alias("best"))
        .select("best.*")
        .distinct()
    )
    return [
        bytes(row.entry)
        for row in reversed(
            hard_negatives.orderBy(F.desc("count"), "entry").take(MAX_ENTRIES)
        )
    ]
