"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. For each bit, a binary naive Bayes classifier over hashed character
n-grams separates the languages with that bit set from the rest. Decoding is loss-weighted (Escalera, Pujol and
Radeva, 2008): each bit is weighted by its classifier's accuracy on the language's training texts, and the
codeword with the lowest weighted loss is predicted. Training texts are neither sampled nor truncated.
"""

import io
import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.matrices import to_list_array
from reelrank.llm.batches import (
    SLICE_SIZE,
    slices_by_size,
    offsets_from_sizes,
    get_offsets,
    chunked_udf,
)
from reelrank.llm.texts import sanitise_text
from reelrank.sources.scratch import create_local_df
from reelrank.sources.store import Version

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 17
CHARACTERS_PER_BATCH = 2**15
WEIGHT_SCALE = 256
SMOOTHING = 1e-6
MAX_MARGIN = 2.0

# Odd multipliers: one for the rolling hash, and one mixing constant per n-gram length.
_ROLLING_HASH_PRIME = np.uint32(0x01000193)
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


class NGrams:
    """Hashes the character 1- to 3-grams of lowercased texts into buckets. Non-letters are treated as spaces."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letters = np.where(
            np.strings.isalpha(code_points.view("U1")), code_points, 0
        )

    def stretches(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Yield the row slice, text start offsets, letters and buckets for each chunk of the concatenated texts.

        Chunks are bounded in size. N-grams made up only of spaces hash to bucket 0, which has zero weight.
        """
        padding = " " * (len(_HASH_MULTIPLIERS) - 1)
        padded = [padding + text.lower() for text in texts.to_pylist()]
        offsets = offsets_from_sizes([len(text) for text in padded])
        joined = "".join([*padded, padding])
        for start in range(0, offsets[-1], CHARACTERS_PER_BATCH):
            size = min(CHARACTERS_PER_BATCH, offsets[-1] - start)
            code_points = np.frombuffer(
                joined[start : start + size + len(padding)].encode("utf-32-le"), "<u4"
            )
            letters = self._letters.take(code_points)
            hashes = np.zeros(size, np.uint32)
            buckets = []
            for shift, multiplier in enumerate(_HASH_MULTIPLIERS):
                hashes = hashes * _ROLLING_HASH_PRIME + letters[shift : shift + size]
                buckets.append(hashes * multiplier >> (32 - BUCKET_BITS))
            rows = slice(
                np.searchsorted(offsets, start, side="right") - 1,
                np.searchsorted(offsets, start + size),
            )
            yield rows, np.maximum(offsets[rows] - start, 0), letters[:size], buckets


@dataclass(frozen=True)
class LanguageModel:
    """Holds the +1/-1 codewords, one linear classifier per bit, and each bit's reliability per language.

    ``weights`` are integers, so scores don't depend on how texts are batched. The matrix has one column per bit,
    plus a final column that is +1 for n-grams used by any known language and -1 otherwise.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    scales: np.ndarray
    reliabilities: np.ndarray

    def identify(
        self, documents: DataFrame, text_column: str = "text", min_score: float = 0.05
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``ambiguous`` columns, replacing any existing ones.

        The score is the relative reduction in loss from the second-best codeword to the best. Texts scoring below
        ``min_score`` are ambiguous. Ties, and texts whose n-grams are mostly out of vocabulary, get the first
        language in sort order with score 0. A single-language model scores 1. Null texts and texts without
        letters are labelled ``und``, score 0 and are ambiguous; so is every text if the model has no languages.
        Duplicate rows get the same score, and empty input returns an empty result.
        """

        def make_predictor() -> Callable[[pa.Array], pa.Array]:
            ngrams = NGrams()
            labels = pa.array([*self.languages, UNDETERMINED])

            def predict(texts: pa.Array) -> pa.Array:
                best, scores = self.decode(self.margins(texts, ngrams))
                return pa.StructArray.from_arrays(
                    [labels.take(best), pa.array(scores)], ["lang_pred", "score"]
                )

            return predict

        pred = chunked_udf(make_predictor, "lang_pred string, score double")(
            sanitise_text(text_column)
        )
        ambiguous = (pred["score"] < min_score) | (pred["score"] == 0)
        return documents.withColumns(
            {
                "lang_pred": pred["lang_pred"],
                "score": pred["score"],
                "ambiguous": ambiguous,
            }
        )

    def save(self, version: Version) -> None:
        arrays, buffer = asdict(self), io.BytesIO()
        version.notes["languages"] = arrays.pop("languages")
        np.savez_compressed(buffer, **arrays)
        version.write(
            "language_model",
            create_local_df(version.spark, [(buffer.getvalue(),)], "arrays binary"),
        )

    @classmethod
    def load(cls, version: Version) -> "LanguageModel":
        return cls(
            version.notes["languages"],
            **np.load(io.BytesIO(version.read("language_model").first().arrays)),
        )

    def margins(self, texts: pa.Array, ngrams: NGrams) -> np.ndarray:
        """Return each text's per-bit margins: typically +1 or -1, 0 if mostly out of vocabulary, NaN if no letters."""
        sums = np.zeros((len(texts), self.weights.shape[1]), np.int64)
        n_letters = np.zeros(len(texts))
        for rows, starts, letters, buckets in ngrams.stretches(texts):
            weights = sum(
                self.weights.take(bucket_ids, axis=0) for bucket_ids in buckets
            )
            sums[rows] += np.add.reduceat(weights, starts, dtype=np.int32)
            n_letters[rows] += np.add.reduceat(letters > 0, starts, dtype=np.int32)
        per_letter = sums / np.where(n_letters > 0, n_letters, np.nan)[:, None]
        return (
            (per_letter[:, :-1] - self.thresholds)
            / self.scales
            * (per_letter[:, -1:] > 0)
        )

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's nearest codeword index (``len(languages)`` if undetermined) and its score."""
        if not self.languages:
            return np.zeros(len(margins), np.int64), np.zeros(len(margins))
        clipped = np.nan_to_num(margins).clip(-MAX_MARGIN, MAX_MARGIN)
        by_language = zip(self.codewords, self.reliabilities, strict=True)
        losses = np.column_stack(
            [
                (np.exp(-clipped * bits) * weights).sum(axis=1)
                for bits, weights in by_language
            ]
        )
        losses = losses.round(12)
        ranked = np.sort(
            np.column_stack([losses, np.full(len(losses), np.inf)]), axis=1
        )
        valid = ~np.isnan(margins[:, 0])
        return np.where(valid, losses.argmin(axis=1), len(self.languages)), valid * (
            1 - ranked[:, 0] / ranked[:, 1]
        )


def fit_language_model(
    examples: DataFrame, text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Fit a model on all rows that have a label and at least one letter. Rows are not deduplicated.

    Collects at most ``MAX_LANGUAGES`` counts per hash bucket, and raises ``ValueError`` if there are more languages.
    """
    train_df = (
        examples.select(sanitise_text(text_column), F.col(label_column).cast("string"))
        .toDF("text", "label")
        .dropna()
    )
    labels = sorted(
        row.label for row in train_df.select("label").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(
            f"there are more than {MAX_LANGUAGES} languages in {label_column}"
        )
    counts = _count_ngrams(train_df, labels)
    has_letters = counts[:, 0] > 0
    model = _fit_classifiers(
        [label for label, keep in zip(labels, has_letters) if keep], counts[has_letters]
    )
    return (
        replace(model, reliabilities=_measure_reliabilities(model, train_df))
        if model.languages
        else model
    )


def filter_identified_languages(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score: float = 0.05,
) -> DataFrame:
    """Drop rows whose language is undetermined or ambiguous, preserving the input columns.

    A model with no languages can't classify, so it only drops texts without letters.
    """
    if not model.languages:
        return documents.filter(F.col(text_column).rlike(r"\p{L}"))
    nested = documents.select(
        F.struct("*").alias("row"), F.col(text_column).alias("text")
    )
    return (
        model.identify(nested, "text", min_score)
        .filter(~F.col("ambiguous"))
        .select("row.*")
    )


def make_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages, else pick the best random code (Allwein et al., 2000)."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 1))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(2 * (np.arange(n_languages)[:, None] % 2) - 1, n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _count_ngrams(train_df: DataFrame, labels: list[str]) -> np.ndarray:
    """Count n-grams per label and hash bucket. Bucket 0 holds the label's letter count instead."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, totals = NGrams(), {}
        for batch in batches:
            for rows in slices_by_size(np.diff(get_offsets(batch["text"])), SLICE_SIZE):
                for label in pc.unique(batch["label"][rows]):
                    total = totals.setdefault(
                        labels.index(label.as_py()), np.zeros(2**BUCKET_BITS, np.int64)
                    )
                    texts = batch["text"][rows].filter(
                        pc.equal(batch["label"][rows], label)
                    )
                    for _, _, letters, buckets in ngrams.stretches(texts):
                        total[1:] += np.bincount(
                            np.concatenate(buckets), minlength=len(total)
                        )[1:]
                        total[0] += np.count_nonzero(letters)
        for label_idx, total in totals.items():
            nonzero = np.flatnonzero(total)
            yield pa.record_batch(
                [nonzero + (label_idx << BUCKET_BITS), total[nonzero]],
                names=["cell", "n"],
            )

    aggregated = (
        train_df.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(labels), 2**BUCKET_BITS), np.int64)
    counts.flat[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return counts


def _fit_classifiers(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """Fit n-gram log odds for each bit, weighting the languages in a class equally regardless of sample size."""
    codewords = make_codewords(len(languages))
    ngram_rates = (counts / counts[:, :1]).astype(np.float32)
    ngram_rates[:, 0] = 0
    n_bits = codewords.shape[1]
    weights = np.zeros((2**BUCKET_BITS, n_bits + 1), np.int16)
    thresholds = np.zeros(n_bits)
    scales = np.ones(n_bits)
    weights[1:, -1] = np.where(
        ngram_rates[:, 1:].max(axis=0, initial=0) > SMOOTHING, 1, -1
    )
    for bit, is_set in enumerate(codewords.T > 0 if len(languages) > 1 else []):
        class_rates = ngram_rates[is_set].mean(axis=0), ngram_rates[~is_set].mean(
            axis=0
        )
        # Smooth with a fraction of the other class's rate to cap the influence of any single n-gram.
        floor = SMOOTHING + 0.01 * (class_rates[0] + class_rates[1])
        weights[:, bit] = np.round(
            WEIGHT_SCALE * np.log((class_rates[0] + floor) / (class_rates[1] + floor))
        )
        expected_scores = ngram_rates @ weights[:, bit]
        thresholds[bit] = (
            expected_scores[is_set].min() + expected_scores[~is_set].max()
        ) / 2
        scales[bit] = max(
            (expected_scores[is_set].mean() - expected_scores[~is_set].mean()) / 2, 1.0
        )
    return LanguageModel(
        languages,
        codewords,
        weights,
        thresholds,
        scales,
        np.full(codewords.shape, 1 / n_bits),
    )


def _measure_reliabilities(model: LanguageModel, train_df: DataFrame) -> np.ndarray:
    """Compute each classifier's accuracy per language, normalised to sum to one for each language."""

    def make_sign_predictor() -> Callable[[pa.Array], pa.Array]:
        ngrams = NGrams()
        return lambda texts: to_list_array(
            np.sign(np.nan_to_num(model.margins(texts, ngrams))).astype(np.int8)
        )

    signs = F.posexplode(
        chunked_udf(make_sign_predictor, "array<tinyint>")("text")
    ).alias("bit", "sign")
    predictions = train_df.filter(F.col("label").isin(model.languages)).select(
        "label", signs
    )
    n_correct = np.ones(model.codewords.shape)
    for label, bit, sign, count in (
        predictions.groupBy("label", "bit", "sign").count().collect()
    ):
        language_idx = model.languages.index(label)
        n_correct[language_idx, bit] += count * (
            sign == model.codewords[language_idx, bit]
        )
    return n_correct / n_correct.sum(axis=1, keepdims=True)
