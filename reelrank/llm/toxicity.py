"""Toxicity classification based on compression distance.

Each text window is compressed with both a toxic and an ordinary (non-toxic) zstandard dictionary. A window is
flagged as toxic if the toxic dictionary saves enough bytes, and logistic regression converts the window counts
to a probability. The threshold and coefficients are calibrated on out-of-fold counts for all training texts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.concurrency import run_concurrently
from reelrank.functions.matrices import to_list_array
from reelrank.llm.batches import chunked_udf
from reelrank.llm.texts import sanitise_text
from reelrank.llm.toxic_dictionaries import (
    N_FOLDS,
    Dictionaries,
    count_entries,
    train_dictionaries,
)
from reelrank.operators.skew import join_salted
from reelrank.sources.scratch import create_local_df, materialize, scratch_scope
from reelrank.sources.store import Version

GAIN_THRESHOLDS = (1, 2, 3, 4, 5, 6)
BROADCAST_LABELS = 1_000_000

# Under the prior, a text with no toxic windows is ordinary and a text with a few is toxic.
PRIOR_COEFFICIENTS = (-3.0, 3.0, 2.0, -0.3)
PRIOR_STRENGTH = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier that flags a window of ``window_words`` words if the toxic dictionary saves at least ``min_gain`` bytes."""

    dictionaries: Dictionaries
    window_words: int
    min_gain: int
    curve: tuple[float, ...]

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``n_windows``, ``n_toxic_windows`` and a ``score`` from 0 to 1, overwriting those columns if present.

        Texts are not truncated. All texts without a toxic window, including null and empty ones, get the same low
        score. Rows are scored independently, so duplicates get equal scores and empty input produces an empty result.
        """
        counts = _window_counts(
            text_column, self.dictionaries, self.window_words, [self.min_gain]
        )
        n_windows = counts["n_windows"]
        n_toxic = counts["n_toxic"][0]
        log_odds = sum(
            weight * feature
            for weight, feature in zip(
                self.curve, _calibration_features(n_toxic, n_windows), strict=True
            )
        )
        score = 1 / (1 + F.exp(-log_odds))
        return documents.withColumns(
            {"n_windows": n_windows, "n_toxic_windows": n_toxic, "score": score}
        )

    def save(self, version: Version) -> None:
        row = (
            self.dictionaries.toxic,
            self.dictionaries.ordinary,
            self.window_words,
            self.min_gain,
            self.curve,
        )
        schema = "toxic binary, ordinary binary, window_words int, min_gain int, curve array<double>"
        version.write("toxicity_model", create_local_df(version.spark, [row], schema))

    @classmethod
    def load(cls, version: Version) -> "ToxicityModel":
        toxic, ordinary, window_words, min_gain, coefficients = version.read(
            "toxicity_model"
        ).first()
        return cls(
            Dictionaries(bytes(toxic), bytes(ordinary)),
            window_words,
            min_gain,
            tuple(coefficients),
        )


def join_toxicity_labels(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> DataFrame:
    """Return the ``text`` and ``toxic`` label of each labelled document.

    Null ids and null labels are ignored. A document with multiple labels is toxic if any of them is toxic.
    """
    valid_labels = (
        labels.select(id_column, F.col(label_column).cast("int"))
        .toDF("id", "toxic")
        .dropna()
    )
    doc_labels = materialize(
        valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    texts = documents.select(id_column, text_column).toDF("id", "text")
    if doc_labels.count() <= BROADCAST_LABELS:
        return texts.join(F.broadcast(doc_labels), "id").select("text", "toxic")
    return materialize(
        join_salted(texts.filter(F.col("id").isNotNull()), doc_labels, "id").select(
            "text", "toxic"
        )
    )


def fit_toxicity_model(
    examples: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    window_words: int = 8,
) -> ToxicityModel:
    """Fit a model on all rows labelled 0 or 1. Other rows are ignored, and null text is treated as empty.

    If either class has no examples, the two dictionaries are identical and no window is flagged as toxic.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    spark = examples.sparkSession
    training_data = examples.select(
        sanitise_text(text_column), F.col(label_column).cast("int")
    ).toDF("text", "toxic")
    training_data = training_data.filter(F.col("toxic").isin(0, 1)).withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(N_FOLDS))
    )

    folds = range(N_FOLDS)
    training_splits = [
        folds,
        *([other for other in folds if other != fold] for fold in folds),
    ]
    with scratch_scope(spark):
        entries = count_entries(training_data)
        final_dicts, *out_of_fold_dicts = run_concurrently(
            spark,
            *(partial(train_dictionaries, entries, split) for split in training_splits),
        )

    out_of_fold_counts = [
        training_data.filter(F.col("fold") == fold).select(
            "toxic",
            _window_counts(
                "text", out_of_fold_dicts[fold], window_words, GAIN_THRESHOLDS
            ).alias("counts"),
        )
        for fold in folds
    ]
    return ToxicityModel(
        final_dicts,
        window_words,
        *_calibrate(reduce(DataFrame.union, out_of_fold_counts)),
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving their original columns."""
    wrapped_docs = documents.select(
        F.struct("*").alias("row"), F.col(text_column).alias("text")
    )
    return model.score(wrapped_docs).filter(F.col("score") < threshold).select("row.*")


def _window_counts(
    text: str, dictionaries: Dictionaries, window_words: int, thresholds: Sequence[int]
) -> Column:
    """Return a struct of ``n_windows`` and ``n_toxic``, the number of windows that meet each gain threshold."""

    def make_counter() -> Callable[[pa.Array], pa.Array]:
        compute_gains = dictionaries.measurer(window_words)

        def count_windows(texts: pa.Array) -> pa.Array:
            gains_by_text = [compute_gains(content) for content in texts.to_pylist()]
            n_windows = pa.array([len(gains) for gains in gains_by_text], pa.int64())
            n_toxic = np.array(
                [
                    np.greater_equal.outer(gains, thresholds).sum(axis=0)
                    for gains in gains_by_text
                ]
            )
            return pa.StructArray.from_arrays(
                [n_windows, to_list_array(n_toxic)], ["n_windows", "n_toxic"]
            )

        return count_windows

    return chunked_udf(make_counter, "n_windows bigint, n_toxic array<bigint>")(
        sanitise_text(text)
    )


def _calibration_features(n_toxic: Column, n_windows: Column) -> list[Column]:
    """Build the regression features. Length only applies if a window is toxic, as long texts have more false positives."""
    any_toxic = (n_toxic > 0).cast("double")
    log_counts = (
        any_toxic * F.log(F.greatest(count, F.lit(1))) for count in (n_toxic, n_windows)
    )
    return [F.lit(1.0), any_toxic, *log_counts]


def _calibrate(window_counts: DataFrame) -> tuple[int, tuple[float, ...]]:
    """Return the gain threshold with the lowest loss and its fitted coefficients.

    Rounding the log features to one decimal place bounds the number of bins collected to the driver, regardless
    of the number of texts.
    """
    by_threshold = window_counts.select(
        "toxic",
        "counts.n_windows",
        F.posexplode("counts.n_toxic").alias("step", "n_toxic"),
    )
    features = F.array(
        *(
            F.round(feature, 1)
            for feature in _calibration_features(F.col("n_toxic"), F.col("n_windows"))
        )
    ).alias("terms")
    bins = (
        by_threshold.groupBy("step", features)
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
        .collect()
    )
    if not 0 < sum(row.n_toxic for row in bins) < sum(row.n for row in bins):
        return GAIN_THRESHOLDS[0], PRIOR_COEFFICIENTS
    fits = []
    for threshold_index, threshold in enumerate(GAIN_THRESHOLDS):
        table = np.array(
            sorted(
                [*row.terms, row.n, row.n_toxic]
                for row in bins
                if row.step == threshold_index
            )
        )
        loss, coefficients = _fit_logistic_regression(
            table[:, :-2], table[:, -2], table[:, -1]
        )
        # Length may only lower the score. Treat a positive coefficient as uninformative and refit without it.
        if coefficients[-1] > 0:
            loss, coefficients = _fit_logistic_regression(
                table[:, :-3], table[:, -2], table[:, -1]
            )
            coefficients += (0.0,)
        fits.append((loss, threshold, coefficients))
    return min(fits)[1:]


def _fit_logistic_regression(
    features: np.ndarray, n_texts: np.ndarray, n_toxic: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit binned counts with damped Newton steps and L2 regularisation towards the prior. Return the loss and weights."""
    prior = np.array(PRIOR_COEFFICIENTS[: features.shape[1]])

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        penalty = PRIOR_STRENGTH / 2 * np.square(weights - prior).sum()
        return float(n_texts @ np.logaddexp(0, log_odds) - n_toxic @ log_odds + penalty)

    weights = prior
    for _ in range(50):
        probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (n_texts * probabilities - n_toxic) + PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (
            features.T * (n_texts * probabilities * (1 - probabilities))
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=compute_loss
        )
    return compute_loss(weights), tuple(weights.tolist())
