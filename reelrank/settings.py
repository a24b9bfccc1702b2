"""Job settings and their defaults. Types and ranges are validated on construction."""

import math
from dataclasses import dataclass, field, fields
from typing import Any


def _bounded_field(
    default: float | None, at_least: float = 1, at_most: float = math.inf
) -> Any:
    return field(default=default, metadata={"range": (at_least, at_most)})


class _ValidatedSettings:
    def __post_init__(self) -> None:
        for field_def in fields(self):
            value = getattr(self, field_def.name)
            if not isinstance(
                value, float | int if field_def.type is float else field_def.type
            ):
                raise TypeError(
                    f"{field_def.name} must be {getattr(field_def.type, '__name__', field_def.type)}"
                )
            if value is not None and "range" in field_def.metadata:
                low, high = field_def.metadata["range"]
                if not low <= value <= high:
                    raise ValueError(
                        f"{field_def.name} must be between {low} and {high}, not {value}"
                    )


@dataclass(frozen=True)
class SplitSettings(_ValidatedSettings):
    """Train/test split settings for the rating model."""

    train_percent: int = _bounded_field(80, at_most=100)
    seed: int = 42


@dataclass(frozen=True)
class FactorSettings(_ValidatedSettings):
    """Hyperparameters for non-negative matrix factorisation. Regularisation is applied per rating."""

    rank: int = _bounded_field(50)
    iterations: int = _bounded_field(20)
    regularisation: float = _bounded_field(0.1, at_least=1e-6)
    seed: int = 42


@dataclass(frozen=True)
class GenreVectorSettings(_ValidatedSettings):
    """Hyperparameters for skip-gram genre embeddings.

    With multiple ``partitions``, training runs in parallel and the results are merged. This is faster for a very
    large catalogue, but produces different vectors.
    """

    size: int = _bounded_field(5)
    window: int = _bounded_field(5)
    partitions: int = _bounded_field(1)
    seed: int = 42


@dataclass(frozen=True)
class SegmentSettings(_ValidatedSettings):
    """Hyperparameters for k-means on user demographics. The best fit from ``runs`` initialisations is kept."""

    count: int = _bounded_field(5, at_least=2, at_most=1000)
    iterations: int = _bounded_field(20)
    runs: int = _bounded_field(4)
    seed: int = 42


@dataclass(frozen=True)
class ListSettings(_ValidatedSettings):
    """Settings for recommendation lists.

    ``blend_weight`` is the weight of the collaborative score in the hybrid score; the remainder goes to genre
    similarity. ``diversity_weight`` is the weight of novelty when selecting the next movie.
    """

    length: int = _bounded_field(5, at_most=500)
    blend_weight: float = _bounded_field(0.7, at_least=0, at_most=1)
    diversity_weight: float = _bounded_field(0.3, at_least=0, at_most=1)
    n_candidates: int = _bounded_field(50, at_most=1000)
    exclude_seen: bool = False

    @property
    def pool_size(self) -> int:
        """Number of top candidates considered for diversity re-ranking."""
        return 2 * self.length


@dataclass(frozen=True)
class ColdStartSettings(_ValidatedSettings):
    """Minimum number of ratings a movie needs from a user group to be recommended to that group."""

    segment_min_ratings: int = _bounded_field(1)
    age_band_min_ratings: int = _bounded_field(5)


@dataclass(frozen=True)
class ExplanationSettings(_ValidatedSettings):
    """Templates for recommendation explanations. ``{titles}`` is replaced with the supporting movie titles."""

    max_titles: int = _bounded_field(2, at_most=100)
    with_evidence: str = "because you liked films such as {titles} in the same genre"
    without_evidence: str = "based on your general preferences"


@dataclass(frozen=True)
class RuleSettings(_ValidatedSettings):
    """Inclusive thresholds for frequent genre itemsets and association rules."""

    min_support: float = _bounded_field(0.05, at_least=1e-4, at_most=1)
    min_confidence: float = _bounded_field(0.8, at_least=0, at_most=1)


@dataclass(frozen=True)
class StreamSettings(_ValidatedSettings):
    """Trigger, rate limit and retraining settings for streaming jobs.

    Without ``trigger_seconds``, a stream processes the available data and stops; with it, the stream keeps running.
    Micro-batches are limited by ``max_files`` if set, and otherwise by ``max_bytes``. Live models are retrained
    once they are ``retrain_every_seconds`` old and at least ``retrain_after_ratings`` new ratings have arrived.
    """

    trigger_seconds: int | None = _bounded_field(None, at_least=0)
    max_files: int | None = _bounded_field(None)
    max_bytes: int = _bounded_field(64 * 2**30)
    retrain_every_seconds: int = _bounded_field(24 * 3600, at_least=0)
    retrain_after_ratings: int = _bounded_field(1)


@dataclass(frozen=True)
class Settings(_ValidatedSettings):
    """Top-level settings for all jobs.

    A rating of ``liked_from`` stars or more is a like, a movie with more than ``popular_above`` ratings is
    popular, and a user with at least ``active_from`` ratings is active. ``encoding`` applies to input
    text files. With ``serve_only``, jobs use the latest saved models without retraining, and fail if one is missing.
    ``release`` selects the model release to serve from and defaults to the latest.
    """

    liked_from: int = 4
    popular_above: int = _bounded_field(50, at_least=0)
    active_from: int = _bounded_field(20, at_least=0)
    audience_size: int = _bounded_field(10, at_most=1000)
    n_similar: int = _bounded_field(10, at_most=500)
    encoding: str = "UTF-8"
    serve_only: bool = False
    release: int | None = _bounded_field(None)
    split: SplitSettings = SplitSettings()
    factors: FactorSettings = FactorSettings()
    genre_vectors: GenreVectorSettings = GenreVectorSettings()
    segments: SegmentSettings = SegmentSettings()
    lists: ListSettings = ListSettings()
    cold_start: ColdStartSettings = ColdStartSettings()
    explanations: ExplanationSettings = ExplanationSettings()
    rules: RuleSettings = RuleSettings()
    streams: StreamSettings = StreamSettings()


DEFAULTS = Settings()
