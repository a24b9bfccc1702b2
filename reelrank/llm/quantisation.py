"""Iterative quantisation (Gong and Lazebnik, 2011) of unit vectors into binary codes, split into hash table keys."""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from reelrank.llm.vectors import nearest_orthogonal

ROTATION_BITS = 64
ROWS_PER_BUCKET = 512
MAX_CENTRE_NORM = 1 / 3


@dataclass(frozen=True)
class Quantiser:
    """Hashes vectors using learned hyperplanes through ``centre``, with ``key_bits`` hyperplanes per hash table.

    With high probability, the codes of similar vectors share a key and are within Hamming distance ``radius``.
    """

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int
    radius: int

    @property
    def n_tables(self) -> int:
        return self.planes.shape[1] // self.key_bits

    @property
    def key_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.key_bits - 1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's key in each hash table."""
        bits = ((vectors - self.centre) @ self.planes > 0).reshape(
            len(vectors), self.n_tables, self.key_bits
        )
        return (bits @ (1 << np.arange(self.key_bits))).astype(self.key_type)

    def candidates(
        self, codes: np.ndarray, other_codes: np.ndarray, table_idx: int
    ) -> np.ndarray:
        """Return a mask of a bucket's pairs that are within the Hamming radius and collide in no earlier table."""
        distances = np.zeros((len(codes), len(other_codes)), np.uint16)
        for word, other_word in zip(
            codes.view(np.uint64).T, other_codes.view(np.uint64).T.copy(), strict=True
        ):
            distances += np.bitwise_count(word[:, None] ^ other_word)
        is_candidate = distances <= self.radius
        for keys, other_keys in zip(
            codes.T[:table_idx], other_codes.T[:table_idx].copy(), strict=True
        ):
            is_candidate &= keys[:, None] != other_keys
            if not is_candidate.any():
                break
        return is_candidate


def learn_rotation(
    centred: np.ndarray, n_bits: int, iterations: int, rng: np.random.Generator
) -> np.ndarray:
    """Minimise quantisation error by alternately updating the binary codes and a randomly initialised rotation."""
    rotation = nearest_orthogonal(rng.normal(size=(centred.shape[1], n_bits)))
    for _ in range(iterations):
        # Regularise towards the previous rotation to stabilise directions that the data doesn't span.
        rotation = nearest_orthogonal(
            centred.T @ np.sign(centred @ rotation) + 1e-6 * rotation
        )
    return rotation


def fit_quantiser(
    sample: np.ndarray,
    n_vectors: int,
    min_cosine: float,
    miss_rate: float,
    iterations: int,
    seed: int,
) -> Quantiser:
    """Fit enough rotations for a false negative rate of about ``miss_rate`` on pairs at exactly ``min_cosine``.

    Key length grows with the number of vectors to keep bucket sizes stable. Centring balances the bits but widens
    the angles between vectors, so the centre's norm is capped and the worst-case angle is assumed.
    """
    dimension = sample.shape[1]
    mean = sample.sum(axis=0) / max(len(sample), 1)
    centre = mean * MAX_CENTRE_NORM / max(np.linalg.norm(mean), MAX_CENTRE_NORM)
    half_chord = math.sqrt((1 - min_cosine) / 2)
    flip_rate = max(
        2 * math.asin(half_chord / (1 - np.linalg.norm(centre))) / math.pi, 0.01
    )

    key_bits = min(max(8, (n_vectors // ROWS_PER_BUCKET).bit_length()), 32)
    min_tables = math.log(miss_rate) / math.log1p(-((1 - flip_rate) ** key_bits))
    # Round up to a multiple of eight tables so the keys fill whole 64-bit words.
    n_bits = key_bits * 8 * math.ceil(min_tables / 8)
    flips = NormalDist(
        n_bits * flip_rate, math.sqrt(n_bits * flip_rate * (1 - flip_rate))
    )

    rng = np.random.default_rng(seed)
    width = max(dimension, ROTATION_BITS)
    rotations = []
    for _ in range(math.ceil(n_bits / width)):
        # Add fresh noise for each rotation; otherwise they all end up similar on small or low-rank samples.
        noisy_sample = (
            sample
            - centre
            + rng.normal(scale=2 * half_chord / math.sqrt(dimension), size=sample.shape)
        )
        rotations.append(learn_rotation(noisy_sample, width, iterations, rng))
    return Quantiser(
        centre,
        np.hstack(rotations)[:, :n_bits],
        key_bits,
        math.ceil(flips.inv_cdf(1 - miss_rate / 10)),
    )
