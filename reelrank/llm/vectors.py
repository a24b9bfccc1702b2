"""Tables of embeddings: which rows can be compared, and bounded samples to fit an index on."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_embeddings(
    table: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """The ``id`` and the ``vector`` of every row. Floats stay floats until a task computes with them."""
    rows = table.select(id_column, vector_column).toDF("id", "vector")
    stored_as = (
        "array<float>" if rows.dtypes[1][1] == "array<float>" else "array<double>"
    )
    return rows.withColumn("vector", F.col("vector").cast(stored_as))


def is_valid_vector(dimension: int | None = None) -> Column:
    """Whether ``vector`` has only finite components, not all zero, and as many as ``dimension`` says."""
    # NaN compares above infinity.
    usable = F.forall("vector", lambda x: F.abs(x) < math.inf) & F.exists(
        "vector", lambda x: x != 0
    )
    return F.coalesce(
        usable if dimension is None else usable & (F.size("vector") == dimension),
        F.lit(False),
    )


def infer_dimension(rows: DataFrame) -> int:
    """The most frequent length of the usable vectors, the greatest among equals; 1 if there are none."""
    lengths = (
        rows.filter(is_valid_vector()).groupBy(F.size("vector").alias("length")).count()
    )
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return usual.length if usual else 1


def bounded_sample(rows: DataFrame, key: str, n_rows: int, size: int) -> pa.Table:
    """At most ``size`` of ``n_rows`` rows, chosen by the hash of a unique key and so the same in every run."""
    draw = F.xxhash64(key)
    return (
        rows.filter(F.pmod(draw, F.lit(max(n_rows, 1))) < 2 * size + 32)
        .orderBy(draw)
        .limit(size)
        .toArrow()
    )


def vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """One row per vector, in double precision."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(float, copy=False).reshape(-1, dimension)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row at length one. Scaling by its largest component first keeps the squares from overflowing."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    """The closest matrix of the same shape whose rows or columns, whichever are fewer, are orthonormal."""
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right
