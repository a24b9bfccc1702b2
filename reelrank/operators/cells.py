"""Two strategies for partitioning item vectors into cells, with a per-cell upper bound on query scores."""

import math
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.matrices import (
    nearest_centroid_indices,
    fit_centroids,
    to_list_array,
    to_matrix,
    true_column_indices,
)
from reelrank.functions.vectors import array_literal, norm, array_from_template
from reelrank.operators.tiles import Routed
from reelrank.sources.scratch import materialize

# Limit the data collected to the driver and sent to tasks, regardless of table size.
MAX_CELLS = 2048
MAX_SPARSE_AXES = 31
SAMPLED_ITEMS_PER_CELL = 32

# Relative margin added to upper bounds, well above the floating-point error.
BOUND_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Vectors:
    """The query or item side of a search: (id, ``vector``) rows that are cheap to rescan, and their count."""

    rows: DataFrame
    id_column: str
    count: int

    @classmethod
    def store(cls, df: DataFrame, id_column: str) -> "Vectors":
        materialized = materialize(df.select(id_column, "vector"))
        return cls(materialized, id_column, materialized.count())

    def in_first_cell(self) -> Routed:
        return Routed(
            self.rows.withColumn("cells", F.array(F.lit(0))),
            {0: self.count} if self.count else {},
        )

    def sample(self, max_rows: int) -> pa.Table:
        """Sample up to ``max_rows`` rows in deterministic pseudorandom order. Each task filters before the sort."""
        sample_key = (
            F.pmod(F.xxhash64(self.id_column, F.lit("sample")), F.lit(2**52)) / 2**52
        )
        return (
            self.rows.filter(sample_key < (2 * max_rows + 50) / self.count)
            .orderBy(sample_key)
            .limit(max_rows)
            .toArrow()
        )


@dataclass(frozen=True)
class LengthBands:
    """Dense item vectors bucketed by descending norm. Each band is as large as all previous bands combined.

    A dot product is bounded by the product of the two norms (Teflioudi, Gemulla and Mykytiuk, 2015). This works
    well for rating factors, where only widely liked movies have large norms.
    """

    longest: list[float]

    @classmethod
    def build(cls, items: Vectors, n_cells: int) -> tuple["LengthBands", Routed]:
        """Bucket the items by norm. The first band holds ``1 / n_cells`` of them."""
        with_norms = materialize(items.rows.withColumn("length", norm("vector")))
        quantiles = [
            1 - 2**band / n_cells for band in range(math.ceil(math.log2(n_cells)))
        ]
        max_norm, edges = with_norms.agg(
            F.max("length"), F.percentile_approx("length", quantiles)
        ).first()
        band = F.size(
            F.filter(
                array_literal(edges, "array<double>"),
                lambda edge: F.col("length") < edge,
            )
        )
        return cls([max_norm, *edges]), Routed.counted(
            with_norms.select("item_id", "vector", F.array(band).alias("cells"))
        )

    def describe(self) -> dict:
        return {"longest": self.longest}

    @classmethod
    def described_by(cls, metadata: dict) -> "LengthBands":
        return cls(metadata["longest"])

    def first_visits(self, queries: Vectors) -> Routed:
        return queries.in_first_cell()

    def able_to_reach(self, min_score: Column) -> Column:
        """Return the cells whose upper bound for ``vector`` is at least ``min_score``."""
        query_norms = F.array_repeat(
            norm("vector") * (1 + BOUND_TOLERANCE), len(self.longest)
        )
        bounds = F.zip_with(
            query_norms,
            array_literal(self.longest, "array<double>"),
            lambda a, b: a * b,
        )
        return F.array_compact(
            F.transform(bounds, lambda bound, band: F.when(bound >= min_score, band))
        )


@dataclass(frozen=True)
class CellBounds:
    """The bounding ball, bounding box and maximum item norm of each cell. Serialized and sent to tasks."""

    axes: pa.Array | None
    centres: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def most_promising(self, vectors: pa.Array) -> pa.Array:
        """Return the two cells with the highest-scoring centroids for each vector."""
        scores = to_matrix(vectors, self.axes) @ self.centres.T
        n_cells = min(2, len(self.centres))
        return to_list_array(
            np.argpartition(scores, -n_cells, axis=1)[:, -n_cells:].astype(np.int32)
        )

    def able_to_reach(self, vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
        """Return the cells whose upper bound is at least each query's minimum score.

        The ball bounds the distance to a query, and therefore the score. The box is tight for sparse queries.
        """
        points = to_matrix(vectors, self.axes)
        squared_norms = (points**2).sum(axis=1, keepdims=True)
        squared_distances = (
            squared_norms - 2 * points @ self.centres.T + (self.centres**2).sum(axis=1)
        )
        min_distances = np.maximum(
            np.sqrt(np.maximum(squared_distances, 0)) - self.radii, 0
        )
        ball_bounds = (squared_norms + self.longest**2 - min_distances**2) / 2
        box_bounds = (
            np.maximum(points, 0) @ self.highs.T + np.minimum(points, 0) @ self.lows.T
        )
        bounds = np.minimum(ball_bounds, box_bounds) + BOUND_TOLERANCE * (
            squared_norms + self.longest**2
        )
        return true_column_indices(bounds >= min_scores.to_numpy()[:, None])


@dataclass(frozen=True)
class DirectionCells:
    """Item vectors partitioned by clustering. Works well for dense or sparse unit vectors.

    Sparse vectors must be non-negative, so that collapsing their rare keys onto one axis can only raise a bound.
    """

    extents: CellBounds

    @classmethod
    def build(cls, items: Vectors, n_cells: int) -> tuple["DirectionCells", Routed]:
        """Fit centroids on a sample, then compute the cell bounds over all items."""
        sample = items.sample(SAMPLED_ITEMS_PER_CELL * n_cells)[
            "vector"
        ].combine_chunks()
        axes = _most_frequent_keys(sample) if pa.types.is_map(sample.type) else None
        centroids = fit_centroids(to_matrix(sample, axes), n_cells)

        @F.arrow_udf("cell int, distance double, length double, point array<double>")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            points = to_matrix(vectors, axes)
            cells = nearest_centroid_indices(points, centroids)
            distances, norms = np.linalg.norm(
                [points - centroids[cells], points], axis=2
            )
            columns = {
                "cell": cells,
                "distance": distances,
                "length": norms,
                "point": to_list_array(points),
            }
            return pa.record_batch(columns).to_struct_array()

        assigned = materialize(
            items.rows.withColumn("place", assign_cells("vector")).select(
                "item_id", "vector", "place.*"
            )
        )
        cell_stats = assigned.groupBy("cell").agg(
            F.count("*"),
            F.max("distance"),
            F.max("length"),
            array_from_template("min(point[{axis}])", centroids.shape[1]).alias("low"),
            array_from_template("max(point[{axis}])", centroids.shape[1]).alias("high"),
        )
        sizes, (radii, max_norms), (lows, highs) = (
            {},
            np.zeros((2, len(centroids))),
            np.zeros((2, *centroids.shape)),
        )
        for cell, *stats in cell_stats.collect():
            sizes[cell], radii[cell], max_norms[cell], lows[cell], highs[cell] = stats
        routed = Routed(
            assigned.select("item_id", "vector", F.array("cell").alias("cells")), sizes
        )
        return cls(CellBounds(axes, centroids, radii, max_norms, lows, highs)), routed

    def describe(self) -> dict:
        values = {
            field.name: getattr(self.extents, field.name)
            for field in fields(CellBounds)
        }
        return {
            name: None if value is None else value.tolist()
            for name, value in values.items()
        }

    @classmethod
    def described_by(cls, metadata: dict) -> "DirectionCells":
        axes = (
            None
            if metadata["axes"] is None
            else pa.array(metadata["axes"], pa.string())
        )
        return cls(
            CellBounds(
                axes,
                *(np.array(metadata[field.name]) for field in fields(CellBounds)[1:])
            )
        )

    def first_visits(self, queries: Vectors) -> Routed:
        return Routed.to_cells(
            queries.rows,
            F.arrow_udf(self.extents.most_promising, "array<int>")("vector"),
        )

    def able_to_reach(self, min_score: Column) -> Column:
        """Return the cells whose upper bound for ``vector`` is at least ``min_score``."""
        return F.arrow_udf(self.extents.able_to_reach, "array<int>")(
            "vector", min_score
        )


CellKind = type[LengthBands] | type[DirectionCells]


def _most_frequent_keys(vectors: pa.MapArray) -> pa.Array:
    key_counts = pc.value_counts(vectors.keys)
    return key_counts.field("values").take(
        np.argsort(-key_counts.field("counts").to_numpy())[:MAX_SPARSE_AXES]
    )
