"""Vector arithmetic that stays in the JVM.

A dense vector is an ``array<double>``. A sparse one is a ``map<string, double>`` keyed by genre.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9


def round_score(score: Column | str) -> Column:
    """A score without the noise that the order of summation leaves, so that equal scores do tie."""
    return F.round(score, SCORE_DECIMALS)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def norm(values: Column | str) -> Column:
    """The length of a dense vector."""
    return F.sqrt(
        F.aggregate(values, F.lit(0.0), lambda total, value: total + value * value)
    )


def _safe_divide(value: Column, length: Column) -> Column:
    return F.coalesce(F.try_divide(value, length), F.lit(0.0))


def dot(left: Column | str, right: Column | str) -> Column:
    """The dot product of two dense vectors; null if either is."""
    return _array_sum(F.zip_with(left, right, lambda a, b: a * b))


def cosine(left: Column | str, right: Column | str) -> Column:
    """The cosine of two dense vectors; 0 if either is zero or null."""
    return _safe_divide(dot(left, right), norm(left) * norm(right))


def l2_normalise(vector: Column) -> Column:
    """A dense vector scaled to length 1. A zero vector stays zero."""
    return F.zip_with(
        vector, F.array_repeat(norm(vector), F.size(vector)), _safe_divide
    )


def sparse_l2_normalise(vector: Column) -> Column:
    """A sparse vector scaled to length 1."""
    return F.map_from_arrays(F.map_keys(vector), l2_normalise(F.map_values(vector)))


def sparse_dot(shorter: Column, longer: Column) -> Column:
    """The dot product of two sparse vectors; 0 if either is null."""
    products = F.transform_values(
        shorter,
        lambda key, value: value
        * F.coalesce(F.try_element_at(longer, key), F.lit(0.0)),
    )
    return F.coalesce(_array_sum(F.map_values(products)), F.lit(0.0))


def array_literal(values: Sequence, data_type: str) -> Column:
    """Lists of numbers as one literal. ``lit`` would build a column for every number."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def array_from_template(template: str, size: int) -> Column:
    """An array of one SQL expression per axis, such as the aggregate ``avg(vector[{axis}])``."""
    return F.expr(
        f"array({', '.join(template.format(axis=axis) for axis in range(size))})"
    )
