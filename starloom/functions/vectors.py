"""Vector checks and distances as Spark column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import EMBEDDING_DIM

# Reasons a stored embedding cannot be used, in the order they are tested.
NULL_VECTOR = "null_vector"
WRONG_LENGTH = "wrong_length"
NULL_ELEMENT = "null_element"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_fault(vec: str | Column = "vec", dim: int = EMBEDDING_DIM) -> Column:
    """The first reason ``vec`` is not a usable ``dim``-long vector, or NULL when it is."""
    v = _col(vec)
    return (
        F.when(v.isNull(), F.lit(NULL_VECTOR))
        .when(F.size(v) != dim, F.lit(WRONG_LENGTH))
        .when(F.exists(v, lambda x: x.isNull()), F.lit(NULL_ELEMENT))
    )


def is_valid_vector(vec: str | Column = "vec", dim: int = EMBEDDING_DIM) -> Column:
    """True exactly when ``vec`` is non-null, ``dim`` long and holds no null element."""
    v = _col(vec)
    return F.coalesce(
        v.isNotNull() & (F.size(v) == dim) & ~F.exists(v, lambda x: x.isNull()), F.lit(False)
    )


def l2_distance(a: str | Column, b: str | Column) -> Column:
    """Euclidean distance, elements widened to double and summed left to right.

    Both arguments must be valid vectors of one length: ``zip_with`` pads a shorter
    array with NULLs, which would make the distance NULL.
    """
    sq = F.zip_with(_col(a), _col(b), lambda x, y: (x.cast("double") - y.cast("double")) ** 2)
    return F.sqrt(F.aggregate(sq, F.lit(0.0).cast("double"), lambda acc, d: acc + d))


def vector_literal(values: Sequence[float]) -> Column:
    """A constant ``array<double>`` column, so Catalyst folds the query vector in."""
    return F.array(*[F.lit(float(x)) for x in values])
