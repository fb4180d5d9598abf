"""Solve small per-row linear systems with column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

Matrix = Sequence[Sequence[Column]]


def with_inverse(df: DataFrame, matrix: Matrix) -> tuple[DataFrame, Matrix]:
    """Add the inverse of a square matrix of columns; return the DataFrame and the inverse columns.

    Uses Gauss-Jordan elimination without row swaps, one projection per pivot, so the matrix must
    be positive definite or diagonally dominant.
    """
    indexes = range(len(matrix))
    names = {(i, j): f"inverse_{i}_{j}" for i, j in product(indexes, repeat=2)}
    entries = [[col(names[i, j]) for j in indexes] for i in indexes]

    def eliminate(i: int, j: int, pivot: int) -> Column:
        scaled = (1 if j == pivot else entries[pivot][j]) / entries[pivot][pivot]
        if i == pivot:
            return scaled
        return (0 if j == pivot else entries[i][j]) - entries[i][pivot] * scaled

    df = df.withColumns({name: matrix[i][j] for (i, j), name in names.items()})
    for pivot in indexes:
        df = df.withColumns(
            {name: eliminate(i, j, pivot) for (i, j), name in names.items()}
        )
    return df, entries


def dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Return the dot product of two vectors of columns."""
    return reduce(add, (a * b for a, b in zip(left, right, strict=True)))
