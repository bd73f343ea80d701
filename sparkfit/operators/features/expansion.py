"""Interaction and polynomial features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from sparkfit.functions.expressions import quoted
from sparkfit.operators.features.stage import FeatureTransformer, project


@dataclass
class Interactions(FeatureTransformer):
    """Add ``a_x_b`` for each pair of columns, and ``a_pow2`` to ``a_pow<degree>`` for each column.

    Products are computed in double precision to avoid overflowing narrow integer types.
    """

    columns: Sequence[str]
    degree: int = 2
    include_bias: bool = False

    def _transform(self, df: DataFrame) -> DataFrame:
        cast_exprs = {column: f"double({quoted(column)})" for column in self.columns}
        pairs = combinations(self.columns, 2) if self.degree > 1 else ()
        products = {
            f"{a}_x_{b}": f"{cast_exprs[a]} * {cast_exprs[b]}" for a, b in pairs
        }
        powers = {
            f"{column}_pow{power}": " * ".join([cast_exprs[column]] * power)
            for column in self.columns
            for power in range(2, self.degree + 1)
        }
        return project(
            df, {}, products | powers | ({"bias": "1D"} if self.include_bias else {})
        )
