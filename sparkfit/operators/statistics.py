"""Per-column statistics over finite values, computed in one pass for any number of columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from sparkfit.functions.expressions import is_finite, quoted, text
from sparkfit.operators.quantiles import unpivot_finite_values
from sparkfit.runtime.frames import (
    collect_bounded,
    aliased_columns,
    create_small_dataframe,
)


class ColumnStatistics(NamedTuple):
    """Count, minimum, maximum, mean and sample variance of a column's finite values."""

    finite_rows: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    variance: float | None = None


class Correlation(NamedTuple):
    """Pearson correlation over ``pair_rows`` rows, or None if either variable is constant."""

    pair_rows: int = 0
    correlation: float | None = None


def _aggregate_per_column(
    long_df: DataFrame, columns: Sequence[str], **agg_exprs: str
) -> dict[str, dict]:
    summary_df = long_df.groupBy("grp").agg(*aliased_columns(**agg_exprs))
    records = collect_bounded(summary_df, len(columns), "columns").to_pylist()
    stats_by_index = {record.pop("grp"): record for record in records}
    return {column: stats_by_index.get(i, {}) for i, column in enumerate(columns)}


def compute_column_statistics(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStatistics]:
    """Compute statistics for each column. Constant columns get an exact mean and zero variance."""
    if not columns:
        return {}
    stats_by_column = _aggregate_per_column(
        unpivot_finite_values(df, columns),
        columns,
        finite_rows="count(*)",
        low="min(value)",
        high="max(value)",
        mean="IF(min(value) = max(value), min(value), avg(value))",
        variance="IF(min(value) = max(value) AND count(*) > 1, 0D, var_samp(value))",
    )
    return {
        column: ColumnStatistics(**stats) for column, stats in stats_by_column.items()
    }


def compute_column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mode of each column's finite values (smallest on ties), omitting empty columns."""
    if not columns:
        return {}
    counts_df = (
        unpivot_finite_values(df, columns)
        .groupBy("grp", "value")
        .agg(*aliased_columns(times="count(*)"))
    )
    stats_by_column = _aggregate_per_column(
        counts_df, columns, mode="min(struct(-times, value)).value"
    )
    return {column: stats["mode"] for column, stats in stats_by_column.items() if stats}


def compute_column_correlations(
    df: DataFrame, columns: Sequence[str], label: str
) -> dict[str, Correlation]:
    """Correlate each column with the label over the rows where both are finite."""
    if not columns:
        return {}
    labelled_df = df.filter(is_finite(quoted(label)))
    both_vary = "min(value) < max(value) AND min(y) < max(y)"
    pearson = "try_divide(covar_pop(value, y), stddev_pop(value) * stddev_pop(y))"
    stats_by_column = _aggregate_per_column(
        unpivot_finite_values(labelled_df, columns, f"double({quoted(label)}) AS y"),
        columns,
        pair_rows="count(*)",
        correlation=f"IF({both_vary}, {pearson}, NULL)",
    )
    return {column: Correlation(**stats) for column, stats in stats_by_column.items()}


def summarise_fields(df: DataFrame) -> DataFrame:
    """Profile each ``field`` of any type: row, null and distinct counts, plus min, max and mean.

    The last three are null for non-numeric fields. An empty input still yields one row per field.
    """
    struct_exprs = []
    for field in df.schema.fields:
        value = quoted(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        numeric_expr, string_expr = (value, "NULL") if is_numeric else ("NULL", value)
        struct_exprs.append(
            f"({text(field.name)} AS field, double({numeric_expr}) AS number, string({string_expr}) AS word)"
        )
    long_df = df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
    counts_df = long_df.groupBy("field", "number", "word").count()
    zero_counts = ((name, None, None, 0) for name in df.columns)
    padded_df = counts_df.union(
        create_small_dataframe(df.sparkSession, zero_counts, counts_df.schema.toDDL())
    )
    is_missing = "number IS NULL AND word IS NULL"
    return padded_df.groupBy("field").agg(
        *aliased_columns(
            row_count="sum(count)",
            missing_values=f"sum(IF({is_missing}, count, 0))",
            distinct_values=f"count_if(NOT ({is_missing}))",
            min_value="min(number)",
            max_value="max(number)",
            mean_value="sum(number * count) / sum(IF(number IS NULL, NULL, count))",
        )
    )
