"""Approximate equal-frequency (quantile) binning, with bin assignment by binary search."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from sparkfit.functions.expressions import constant, quoted, with_pushdown_barrier
from sparkfit.operators.quantiles import (
    BINS_PER_OCTAVE,
    MAX_HISTOGRAM_BINS,
    unpivot_finite_values,
)
from sparkfit.runtime.frames import (
    broadcast_if_small,
    collect_bounded,
    aliased_columns,
    create_small_dataframe,
)

CELLS_PER_BIN = 8


class Binning(NamedTuple):
    """A SQL expression to bin, with lists of ascending bin edges as JSON values of its type.

    The SQL expression ``choice`` selects an edge list. The bin index is the number of edges in that
    list that are less than the value.
    """

    value: str
    edge_lists: Sequence[Sequence]
    data_type: str = "double"
    choice: str = "0"


def with_bins(df: DataFrame, binnings: Mapping[str, Binning]) -> DataFrame:
    """Add a bin index column for each named binning.

    The binary search is unrolled into one projection per step. These compile to straight-line
    code, which is many times faster than a search inside an interpreted SQL lambda.
    """
    input_columns = [quoted(column) for column in df.columns]
    binned_df = df
    bin_exprs = dict.fromkeys(binnings, "0")
    max_edges = max(
        len(edges) for binning in binnings.values() for edges in binning.edge_lists
    )
    for bit in reversed(range(max_edges.bit_length())):
        step_exprs = []
        for name, (value, edge_lists, data_type, choice) in binnings.items():
            pivot_lists = [edges[(1 << bit) - 1 :: 2 << bit] for edges in edge_lists]
            pivots = f"{constant(pivot_lists, f'array<array<{data_type}>>')}[{choice}]"
            above_pivot = f"IF(get({pivots}, {bin_exprs[name]}) < {value}, 1, 0)"
            step_exprs.append(
                f"shiftleft({bin_exprs[name]}, 1) | {above_pivot} AS {quoted(name)}"
            )
            bin_exprs[name] = quoted(name)
        binned_df = binned_df.selectExpr(*input_columns, *step_exprs)
    return binned_df.selectExpr(*input_columns, with_pushdown_barrier(bin_exprs))


def compute_quantile_edges(
    df: DataFrame, columns: Sequence[str], bins: int
) -> list[list[float]]:
    """Compute up to ``bins`` ascending upper bin edges per column from a histogram of all rows.

    The first pass counts values in log-scale spans. The second splits each span into equal-width
    cells in proportion to its row count, or into individual values if it has enough cells. Counts,
    minima and maxima are independent of row order, so the edges are too. A cell with enough rows to
    fill a bin gets its own bin, as does every value of a column with no more values than bins.
    """
    magnitude = f"floor(log2(abs(value)) * {BINS_PER_OCTAVE})"
    values_df = unpivot_finite_values(df, columns).selectExpr(
        "*", f"coalesce(2 * {magnitude} + int(value < 0), 1L << 40) AS span"
    )
    aggs = aliased_columns(low="min(value)", high="max(value)", size="count(*)")
    spans = collect_bounded(
        values_df.groupBy("grp", "span").agg(*aggs), MAX_HISTOGRAM_BINS, "spans"
    )
    spans = spans.to_pandas()
    fractions = spans["size"] / spans.groupby("grp")["size"].transform("sum")
    spans["cells"] = np.ceil(fractions * bins * CELLS_PER_BIN).astype(int)
    schema = "grp int, span bigint, start double, stop double, span_size bigint, cells bigint"
    spans_df = create_small_dataframe(
        df.sparkSession, spans.itertuples(index=False), schema
    )

    cell_index = "floor(try_divide(value - start, stop - start) * cells)"
    cells = values_df.join(broadcast_if_small(spans_df, len(spans)), ["grp", "span"])
    cells = cells.groupBy(
        "grp",
        "span",
        *aliased_columns(cell=f"IF(span_size <= cells, value, {cell_index})"),
    )
    cell_stats = collect_bounded(
        cells.agg(*aggs), int(spans.cells.sum()) + len(spans), "cells"
    )
    edges = [[] for _ in columns]
    for col_idx, histogram in cell_stats.to_pandas().sort_values("low").groupby("grp"):
        cum_counts = histogram["size"].cumsum().to_numpy()
        mid_ranks = (2 * np.arange(bins) + 1) * cum_counts[-1] // (2 * bins)
        bins_per_cell = np.bincount(
            np.searchsorted(cum_counts, mid_ranks, side="right"),
            minlength=len(histogram),
        )
        lower_edges = np.nextafter(histogram.low[bins_per_cell > 1], -np.inf)
        edges[col_idx] = np.union1d(
            histogram.high[bins_per_cell > 0], lower_edges
        ).tolist()
    return edges


def with_quantile_bins(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Add ``<column>_bin``, a bin index from 0 to ``bins``, for each numeric column."""
    column_edges = zip(columns, compute_quantile_edges(df, columns, bins))
    return with_bins(
        df,
        {f"{name}_bin": Binning(quoted(name), [edges]) for name, edges in column_edges},
    )
