"""Exact order statistics without sorting, and cheaper approximations with bounded rank error.

Spark's built-in exact percentile keeps every distinct value in one task. Here each pass builds a
histogram with map-side aggregation, and the next pass refines only the bins that contain a
requested rank. Two passes resolve a million values and four resolve a trillion; only the first two
scan the full table. A very frequent value simply ends up as a bin whose min and max are equal.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from sparkfit.functions.expressions import is_finite, array_from_columns
from sparkfit.runtime.frames import (
    cached,
    collect_bounded,
    aliased_columns,
    create_small_dataframe,
)

BINS_PER_PASS = 4096
BINS_PER_OCTAVE = 32
MAX_HISTOGRAM_BINS = 20_000_000

# The 0-based sorted position of quantile q among n values, for each interpolation method.
POSITION_RULES: dict[str, Callable[[int, float], float]] = {
    "nearest": lambda n, q: math.floor((n - 1) * q + 0.5),
    "lower": lambda n, q: math.floor((n - 1) * q),
    "higher": lambda n, q: math.ceil((n - 1) * q),
    "linear": lambda n, q: (n - 1) * q,
}


class _ValueRange(NamedTuple):
    """A group's range [``low``, ``high``], with ``size`` values in it and ``below`` under it."""

    group: Hashable
    low: float
    high: float
    size: int
    below: int


class RankIndex:
    """Looks up values by rank within each of a small number of groups.

    ``values`` has the non-null columns ``grp`` and ``value``, a finite double or a bigint. Typical
    groups are columns, classes or tree nodes. For high-cardinality groups, sort instead:
    see ``operators.ordering``.
    """

    def __init__(self, values: DataFrame, bins: int = BINS_PER_PASS):
        self._values, self._bins = values, bins
        magnitude = f"floor(log2(abs(double(value))) * {BINS_PER_OCTAVE})"
        self._coarse = _histograms(values, "grp", "signum(value)", magnitude)
        self.sizes: dict[Hashable, int] = {
            group: int(histogram["size"].sum())
            for group, histogram in self._coarse.items()
        }

    def values_at(self, ranks: Mapping[Hashable, Iterable[int]]) -> dict[tuple, float]:
        """Return the value at each requested 0-based rank, keyed by group and rank."""
        ranges = {
            (group, rank): _find_range_for_rank(
                rank, group, self._coarse[group], below=0
            )
            for group, group_ranks in ranks.items()
            for rank in group_ranks
        }
        with ExitStack() as cache_stack:
            candidates_df = self._values
            while unresolved := sorted({r for r in ranges.values() if r.low < r.high}):
                in_range_df = _filter_to_ranges(candidates_df, unresolved)
                if candidates_df is self._values and any(
                    r.size > self._bins for r in unresolved
                ):
                    # Cache the small filtered subset, since later passes need only these values.
                    candidates_df = cache_stack.enter_context(
                        cached(in_range_df.select("grp", "value"))
                    )
                    in_range_df = _filter_to_ranges(candidates_df, unresolved)
                refined = self._subdivided(in_range_df, unresolved)
                for (group, rank), value_range in ranges.items():
                    if value_range in refined:
                        ranges[group, rank] = _find_range_for_rank(
                            rank, group, refined[value_range], value_range.below
                        )
        return {key: r.low for key, r in ranges.items()}

    def _subdivided(
        self, in_range_df: DataFrame, ranges: list[_ValueRange]
    ) -> dict[_ValueRange, pd.DataFrame]:
        offset = "double(value - start)"
        equal_width_bin = f"floor({offset} / double(stop - start) * {self._bins})"
        histograms = _histograms(
            in_range_df,
            "span",
            f"IF(span_size <= {self._bins}, {offset}, {equal_width_bin})",
        )
        actual_counts = {
            i: histogram["size"].sum() for i, histogram in histograms.items()
        }
        if actual_counts != {i: r.size for i, r in enumerate(ranges)}:
            raise RuntimeError(
                "the rows changed between two passes; they must be deterministic"
            )
        return {r: histograms[i] for i, r in enumerate(ranges)}


def _filter_to_ranges(values: DataFrame, ranges: list[_ValueRange]) -> DataFrame:
    """Filter values to the given ranges. There is at most one range per requested rank."""
    dtypes = dict(values.dtypes)
    ranges_df = create_small_dataframe(
        values.sparkSession,
        ((i, r.group, r.low, r.high, r.size) for i, r in enumerate(ranges)),
        f"span int, grp {dtypes['grp']}, start {dtypes['value']}, stop {dtypes['value']}, "
        "span_size bigint",
    )
    return values.join(broadcast(ranges_df), "grp").where(
        "value BETWEEN start AND stop"
    )


def _histograms(
    values: DataFrame, group_col: str, *bin_keys: str
) -> dict[Hashable, pd.DataFrame]:
    bins = (
        values.groupBy(group_col, *map(expr, bin_keys))
        .agg(*aliased_columns(low="min(value)", high="max(value)", size="count(*)"))
        .select(group_col, "low", "high", "size")
    )
    table = collect_bounded(
        bins, MAX_HISTOGRAM_BINS, "histogram bins; use fewer groups"
    )
    return dict(iter(table.to_pandas().sort_values("low").groupby(group_col)))


def _find_range_for_rank(
    rank: int, group: Hashable, histogram: pd.DataFrame, below: int
) -> _ValueRange:
    low, high, sizes = (histogram[name].to_numpy() for name in ("low", "high", "size"))
    cumulative_counts = below + sizes.cumsum()
    i = np.searchsorted(cumulative_counts, rank, side="right")
    return _ValueRange(
        group,
        low[i].item(),
        high[i].item(),
        int(sizes[i]),
        int(cumulative_counts[i] - sizes[i]),
    )


def group_quantiles(
    index: RankIndex, probabilities: Sequence[float], interpolation: str = "nearest"
) -> dict[Hashable, list[float]]:
    """Compute the requested quantiles for each group in the index."""
    if interpolation not in POSITION_RULES:
        raise ValueError(
            f"unknown interpolation {interpolation!r}; use {list(POSITION_RULES)}"
        )
    if not all(0 <= q <= 1 for q in probabilities):
        raise ValueError("quantiles lie between 0 and 1")
    positions = {
        group: [POSITION_RULES[interpolation](size, q) for q in probabilities]
        for group, size in index.sizes.items()
    }
    values_by_rank = index.values_at(
        {
            group: {
                round_fn(position)
                for position in group_positions
                for round_fn in (math.floor, math.ceil)
            }
            for group, group_positions in positions.items()
        }
    )

    def interpolate(group: Hashable, position: float) -> float:
        lower = values_by_rank[group, math.floor(position)]
        upper = values_by_rank[group, math.ceil(position)]
        weight = position % 1
        return lower if lower == upper else lower * (1 - weight) + upper * weight

    return {
        group: [interpolate(group, position) for position in positions[group]]
        for group in positions
    }


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], *passthrough_exprs: str
) -> DataFrame:
    """Return a row per finite value: ``grp`` (column index), ``value`` and passthrough columns."""
    unpivoted_df = df.selectExpr(
        *passthrough_exprs, f"posexplode({array_from_columns(columns)}) AS (grp, value)"
    )
    return unpivoted_df.where(is_finite("value"))


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    interpolation: str = "nearest",
) -> dict[str, list[float]]:
    """Compute exact quantiles of each column's finite values, omitting columns that have none."""
    if not columns:
        return {}
    quantiles_by_index = group_quantiles(
        RankIndex(unpivot_finite_values(df, columns)), probabilities, interpolation
    )
    return {columns[i]: quantiles for i, quantiles in quantiles_by_index.items()}


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute each column's exact median of finite values; even counts average the middle two."""
    quantiles = column_quantiles(df, columns, [0.5], "linear")
    return {column: median for column, (median,) in quantiles.items()}


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles in a single pass with Spark's ``percentile_approx``.

    Returns one row per ``feature`` with ``finite_rows`` and the named quantiles. Each estimate is
    an observed value whose rank is off by at most ``rank_error`` times the column's value count.
    """
    probabilities_sql = ", ".join(map(str, probabilities.values()))
    accuracy = math.ceil(2 / rank_error)
    percentile_expr = (
        f"percentile_approx(value, array({probabilities_sql}), {accuracy})"
    )
    summary_df = (
        unpivot_finite_values(df, columns)
        .groupBy("grp")
        .agg(*aliased_columns(size="count(*)", found=percentile_expr))
    )
    records = collect_bounded(summary_df, len(columns), "columns").to_pylist()
    stats_by_index = {
        record["grp"]: (record["size"], *record["found"]) for record in records
    }
    empty_stats = (0, *[None] * len(probabilities))
    return create_small_dataframe(
        df.sparkSession,
        ((name, *stats_by_index.get(i, empty_stats)) for i, name in enumerate(columns)),
        f"feature string, finite_rows bigint, {', '.join(f'{name} double' for name in probabilities)}",
    )
