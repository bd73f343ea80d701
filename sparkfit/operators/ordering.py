"""Ranks and running totals within groups of any size.

A window partitioned only by the group key sends a skewed group to a single task. Instead, the sort
order is split into ranges of roughly equal size, the window is partitioned by group and range, and
a small offset table supplies the totals of the group's preceding ranges.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from sparkfit.functions.expressions import quoted
from sparkfit.operators.bins import Binning, with_bins
from sparkfit.runtime.frames import aliased_columns, parallelism

ROWS_PER_RANGE = 2_000_000
RANGES_PER_CORE = 4
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 20
# A task that both aggregates and sorts gets fewer rows than one that only sorts.
TASKS_PER_RANGE = 2
_MICROSECOND_FORMATS = (
    "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', "
    "'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')"
)


def compute_range_boundaries(df: DataFrame, keys: Sequence[str]) -> Binning:
    """Compute sort key boundaries that split the rows into ranges of roughly equal size.

    Boundaries are computed once from a bounded sample, so a retried task assigns each row to the
    same range. They affect only partitioning, never results. Duplicate keys are weighted by their
    frequency.
    """
    key_expr = (
        "struct("
        + ", ".join(f"{quoted(k)} AS key_{i}" for i, k in enumerate(keys))
        + ")"
    )
    row_count = df.count()
    target_ranges = max(
        RANGES_PER_CORE * parallelism(df.sparkSession), row_count // ROWS_PER_RANGE
    )
    num_ranges = min(target_ranges, MAX_RANGES)
    fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(row_count, 1))
    sample_df = df.selectExpr(f"{key_expr} AS key").sample(fraction, seed=0)
    json_df = sample_df.selectExpr(
        f"to_json(sort_array(collect_list(key)), {_MICROSECOND_FORMATS})"
    )
    sampled_keys = json.loads(json_df.first()[0])
    boundaries = sampled_keys[:: len(sampled_keys) // num_ranges + 1][1:]
    return Binning(key_expr, [boundaries], sample_df.dtypes[0][1])


def split_by_range_boundaries(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> list[tuple[DataFrame, Binning]]:
    """Split rows into groups that contain no range boundary and the rest, each with its boundaries.

    A group with no boundary is smaller than one range. Each such group is colocated in a single
    partition, so aggregations and windows within it need no further shuffle.
    """
    boundaries = compute_range_boundaries(df, [group_col, *order_cols])
    group_key = col(quoted(group_col))
    (edges,) = boundaries.edge_lists
    has_boundary = group_key.isNull() | group_key.isin(
        {edge["key_0"] for edge in edges if "key_0" in edge}
    )
    small_groups_df = df.filter(~has_boundary).repartition(
        TASKS_PER_RANGE * (len(edges) + 1), group_key
    )
    return [
        (small_groups_df, boundaries._replace(edge_lists=[[]])),
        (df.filter(has_boundary), boundaries),
    ]


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    prefix_exprs: Mapping[str, str],
    whole: Mapping[str, str] | None = None,
    keys_like: DataFrame | None = None,
    cuts: Binning | None = None,
) -> DataFrame:
    """Add a column per named expression with its sum over the preceding rows of the same group.

    The expression ``"1"`` gives a 0-based rank. Expressions in ``whole`` are summed over the entire
    group instead. ``order_cols`` must be unique within a group. If ``df`` is expensive to compute,
    pass a cheaper DataFrame with a similar key distribution as ``keys_like``, or precomputed range
    boundaries as ``cuts``.
    """
    if cuts is None:
        cuts = compute_range_boundaries(
            df if keys_like is None else keys_like, [*group_cols, *order_cols]
        )
    binned_df = with_bins(df, {"_range": cuts})
    group_keys = [quoted(name) for name in group_cols]
    sort_keys = [quoted(name) for name in order_cols]
    partition_keys = [*group_keys, "_range"]
    sum_exprs = {**prefix_exprs, **(whole or {})}

    def build_window_sum(
        name: str, expr: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        clause = f"PARTITION BY {', '.join(partition_by)} " if partition_by else ""
        frame_end = "1 PRECEDING" if name in prefix_exprs else "UNBOUNDED FOLLOWING"
        frame = f"ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"coalesce(sum({expr}) OVER ({clause}{frame}), 0)"

    def build_range_offset(name: str) -> str:
        range_sum = build_window_sum(name, f"_own_{name}", group_keys, ["_range"])
        return range_sum if name in prefix_exprs else f"{range_sum} - _own_{name}"

    # Without boundaries there are no offsets, so avoid computing the input a second time.
    offset_input_df = binned_df if any(cuts.edge_lists) else binned_df.limit(0)
    # A boundary splits at most one group, so this table has at most two rows per boundary.
    offsets_df = (
        offset_input_df.groupBy(*partition_keys)
        .agg(
            *aliased_columns(
                **{f"_own_{name}": f"sum({expr})" for name, expr in sum_exprs.items()}
            )
        )
        .selectExpr(
            *(f"{column} AS _part_{i}" for i, column in enumerate(partition_keys)),
            f"{build_window_sum('_pieces', '1', group_keys, ['_range'])} AS _pieces",
            *(f"{build_range_offset(name)} AS _carried_{name}" for name in sum_exprs),
        )
        .filter("_pieces > 1")
    )
    local_sums = (
        f"{build_window_sum(name, sum_exprs[name], partition_keys, sort_keys)} AS _local_{name}"
        for name in sum_exprs
    )
    join_condition = " AND ".join(
        f"{column} <=> _part_{i}" for i, column in enumerate(partition_keys)
    )
    return (
        binned_df.selectExpr("*", *local_sums)
        .join(broadcast(offsets_df), F.expr(join_condition), "left")
        .selectExpr(
            *map(quoted, df.columns),
            *(
                f"_local_{name} + coalesce(_carried_{name}, 0) AS {name}"
                for name in sum_exprs
            ),
        )
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str = "rank",
) -> DataFrame:
    """Add each row's 0-based rank within its group. ``df`` is evaluated several times."""
    return with_prefix_sums(df, group_cols, order_cols, {output_col: "1"})
