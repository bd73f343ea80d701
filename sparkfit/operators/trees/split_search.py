"""Exact split search over all distinct values, for many nodes and features in one query.

Small nodes are searched directly, using cumulative sums over each feature's distinct values. For
large nodes that would sort the whole table in a few tasks, so values are first aggregated map-side
into buckets. Every bucket boundary is an exact candidate, and excluding a bucket's rows from both
children gives a lower bound on the loss of any split inside it. Buckets are pruned using this
bound, and each remaining one is searched independently, value by value. Both strategies give the
same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from sparkfit.functions.expressions import number, quoted
from sparkfit.operators.bins import Binning, compute_quantile_edges, with_bins
from sparkfit.operators.quantiles import unpivot_finite_values
from sparkfit.operators.trees.criteria import Criterion
from sparkfit.runtime.frames import (
    MAX_BROADCAST_ROWS,
    collect_bounded,
    checkpoint_reliably,
    aliased_columns,
    create_small_dataframe,
    task_count,
)

# Nodes with up to this many rows are searched directly, without bucketing.
MAX_DIRECT_SEARCH_ROWS = 100_000
MIN_TASK_CELLS = 5_000
ROWS_PER_BUCKET = 5_000_000
MIN_BUCKETS, MAX_BUCKETS = 512, 16_384
_SPLIT_COLUMNS = ("node", "feature", "value", "next_value", "impurity", "loss")


def bucket_count(row_count: int) -> int:
    """Return the number of buckets per feature for the given row count."""
    return min(MAX_BUCKETS, max(MIN_BUCKETS, row_count // ROWS_PER_BUCKET))


def _value_window_sql(partition_by: str, frame_end: str = "CURRENT ROW") -> str:
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    return f"OVER (PARTITION BY {partition_by} ORDER BY value {frame})"


@dataclass(frozen=True)
class SplitSearch:
    """Finds the split that minimizes count-weighted impurity for each node.

    Losses within the criterion's tolerance are tied; ties go to the lowest feature index, then the
    lowest threshold. ``slack`` allows a split whose loss is at most that much above the optimum,
    which usually avoids the second scan. If ``require_gain`` is false, a split need not reduce
    impurity.

    In the query plans, aggregate columns are prefixed with ``s`` for a single value or bucket,
    ``b`` for the preceding buckets, ``l`` for the left child and ``t`` for the node total.
    """

    criterion: Criterion
    slack: float = 0.0
    require_gain: bool = True

    def best(self, unpivoted_df: DataFrame, value_count: int) -> DataFrame:
        """Return the best split for each node, omitting nodes with no valid split.

        ``unpivoted_df`` has one row per training row and feature, with columns node, feature, value
        and y. Large nodes also have a ``bucket`` that is non-decreasing in value. The result has
        the left child's maximum ``value``, the right child's minimum ``next_value``, the node's
        ``impurity``, the ``loss``, and each child's row count, impurity and estimate.
        """
        if "bucket" in unpivoted_df.columns:
            candidates_df = self._bucket_candidates(unpivoted_df)
        else:
            # Small nodes need no map-side combine, so the aggregation and windows share a shuffle.
            # Spark's size-based partitioning would give these narrow, CPU-heavy rows too few tasks.
            num_partitions = task_count(
                unpivoted_df.sparkSession, value_count, MIN_TASK_CELLS
            )
            partitioned_df = unpivoted_df.repartition(num_partitions, "node", "feature")
            stats_df = self._summed(partitioned_df, ["node", "feature", "value"])
            candidates_df = self._near_best(
                self._accumulated(stats_df, "value"), "node, feature"
            )
        left, right = self._sides()
        row_number_sql = (
            "row_number() OVER (PARTITION BY node ORDER BY feature, value) AS place"
        )
        return (
            candidates_df.selectExpr("*", "min(loss) OVER (PARTITION BY node) AS least")
            .filter("loss <= least + tolerance")
            .selectExpr("*", row_number_sql)
            .filter("place = 1")
            .selectExpr(
                *_SPLIT_COLUMNS,
                *self._describe("left", left),
                *self._describe("right", right),
            )
        )

    def _names(self, prefix: str) -> list[str]:
        return list(self.criterion.sums(prefix))

    def _sides(self) -> tuple[list[str], list[str]]:
        left = self._names("l")
        return left, [
            f"({total_col} - {left_col})"
            for total_col, left_col in zip(self._names("t"), left)
        ]

    def _describe(self, side: str, sums: Sequence[str]) -> list[str]:
        return [
            f"bigint({sums[0]}) AS {side}_rows",
            f"double({self.criterion.impurity(*sums)}) AS {side}_impurity",
            f"double({self.criterion.estimate(*sums)}) AS {side}_estimate",
        ]

    def _loss(self, *child_sums: Sequence[str]) -> str:
        terms = (
            f"IF({s[0]} > 0, {s[0]} * ({self.criterion.impurity(*s)}), 0)"
            for s in child_sums
        )
        return f"({' + '.join(terms)}) / t0"

    def _summed(
        self, df: DataFrame, keys: Sequence[str], **extra_aggs: str
    ) -> DataFrame:
        return df.groupBy(*keys).agg(
            *aliased_columns(**self.criterion.sums("s"), **extra_aggs)
        )

    def _accumulated(self, stats_df: DataFrame, min_value_col: str) -> DataFrame:
        """Add cumulative (left child) sums and node totals to per-value or per-bucket sums."""
        running_window = _value_window_sql("node, feature")
        full_window = _value_window_sql("node, feature", "UNBOUNDED FOLLOWING")
        return stats_df.selectExpr(
            "*",
            f"lead({min_value_col}) OVER (PARTITION BY node, feature ORDER BY value) AS next_value",
            *(
                f"sum({s}) {running_window} AS {alias}"
                for s, alias in zip(self._names("s"), self._names("l"))
            ),
            *(
                f"sum({s}) {full_window} AS {alias}"
                for s, alias in zip(self._names("s"), self._names("t"))
            ),
        )

    def _near_best(self, candidates_df: DataFrame, partition_by: str) -> DataFrame:
        """Score candidates and keep those tied for the minimum loss in each window partition."""
        impurity = f"({self.criterion.impurity(*self._names('t'))})"
        scored_df = candidates_df.filter("l0 < t0").selectExpr(
            "*",
            f"{self._loss(*self._sides())} AS loss",
            f"{impurity} AS impurity",
            f"{self.criterion.tolerance(impurity)} AS tolerance",
        )
        gain_condition = "least < impurity - tolerance" if self.require_gain else "TRUE"
        return (
            scored_df.selectExpr(
                "*", f"min(loss) OVER (PARTITION BY {partition_by}) AS least"
            )
            .filter(f"loss <= least + tolerance AND {gain_condition}")
            .selectExpr(
                *_SPLIT_COLUMNS, "tolerance", *self._names("l"), *self._names("t")
            )
        )

    def _bucket_candidates(self, unpivoted_df: DataFrame) -> DataFrame:
        bucket_keys = ["node", "feature", "bucket"]
        sum_cols, (left, right) = self._names("s"), self._sides()
        preceding_sums = [
            f"({left_col} - {sum_col})" for left_col, sum_col in zip(left, sum_cols)
        ]
        impurity = f"({self.criterion.impurity(*self._names('t'))})"
        min_boundary_loss = (
            f"min(IF(l0 < t0, {self._loss(left, right)}, double('inf')))"
        )
        margin = f"2 * {self.criterion.tolerance(impurity)} - {number(self.slack)}"
        search_condition = f"low < value AND bound <= {min_boundary_loss} OVER (PARTITION BY node) + {margin}"
        gain_condition = f"bound < {impurity}" if self.require_gain else "TRUE"
        stats_df = self._summed(
            unpivoted_df, bucket_keys, low="min(value)", value="max(value)"
        )
        buckets_df = checkpoint_reliably(
            self._accumulated(stats_df, "low")
            .selectExpr("*", f"{self._loss(preceding_sums, right)} AS bound")
            .selectExpr("*", f"{search_condition} AND {gain_condition} AS open")
        )
        boundary_splits_df = self._near_best(buckets_df, "node")
        active_buckets_df = buckets_df.filter("open").selectExpr(
            *bucket_keys,
            "next_value AS beyond",
            *(
                f"{sql} AS {name}"
                for sql, name in zip(preceding_sums, self._names("b"))
            ),
            *self._names("t"),
        )
        active_count = active_buckets_df.count()
        if active_count == 0:
            return boundary_splits_df
        if active_count <= MAX_BROADCAST_ROWS:
            active_buckets_df = broadcast(active_buckets_df)
            unpivoted_df = unpivoted_df.join(active_buckets_df, bucket_keys, "semi")
        partition_by = ", ".join(bucket_keys)
        next_value_sql = (
            f"lead(value) OVER (PARTITION BY {partition_by} ORDER BY value)"
        )
        interior_splits_df = (
            self._summed(unpivoted_df, [*bucket_keys, "value"])
            .join(active_buckets_df, bucket_keys)
            .selectExpr(
                "*",
                f"coalesce({next_value_sql}, beyond) AS next_value",
                *(
                    f"{offset_col} + sum({sum_col}) {_value_window_sql(partition_by)} AS {alias}"
                    for offset_col, sum_col, alias in zip(
                        self._names("b"), sum_cols, left
                    )
                ),
            )
        )
        return boundary_splits_df.unionByName(
            self._near_best(interior_splits_df, partition_by)
        )


def find_best_split_per_feature(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    search: SplitSearch,
    direct_rows: int = MAX_DIRECT_SEARCH_ROWS,
) -> DataFrame:
    """Each feature's own best split, over the labelled rows where that feature is finite.

    One row per feature: place, feature, row_count, impurity, and threshold, left_rows and loss,
    which are null if it has no split.
    """
    labelled_df = df.filter(f"{quoted(label)} IS NOT NULL")
    unpivoted_df = unpivot_finite_values(
        labelled_df, features, f"double({quoted(label)}) AS y"
    ).selectExpr("grp AS node", "grp AS feature", "value", "y")
    impurity = search.criterion.impurity(*search.criterion.sums("t").values())
    stats_df = unpivoted_df.groupBy("node").agg(
        *aliased_columns(size="count(*)", impurity=impurity)
    )
    feature_stats = {
        record["node"]: (record["size"], record["impurity"])
        for record in collect_bounded(stats_df, len(features), "features").to_pylist()
    }
    max_row_count = max((count for count, _ in feature_stats.values()), default=0)
    if max_row_count > direct_rows:
        edges = compute_quantile_edges(
            labelled_df, features, bucket_count(max_row_count)
        )
        unpivoted_df = with_bins(
            unpivoted_df, {"bucket": Binning("value", edges, choice="feature")}
        )
    summary_df = create_small_dataframe(
        df.sparkSession,
        (
            (i, name, *feature_stats.get(i, (0, None)))
            for i, name in enumerate(features)
        ),
        "place int, feature string, row_count bigint, impurity double",
    )
    splits_df = search.best(
        unpivoted_df, sum(count for count, _ in feature_stats.values())
    ).selectExpr("node AS place", "value AS threshold", "left_rows", "loss")
    return summary_df.join(broadcast(splits_df), "place", "left")
