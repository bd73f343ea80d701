"""Per-node statistics for a decision tree applied to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkfit.functions.expressions import number, quoted
from sparkfit.operators.trees.criteria import Criterion
from sparkfit.operators.trees.tree import Tree, node_depth, path_to
from sparkfit.runtime.frames import (
    broadcast_if_small,
    aliased_columns,
    create_small_dataframe,
)


def describe_nodes(
    tree: Tree, df: DataFrame, label: str, criterion: Criterion
) -> DataFrame:
    """Summarise the labelled rows at every node, reached or not, in one scan.

    Columns: node, depth, row_count, impurity, feature, threshold, prediction (the criterion's
    estimate from these rows) and sums (of the criterion's statistics, such as class counts).
    """
    feature_names = dict(enumerate(tree.features))
    nodes_df = create_small_dataframe(
        df.sparkSession,
        (
            (
                node_id,
                node_depth(node_id),
                node.value,
                feature_names.get(node.feature),
                node.threshold,
            )
            for node_id, node in tree.nodes.items()
        ),
        "node bigint, depth int, value double, feature string, threshold double",
    )
    routed_df = df.selectExpr(f"double({quoted(label)}) AS y", f"{tree.leaf()} AS leaf")
    explode_path_sql = f"explode({path_to('leaf')}) AS node"
    agg_exprs = criterion.sums("t")
    if criterion.centered:
        centers_df = broadcast_if_small(nodes_df, len(tree.nodes))
        exploded_df = routed_df.selectExpr("y", explode_path_sql).join(
            centers_df, "node"
        )
        stats_df = (
            exploded_df.selectExpr("node", "y - value AS y")
            .groupBy("node")
            .agg(*aliased_columns(**agg_exprs))
        )
    else:
        exploded_df = (
            routed_df.groupBy("leaf")
            .agg(*aliased_columns(**agg_exprs))
            .selectExpr(*agg_exprs, explode_path_sql)
        )
        stats_df = exploded_df.groupBy("node").agg(
            *aliased_columns(**{name: f"sum({name})" for name in agg_exprs})
        )
    center_sql = "value" if criterion.centered else "0D"
    return nodes_df.join(
        broadcast_if_small(stats_df, len(tree.nodes)), "node", "left"
    ).selectExpr(
        "node",
        "depth",
        "bigint(coalesce(t0, 0)) AS row_count",
        f"IF(t0 > 0, double({criterion.impurity(*agg_exprs)}), NULL) AS impurity",
        "feature",
        "threshold",
        f"IF(t0 > 0, {center_sql} + ({criterion.estimate(*agg_exprs)}), NULL) AS prediction",
        f"array({', '.join(f'coalesce({name}, 0)' for name in list(agg_exprs)[1:])}) AS sums",
    )


def with_gains(nodes_df: DataFrame, noise_floor: float = 1e-6) -> DataFrame:
    """Add each split's ``gain``: the decrease in count-weighted impurity from parent to children."""
    weighted_impurity = "coalesce(row_count * impurity, 0)"
    # Put each node in a window partition with its children so the node table is computed only once.
    exploded_df = nodes_df.selectExpr(
        "*", "explode(array(node, shiftright(node, 1))) AS family"
    )
    gain_sql = f"sum(IF(family = node, {weighted_impurity}, -{weighted_impurity})) OVER (PARTITION BY family)"
    thresholded_gain_sql = f"IF(raw_gain < {number(noise_floor)}, 0D, raw_gain)"
    return (
        exploded_df.selectExpr("*", f"{gain_sql} AS raw_gain")
        .filter("family = node")
        .selectExpr(
            *nodes_df.columns,
            f"IF(feature IS NULL, NULL, {thresholded_gain_sql}) AS gain",
        )
    )
