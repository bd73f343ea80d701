"""Label impurity metrics per group. Null group keys form their own group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.functions.expressions import is_finite, quoted
from sparkfit.operators.ordering import with_prefix_sums
from sparkfit.runtime.frames import checkpoint_reliably, aliased_columns


def class_impurity(df: DataFrame, group_column: str, label_column: str) -> DataFrame:
    """Compute row_count, entropy (bits), gini and the majority class for each group.

    Majority ties are broken by the smallest class label.
    """
    group_key = quoted(group_column)
    label = quoted(label_column)
    class_counts = (
        df.filter(f"{label} IS NOT NULL")
        .groupBy(group_key, label)
        .agg(*aliased_columns(_n="count(*)"))
    )
    return class_counts.groupBy(group_key).agg(
        *aliased_columns(
            row_count="sum(_n)",
            entropy="IF(count(*) = 1, 0D, log2(sum(_n)) - sum(_n * log2(_n)) / sum(_n))",
            gini="1 - sum(pow(_n, 2)) / pow(sum(_n), 2)",
            majority=f"min(struct(-_n, {label} AS name)).name",
        )
    )


def regression_impurity(
    df: DataFrame, group_column: str, label_column: str
) -> DataFrame:
    """Compute row_count, mean, median, variance and median_deviation of finite labels per group.

    The median is exact. It is computed from cumulative counts of the distinct values, so no group
    has to be collected into a single task.
    """
    values_df = df.filter(is_finite(quoted(label_column))).selectExpr(
        f"{quoted(group_column)} AS grp", f"double({quoted(label_column)}) AS value"
    )
    value_counts = checkpoint_reliably(
        values_df.groupBy("grp", "value").agg(*aliased_columns(n="count(*)"))
    )
    ranked_df = with_prefix_sums(
        value_counts, ["grp"], ["value"], {"below": "n"}, whole={"size": "n"}
    )
    # A value's row count in the upper half of its group minus its row count in the lower half.
    signed_count = "(n - 2 * least(greatest(size / 2 - below, 0), n))"
    median_exprs = (
        f"max(IF({rank} BETWEEN below AND below + n - 1, value, NULL))"
        for rank in ("(size - 1) DIV 2", "size DIV 2")
    )
    median_stats = ranked_df.groupBy("grp").agg(
        *aliased_columns(
            median=" + ".join(f"{expr} / 2" for expr in median_exprs),
            median_deviation=f"greatest(sum({signed_count} * value) / sum(n), 0)",
        )
    )
    mean_stats = values_df.groupBy(*aliased_columns(same="grp")).agg(
        *aliased_columns(
            row_count="count(*)",
            mean="avg(value)",
            variance="IF(min(value) = max(value), 0D, var_pop(value))",
        )
    )
    return mean_stats.join(median_stats, F.expr("same <=> grp")).selectExpr(
        f"grp AS {quoted(group_column)}",
        "row_count",
        "mean",
        "median",
        "variance",
        "median_deviation",
    )
