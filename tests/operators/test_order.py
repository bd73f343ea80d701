"""Tests for order statistics, prefix sums and grouped medians with skewed values and groups."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkfit.operators.bins import Binning, compute_quantile_edges, with_bins
from sparkfit.operators.impurity import class_impurity, regression_impurity
from sparkfit.operators.ordering import (
    compute_range_boundaries,
    with_prefix_sums,
    with_rank,
)
from sparkfit.operators.quantiles import (
    RankIndex,
    approximate_quantiles,
    column_quantiles,
)
from sparkfit.runtime.frames import create_small_dataframe
from tests.helpers import assert_rows_equal, to_sorted_pandas


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=30)
)
def test_rank_index_matches_sorted_order_for_finite_doubles(spark, values):
    df = create_small_dataframe(
        spark, [(0, value) for value in values], "grp int, value double"
    )
    ranked_values = RankIndex(df, bins=4).values_at({0: range(len(values))})
    assert list(ranked_values.values()) == sorted(values)


def test_rank_index_handles_integers_beyond_double_precision(table):
    values = [-(2**63), -(2**63) + 1, -1, 0, *range(2**63 - 40, 2**63)]
    index = RankIndex(
        table("grp string, value bigint", [("a", v) for v in values]), bins=8
    )
    assert list(index.values_at({"a": range(len(values))}).values()) == values


@pytest.mark.parametrize("rule", ["nearest", "lower", "higher", "linear"])
def test_quantiles_of_skewed_and_narrow_range_columns(spark, rule):
    rng = np.random.default_rng(0)
    skewed_values = np.where(rng.random(20_000) < 0.4, 0.25, rng.normal(size=20_000))
    data = pd.DataFrame(
        {"hot": skewed_values, "narrow": -41.3 + rng.random(20_000) / 1e6}
    )
    probabilities = [0, 0.01, 0.25, 0.6, 1]
    quantiles = column_quantiles(
        spark.createDataFrame(data), ["hot", "narrow"], probabilities, rule
    )
    for column in data:
        assert quantiles[column] == pytest.approx(
            np.quantile(data[column], probabilities, method=rule), 1e-14
        )


def test_columns_without_finite_values_have_no_quantiles(table):
    df = table("a double, b int", [(math.nan, 1), (None, 3), (math.inf, None)])
    assert column_quantiles(df, ["a", "b"], [0.5], "linear") == {"b": [2.0]}
    assert column_quantiles(df.limit(0), ["a", "b"], [0.5]) == {}


def test_approximate_quantiles_respect_rank_error_for_clustered_values(spark):
    clustered_df = spark.range(50_000).selectExpr(
        "1e9 + id AS value", "double('nan') AS empty"
    )
    value_row, empty_row = approximate_quantiles(
        clustered_df, ["value", "empty"], {"q": 0.25}, 0.001
    ).collect()
    assert abs(value_row.q - 1e9 - 12_500) <= 25 and tuple(empty_row) == (
        "empty",
        0,
        None,
    )


def test_quantile_edges_are_independent_of_partitioning_and_balance_bins(spark):
    def compute_edges(num_partitions):
        hot_value_expr = "IF(id % 3 = 0, 0, id - 9) AS hot"
        columns = "exp(id / 2e4) AS skewed", "1e9 + id AS narrow", hot_value_expr
        df = spark.range(0, 200_000, 1, num_partitions).selectExpr(
            *columns, "double(NULL) AS empty"
        )
        return compute_quantile_edges(df, df.columns, 50)

    skewed_edges, narrow_edges, hot_edges, empty_edges = all_edges = compute_edges(2)
    assert (
        compute_edges(5) == all_edges
        and empty_edges == []
        and {0, math.nextafter(0, -1)} <= set(hot_edges)
    )
    for ranks in (np.log(skewed_edges) * 2e4, np.array(narrow_edges) - 1e9):
        np.testing.assert_allclose(ranks, np.arange(2000, 200_000, 4000), atol=500)


def test_bin_index_equals_number_of_edges_below_value(spark):
    edges_by_column = {
        f"bin {size}": list(range(0, 2 * size, 2)) for size in (0, 1, 2, 7, 8, 9, 300)
    }
    binnings = {name: Binning("id", [edges]) for name, edges in edges_by_column.items()}
    binned = to_sorted_pandas(
        with_bins(spark.range(-1, 602), binnings).where("`bin 300` >= 0"), "id"
    )
    for name, edges in edges_by_column.items():
        assert binned[name].tolist() == np.searchsorted(edges, range(-1, 602)).tolist()


@pytest.fixture(scope="module")
def skewed():
    """Return data where half the rows have a null group key and many share one timestamp."""
    rng, num_rows = np.random.default_rng(1), 6000
    micros = np.where(rng.random(num_rows) < 0.5, 7, rng.integers(0, 900, num_rows))
    return pd.DataFrame(
        {
            "the group": [None if i % 2 else f"g{i % 200}" for i in range(num_rows)],
            "micros": micros,
            "id": rng.permutation(num_rows),
            "amount": rng.integers(0, 5, num_rows),
        }
    )


def test_prefix_sums_span_range_boundaries_of_skewed_group(spark, skewed):
    timestamp_expr = "TIMESTAMP_NTZ '2024-03-10 02:30:00' + make_dt_interval(0, 0, 0, micros / 1e6) AS at"
    df = spark.createDataFrame(skewed).selectExpr("*", timestamp_expr)
    sum_exprs = {"rank": "1", "before": "amount"}
    result = with_prefix_sums(
        df, ["the group"], ["at", "id"], sum_exprs, whole={"all": "amount"}
    )
    result = to_sorted_pandas(result, "micros", "id")
    groups = result.groupby("the group", dropna=False).amount
    assert len(result) == len(skewed) and (result["rank"] == groups.cumcount()).all()
    assert (result.before == groups.cumsum() - result.amount).all()
    assert (result["all"] == groups.transform("sum")).all()

    ranges = to_sorted_pandas(
        with_bins(df, {"r": compute_range_boundaries(df, ["the group", "at", "id"])}),
        "r",
    )
    assert ranges.r.value_counts().max() < len(skewed) * max(
        0.2, 2 / ranges.r.nunique()
    )


def test_rank_handles_single_group_and_empty_input(table):
    df = table("x double", [(math.nan,), (2.0,), (None,), (-math.inf,)])
    assert_rows_equal(
        with_rank(df, [], ["x"]), [(None, 0), (-math.inf, 1), (2.0, 2), (math.nan, 3)]
    )
    assert with_rank(df.limit(0), [], ["x"]).count() == 0


def test_class_impurity(table):
    rows = [
        (None, "b"),
        (None, "b"),
        (None, "a"),
        (None, "a"),
        (1, "b"),
        (1, "b"),
        (2, None),
    ]
    result_df = class_impurity(table("g int, y string", rows), "g", "y")
    assert_rows_equal(
        result_df, [(None, 4, 1.0, 0.5, "a"), (1, 2, 0.0, 0.0, "b")], tolerance=0
    )


def test_regression_impurity(table):
    groups = {None: [1, 2, 3, 100], 1: [0.1], 2: [5, 5, 5, 9, 1], 3: [math.nan, None]}
    df = table(
        "g int, y double", [(g, y) for g, labels in groups.items() for y in labels]
    )
    assert_rows_equal(
        regression_impurity(df, "g", "y"),
        [
            (None, 4, 26.5, 2.5, 1801.25, 25),
            (1, 1, 0.1, 0.1, 0, 0),
            (2, 5, 5, 5, 6.4, 1.6),
        ],
    )
