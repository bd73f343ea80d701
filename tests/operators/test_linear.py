"""Tests for linear models on small synthetic datasets."""

import numpy as np
import pandas as pd
import pytest

from sparkfit.operators.linear.descent import (
    DescentConfig,
    full_batch_descent,
    run_minibatch_descents,
)
from sparkfit.operators.linear.least_squares import lasso, ridge, ridge_objective
from sparkfit.operators.linear.moments import compute_moments
from tests.brute_force import linear
from tests.helpers import assert_rows_equal


@pytest.fixture(scope="module")
def data():
    """Return regression data with a large-offset, a constant and an irrelevant feature."""
    a, b, noise = np.random.default_rng(2).normal(size=(3, 300))
    return pd.DataFrame(
        {"far": a + 1e7, "flat": 0.1, "idle": b, "y": 2 * a + 0.1 * noise}
    )


@pytest.mark.parametrize(
    ("solver", "slow"), [(ridge, linear.ridge), (lasso, linear.lasso)]
)
def test_moments_are_numerically_stable_with_large_offsets(spark, data, solver, slow):
    moments = compute_moments(spark.createDataFrame(data).repartition(5), list(data))
    x, y = data.to_numpy()[:, :-1], data.y.to_numpy()
    fit = solver(moments, 0.05)
    np.testing.assert_allclose(fit.weights, slow(x, y, 0.05)[0], atol=1e-8)
    assert fit.weights[1] == 0
    residuals = x @ fit.weights + fit.intercept - y
    assert moments.mean_squared_error(*fit) == pytest.approx(np.mean(residuals**2))


def test_ridge_gradient_matches_hand_computed_values(table):
    df = table("x int, y int", [(1, 2), (2, 4)])
    result_df = ridge_objective(df, ["x"], "y", np.zeros(1), penalty=0)
    assert_rows_equal(result_df, [("x", 0.0, -10.0, 10.0, 20**0.5 / 2)])
    empty_input_result_df = ridge_objective(
        df.limit(0), ["x"], "y", np.ones(1), penalty=1
    )
    assert_rows_equal(empty_input_result_df, [("x", 1.0, None, None, None)])


def test_minibatch_descent_over_all_rows_matches_full_batch_descent(table):
    df = table(
        "id int, x double, y double", [(1, 0.5, 1.0), (5, 1.0, 3.0), (9, -1.0, 0.0)]
    )
    full_batch_steps = full_batch_descent(
        compute_moments(df, ["x", "y"]), 0.1, penalty=0.3, steps=20
    )
    minibatch_df = run_minibatch_descents(
        df, ["x"], "y", "id", [DescentConfig(3, 0.1, penalty=0.3)], steps=20
    )
    assert_rows_equal(
        minibatch_df.select("step", "weights"), [step[:2] for step in full_batch_steps]
    )
    with pytest.raises(ValueError, match="schedule"):
        DescentConfig(1, 0.1, schedule="cubic")
