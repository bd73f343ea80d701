"""Compare least-squares jobs with reference models fitted directly on the input rows."""

import datetime
from decimal import Decimal

import numpy as np
import pytest

from sparkfit.plans import regression
from sparkfit.sources.tables import FEATURES, HOME_MEASURES
from tests.brute_force import linear
from tests.helpers import assert_rows_equal, to_sorted_pandas

ALPHAS = [10 ** (-4 + 8 * i / 19) for i in range(20)]


@pytest.fixture(scope="module")
def wide(query):
    rows = query(
        "FROM feature_rows WHERE isfinite(COLUMNS('feature_|response')) ORDER BY row_id"
    )
    return rows[[*FEATURES, "response"]].to_numpy()


@pytest.fixture(scope="module")
def deals(query):
    rows = query(
        "FROM home_deals WHERE isfinite(COLUMNS(* EXCLUDE source_file)) ORDER BY deal_no"
    )
    measures = rows.set_index("deal_no")[HOME_MEASURES].astype(float)
    return [
        measures[rows.source_file.to_numpy() == split] for split in ("train", "test")
    ]


def with_date_parts(measures):
    date_parts = []
    for decimal_year in measures.transaction_date:
        year, fraction = divmod(Decimal(str(decimal_year)), 1)
        start = datetime.date(int(year), 1, 1)
        end = datetime.date(int(year) + 1, 1, 1)
        sale_date = start + datetime.timedelta(int(fraction * (end - start).days))
        date_parts.append(sale_date.timetuple()[:3])
    return np.hstack([date_parts, measures.to_numpy()[:, 1:]])


@pytest.mark.parametrize(
    ("job", "solve"),
    [
        (regression.house_price_ridge, linear.ridge),
        (regression.house_price_lasso, linear.lasso),
    ],
)
def test_house_price_model_uses_best_alpha(spark, data_dir, deals, folder, job, solve):
    train, test = map(with_date_parts, deals)
    scaled = linear.minmax_scale(train, train)
    x, y = scaled[:, :-1], scaled[:, -1]
    cv_error, best_alpha = min(
        (np.mean(linear.fold_errors(x, y, solve, a)), a) for a in ALPHAS
    )
    weights, intercept = solve(x, y, best_alpha)
    y_pred = linear.minmax_scale(test, train)[:, :-1] @ weights + intercept
    y_pred = y_pred * np.ptp(train[:, -1]) + train[:, -1].min()

    expected = [
        (*row, best_alpha, cv_error) for row in zip(deals[1].index, test[:, -1], y_pred)
    ]
    assert_rows_equal(job(spark, data_dir, folder.path), expected)
    saved_weights = folder.read_json("weights.json")
    assert list(saved_weights.values()) == pytest.approx(
        [*weights, intercept], abs=1e-9
    )
    relative_l2 = np.linalg.norm(y_pred - test[:, -1]) / np.linalg.norm(test[:, -1])
    assert folder.read_json("report.json")["test"]["relative_l2"] == pytest.approx(
        relative_l2
    )


@pytest.mark.parametrize(
    ("job", "solve"),
    [
        (regression.ridge_cv_scores, linear.ridge),
        (regression.lasso_cv_scores, linear.lasso),
    ],
)
def test_cross_validation_scores_match_reference(spark, data_dir, wide, job, solve):
    fold_sizes = [len(fold) for fold in np.array_split(wide, 10)]
    expected = []
    for i, alpha in enumerate(ALPHAS):
        errors = linear.fold_errors(wide[:, :-1], wide[:, -1], solve, alpha)
        expected += [
            (i, f, alpha, fold_sizes[f], errors[f], np.mean(errors)) for f in range(10)
        ]
    assert_rows_equal(job(spark, data_dir), expected)


def test_lasso_path_has_exact_zeros(spark, data_dir, wide):
    scaled = linear.minmax_scale(wide, wide)
    expected = []
    for alpha in (0.001, 0.01, 0.05, 0.1, 0.5):
        weights = np.append(*linear.lasso(scaled[:, :-1], scaled[:, -1], alpha))
        expected += [
            (alpha, name, w, w == 0)
            for name, w in zip([*FEATURES, "intercept"], weights)
        ]
    assert_rows_equal(regression.lasso_path(spark, data_dir), expected)


def test_full_batch_gradient_descent_matches_reference_at_each_step(
    spark, data_dir, wide
):
    scaled = linear.minmax_scale(wide, wide)
    expected = []
    x, y = scaled[:, :-1], scaled[:, -1]
    for step_size in (0.5, 0.1, 0.05, 0.01):
        w, objective = np.zeros(20), 0
        for step in range(1, 1001):
            if objective <= 1e12:
                w = w - step_size * (2 * (x @ w - y) @ x / len(y) + 0.002 * w)
                objective = np.mean((x @ w - y) ** 2) + 0.001 * w @ w
            norm_objective = np.linalg.norm(x @ w - y) / len(
                y
            ) + 0.001 * np.linalg.norm(w)
            state = (
                (None,) * 3
                if objective > 1e12
                else (w.tolist(), objective, norm_objective)
            )
            expected.append((step_size, step, *state, objective > 1e12))
    assert_rows_equal(regression.ridge_descent_step_sizes(spark, data_dir), expected)


def test_minibatch_sgd_matches_replay_of_reported_batches(spark, data_dir, deals):
    train, test = (
        linear.minmax_scale(split.to_numpy(), deals[0].to_numpy()) for split in deals
    )
    history = to_sorted_pandas(
        regression.linear_sgd_batch_sizes(spark, data_dir), "step"
    )
    runs = history.groupby(["batch_size", "schedule"])
    assert runs.size().tolist() == [1000] * 12
    for (batch_size, schedule), steps in runs:
        w, expected = np.zeros(6), []
        for step, deal_nos in zip(steps.step, steps.deal_nos):
            assert len(deal_nos) == batch_size and (np.diff(deal_nos) > 0).all()
            batch = train[[deals[0].index.get_loc(deal_no) for deal_no in deal_nos]]
            lr = {"constant": 0.01, "sqrt": 0.05 / step**0.5, "inverse": 0.05 / step}[
                schedule
            ]
            w = (
                w
                - lr
                * 2
                * (batch[:, :-1] @ w - batch[:, -1])
                @ batch[:, :-1]
                / batch_size
            )
            batch_loss, test_loss = (
                (rows[:, :-1] @ w - rows[:, -1]) ** 2 for rows in (batch, test)
            )
            expected.append(
                [*w, lr, batch_loss.mean(), test_loss.mean(), test_loss.sum() ** 0.5]
            )
        metrics = steps[["rate", "batch_mse", "test_mse", "test_norm"]]
        actual = np.hstack([np.stack(steps.weights), metrics])
        np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_penalty_sweep_approximates_full_batch_gradient_descent(spark, data_dir, deals):
    train, test = (
        linear.minmax_scale(split.to_numpy(), deals[0].to_numpy()) for split in deals
    )
    x, y = train[:, :-1], train[:, -1]
    sweep = to_sorted_pandas(
        regression.ridge_sgd_penalty_sweep(spark, data_dir), "rank"
    )
    assert (
        sweep["rank"].tolist() == list(range(1, 8))
        and sweep.test_mse.is_monotonic_increasing
    )
    for row in sweep.itertuples():
        w = np.zeros(6)
        for _ in range(1000):
            w = w - 0.02 * ((x @ w - y) @ x / len(y) + row.penalty * w)
        sgd_mse, gd_mse = (
            np.mean((test[:, :-1] @ coef - test[:, -1]) ** 2)
            for coef in (row.weights, w)
        )
        assert (row.test_rows, row.test_mse) == (len(test), pytest.approx(sgd_mse))
        assert row.penalty > 10 or row.test_mse == pytest.approx(gd_mse, rel=0.1)


def test_ridge_sgd_history_matches_replay_of_reported_batches(spark, data_dir, deals):
    train = linear.minmax_scale(deals[0].to_numpy(), deals[0].to_numpy())
    history = to_sorted_pandas(regression.ridge_sgd_history(spark, data_dir), "step")
    assert history.groupby("penalty").size().tolist() == [1000] * 7
    for penalty, steps in history[history.penalty <= 10].groupby("penalty"):
        w, objectives = np.zeros(6), []
        for deal_nos in steps.deal_nos:
            x, y = np.hsplit(train[deals[0].index.get_indexer(deal_nos)], [6])
            w = w - 0.02 * ((x @ w - y[:, 0]) @ x / 20 + penalty * w)
            objectives.append(np.mean((x @ w - y[:, 0]) ** 2) + penalty * w @ w)
        np.testing.assert_allclose(steps.batch_objective, objectives)
