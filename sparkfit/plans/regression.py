"""Least-squares jobs: ridge and lasso fits, cross-validation and gradient descent histories."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.dates import date_parts, decimal_year_to_date
from sparkfit.functions.expressions import all_finite, constant, number, weighted_sum
from sparkfit.operators.features.cleaning import MinMaxModel
from sparkfit.operators.linear.descent import (
    DescentConfig,
    full_batch_descent,
    run_minibatch_descents,
)
from sparkfit.operators.linear.least_squares import (
    Solver,
    cross_validate,
    compute_fold_moments,
    lasso,
    ridge,
    ridge_objective,
)
from sparkfit.operators.linear.moments import (
    Moments,
    compute_grouped_moments,
    compute_moments,
    pooled,
)
from sparkfit.operators.metrics import error_measures
from sparkfit.operators.trees.boosting import logistic_gradient, squared_gradient
from sparkfit.plans.inputs import (
    IS_TEST,
    IS_TRAIN,
    load_complete_home_sales,
    load_complete_features,
)
from sparkfit.runtime.folders import Folder, resolve_output_folder
from sparkfit.runtime.frames import collect_bounded, create_small_dataframe
from sparkfit.runtime.patterns import run_concurrently
from sparkfit.sources.csv_files import round_trip_csv
from sparkfit.sources.tables import FEATURES, HOME_FEATURES, HOME_MEASURES, read_table
from sparkfit.sources.weights import load_tensors

ALPHAS = np.logspace(-4, 4, 20).tolist()
RIDGE_PENALTY = 0.001
FEATURES_AND_RESPONSE = [*FEATURES, "response"]
DATED_FEATURES = ["year", "month", "day", *HOME_FEATURES[1:]]
SGD_PENALTIES = (1e-7, 1e-5, 0.001, 0.01, 1, 10, 100)


def _compute_ranges(columns: Sequence[str], train_moments: Moments) -> MinMaxModel:
    bounds = np.column_stack([train_moments.low, train_moments.high]).tolist()
    return MinMaxModel(dict(zip(columns, bounds)))


def house_price_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test prices with ridge regression, tuning the penalty by 10-fold cross-validation."""
    return _predict_house_prices(
        data_dir, ridge, resolve_output_folder(spark, output_dir, "house_price_ridge")
    )


def house_price_lasso(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test prices with lasso regression, tuning the penalty by 10-fold cross-validation."""
    return _predict_house_prices(
        data_dir, lasso, resolve_output_folder(spark, output_dir, "house_price_lasso")
    )


def _predict_house_prices(data_dir: str, solver: Solver, output: Folder) -> DataFrame:
    sales = read_table(output.spark, data_dir, "home_deals")

    def prepare_split(split: str) -> DataFrame:
        return (
            round_trip_csv(
                sales.filter(f"source_file = '{split}'"), output / f"{split}_export"
            )
            .filter(all_finite(HOME_MEASURES))
            .selectExpr("*", f"{decimal_year_to_date('transaction_date')} AS deal_date")
            .selectExpr("*", *date_parts("deal_date"))
        )

    train_df, test_df = run_concurrently(output.spark, prepare_split, ["train", "test"])
    fold_moments = compute_fold_moments(
        train_df, [*DATED_FEATURES, "unit_price"], "deal_no"
    )
    moments = pooled(fold_moments)
    cv_mse, alpha = cross_validate(
        [fold.scaled_like(moments) for fold in fold_moments], solver, ALPHAS
    ).best
    model = solver(moments.scaled_like(moments), alpha)
    output.write_json("weights.json", dict(model.terms(DATED_FEATURES)))

    min_price = number(moments.low[-1])
    price_range = number(moments.high[-1] - moments.low[-1])
    scaled_df = _compute_ranges(DATED_FEATURES, moments).transform(test_df)
    predictions = scaled_df.selectExpr(
        "deal_no",
        "unit_price",
        f"{min_price} + {price_range} * {model.prediction(DATED_FEATURES)} AS predicted_price",
        f"{number(alpha)} AS alpha",
        f"{number(cv_mse)} AS cv_mse",
    )
    test_metrics = error_measures(predictions, "unit_price", "predicted_price").first()
    output.report(alpha=alpha, cv_mse=cv_mse, test=test_metrics.asDict())
    return predictions


def ridge_cv_scores(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Compute the validation MSE of ridge regression for each penalty and fold."""
    return _compute_fold_scores(spark, data_dir, ridge, folds)


def lasso_cv_scores(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Compute the validation MSE of lasso regression for each penalty and fold."""
    return _compute_fold_scores(spark, data_dir, lasso, folds)


def _compute_fold_scores(
    spark: SparkSession, data_dir: str, solver: Solver, folds: int
) -> DataFrame:
    fold_moments = compute_fold_moments(
        load_complete_features(spark, data_dir), FEATURES_AND_RESPONSE, "row_id", folds
    )
    scores = cross_validate(fold_moments, solver, ALPHAS)
    return create_small_dataframe(
        spark,
        (
            (
                alpha_idx,
                fold,
                ALPHAS[alpha_idx],
                fold_moments[fold].rows,
                mse,
                scores.mean_errors[alpha_idx],
            )
            for (alpha_idx, fold), mse in np.ndenumerate(scores.errors)
        ),
        "alpha_no int, fold int, alpha double, fold_rows bigint, fold_mse double, mean_mse double",
    )


def lasso_path(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = (0.001, 0.01, 0.05, 0.1, 0.5),
) -> DataFrame:
    """Compute the lasso path on the min-max scaled feature table and flag zero coefficients."""
    moments = compute_moments(
        load_complete_features(spark, data_dir), FEATURES_AND_RESPONSE
    )
    return create_small_dataframe(
        spark,
        (
            (alpha, term, weight, weight == 0)
            for alpha in alphas
            for term, weight in lasso(moments.scaled_like(moments), alpha).terms(
                FEATURES
            )
        ),
        "alpha double, term string, weight double, is_zero boolean",
    )


def ridge_descent_step_sizes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step_sizes: Sequence[float] = (0.5, 0.1, 0.05, 0.01),
    steps: int = 1000,
) -> DataFrame:
    """Run full-batch ridge gradient descent on a CSV export to compare convergence by step size."""
    output = resolve_output_folder(spark, output_dir, "ridge_descent_step_sizes")
    df = round_trip_csv(read_table(spark, data_dir, "feature_rows"), output / "export")
    moments = compute_moments(
        df.filter(all_finite(FEATURES_AND_RESPONSE)), FEATURES_AND_RESPONSE
    )
    return create_small_dataframe(
        spark,
        (
            (step_size, *step)
            for step_size in step_sizes
            for step in full_batch_descent(
                moments.scaled_like(moments), step_size, RIDGE_PENALTY, steps
            )
        ),
        "step_size double, step int, weights array<double>, objective double, norm_loss double, "
        "diverged boolean",
    )


def _run_house_price_sgd(
    spark: SparkSession, data_dir: str, configs: Sequence[DescentConfig], steps: int
) -> DataFrame:
    """Run each SGD config on the scaled training sales, evaluating every step on the full test set."""
    sales = load_complete_home_sales(spark, data_dir)
    moments_by_split = compute_grouped_moments(
        sales.filter(f"{IS_TRAIN} OR {IS_TEST}"), HOME_MEASURES, IS_TEST
    )
    train_moments = moments_by_split.get(0)
    test_moments = moments_by_split.get(1)
    if train_moments is None:
        raise ValueError("there are no usable training rows")
    scaled_df = _compute_ranges(HOME_MEASURES, train_moments).transform(
        sales.filter(IS_TRAIN)
    )
    history = run_minibatch_descents(
        scaled_df,
        HOME_FEATURES,
        "unit_price",
        "deal_no",
        configs,
        steps,
        held_out=test_moments.scaled_like(train_moments) if test_moments else None,
        row_count=train_moments.rows,
    )
    test_count_expr = f"{test_moments.rows if test_moments else 0}L AS test_rows"
    return history.selectExpr("*", "held_out_mse AS test_mse", test_count_expr)


def linear_sgd_batch_sizes(
    spark: SparkSession,
    data_dir: str,
    batch_sizes: Sequence[int] = (1, 5, 10, 20),
    rates: dict[str, float] | None = None,
    steps: int = 1000,
) -> DataFrame:
    """Return the house price SGD history for each batch size and learning rate schedule.

    ``rates`` maps each schedule to its base learning rate.
    """
    rates = rates or {"constant": 0.01, "sqrt": 0.05, "inverse": 0.05}
    configs = [
        DescentConfig(size, rates[schedule], schedule)
        for size in batch_sizes
        for schedule in rates
    ]
    return _run_house_price_sgd(spark, data_dir, configs, steps).selectExpr(
        "size(ids) AS batch_size",
        f"{constant([config.schedule for config in configs], 'array<string>')}[series] AS schedule",
        "step",
        "rate",
        "ids AS deal_nos",
        "weights",
        "batch_loss AS batch_mse",
        "test_mse",
        "sqrt(test_mse * test_rows) AS test_norm",
    )


def ridge_sgd_penalty_sweep(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = SGD_PENALTIES,
    steps: int = 1000,
) -> DataFrame:
    """Rank ridge penalties by the final test MSE of mini-batch SGD on house prices."""
    configs = [
        DescentConfig(batch_size=20, rate=0.01, penalty=penalty)
        for penalty in penalties
    ]
    penalty_expr = f"{constant(list(penalties), 'array<double>')}[series] AS penalty"
    final_step_df = (
        _run_house_price_sgd(spark, data_dir, configs, steps)
        .filter(f"step = {steps}")
        .selectExpr(penalty_expr, "weights", "test_rows", "test_mse")
    )
    sort_keys = [("test_mse", "ascending"), ("penalty", "ascending")]
    ranking = (
        collect_bounded(final_step_df, len(configs), "descents")
        .sort_by(sort_keys)
        .to_pylist()
    )
    return create_small_dataframe(
        spark,
        ((*record.values(), rank) for rank, record in enumerate(ranking, start=1)),
        "penalty double, weights array<double>, test_rows bigint, test_mse double, rank int",
    )


def ridge_sgd_history(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = SGD_PENALTIES,
    steps: int = 1000,
) -> DataFrame:
    """Return every SGD step of the penalty sweep, including the regularised batch objective."""
    configs = [
        DescentConfig(batch_size=20, rate=0.01, penalty=penalty)
        for penalty in penalties
    ]
    penalty_expr = f"{constant(list(penalties), 'array<double>')}[series]"
    squared_norm_expr = (
        "aggregate(weights, 0D, (total, weight) -> total + weight * weight)"
    )
    return _run_house_price_sgd(spark, data_dir, configs, steps).selectExpr(
        f"{penalty_expr} AS penalty",
        "step",
        "ids AS deal_nos",
        "weights",
        "batch_loss AS batch_mse",
        f"batch_loss + {penalty_expr} * {squared_norm_expr} AS batch_objective",
        "test_mse",
    )


def _load_stored_weights(spark: SparkSession, data_dir: str) -> np.ndarray:
    weights = read_table(spark, data_dir, "model_weights")
    return load_tensors(weights, "linear", {"theta": (len(FEATURES),)})["theta"]


def ridge_loss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ridge objective and its gradient at the stored linear model's weights."""
    df = load_complete_features(spark, data_dir)
    weights = _load_stored_weights(spark, data_dir)
    return ridge_objective(df, FEATURES, "response", weights, RIDGE_PENALTY)


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the absolute and relative errors of the stored linear model."""
    prediction_expr = weighted_sum(FEATURES, _load_stored_weights(spark, data_dir))
    df = load_complete_features(spark, data_dir)
    return error_measures(
        df.selectExpr("response", f"{prediction_expr} AS prediction"), "response"
    )


def pseudo_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pseudo-residuals for the first boosting round from the stored linear model's score.

    These are the negative gradients of the squared loss on the response and of the logistic loss
    on the class label. The logistic residual is null for unlabelled rows.
    """
    score_expr = weighted_sum(FEATURES, _load_stored_weights(spark, data_dir))
    df = load_complete_features(spark, data_dir).selectExpr(
        "*", f"{score_expr} AS score"
    )
    return df.select(
        "row_id",
        "score",
        (-squared_gradient(df.response, df.score)).alias("squared_residual"),
        (-logistic_gradient(2 * df.target - 1, df.score)).alias("logistic_residual"),
    )
