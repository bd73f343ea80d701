"""Tests for validation, metrics, meshes and training-log analysis."""

import datetime
import math

import pytest
from pyspark.sql.functions import col
from sparkfit.operators.training_logs import (
    best_epochs,
    replay_early_stopping,
    compute_epoch_metrics,
    get_latest_records,
)
from sparkfit.operators.validation import check_rules, narrow_integers, profile_columns
from tests.helpers import assert_rows_equal

NAN = math.nan


def test_profiled_integers_are_downcast_at_type_limits(table):
    schema = "`a.b` bigint, b bigint, c int, none bigint, word string"
    df = table(schema, [(-128, 128, 32768, None, ""), (127, -32768, 0, None, None)])
    profiles = profile_columns(df)
    assert [profile.null_count for profile in profiles] == [0, 0, 0, 2, 1]
    narrowed_dtypes = narrow_integers(df, profiles).dtypes
    assert [dtype for _, dtype in narrowed_dtypes] == [
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "string",
    ]
    with pytest.raises(ValueError, match="empty"):
        profile_columns(df.limit(0))


def test_null_counts_as_rule_violation(table):
    df = table("id int, x int", [(4, 1), (7, None), (9, -1)])
    rules = {"it's positive": col("x") > 0, "has id": "id IS NOT NULL"}
    expected_failure = (
        "it's positive",
        3,
        2,
        7,
        False,
        "it's positive fails for 2 of 3 rows",
    )
    assert_rows_equal(
        check_rules(df, rules, "id"),
        [expected_failure, ("has id", 3, 0, None, True, None)],
    )


def test_epoch_metrics_use_latest_record_per_batch(table):
    early = datetime.datetime(2024, 3, 1)
    late = datetime.datetime(2024, 3, 2)
    log_df = table(
        "log_id bigint, epoch int, phase string, batch_no int, batch_rows int, loss double, "
        "correct int, logged_at timestamp_ntz",
        [
            (9, 0, "train", 0, 10, 9.0, 0, early),
            (2, 0, "train", 0, 10, 8.0, 0, late),
            *[(3, 0, "train", 0, 30, 1.0, 15, late)] * 2,
            (4, 0, "train", 1, 10, 5.0, 5, early),
            (5, 0, "train", 2, 10, None, 10, early),
            (6, 1, "val", 0, 4, NAN, 1, early),
        ],
    ).selectExpr("*", "1L AS run_id")
    expected = [
        (1, 0, 50, 2.0, 0.6, 0, None, None),
        (1, 1, 0, None, None, 4, NAN, 0.25),
    ]
    assert_rows_equal(compute_epoch_metrics(get_latest_records(log_df)), expected)


@pytest.mark.parametrize("block_epochs", [3, 1000])
def test_early_stopping_is_independent_of_block_size(table, block_epochs):
    cases = {
        ("plain", False, 0.0): ([1.0, 0.8, 0.9, 0.85, 0.1], (2, 0.8, 6)),
        ("creeping", False, 0.1): ([1.0, 0.94, 0.88, 0.82, 0.7], (8, 0.7, None)),
        ("accuracy", True, 0.0): ([0.5, NAN, 0.6], (4, 0.6, None)),
        ("starts diverged", False, 0.0): ([NAN, 0.2, 0.1], (0, NAN, 4)),
        ("short", False, 0.0): ([0.3], (0, 0.3, None)),
    }
    scores_df = table(
        "run string, higher_is_better boolean, min_delta double, epoch int, score double",
        [
            (*key, 2 * i, score)
            for key, (curve, _) in cases.items()
            for i, score in enumerate(curve)
        ],
    )
    result_df = replay_early_stopping(
        scores_df, scores_df.columns[:3], patience=2, block_epochs=block_epochs
    )
    assert_rows_equal(
        result_df, [(*key, *expected) for key, (_, expected) in cases.items()]
    )


def test_best_epoch_is_earliest_within_rounding_tolerance(table):
    curves = {1: [0.9, 0.5 + 1e-13, None, 0.5, 0.5, -math.inf], 2: [NAN, None]}
    rows = [
        (run_id, epoch, loss)
        for run_id in curves
        for epoch, loss in enumerate(curves[run_id])
    ]
    result_df = best_epochs(
        table("run_id int, epoch int, val_loss double", rows), block_epochs=2
    )
    assert_rows_equal(result_df, [(1, 6, 1, 0.5), (2, 2, None, None)], tolerance=0)
