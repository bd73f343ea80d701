"""Physical plan tests for predicate pushdown, column pruning, shuffles and JVM-only execution."""

import re

import pytest

from sparkfit.plans.catalog import discover_jobs
from tests.helpers import plan_of


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "name",
    [
        "prepare_training_splits",
        "impute_median_flagged",
        "clip_iqr",
        "noise_augmentation",
        "kfold_assign",
        "target_encode",
        "stored_tree_score",
    ],
)
def test_fitted_transforms_scan_once_without_shuffles_or_python_udfs(
    spark, data_dir, name
):
    plan = plan_of(discover_jobs()[name](spark, data_dir))
    assert plan.count("FileScan") == 1
    assert not re.search(r"\bExchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("learning_rate_rewards", "EqualTo(phase,eval)", "next_state"),
        ("policy_test_curve", "EqualTo(phase,eval)", "state"),
        ("greedy_policy", "EqualTo(learner,q_learning)", "received_at"),
        ("polynomial_basis", "LessThan(petal_width,Infinity)", "label"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, data_dir, name, pushed, unread
):
    plan = plan_of(discover_jobs()[name](spark, data_dir))
    scans = re.findall(r"PushedFilters: (.*), ReadSchema: (.*)", plan)
    assert pushed in scans[0][0] and not any(unread in columns for _, columns in scans)


def test_transition_windows_are_partitioned_by_range(spark, data_dir):
    plan = plan_of(discover_jobs()["build_transitions"](spark, data_dir))
    windows = re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan)
    assert windows and all("_range" in window for window in windows)
