"""Test that networks reach their target held-out accuracy and save the state needed to resume."""

import numpy as np
import pytest

from sparkfit.functions.expressions import array_from_columns
from sparkfit.plans import dense_nets, pole
from sparkfit.plans.catalog import get_result_queries
from tests.helpers import to_sorted_pandas

SMALL_TRANSFORMER = {
    "model.width": 32,
    "model.blocks": 2,
    "training.epochs": 8,
    "training.warmup_steps": 8,
    "training.learning_rate": 0.01,
}


def test_dense_net_reaches_target_accuracy_on_sequential_split(spark, data_dir, folder):
    result = to_sorted_pandas(
        dense_nets.dense_net_train_evaluate(spark, data_dir, folder.path), "row_id"
    )
    train_size = len(result) * 8 // 10
    assert result.split.tolist() == ["train"] * train_size + ["test"] * (
        len(result) - train_size
    )
    accuracy = (result.prediction == result.target)[train_size:].mean()
    assert len(result) < 1500 or accuracy >= 0.85
    assert folder.read_json("report.json")["test_accuracy"] == pytest.approx(accuracy)
    assert result.confidence.between(0.5, 1).all()


def test_resumed_run_matches_uninterrupted_run(spark, data_dir):
    runs = to_sorted_pandas(
        dense_nets.training_resume_checkpoint(spark, data_dir), "epoch"
    ).set_index("run")
    uninterrupted = runs.loc["straight"]
    assert uninterrupted.epoch.tolist() == list(range(10))
    assert uninterrupted.to_numpy().tolist() == runs.loc["resumed"].to_numpy().tolist()
    assert (np.diff(uninterrupted.global_step) > 0).all()
    first = uninterrupted.iloc[0]
    last = uninterrupted.iloc[-1]
    assert last.val_loss < first.val_loss and (
        last.train_rows < 1200 or last.val_accuracy >= 0.85
    )


def test_policy_gradient_improves_objective(spark, data_dir, query, folder):
    steps = query(
        "SELECT DISTINCT episode_id, t, probs[action + 1] AS chance, standardized_return "
        f"FROM pole_steps JOIN ({get_result_queries()['discounted_returns']}) USING (episode_id, t) "
        "WHERE phase = 'train' AND state IS NOT NULL AND probs IS NOT NULL ORDER BY episode_id, t"
    )
    result = to_sorted_pandas(
        pole.policy_gradient_train(spark, data_dir, folder.path), "episode_id", "t"
    )
    np.testing.assert_allclose(result.advantage, steps.standardized_return, atol=1e-9)
    objective = (result.advantage * result.action_chance / steps.chance).mean()
    assert len(result) < 3000 or objective >= 0.02
    history = to_sorted_pandas(spark.read.parquet((folder / "history").path), "epoch")
    assert history.objective.max() == pytest.approx(objective, abs=1e-4)
