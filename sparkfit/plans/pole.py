"""Policy gradient jobs over logs from pole-balancing agents."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.draws import categorical
from sparkfit.functions.expressions import number
from sparkfit.operators.neural.networks import DenseNet, SequenceTransformer
from sparkfit.operators.neural.optimiser import Recipe, expected_gain_loss
from sparkfit.operators.neural.scoring import Model, classify, classify_sequences
from sparkfit.operators.neural.training import Trainer, as_examples, history_table
from sparkfit.operators.rl.returns import episode_losses, with_returns
from sparkfit.operators.rl.steps import STEP_KEY, deduplicate_steps
from sparkfit.runtime.folders import resolve_output_folder
from sparkfit.runtime.frames import checkpoint_reliably, aliased_columns
from sparkfit.sources.tables import read_table

OBSERVATIONS, ACTIONS = 4, 2
LOGGED_PROBABILITY_EXPR = "double(get(probs, action)) AS logged_chance"
POLICY_NETWORK = DenseNet((OBSERVATIONS, 128, ACTIONS))
POLICY_TRAINING_CONFIG = Recipe(epochs=10, batch_size=256, learning_rate=3e-3)
SEQUENCE_NETWORK = SequenceTransformer(inputs=OBSERVATIONS, width=64, blocks=2)


def discounted_returns(
    spark: SparkSession, data_dir: str, discount: float = 0.95
) -> DataFrame:
    """Compute each step's discounted return, both raw and standardised within its episode."""
    steps = deduplicate_steps(read_table(spark, data_dir, "pole_steps"), "reward")
    return with_returns(steps, discount).drop("reward")


def policy_gradient_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reward and policy gradient loss for each training episode."""
    log_df = read_table(spark, data_dir, "pole_steps").filter("phase = 'train'")
    steps = deduplicate_steps(
        log_df, "run_id", "episode_no", LOGGED_PROBABILITY_EXPR, "reward"
    )
    return episode_losses(with_returns(steps), "run_id", "episode_no")


def policy_test_curve(
    spark: SparkSession, data_dir: str, goal: float = 200
) -> DataFrame:
    """Compute each run's mean evaluation reward curve and flag where it reaches ``goal``."""
    log_df = read_table(spark, data_dir, "pole_steps").filter("phase = 'eval'")
    count_expr = "count(DISTINCT episode_id)"
    return (
        deduplicate_steps(log_df, "run_id", "episode_no", "reward")
        .groupBy("run_id", "episode_no")
        .agg(
            *aliased_columns(
                episodes=count_expr, avg_reward=f"sum(reward) / {count_expr}"
            )
        )
        .selectExpr("*", f"avg_reward >= {number(goal)} AS goal_met")
    )


def policy_actions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return the stored policy's probabilities, greedy action and sampled action per observation."""
    model = Model.stored(
        read_table(spark, data_dir, "model_weights"), "pole_policy", POLICY_NETWORK
    )
    log_df = read_table(spark, data_dir, "pole_steps").filter("state IS NOT NULL")
    sample_expr = categorical("probabilities", ACTIONS, f"policy:{seed}", *STEP_KEY)
    return classify(deduplicate_steps(log_df, "state"), "state", model).selectExpr(
        *STEP_KEY,
        "probabilities",
        "prediction AS greedy_action",
        f"{sample_expr} AS sampled_action",
    )


def policy_gradient_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **overrides
) -> DataFrame:
    """Train a new policy on logged episodes, using importance sampling for off-policy correction.

    The objective is the mean of the advantage times the ratio of the action's new probability to
    its logged probability. Extra keyword arguments override ``POLICY_TRAINING_CONFIG``.
    """
    output = resolve_output_folder(spark, output_dir, "policy_gradient_train")
    log_df = read_table(spark, data_dir, "pole_steps").filter("phase = 'train'")
    steps = deduplicate_steps(
        log_df, "state", "action", LOGGED_PROBABILITY_EXPR, "reward"
    )
    valid_steps = checkpoint_reliably(
        with_returns(steps)
        .filter("state IS NOT NULL AND logged_chance IS NOT NULL")
        .withColumnRenamed("standardized_return", "advantage")
    )
    key_expr = f"struct({', '.join(STEP_KEY)})"
    examples = as_examples(
        valid_steps, key_expr, "state", "action", "advantage / logged_chance"
    )
    config = replace(POLICY_TRAINING_CONFIG, **overrides)
    trainer = Trainer(
        POLICY_NETWORK,
        config,
        output / "checkpoints",
        expected_gain_loss,
        keep_best=True,
    )
    history, best_checkpoint = trainer.fit(examples, examples)
    history_df = history_table(spark, history)
    output.write_table(
        "history",
        history_df.selectExpr("epoch", "global_step", "-val_loss AS objective"),
    )
    scored_df = classify(valid_steps, "state", best_checkpoint.model(np.float64))
    return scored_df.selectExpr(
        *STEP_KEY, "action", "advantage", "probabilities[action] AS action_chance"
    )


def sequence_transformer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each episode window with the stored transformer, masking missing observations."""
    weights = read_table(spark, data_dir, "model_weights")
    model = Model.stored(weights, "sequence", SEQUENCE_NETWORK)
    steps = deduplicate_steps(read_table(spark, data_dir, "pole_steps"), "state")
    return classify_sequences(steps, "episode_id", "t", "state", model).selectExpr(
        "episode_id", "window_no", "tokens", "hidden", "prediction", "probabilities"
    )
