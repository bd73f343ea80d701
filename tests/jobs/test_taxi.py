"""Test tabular reinforcement learning jobs against sequential replays and the Bellman equations."""

import numpy as np
import pytest

from sparkfit.plans import streams, taxi
from tests.brute_force import rl
from tests.helpers import assert_rows_equal, to_sorted_pandas


@pytest.fixture(scope="module")
def steps(query):
    return rl.distinct(query("FROM taxi_steps"))


def training(steps, learner):
    return steps[(steps.learner == learner) & (steps.phase == "train")]


@pytest.mark.parametrize("learner", ["q_learning", "sarsa"])
def test_replay_matches_reference(spark, data_dir, steps, folder, learner):
    train = training(steps, learner)
    q_tables_df = getattr(taxi, f"{learner}_replay")(spark, data_dir, folder.path)
    assert_rows_equal(q_tables_df, rl.replay(train, learner))
    rewards_df = spark.read.parquet((folder / "episode_rewards").path)
    expected = train.groupby("episode_id").reward.sum().items()
    assert_rows_equal(rewards_df.select("episode_id", "total_reward"), expected)


def test_greedy_policy(spark, data_dir, steps):
    expected = rl.greedy_policy(rl.replay(training(steps, "q_learning"), "q_learning"))
    assert_rows_equal(taxi.greedy_policy(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "rule"),
    [(taxi.greedy_policy_value, "q_learning"), (taxi.sarsa_policy_value, "sarsa")],
)
def test_policy_values_match_backward_induction(spark, data_dir, steps, job, rule):
    counts = np.zeros((500, 6, 1))
    rewards = np.zeros((500, 6, 2))
    transitions = np.zeros((500, 6, 500))
    np.add.at(counts, (steps.state, steps.action), 1)
    np.add.at(
        rewards, (steps.state, steps.action), steps[["reward", "done"]].to_numpy(float)
    )
    np.add.at(
        transitions,
        (steps.state, steps.action, steps.next_state),
        ~steps.done.to_numpy(),
    )
    rewards = rewards / np.maximum(counts, 1)
    transitions = transitions / np.maximum(counts, 1)
    policies, expected = {}, []
    for run_id, state, action, *_ in rl.greedy_policy(
        rl.replay(training(steps, rule), rule)
    ):
        policies.setdefault(run_id, np.zeros(500, int))[state] = action
    for run_id, policy in policies.items():
        r = rewards[range(500), policy]
        p = transitions[range(500), policy]
        v = np.zeros((500, 2))
        for _ in range(200):
            v = r + p @ v
        expected.append((run_id, *v[steps.state[steps.t == 0]].mean(axis=0)))
    assert_rows_equal(job(spark, data_dir), expected)


def test_offline_q_values_satisfy_bellman_optimality_equations(spark, data_dir, steps):
    result = to_sorted_pandas(
        taxi.offline_q_iteration(spark, data_dir), "state", "action"
    )
    max_q = result.groupby("state").q.max()
    targets = steps.reward + 0.95 * ~steps.done * steps.next_state.map(max_q).fillna(0)
    expected = (
        targets.groupby([steps.state, steps.action]).agg(["size", "mean"]).reset_index()
    )
    np.testing.assert_allclose(
        result.drop(columns="is_best"), expected, atol=1e-10, rtol=0
    )
    greedy_rows = result[result.q >= result.state.map(max_q) - 1e-6].drop_duplicates(
        "state"
    )
    assert result.index[result.is_best].equals(greedy_rows.index)


def test_offline_sarsa_values_satisfy_bellman_expectation_equations(
    spark, data_dir, steps
):
    key_cols = ["learner", "state", "action"]
    result = to_sorted_pandas(taxi.offline_sarsa_evaluation(spark, data_dir), *key_cols)
    q = result.set_index(key_cols).q.to_dict()
    next_steps = steps[["episode_id", "t", "action"]].assign(t=steps.t - 1)
    joined = steps.merge(
        next_steps, on=["episode_id", "t"], how="left", suffixes=("", "_next")
    )
    joined = joined[
        (joined.phase == "train") & (joined.done | joined.action_next.notna())
    ]
    next_q = [
        q.get(key, 0)
        for key in zip(joined.learner, joined.next_state, joined.action_next)
    ]
    joined = joined.assign(target=joined.reward + 0.95 * ~joined.done * next_q)
    expected = joined.groupby(key_cols).target.agg(["size", "mean"])
    assert list(q) == expected.index.tolist()
    np.testing.assert_allclose(result[["steps", "q"]], expected, atol=1e-10, rtol=0)


def test_epsilon_decays_and_exploration_is_uniform(spark, data_dir, steps):
    train = steps[steps.phase == "train"]
    episodes = train.drop_duplicates("episode_id").set_index("episode_id")
    train = train.sort_values(["episode_id", "t"], ignore_index=True)
    policy = to_sorted_pandas(
        taxi.offline_q_iteration(spark, data_dir).where("is_best"), "state"
    )
    result = to_sorted_pandas(
        taxi.epsilon_greedy_assign(spark, data_dir), "episode_id", "t"
    )
    assert (
        result.episode_no == train.episode_id.map(episodes.groupby("run_id").cumcount())
    ).all()
    assert (
        result.greedy_action == train.state.map(policy.set_index("state").action)
    ).all()
    np.testing.assert_allclose(result.epsilon, 0.99 ** np.ceil(result.episode_no / 10))
    assert (result.explored | (result.assigned_action == result.greedy_action)).all()
    num_explored = result.explored.sum()
    epsilon = result.epsilon
    assert abs(num_explored - epsilon.sum()) <= 5 * np.sqrt(epsilon @ (1 - epsilon))
    deviation = np.bincount(result.assigned_action[result.explored]) - num_explored / 6
    assert len(deviation) == 6 and np.abs(deviation).max() <= 5 * np.sqrt(
        num_explored * 5 / 36
    )


def test_streaming_q_learning_matches_replay_without_late_steps(
    spark, data_dir, steps, folder
):
    train = training(steps, "q_learning")
    is_on_time = train.received_at - train.logged_at <= np.timedelta64(1, "h")
    q_tables_df = streams.stream_q_learning(spark, data_dir, folder.path)
    assert_rows_equal(q_tables_df, rl.replay(train[is_on_time], "q_learning"))
    assert folder.read_json("report.json") == {"late_steps": sum(~is_on_time)}
