"""Tests for offline reinforcement learning, including code paths for very long runs and episodes."""

import re

import numpy as np
import pytest

from sparkfit.operators.ordering import split_by_range_boundaries
from sparkfit.operators.rl.policies import (
    TabularTask,
    select_greedy_actions,
    policy_values,
)
from sparkfit.operators.rl.replay import Replay
from sparkfit.operators.rl.returns import with_returns
from sparkfit.operators.rl.steps import transitions
from sparkfit.operators.rl.values import ValueSolver
from tests.brute_force import rl
from tests.helpers import assert_rows_equal, to_sorted_pandas, plan_of, collect_tuples
from tests.step_logs import ACTIONS, create_taxi_steps_df, generate_step_log

LOG = generate_step_log()


@pytest.fixture
def chain(table):
    """Return two episodes that move from state 0 to state 1, then to the goal with reward 1."""
    return table(
        "episode_id bigint, t int", [(1, 0), (1, 1), (2, 0), (2, 1)]
    ).selectExpr(
        *(
            "*",
            "1L AS run_id",
            "double(NULL) AS learning_rate",
            "t AS state",
            "0 AS action",
        ),
        *(
            "double(t) AS reward",
            "t + 1 AS next_state",
            "t = 1 AS done",
            "0 AS logged_at",
        ),
    )


@pytest.fixture
def small_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_replay_matches_hand_computed_values(chain):
    q_tables_df = Replay("q_learning", actions=1).q_tables(chain)
    assert_rows_equal(q_tables_df, [(1, 0, 0, 0.0095, 2), (1, 1, 0, 0.19, 2)])
    assert Replay("sarsa", actions=1).q_tables(chain.limit(0)).count() == 0


@pytest.mark.parametrize(
    "limits", [{}, {"steps_in_memory": 60}, {"wave_steps": 45}], ids=str
)
@pytest.mark.parametrize("rule", ["q_learning", "sarsa"])
def test_in_memory_streamed_and_chunked_replay_match_reference(
    spark, small_arrow_batches, rule, limits
):
    q_tables_df = Replay(rule, ACTIONS, **limits).q_tables(
        create_taxi_steps_df(spark, LOG)
    )
    assert_rows_equal(q_tables_df, rl.replay(LOG, rule, ACTIONS))


def test_transitions_do_not_span_missing_steps(spark):
    steps = rl.distinct(LOG)
    steps = steps.assign(step_no=steps.groupby("run_id").cumcount())
    action_by_step = steps.set_index(["episode_id", "t"]).action.to_dict()
    expected = [
        (
            step.episode_id,
            step.t,
            step.step_no,
            action_by_step.get((step.episode_id, step.t + 1)),
        )
        for step in steps.itertuples()
    ]
    result_df = transitions(create_taxi_steps_df(spark, LOG))
    assert_rows_equal(
        result_df.select("episode_id", "t", "step_no", "next_action"), expected
    )


@pytest.fixture
def many_runs(spark):
    """Return four-step episodes, with the first 250 in run 0 and two in each remaining run."""
    return spark.range(3000).selectExpr(
        *(
            "id DIV 4 AS episode_id",
            "int(id % 4) AS t",
            "IF(id < 1000, 0, id DIV 8) AS run_id",
        ),
        *("0 AS state", "int(id) AS action", "1D AS reward", "0 AS next_state"),
        *("id % 4 = 3 AS done", "FALSE AS truncated", "id AS logged_at"),
    )


def test_short_runs_are_scanned_and_shuffled_once(many_runs):
    result_df = transitions(many_runs)
    short_runs_plan = re.split(r"\n   \+- ", plan_of(result_df))[0]
    assert short_runs_plan.count("Exchange") == short_runs_plan.count("Range (") == 1
    step_numbers = [i if i < 1000 else i % 8 for i in range(3000)]
    assert_rows_equal(
        result_df.select("action", "step_no", "episodes_finished", "next_action"),
        [
            (i, step_no, step_no // 4, None if i % 4 == 3 else i + 1)
            for i, step_no in enumerate(step_numbers)
        ],
    )


def test_long_and_heavily_duplicated_runs_are_not_assigned_to_one_task(
    spark, many_runs
):
    duplicates_df = (
        many_runs.where("action = 2000").crossJoin(spark.range(3000)).drop("id")
    )
    (short_runs_df, _), (long_runs_df, _) = split_by_range_boundaries(
        many_runs.union(duplicates_df), "run_id", ["logged_at"]
    )
    short_run_ids = [
        run_id for (run_id,) in collect_tuples(short_runs_df.select("run_id"))
    ]
    assert short_run_ids and not {0, 250} & set(short_run_ids)
    assert len(short_run_ids) + long_runs_df.count() == 6000


def test_transitions_handle_nulls_conflicting_duplicates_and_empty_input(
    table, many_runs
):
    schema = "episode_id bigint, t int, run_id bigint, action int, done boolean, logged_at bigint"
    edge_cases = [
        *[(-1, 0, 900, 1, False, 5)] * 2,
        (-1, 1, 900, None, False, 6),
        (-1, 1, 900, 2, True, None),
        (-1, None, 900, 3, None, 7),
        (None, 0, 900, 4, False, None),
        (-1, 0, None, 5, False, 1),
        (-1, 1, None, 6, False, 2),
    ]
    edge_cases = table(schema, edge_cases).selectExpr("*", "FALSE AS truncated")
    result_df = transitions(many_runs.unionByName(edge_cases, allowMissingColumns=True))
    assert_rows_equal(
        result_df.where("state IS NULL").drop("state", "reward", "next_state"),
        [
            (None, 0, 900, 0, 0, 4, None, False),
            (-1, 0, 900, 1, 0, 1, 2, False),
            (-1, 1, 900, 2, 0, 2, None, True),
            (-1, None, 900, 3, 1, 3, 3, None),
            (-1, 0, None, 0, 0, 5, 6, False),
            (-1, 1, None, 1, 0, 6, None, False),
        ],
    )
    assert transitions(many_runs.limit(0)).count() == 0


def test_value_solver_matches_hand_computed_values(chain):
    assert_rows_equal(
        ValueSolver().optimal_values(chain), [(0, 0, 2, 0.95), (1, 0, 2, 1.0)]
    )
    assert_rows_equal(
        ValueSolver().behaviour_values(chain.where("done")), [(1, 0, 2, 1.0)]
    )
    assert ValueSolver().optimal_values(chain.limit(0)).count() == 0


@pytest.mark.parametrize(
    "solve", [ValueSolver.optimal_values, ValueSolver.behaviour_values]
)
def test_join_based_solver_matches_in_memory_solver(spark, solve):
    steps_df = create_taxi_steps_df(spark, LOG)
    join_based_df = solve(
        ValueSolver(0.2, tolerance=1e-7, in_memory_outcomes=0), steps_df
    )
    assert_rows_equal(
        join_based_df, collect_tuples(solve(ValueSolver(0.2), steps_df)), tolerance=1e-7
    )


def test_greedy_selection_ignores_untried_actions_without_default_value(table):
    q_values_df = table(
        "state int, action int, q double", [(0, 2, -1.0), (0, 1, -1.0 - 1e-10)]
    )
    assert_rows_equal(select_greedy_actions(q_values_df, 3), [(0, 1, -1.0, True)])
    assert_rows_equal(
        select_greedy_actions(q_values_df, 3, untried=0.0), [(0, 0, 0.0, False)]
    )


def test_policy_rollout_stops_at_horizon_or_unseen_state_action_pair(chain, table):
    policies_df = table("run_id int, state int, action int", [(1, 0, 0), (2, 1, 1)])
    assert_rows_equal(
        policy_values(policies_df, chain, TabularTask(3, 2, horizon=2)),
        [(1, 1, 1), (2, 0, 0)],
    )
    assert_rows_equal(
        policy_values(policies_df, chain, TabularTask(3, 2, horizon=1)),
        [(1, 0, 0), (2, 0, 0)],
    )


@pytest.mark.parametrize(
    ("discount", "block_steps"),
    [(0.95, 65_536), (0.95, 50), (0.9999, 500), (1, 500), (0, 9)],
)
def test_returns_handle_long_episodes_and_missing_steps(table, discount, block_steps):
    rng = np.random.default_rng(10)
    timesteps = np.flatnonzero(rng.random(20_000) < 0.9).tolist()
    episodes = {
        1: (timesteps, rng.normal(1, 1, len(timesteps)).tolist()),
        2: ([0, 1, 2], [1.0, 1.0, 1.0]),
        3: ([7], [5.0]),
        4: ([0, 5, 2**31 - 1], [0.0, 0.0, 0.0]),
        5: ([3, 9000, 2**31 - 1], [1.0, 2.0, 3.0]),
    }
    steps = [
        (episode_id, *step)
        for episode_id, episode in episodes.items()
        for step in zip(*episode)
    ]
    steps = table("episode_id int, t int, reward double", steps)
    result = to_sorted_pandas(
        with_returns(steps, discount, block_steps), "episode_id", "t"
    )
    expected = np.hstack(
        [rl.discounted_returns(*episode, discount) for episode in episodes.values()]
    )
    actual = result[["discounted_return", "standardized_return"]].T
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)
