"""Reference reinforcement learning algorithms that process pandas logs step by step."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd


def distinct(log_pdf):
    steps = log_pdf.drop_duplicates(["episode_id", "t"])
    return steps.sort_values(["logged_at", "episode_id", "t"], ignore_index=True)


def replay(log_pdf, update_rule, num_actions=6):
    """Replay the log and return (run, state, action, Q-value, update count) rows."""
    steps = list(distinct(log_pdf).itertuples())
    action_by_step = {(step.episode_id, step.t): step.action for step in steps}
    q, update_counts = defaultdict(float), Counter()
    for step in steps:
        next_q_values = [
            q[step.run_id, step.next_state, action] for action in range(num_actions)
        ]
        if step.done:
            next_value = 0
        elif update_rule == "q_learning":
            next_value = max(next_q_values)
        elif (step.episode_id, step.t + 1) in action_by_step:
            next_value = next_q_values[action_by_step[step.episode_id, step.t + 1]]
        else:
            continue
        key = step.run_id, step.state, step.action
        learning_rate = 0.1 if pd.isna(step.learning_rate) else step.learning_rate
        q[key] = (1 - learning_rate) * q[key] + learning_rate * (
            step.reward + 0.95 * next_value
        )
        update_counts[key] += 1
    return [(*key, q[key], count) for key, count in update_counts.items()]


def greedy_policy(q_table, num_actions=6):
    """Return (run, state, best action, Q-value, whether the action was visited) rows."""
    q_by_state = defaultdict(dict)
    for run, state, action, q, _ in q_table:
        q_by_state[run, state][action] = q
    rows = []
    for state_key, q_by_action in q_by_state.items():
        q_values = np.array(
            [q_by_action.get(action, 0.0) for action in range(num_actions)]
        )
        best_action = int(np.argmax(q_values >= q_values.max() - 1e-9))
        rows.append(
            (*state_key, best_action, float(q_values.max()), best_action in q_by_action)
        )
    return rows


def discounted_returns(timesteps, rewards, discount=0.95):
    """Compute one episode's raw and standardised returns. ``timesteps`` must be ascending."""
    returns = []
    running_return = 0.0
    next_t = timesteps[-1]
    for t, reward in zip(reversed(timesteps), reversed(rewards)):
        running_return = reward + discount ** (next_t - t) * running_return
        next_t = t
        returns.append(running_return)
    returns = np.array(returns[::-1])
    std = returns.std(ddof=1) if len(returns) > 1 else 0
    return returns, (returns - returns.mean()) / std if std else np.zeros(len(returns))
