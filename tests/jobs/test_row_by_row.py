"""Compare jobs with row-by-row Python implementations that are independent of the library's SQL."""

import math
import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from sparkfit.plans import ingest, pole, regression, streams, taxi, training_runs
from sparkfit.plans.inputs import CENSUS_COLUMNS
from sparkfit.sources.tables import FEATURES, read_table
from tests.helpers import assert_rows_equal, to_sorted_pandas


@pytest.fixture(scope="module")
def records(database):
    """Return a function that reads a table's distinct rows as dictionaries."""

    def read_records(table_name):
        relation = database.sql(f"SELECT DISTINCT * FROM {table_name}")
        columns = relation.columns
        return [dict(zip(columns, row)) for row in relation.fetchall()]

    return read_records


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def max_non_null(rows, column, default):
    return max(
        (row[column] for row in rows if row[column] is not None), default=default
    )


def with_null_settings(spark, data_dir, folder, table_name, key, columns):
    """Write a log copy with `columns` null in about 10% of rows, never in a run's first row."""
    condition = (
        f"xxhash64({key}) % 10 = 0 AND {key} > min({key}) OVER (PARTITION BY run_id)"
    )
    log_df = read_table(spark, data_dir, table_name)
    exprs = (
        f"IF({condition}, NULL, {c}) AS {c}" if c in columns else c
        for c in log_df.columns
    )
    folder.write_table(f"{table_name}.parquet", log_df.selectExpr(*exprs))
    return folder.path


def test_learning_rate_rewards(spark, data_dir, records, folder):
    rewards = defaultdict(list)
    for (run_id, learner), steps in group_rows(
        records("taxi_steps"), "run_id", "learner"
    ).items():
        learning_rate = max_non_null(steps, "learning_rate", 0.1)
        for (_, phase), episode in group_rows(steps, "episode_id", "phase").items():
            if phase == "eval" and any(
                step["done"] or step["truncated"] for step in episode
            ):
                reward_by_step = {step["t"]: step["reward"] for step in episode}
                rewards[learner, learning_rate].append(
                    (run_id, sum(reward_by_step.values()))
                )
    expected = []
    for key, episode_rewards in rewards.items():
        runs, totals = zip(*episode_rewards)
        expected.append(
            (*key, len(set(runs)), len(totals), sum(totals), statistics.mean(totals))
        )
    input_dir = with_null_settings(
        spark, data_dir, folder, "taxi_steps", "t", ["learning_rate"]
    )
    assert_rows_equal(taxi.learning_rate_rewards(spark, input_dir), expected)


def test_sweep_leaderboard(spark, data_dir, records, folder):
    runs_by_params = defaultdict(list)
    for (run_id,), log in group_rows(records("training_log"), "run_id").items():
        log.sort(key=lambda record: (record["logged_at"], record["log_id"]))
        latest = {(r["epoch"], r["batch_no"]): r for r in log if r["phase"] == "val"}
        epochs = group_rows(
            (r for r in latest.values() if r["loss"] is not None), "epoch"
        ).values()
        pairs = (
            np.array([(r["loss"], r["batch_rows"]) for r in epoch]).T
            for epoch in epochs
        )
        losses = [np.average(loss, weights=batch_sizes) for loss, batch_sizes in pairs]
        params = max_non_null(log, "hidden_dim", 512), max_non_null(
            log, "learning_rate", 0.0003
        )
        runs_by_params[params].append(
            (min(filter(math.isfinite, losses), default=None), run_id)
        )
    leaderboard = []
    for params, runs in runs_by_params.items():
        scored = [run for run in runs if run[0] is not None]
        mean = statistics.fmean(loss for loss, _ in scored) if scored else None
        leaderboard.append(
            (*params, len(runs), len(scored), mean, *min(scored, default=(None, None)))
        )
    leaderboard.sort(key=lambda row: (math.inf if row[4] is None else row[4], *row[:2]))
    param_cols = ["hidden_dim", "learning_rate"]
    input_dir = with_null_settings(
        spark, data_dir, folder, "training_log", "log_id", param_cols
    )
    expected = [(*row, rank) for rank, row in enumerate(leaderboard, start=1)]
    assert_rows_equal(training_runs.sweep_leaderboard(spark, input_dir), expected)


def test_policy_curves_and_losses(spark, data_dir, records):
    eval_rewards, losses = defaultdict(list), []
    episodes = group_rows(
        records("pole_steps"), "phase", "episode_id", "run_id", "episode_no"
    )
    for (phase, *key), logged_steps in episodes.items():
        steps = list({step["t"]: step for step in logged_steps}.values())
        t, reward = np.array([(step["t"], step["reward"]) for step in steps]).T
        if phase == "eval":
            eval_rewards[tuple(key[1:])].append(reward.sum())
            continue
        returns = np.array([reward[t >= t0] @ 0.95 ** (t[t >= t0] - t0) for t0 in t])
        std = returns.std(ddof=1) if len(steps) > 1 else 0
        advantages = (returns - returns.mean()) / std if std else 0 * returns
        terms = [
            (s["probs"][s["action"]], a)
            for s, a in zip(steps, advantages)
            if s["probs"]
        ]
        log_loss, prob_loss = (
            -math.fsum(f(p) * a for p, a in terms) for f in (math.log, float)
        )
        losses.append((*key, len(steps), reward.sum(), log_loss, prob_loss))
    assert_rows_equal(pole.policy_gradient_loss(spark, data_dir), losses)
    curve = [
        (*key, len(r), np.mean(r), np.mean(r) >= 200) for key, r in eval_rewards.items()
    ]
    assert_rows_equal(pole.policy_test_curve(spark, data_dir), curve)


def test_pseudo_residuals_match_negative_loss_gradients(spark, data_dir, query, stored):
    rows = query(
        "FROM feature_rows WHERE isfinite(COLUMNS('feature_|response')) ORDER BY row_id"
    )
    score = rows[FEATURES].to_numpy() @ stored["linear"]["theta"]
    signed_labels = 2 * rows.target.astype(float) - 1
    result = to_sorted_pandas(regression.pseudo_residuals(spark, data_dir), "row_id")
    loss_fns = {
        "squared_residual": lambda pred: (rows.response - pred) ** 2 / 2,
        "logistic_residual": lambda pred: np.log(1 + np.exp(-signed_labels * pred)),
    }
    for column, loss_fn in loss_fns.items():
        negative_gradients = (loss_fn(score - 1e-4) - loss_fn(score + 1e-4)) / 2e-4
        np.testing.assert_allclose(result[column], negative_gradients, atol=1e-6)


def test_serving_counters(spark, data_dir, records, answers):
    vector_counts = Counter(prediction[0] for prediction in answers)
    ids_by_hour = defaultdict(set)
    for request in records("predict_requests"):
        hour = request["sent_at"].replace(minute=0, second=0, microsecond=0)
        ids_by_hour[hour].add(request["request_id"])
    expected = [
        (
            hour,
            len(ids),
            sum(vector_counts[i] for i in ids),
            len(ids - set(vector_counts)),
        )
        for hour, ids in ids_by_hour.items()
    ]
    assert_rows_equal(streams.stream_serving_counters(spark, data_dir), expected)


def test_stream_feature_transform(spark, data_dir, records):
    contacts = records("campaign_contacts")
    train = [row for row in contacts if row["y"] in ("yes", "no")]
    median = statistics.median(
        row["balance"] for row in train if row["balance"] is not None
    )
    counts = Counter(row["branch"] for row in train)
    positives = Counter(row["branch"] for row in train if row["y"] == "yes")
    expected = [
        (
            row["contact_id"],
            median if row["balance"] is None else row["balance"],
            row["balance"] is None,
            (positives[row["branch"]] + positives.total() / len(train))
            / (counts[row["branch"]] + 1),
        )
        for row in contacts
    ]
    assert_rows_equal(streams.stream_feature_transform(spark, data_dir), expected)


def parse_census_line(line):
    stripped = (field.lstrip(" ") for field in line.split(","))
    fields = [None if field in ("", "?") else field for field in stripped]
    if len(fields) != 15 or fields[14] not in (None, "<=60K", ">60K"):
        return None
    numeric_indices = [i for i in (0, 2, 4, 10, 11, 12) if fields[i] is not None]
    if not all(re.fullmatch("[0-9]{1,9}", fields[i]) for i in numeric_indices):
        return None
    return [
        float(field) if i in numeric_indices else field
        for i, field in enumerate(fields)
    ]


def point_values(tokens, num_columns):
    decimal_regex = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    values = [
        float(token) if re.fullmatch(decimal_regex, token) else math.nan
        for token in tokens
    ]
    return (
        values
        if len(values) == num_columns and all(map(math.isfinite, values))
        else None
    )


def test_text_files_load(spark, data_dir, records, folder):
    lines = [row["raw_line"] or "" for row in records("census_lines")]
    files = defaultdict(
        list, census=[parse_census_line(line) for line in lines if line.strip(" ")]
    )
    column_names = {"cen": CENSUS_COLUMNS, "cls": ["x0", "x1", "y"], "reg": ["x", "y"]}
    for row in records("point_lines"):
        if tokens := re.findall(r"[^ \t\r]+", (row["raw_line"] or "").split("#")[0]):
            file = row["source_file"]
            files[file].append(point_values(tokens, len(column_names[file[:3]])))
    expected = []
    for file, parsed_rows in files.items():
        for name, column in zip(
            column_names[file[:3]], zip(*filter(None, parsed_rows))
        ):
            non_null = [value for value in column if value is not None]
            is_text = isinstance(non_null[0], str)
            stats = [
                None if is_text else agg(non_null)
                for agg in (min, max, statistics.fmean)
            ]
            counts = (
                len(column),
                parsed_rows.count(None),
                column.count(None),
                len(set(non_null)),
            )
            expected.append((file, name, *counts, *stats))
    assert_rows_equal(ingest.text_files_load(spark, data_dir, folder.path), expected)
    rejected_df = (
        spark.read.parquet((folder / "rejected").path).groupBy("source_file").count()
    )
    assert_rows_equal(
        rejected_df,
        [(file, rows.count(None)) for file, rows in files.items() if None in rows],
    )
