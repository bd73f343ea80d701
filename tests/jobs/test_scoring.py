"""Compare inference on stored networks with reference forward passes run one input at a time."""

import json

import numpy as np
import pytest

from sparkfit.plans import pole, serving, streams
from tests.brute_force import networks
from tests.helpers import assert_rows_equal, to_sorted_pandas

MODELS = ("digit_mlp", "digit_cnn", "digit_vit")


@pytest.fixture(scope="module")
def images(query):
    is_complete = "len(pixels) = 784 AND list_count(pixels) = 784"
    return query(f"FROM digit_images WHERE {is_complete} ORDER BY image_id")


@pytest.fixture(scope="module")
def chances(images, stored):
    """Return each stored digit model's class probabilities for every complete image."""
    return {
        name: networks.softmax(
            np.array(
                [
                    getattr(networks, name)(stored[name], pixels)
                    for pixels in images.pixels
                ]
            )
        )
        for name in MODELS
    }


def test_sequence_transformer_masks_missing_observations(
    spark, data_dir, query, stored
):
    steps = query(
        "SELECT DISTINCT episode_id, t, state IS NOT NULL AS seen, "
        "coalesce(state, [0, 0, 0, 0]) AS inputs FROM pole_steps"
    )
    expected = []
    for key, sequence in steps.groupby(["episode_id", steps.t // 512]):
        prediction = None, None
        if sequence.seen.any():
            tokens = np.stack(sequence.inputs)
            logits = networks.sequence(
                stored["sequence"], tokens, sequence.t % 512, sequence.seen
            )
            prediction = logits.argmax(), networks.softmax(logits).tolist()
        expected.append((*key, len(sequence), sum(~sequence.seen), *prediction))
    assert_rows_equal(pole.sequence_transformer_score(spark, data_dir), expected)


def test_actions_are_sampled_from_policy_distribution(spark, data_dir, query, stored):
    steps = query(
        "SELECT DISTINCT episode_id, t, state FROM pole_steps WHERE state IS NOT NULL"
    )
    steps = steps.sort_values(["episode_id", "t"])
    expected = networks.softmax(
        networks.dense_forward(stored["pole_policy"], np.stack(steps.state))
    )
    result = to_sorted_pandas(pole.policy_actions(spark, data_dir), "episode_id", "t")
    np.testing.assert_allclose(np.stack(result.probabilities), expected, atol=1e-12)
    assert (result.greedy_action == expected.argmax(axis=1)).all()
    for _, group in result.groupby("greedy_action"):
        p0, p1 = expected[group.index].T
        assert abs(group.sampled_action.sum() - p1.sum()) <= 5 * np.sqrt(p0 @ p1)


def test_score_requests_outputs_predictions_and_json_responses(
    spark, data_dir, answers, folder
):
    assert_rows_equal(serving.score_requests(spark, data_dir, folder.path), answers)
    parsed_rows = []
    for request_id, response_json in spark.read.parquet(
        (folder / "responses").path
    ).collect():
        response = json.loads(response_json)
        version = response.pop("model_version")
        for position, prediction in enumerate(response.get("predictions", [response])):
            assert list(prediction) == ["prediction", "probabilities", "confidence"]
            parsed_rows.append((request_id, position, *prediction.values(), version))
    assert_rows_equal(parsed_rows, answers)


def test_streaming_requests_are_scored_exactly_once(
    spark, data_dir, query, answers, folder
):
    assert_rows_equal(
        streams.stream_score_requests(spark, data_dir, folder.path), answers
    )
    rejected_ids = set(query("FROM predict_requests").request_id) - {
        row[0] for row in answers
    }
    rejected_df = spark.read.parquet((folder / "rejected/*").path).select("request_id")
    assert_rows_equal(rejected_df, [(request_id,) for request_id in rejected_ids])
