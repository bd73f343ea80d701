"""Fixtures for stored model weights and expected predictions, independent of the library."""

import json
import math

import numpy as np
import pytest

from tests.brute_force import networks


@pytest.fixture(scope="session")
def stored(query):
    """Load the tensors of every stored model, keyed by model name."""
    models = {}
    for row in query("FROM model_weights").to_dict("records"):
        tensor = np.asarray(row["weights"], float).reshape(row["shape"])
        models.setdefault(row["model_name"], {})[row["tensor_name"]] = tensor
    return models


def _parse_vectors(route, body):
    try:
        payload = json.loads(body)
        vectors = {
            "/predict": [payload.get("features")],
            "/batch_predict": payload.get("batch"),
        }
        values = [value for vector in vectors[route] for value in vector]
    except (TypeError, ValueError, AttributeError, KeyError):
        return []
    all_finite = all(
        type(value) in (int, float) and math.isfinite(value) for value in values
    )
    return (
        vectors[route]
        if all_finite and {len(vector) for vector in vectors[route]} == {20}
        else []
    )


@pytest.fixture(scope="session")
def answers(query, stored):
    """Compute the expected prediction for each vector of every valid request."""
    rows = []
    for request in query(
        "SELECT DISTINCT request_id, route, body FROM predict_requests"
    ).values:
        for position, vector in enumerate(_parse_vectors(*request[1:])):
            probs = networks.softmax(
                networks.sequence(stored["serving"], [vector], [0])
            )
            prediction = (
                int(probs.argmax()),
                probs.tolist(),
                float(probs.max()),
                "1.0.0",
            )
            rows.append((request[0], position, *prediction))
    return rows
