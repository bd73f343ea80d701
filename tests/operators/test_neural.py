"""Tests for neural network layers and scoring with stored weights."""

import math
import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sparkfit.operators.neural.layers import BatchContext, activation, convolution
from sparkfit.operators.neural.networks import (
    ConvNet,
    DenseNet,
    SequenceTransformer,
)
from sparkfit.operators.neural.scoring import Model, classify, classify_sequences
from sparkfit.sources.weights import tensors_to_dataframe
from tests.brute_force import networks
from tests.helpers import assert_rows_equal

TINY_TRANSFORMER = SequenceTransformer(
    inputs=3, width=8, blocks=2, heads=2, max_length=4
)
NET = DenseNet((4, 16, 2), dropout=0.1)


def random_weights(network):
    return (
        np.random.default_rng(4)
        .normal(0, 0.4, network.size)
        .astype(np.float32)
        .astype(float)
    )


def test_convolution_scoring_does_not_unfold_entire_batch():
    rng = np.random.default_rng(3)
    layer = convolution("conv", 32, 8)
    weights = {
        name: rng.normal(size=tensor.shape) for name, tensor in layer.tensors.items()
    }
    x = rng.normal(size=(41, 8, 8, 32))
    tracemalloc.start()
    output = layer.run(x, BatchContext(weights))[0]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 3 * x.nbytes
    np.testing.assert_allclose(
        output, layer.run(x, BatchContext(weights, gradients={}))[0], atol=1e-12
    )


def test_conv_net_scores_null_blank_and_duplicate_images(spark, table):
    network = ConvNet()
    weights = network.unflatten(random_weights(network))
    model = Model.stored(tensors_to_dataframe(spark, "cnn", weights), "cnn", network)
    striped_image = [i % 256 for i in range(784)]
    images = [(1, striped_image), (1, striped_image), (2, [0] * 784), (3, None)]
    scored_df = classify(
        table("id int, pixels array<smallint>", images), "pixels", model
    )
    expected = [
        (image_id, pixels and networks.digit_cnn(weights, np.array(pixels)).tolist())
        for image_id, pixels in images
    ]
    assert_rows_equal(scored_df.select("id", "logits"), expected)


def test_gelu_is_exact():
    x = np.concatenate([np.linspace(-12, 12, 10_001), [1e6, -1e6]])
    np.testing.assert_allclose(
        activation("gelu").run(x, BatchContext({}))[0], networks.gelu(x), atol=1e-12
    )


@settings(max_examples=20, deadline=None, database=None)
@given(st.integers(1, 32), st.integers(1, 100), st.integers(8, 128))
def test_transformer_returns_finite_logits_for_any_shape(
    batch_size, seq_len, input_dim
):
    network = SequenceTransformer(input_dim, width=16, blocks=1, heads=4, classes=3)
    model = Model(network, lambda: network.unflatten(random_weights(network)))
    logits = model.outputs(
        np.random.default_rng(7).normal(0, 100, (batch_size, seq_len * input_dim))
    )
    assert logits.shape == (batch_size, 3) and np.isfinite(logits).all()


def test_classify_sequences_handles_windows_gaps_and_masked_tokens(spark, table):
    weights = TINY_TRANSFORMER.unflatten(random_weights(TINY_TRANSFORMER))
    model = Model.stored(
        tensors_to_dataframe(spark, "tiny", weights), "tiny", TINY_TRANSFORMER
    )
    a, b = [1.0, 2.0, 3.0], [-1.0, 0.5, 0.0]
    steps = [(1, 3, b), (1, 0, a), (1, 2, None), (1, 5, a), (2, 0, None), (2, 1, None)]
    steps = table("id int, t int, x array<float>", steps)
    first_logits = networks.sequence(
        weights, [a, [0] * 3, b], [0, 2, 3], [True, False, True], heads=2
    )
    second_logits = networks.sequence(weights, [a], [1], heads=2)
    result_df = classify_sequences(steps, "id", "t", "x", model)
    assert_rows_equal(
        result_df.select("id", "window_no", "tokens", "hidden", "logits"),
        [
            (1, 0, 3, 1, first_logits.tolist()),
            (1, 1, 1, 0, second_logits.tolist()),
            (2, 0, 2, 2, None),
        ],
    )
    null_predictions_df = classify(steps.filter("id = 2"), "x", model).select(
        "prediction", "confidence"
    )
    assert_rows_equal(null_predictions_df, [(None, None)] * 2)
