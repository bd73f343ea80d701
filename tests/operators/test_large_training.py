"""Tests for large-scale training: worker scaling, efficient passes and constant per-step cost."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from sparkfit.operators.neural.layers import BatchContext, chain, dropout, max_pool
from sparkfit.operators.neural.networks import ConvNet, DenseNet, VisionTransformer

NET = DenseNet((4, 16, 2), dropout=0.1)


def input_gradient(network, x):
    weights, gradient = np.ones((2, network.size), np.float32)
    context = BatchContext(network.unflatten(weights), network.unflatten(gradient))
    logits, backward = chain(*network.layers()).run(x, context)
    return backward(np.ones_like(logits))


def test_backward_skips_input_gradient_for_pixels():
    for network in ConvNet(side=4), DenseNet((16, 3, 2), takes_pixels=True):
        assert input_gradient(network, np.ones((2, 16), np.float32)) is None


def test_batched_max_pool_routes_each_gradient_to_one_maximum():
    x = np.random.default_rng(1).integers(1, 4, (7, 20, 20, 32)).astype(np.float32)
    pooled, backward = max_pool().run(x, BatchContext({}, {}))
    windows, gradients = (
        array.reshape(7, 10, 2, 10, 2, 32) for array in (x, backward(pooled))
    )
    assert (pooled == windows.max(axis=(2, 4))).all()
    assert ((gradients != 0).sum(axis=(2, 4)) == 1).all()
    assert (gradients == windows)[gradients != 0].all()


def test_backward_skips_input_gradient_for_patches():
    assert (
        input_gradient(VisionTransformer(side=4, patch=2), np.ones((2, 16), np.float32))
        is None
    )


@pytest.mark.parametrize("rate", [0.1, 0.2, 0.5])
def test_dropout_mask_from_raw_bits_matches_uniform_sampling(rate):
    x = np.random.default_rng(2).normal(size=(300, 128)).astype(np.float32)
    bits_only_rng = SimpleNamespace(bit_generator=np.random.PCG64(3))
    y, backward = dropout(rate).run(x, BatchContext({}, {}, bits_only_rng))
    keep_mask = np.random.default_rng(3).random(x.shape, np.float32) >= rate
    np.testing.assert_array_equal(y, x * keep_mask * (1 / (1 - rate)))
    np.testing.assert_array_equal(backward(x), y)
