"""The arithmetic that a task does on one batch.

A layer maps an input to its output and to a function that carries a gradient back through it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np

NORM_EPSILON = 1e-5
ROTARY_BASE = 10_000
_CACHE_BLOCK_SIZE = 30_000
_QUERY_BLOCK_SIZE = 16

# The standard normal distribution and density, tabulated because NumPy has no error function.
_TABLE_REACH, _TABLE_STEPS = 9, 256
_GELU_GRID = (
    np.arange(-_TABLE_REACH * _TABLE_STEPS, _TABLE_REACH * _TABLE_STEPS + 1)
    / _TABLE_STEPS
)
_NORMAL_CDF = np.array([math.erfc(-point / math.sqrt(2)) / 2 for point in _GELU_GRID])
_NORMAL_PDF = np.exp(-(_GELU_GRID**2) / 2) / math.sqrt(2 * math.pi)


class TensorSpec(NamedTuple):
    """A weight tensor's shape. It starts out uniform within ``reach`` of ``center``."""

    shape: tuple[int, ...]
    reach: float = 0.0
    center: float = 0.0


class BatchContext(NamedTuple):
    """What one batch is run with.

    Training supplies the arrays that receive the gradients and a generator for dropout. Scoring
    may supply each token's position and whether it is visible as a key.
    """

    weights: Mapping[str, np.ndarray]
    gradients: Mapping[str, np.ndarray] | None = None
    generator: np.random.Generator | None = None
    positions: np.ndarray | None = None
    visible: np.ndarray | None = None


class Layer(NamedTuple):
    """A computation and the named tensors that it uses."""

    run: Callable[
        [np.ndarray, BatchContext],
        tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]],
    ]
    tensors: Mapping[str, TensorSpec] = {}


def cache_block_slices(length: int) -> list[slice]:
    """Slices over which element-wise arithmetic stays in the processor's cache."""
    return [
        slice(start, start + _CACHE_BLOCK_SIZE)
        for start in range(0, length, _CACHE_BLOCK_SIZE)
    ]


def _example_block_slices(batch: np.ndarray) -> list[slice]:
    """Like ``cache_sized``, for whole examples."""
    count = math.ceil(_CACHE_BLOCK_SIZE / math.prod(batch.shape[1:]))
    return [slice(start, start + count) for start in range(0, len(batch), count)]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Chances along the last axis."""
    chances = logits - logits.max(axis=-1, keepdims=True)
    np.exp(chances, out=chances)
    chances /= chances.sum(axis=-1, keepdims=True)
    return chances


def chain(*layers: Layer) -> Layer:
    """Layers one after another."""

    def run(x, batch):
        returns = []
        for layer in layers:
            x, layer_back = layer.run(x, batch)
            if batch.gradients is not None:
                returns.append(layer_back)

        def back(gradient):
            while returns:
                gradient = returns.pop()(gradient)
            return gradient

        return x, back

    return Layer(
        run, {name: each for layer in layers for name, each in layer.tensors.items()}
    )


def residual(*layers: Layer) -> Layer:
    """The input plus what the layers make of it."""
    inner = chain(*layers)

    def run(x, batch):
        y, back = inner.run(x, batch)
        return x + y, lambda gradient: gradient + back(gradient)

    return Layer(run, inner.tensors)


def dense(
    name: str,
    inputs: int,
    outputs: int,
    bias: bool = True,
    skip: int = 0,
    first: bool = False,
) -> Layer:
    """A linear map of the last axis. ``skip`` leaves out that many leading outputs.

    A network's ``first`` layer hands no gradient back, as no weights lie before it.
    """
    matrix, offset = f"{name}.weight", f"{name}.bias"

    def run(x, batch):
        flat = x.reshape(-1, x.shape[-1])
        weight = batch.weights[matrix][skip:]
        y = flat @ weight.T
        if bias:
            y += batch.weights[offset][skip:]

        def back(gradient):
            gradient = gradient.reshape(len(flat), -1)
            np.matmul(gradient.T, flat, out=batch.gradients[matrix][skip:])
            if bias:
                batch.gradients[offset][skip:] = gradient.sum(axis=0)
            return None if first else (gradient @ weight).reshape(x.shape)

        return y.reshape(*x.shape[:-1], -1), back

    shapes = {matrix: (outputs, inputs)} | ({offset: (outputs,)} if bias else {})
    return Layer(
        run, {key: TensorSpec(shape, inputs**-0.5) for key, shape in shapes.items()}
    )


def norm(name: str, width: int) -> Layer:
    """Layer normalisation of the last axis."""
    gain, offset = f"{name}.weight", f"{name}.bias"

    def run(x, batch):
        unit = x - x.mean(axis=-1, keepdims=True)
        scale = ((unit * unit).mean(axis=-1, keepdims=True) + NORM_EPSILON) ** -0.5
        unit *= scale

        def back(gradient):
            batch.gradients[gain][:] = (gradient * unit).reshape(-1, width).sum(axis=0)
            batch.gradients[offset][:] = gradient.reshape(-1, width).sum(axis=0)
            inner = gradient * batch.weights[gain]
            along = (inner * unit).mean(axis=-1, keepdims=True)
            return (inner - inner.mean(axis=-1, keepdims=True) - unit * along) * scale

        return unit * batch.weights[gain] + batch.weights[offset], back

    return Layer(
        run, {gain: TensorSpec((width,), center=1.0), offset: TensorSpec((width,))}
    )


def _cast_mask(mask: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """A mask as ones and zeros. NumPy converts bytes faster than booleans."""
    return mask.view(np.uint8).astype(dtype)


def _relu(x, batch):
    # NumPy takes the maximum with an array much faster than with a scalar.
    y = np.zeros(x.shape, x.dtype)
    return np.maximum(x, y, out=y), lambda gradient: gradient * _cast_mask(
        x > 0, x.dtype
    )


def _gelu(x, batch):
    """Exact to about 1e-12: a cubic expansion around the nearest tabulated point."""
    distributions = _NORMAL_CDF.astype(x.dtype)
    densities = _NORMAL_PDF.astype(x.dtype)
    flat, (y, slope) = x.ravel(), np.empty((2, x.size), x.dtype)
    for own in cache_block_slices(x.size):
        inside = np.clip(flat[own], -_TABLE_REACH, _TABLE_REACH)
        steps = np.rint(inside * _TABLE_STEPS)
        place = steps.astype(np.intp) + _TABLE_REACH * _TABLE_STEPS
        point = steps / _TABLE_STEPS
        gap = inside - point
        density = densities.take(place, mode="clip")
        chance = distributions.take(place, mode="clip")
        chance += (
            density * gap * (1 + gap * ((point * point - 1) * gap / 6 - point / 2))
        )
        y[own] = flat[own] * chance
        if batch.gradients is not None:
            slope[own] = chance + inside * density * (1 - point * gap)
    return y.reshape(x.shape), lambda gradient: gradient * slope.reshape(gradient.shape)


ACTIVATIONS = {"relu": _relu, "gelu": _gelu}


def activation(kind: str) -> Layer:
    """An activation by name."""
    if kind not in ACTIVATIONS:
        raise ValueError(f"unknown activation {kind!r}; use {list(ACTIVATIONS)}")
    return Layer(ACTIVATIONS[kind])


def _apply_dropout(x, batch, rate):
    if batch.generator is None or rate == 0:
        return x, lambda gradient: gradient
    # A uniform float is the top 24 of 32 random bits, which can be compared without converting.
    bits = batch.generator.bit_generator.random_raw((x.size + 1) // 2).view(np.uint32)
    kept = bits[: x.size] >= math.ceil(np.float32(rate) * 2**24) << 8
    factors = _cast_mask(kept.reshape(x.shape), x.dtype)
    factors *= 1 / (1 - rate)
    return x * factors, lambda gradient: gradient * factors


def dropout(rate: float) -> Layer:
    """Zero a random share of the values while training."""
    return Layer(lambda x, batch: _apply_dropout(x, batch, rate))


def input_transform(convert: Callable[[np.ndarray], np.ndarray]) -> Layer:
    """A conversion of the raw input, which no gradient needs to cross."""
    return Layer(lambda x, batch: (convert(x), lambda gradient: gradient))


def convolution(name: str, inputs: int, outputs: int, first: bool = False) -> Layer:
    """A zero-padded 3 x 3 convolution of images, channels last. ``first`` is as in ``dense``."""
    matrix, offset = f"{name}.weight", f"{name}.bias"

    def run(x, batch):
        kernel, (_, height, width, _) = batch.weights[matrix], x.shape
        padded = np.pad(x, ((0, 0), (1, 1), (1, 1), (0, 0)))
        windows = np.lib.stride_tricks.sliding_window_view(padded, (3, 3), axis=(1, 2))
        by_tap = kernel.transpose(2, 3, 1, 0).reshape(-1, outputs)
        offsets = np.tile(batch.weights[offset], height * width)
        y = np.empty((len(x), len(offsets)), np.result_type(x, kernel))
        # Training needs all windows for the way back. Scoring unfolds a few images at a time.
        for own in (
            _example_block_slices(windows) if batch.gradients is None else [slice(None)]
        ):
            around = windows[own].transpose(0, 1, 2, 4, 5, 3).reshape(-1, 9 * inputs)
            np.matmul(around, by_tap, out=y[own].reshape(-1, outputs))
            y[own] += offsets

        def back(gradient):
            flat = gradient.reshape(-1, outputs)
            by_kernel = (flat.T @ around).reshape(outputs, 3, 3, inputs)
            batch.gradients[matrix][:] = by_kernel.transpose(0, 3, 1, 2)
            batch.gradients[offset][:] = flat.sum(axis=0)
            if first:
                return None
            spread = np.zeros_like(padded)
            taps = kernel.transpose(2, 3, 0, 1).copy()
            for own in _example_block_slices(gradient):
                for row, column in np.ndindex(3, 3):
                    share = gradient[own].reshape(-1, outputs) @ taps[row, column]
                    reached = spread[own, row : row + height, column : column + width]
                    reached += share.reshape(reached.shape)
            return spread[:, 1:-1, 1:-1]

        return y.reshape(*x.shape[:3], outputs), back

    shapes = {matrix: (outputs, inputs, 3, 3), offset: (outputs,)}
    return Layer(
        run,
        {key: TensorSpec(shape, (9 * inputs) ** -0.5) for key, shape in shapes.items()},
    )


def _pooling_windows(images: np.ndarray) -> np.ndarray:
    """A view of the 2 x 2 squares, first by the row and then by the column within a square."""
    count, height, width, channels = images.shape
    squares = images.reshape(count, height // 2, 2, width // 2, 2, channels)
    return squares.transpose(2, 4, 0, 1, 3, 5)


def max_pool() -> Layer:
    """The maximum of each 2 x 2 square. Ties go to the left, then to the top."""

    def run(x, batch):
        corners, winners = _pooling_windows(x), []
        y = np.empty(corners.shape[2:], x.dtype)
        for own in _example_block_slices(x):
            top, bottom = corners[:, :, own].copy()
            left, right = np.maximum(top, bottom)
            np.maximum(left, right, out=y[own])
            if batch.gradients is not None:
                winners.append((own, top >= bottom, left >= right))
        shape = x.shape

        def back(gradient):
            spread = np.empty(shape, gradient.dtype)
            top, bottom = _pooling_windows(spread)
            for own, is_top, is_left in winners:
                sides = np.empty(is_top.shape, gradient.dtype)
                np.multiply(gradient[own], is_left, out=sides[0])
                np.subtract(gradient[own], sides[0], out=sides[1])
                top[:, own] = upper = sides * is_top
                bottom[:, own] = sides - upper
            return spread

        return y, back

    return Layer(run)


def flatten_channels() -> Layer:
    """Images as vectors, by channel, then row, then column."""

    def run(x, batch):
        planes = x.transpose(0, 3, 1, 2)
        flat = planes.reshape(len(x), -1)
        return flat, lambda gradient: gradient.reshape(planes.shape).transpose(
            0, 2, 3, 1
        )

    return Layer(run)


def learned_positions(name: str, length: int, width: int, reach: float) -> Layer:
    """Add a learned vector for each token's position."""

    def run(x, batch):
        at = slice(x.shape[1]) if batch.positions is None else batch.positions

        def back(gradient):
            batch.gradients[name][: x.shape[1]] = gradient.sum(axis=0)
            return gradient

        return x + batch.weights[name][at], back

    return Layer(run, {name: TensorSpec((length, width), reach)})


def token_mean() -> Layer:
    """The mean over a sequence's tokens."""

    def run(x, batch):
        length = x.shape[1]
        return x.mean(axis=1), lambda gradient: np.repeat(
            gradient[:, None] / length, length, 1
        )

    return Layer(run)


def _apply_rotary_embedding(x, angles):
    first, second = np.split(x, 2, axis=-1)
    cos = np.cos(angles).astype(x.dtype)
    sin = np.sin(angles).astype(x.dtype)
    return np.concatenate(
        [first * cos - second * sin, second * cos + first * sin], axis=-1
    )


def _dot_product_attention(heads: int, width: int, rotary: bool, rate: float) -> Layer:
    """From all queries, keys and values to each head's weighted values."""

    def run(x, batch):
        count, length, _ = x.shape
        by_head = x.reshape(count, length, 3, heads, width).transpose(2, 0, 3, 1, 4)
        query, key, value = np.ascontiguousarray(by_head)
        if rotary:
            at = np.arange(length)[None] if batch.positions is None else batch.positions
            angles = at[:, None, :, None] * ROTARY_BASE ** (
                -np.arange(0, width, 2) / width
            )
            query, key = _apply_rotary_embedding(
                query, angles
            ), _apply_rotary_embedding(key, angles)
        mixed = np.empty((count, length, heads, width), x.dtype)
        # Training needs all shares for the way back. Scoring takes a few queries at a time.
        stride = _QUERY_BLOCK_SIZE if batch.gradients is None else length
        for own in (slice(first, first + stride) for first in range(0, length, stride)):
            scores = (query[:, :, own] * width**-0.5) @ key.mT
            if batch.visible is not None:
                sequences, hidden = np.nonzero(~batch.visible)
                scores[sequences, :, :, hidden] = -np.inf
            shares = softmax(scores)
            kept, undrop = _apply_dropout(shares, batch, rate)
            mixed[:, own] = (kept @ value).transpose(0, 2, 1, 3)

        def back(gradient):
            gradient = gradient.reshape(count, length, heads, width).transpose(
                0, 2, 1, 3
            )
            by_share = undrop(gradient @ value.mT) * shares
            by_score = (
                by_share - shares * by_share.sum(axis=-1, keepdims=True)
            ) * width**-0.5
            by_query = by_score @ key
            by_key = by_score.mT @ query
            if rotary:
                by_query = _apply_rotary_embedding(by_query, -angles)
                by_key = _apply_rotary_embedding(by_key, -angles)
            stacked = np.stack([by_query, by_key, kept.mT @ gradient])
            return stacked.transpose(1, 3, 0, 2, 4).reshape(x.shape)

        return mixed.reshape(count, length, -1), back

    return Layer(run)


def attention(
    name: str, inputs: int, heads: int, head_width: int, rotary: bool, rate: float
) -> Layer:
    """Multi-head self-attention, optionally with rotary positions (Su et al., 2021)."""
    inner = heads * head_width
    mix = _dot_product_attention(heads, head_width, rotary, rate)
    general = chain(dense(f"{name}.qkv", inputs, 3 * inner, bias=False), mix)
    values = dense(f"{name}.qkv", inputs, 3 * inner, bias=False, skip=2 * inner)

    def run(x, batch):
        if x.shape[1] > 1:
            return general.run(x, batch)
        # A lone token attends to itself alone, so its queries and keys need no computing.
        y, back = values.run(x, batch)
        kept = _apply_dropout(np.ones((len(x), 1, heads), x.dtype), batch, rate)[
            0
        ].repeat(head_width, -1)
        return y * kept, lambda gradient: back(gradient * kept)

    return chain(Layer(run, general.tensors), dense(f"{name}.out", inner, inputs))
