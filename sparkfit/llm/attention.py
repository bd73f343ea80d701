"""A causal self-attention layer with a two-level softmax: the arithmetic inside a task.

It is sized so that CPUs can both train on and score every token of a corpus. The model works on
``groups`` squared slots. It predicts the next slot's group and then the slot within that group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from sparkfit.llm.words import counts_to_offsets, enumerate_runs

# Logits are clamped to this, which spares a softmax the search for its maximum.
_LOGIT_LIMIT = 30.0


class Weights(NamedTuple):
    """Views into one flat vector. A single head needs two matrices in place of the usual four."""

    embedding: np.ndarray
    query_key: np.ndarray
    value_output: np.ndarray
    distance_bias: np.ndarray
    group_head: np.ndarray
    slot_heads: np.ndarray


class Batch(NamedTuple):
    """Windows of input slots, and for each ``scored`` flat position its token's place and slot."""

    inputs: np.ndarray
    scored: np.ndarray
    places: np.ndarray
    targets: np.ndarray


class ContextWindows:
    """Cuts texts of slots, each closed by the end mark, into windows that score each token once.

    A window begins with ``overlap`` positions that its predecessor scored and that are context
    only. No window reaches into another text. The end mark also stands before a text's first token.
    """

    def __init__(
        self, slots: np.ndarray, bounds: np.ndarray, length: int, overlap: int
    ):
        stride = length - overlap
        owners, ranks = enumerate_runs(
            np.maximum(1, -(-(np.diff(bounds) - overlap) // stride))
        )
        self._starts = bounds[owners] + ranks * stride
        # One mask for each kind of window: first or later, and filled up to some position.
        offsets = np.arange(length)
        masks = (offsets >= np.array([0, overlap])[:, None, None]) & (
            offsets <= offsets[:, None]
        )
        self._masks = masks.reshape(-1, length)
        filled = np.minimum(bounds[owners + 1] - self._starts, length)
        self._kinds = (ranks > 0) * length + filled - 1
        padded = np.concatenate([slots[-1:], slots, np.zeros(length, slots.dtype)])
        self._views = np.lib.stride_tricks.sliding_window_view(padded, length)
        self._slots, self._length = slots, length

    def __len__(self) -> int:
        return len(self._starts)

    def batch(self, numbers: np.ndarray | slice) -> Batch:
        """The windows with these numbers."""
        starts = self._starts[numbers]
        scored = np.flatnonzero(self._masks.take(self._kinds[numbers], axis=0))
        shifts = starts - np.arange(len(starts)) * self._length
        places = scored + shifts.take(scored // self._length)
        return Batch(self._views[starts], scored, places, self._slots.take(places))


@dataclass(frozen=True)
class CausalAttention:
    """Embedding, masked attention with a learnt bias per distance, a residual ReLU, the heads."""

    width: int = 16
    context: int = 16
    groups: int = 32

    def __post_init__(self):
        if not 2 <= self.groups <= 256:
            raise ValueError(f"a model has 2 to 256 groups, not {self.groups}")

    @property
    def slots(self) -> int:
        """How many symbols the model tells apart."""
        return self.groups**2

    def _shapes(self) -> list[tuple[int, ...]]:
        width, groups = self.width, self.groups
        square, head = (width, width), (groups, width)
        return [
            (self.slots, width),
            square,
            square,
            (self.context,),
            head,
            (groups, *head),
        ]

    def views(self, flat: np.ndarray) -> Weights:
        """Name the parts of a vector of weights or gradients."""
        shapes = self._shapes()
        parts = np.split(flat, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, shapes, strict=True))
        )

    def initial(self, slot_counts: np.ndarray, seed: int) -> np.ndarray:
        """Random weights whose predictions start out at the slots' frequencies."""
        size = sum(math.prod(shape) for shape in self._shapes())
        flat = np.random.default_rng(seed).normal(0, 0.05, size).astype(np.float32)
        weights = self.views(flat)
        weights.embedding[:] = 0.2 + 5 * weights.embedding
        # The residual path carries the current token, so attention starts on those just before it.
        weights.distance_bias[:] = -np.abs(np.arange(self.context) - 1.25)
        counts = slot_counts.reshape(self.groups, self.groups) + 1e-3
        weights.group_head[:, -1] = np.log(counts.sum(1) / counts.sum())
        weights.slot_heads[:, :, -1] = np.log(counts / counts.sum(1, keepdims=True))
        return flat

    def log_likelihoods(
        self, weights: Weights, batch: Batch, gradient: Weights | None = None
    ) -> np.ndarray:
        """The natural log-probability of each target. ``gradient`` gets that of the mean loss."""
        length, width = self.context, self.width
        inputs = weights.embedding.take(batch.inputs, axis=0)
        rows = inputs.reshape(-1, width)
        keys = np.ascontiguousarray(inputs.transpose(0, 2, 1))
        query_key = weights.query_key / width
        queries = (rows @ query_key).reshape(inputs.shape)
        distance = np.subtract.outer(np.arange(length), np.arange(length))
        attention = _clamped_exp(queries @ keys)
        attention *= _clamped_exp(weights.distance_bias.copy())[distance] * (
            distance >= 0
        )
        attention /= _row_sums(attention)
        mixed = (attention @ inputs).reshape(-1, width)
        hidden = mixed @ weights.value_output
        hidden += rows

        # Sorted by their target's group, the tokens of one head lie side by side.
        target_groups = (batch.targets // self.groups).astype(np.uint8)
        order = np.argsort(target_groups, kind="stable")
        scored = batch.scored.take(order)
        features = hidden.take(scored, axis=0)
        np.maximum(features, np.zeros_like(features), out=features)
        features[:, -1] = 1
        ordered, d_features = self._heads(
            weights, features, batch.targets.take(order), gradient
        )
        likelihoods = np.empty_like(ordered)
        likelihoods[order] = ordered
        if gradient is None:
            return likelihoods

        d_features *= features > 0
        d_features[:, -1] = 0
        sources = np.full(len(rows), len(scored))
        sources[scored] = np.arange(len(scored))
        d_hidden = np.vstack([d_features, np.zeros_like(rows[:1])]).take(
            sources, axis=0
        )
        gradient.value_output[:] = mixed.T @ d_hidden
        d_mixed = (d_hidden @ weights.value_output.T.copy()).reshape(inputs.shape)
        d_logits = d_mixed @ keys
        d_logits -= _row_sums(d_logits * attention)
        d_logits *= attention
        gradient.distance_bias[:] = np.bincount(
            distance.clip(0).ravel(), d_logits.sum(0).ravel()
        )
        d_queries = (d_logits @ inputs).reshape(-1, width)
        gradient.query_key[:] = rows.T @ d_queries / width
        d_hidden += d_queries @ query_key.T.copy()
        d_hidden += (attention.transpose(0, 2, 1) @ d_mixed).reshape(-1, width)
        d_hidden += (d_logits.transpose(0, 2, 1) @ queries).reshape(-1, width)
        cells = (
            np.arange(gradient.embedding.size)
            .reshape(-1, width)
            .take(batch.inputs, axis=0)
        )
        gradient.embedding[:] = 0
        np.add.at(gradient.embedding.reshape(-1), cells.ravel(), d_hidden.ravel())
        return likelihoods

    def _heads(
        self,
        weights: Weights,
        features: np.ndarray,
        targets: np.ndarray,
        gradient: Weights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Both softmaxes for tokens sorted by group, and on request the features' gradient."""
        count, groups = len(targets), self.groups
        group = (targets // groups).astype(np.int64)
        bounds = counts_to_offsets(np.bincount(group, minlength=groups))
        runs = [slice(*ends) for ends in pairwise(bounds.tolist())]
        logits = np.empty((2, count, groups), features.dtype)
        np.matmul(features, weights.group_head.T.copy(), out=logits[0])
        for head, run in zip(
            weights.slot_heads.transpose(0, 2, 1).copy(), runs, strict=True
        ):
            np.dot(features[run], head, out=logits[1, run])
        choices = np.concatenate([group, targets - group * groups])
        right = np.arange(0, logits.size, groups) + choices
        odds = _clamped_exp(logits).reshape(-1, groups)
        totals = odds @ np.ones(groups, odds.dtype)
        likelihoods = np.log(odds.take(right) / totals).reshape(2, count).sum(0)
        if gradient is None:
            return likelihoods, None

        # A row of the logits' gradient is this row of `odds` times its scale.
        odds.reshape(-1)[right] -= totals
        d_groups, d_slots = odds.reshape(logits.shape)
        scales = np.repeat(1 / (count * totals), self.width).reshape(2, *features.shape)
        scaled = scales * features
        d_features = np.empty_like(scales)
        gradient.group_head[:] = d_groups.T @ scaled[0]
        np.matmul(d_groups, weights.group_head, out=d_features[0])
        for head, d_head, run in zip(
            weights.slot_heads, gradient.slot_heads, runs, strict=True
        ):
            np.dot(d_slots[run].T, scaled[1, run], out=d_head)
            np.dot(d_slots[run], head, out=d_features[1, run])
        d_features *= scales
        return likelihoods, d_features[0] + d_features[1]


def _clamped_exp(logits: np.ndarray) -> np.ndarray:
    # Finding the extremes is several times faster than clamping, which is seldom needed.
    if logits.max() > _LOGIT_LIMIT or logits.min() < -_LOGIT_LIMIT:
        logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    return np.exp(logits, out=logits)


def _row_sums(squares: np.ndarray) -> np.ndarray:
    """Each row's sum in all of its places. A product is much faster than sums over a short axis."""
    length = squares.shape[-1]
    ones = np.ones((length, length), squares.dtype)
    return (squares.reshape(-1, length) @ ones).reshape(squares.shape)
