"""Supported network architectures. Tensor names match those in stored checkpoints."""

from __future__ import annotations

import dataclasses
import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from sparkfit.functions.images import (
    DIGIT_IMAGE_SIZE,
    PIXEL_STD,
    PIXEL_MAX,
    PIXEL_MEAN,
    patch_layout,
)
from sparkfit.operators.neural.layers import (
    Layer,
    activation,
    attention,
    chain,
    convolution,
    dense,
    dropout,
    input_transform,
    flatten_channels,
    learned_positions,
    max_pool,
    norm,
    residual,
    token_mean,
)

# Learned position embeddings are initialised uniformly with unit variance.
POSITION_INIT_BOUND = math.sqrt(3)


class Network(ABC):
    """An architecture that maps flat input vectors to logits."""

    @abstractmethod
    def layers(self) -> list[Layer]:
        """Return the layers in order, ending with the output layer."""

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The shape of each tensor, keyed by name."""
        return {
            name: spec.shape for name, spec in chain(*self.layers()).tensors.items()
        }

    @property
    def size(self) -> int:
        """The total number of weights."""
        return sum(map(math.prod, self.shapes.values()))

    def unflatten(self, flat_weights: np.ndarray) -> dict[str, np.ndarray]:
        """Return the named tensors as views into a flat weight vector."""
        shapes = self.shapes
        chunks = np.split(
            flat_weights, np.cumsum([math.prod(shape) for shape in shapes.values()])
        )
        return {
            name: chunk.reshape(shape)
            for (name, shape), chunk in zip(shapes.items(), chunks)
        }

    def initialise(self, flat_weights: np.ndarray, seed: int) -> None:
        """Randomly initialise a flat weight vector in place."""
        rng = np.random.default_rng(seed)
        specs = chain(*self.layers()).tensors
        for name, view in self.unflatten(flat_weights).items():
            _, init_bound, center = specs[name]
            view[:] = (rng.random(view.shape, np.float32) - 0.5) * (
                2 * init_bound
            ) + center

    def describe(self) -> dict:
        """Return the architecture as a JSON-serialisable dict."""
        return {"kind": type(self).__name__, "settings": dataclasses.asdict(self)}

    @staticmethod
    def from_description(description: Mapping) -> Network:
        """Reconstruct a network from the output of ``describe``."""
        subclasses = {
            subclass.__name__: subclass for subclass in Network.__subclasses__()
        }
        return subclasses[description["kind"]](**description["settings"])


def _standardise(pixels: np.ndarray) -> np.ndarray:
    return (pixels / PIXEL_MAX - PIXEL_MEAN) / PIXEL_STD


def _blocks(
    num_blocks: int,
    width: int,
    num_heads: int,
    head_dim: int,
    mlp_dim: int,
    rotary: bool = False,
    dropout_rate: float = 0.0,
) -> list[Layer]:
    """Build pre-norm transformer blocks."""
    layers = []
    for name in (f"block{i}" for i in range(num_blocks)):
        self_attention = attention(
            name, width, num_heads, head_dim, rotary, dropout_rate
        )
        up_proj = dense(f"{name}.ff1", width, mlp_dim)
        mlp = chain(
            up_proj,
            activation("gelu"),
            dropout(dropout_rate),
            dense(f"{name}.ff2", mlp_dim, width),
        )
        layers.append(
            residual(
                norm(f"{name}.norm1", width), self_attention, dropout(dropout_rate)
            )
        )
        layers.append(
            residual(norm(f"{name}.norm2", width), mlp, dropout(dropout_rate))
        )
    return layers


@dataclass(frozen=True)
class DenseNet(Network):
    """Multilayer perceptron with ReLU. ``widths`` lists the layer sizes from input to logits."""

    widths: Sequence[int]
    dropout: float = 0.0
    takes_pixels: bool = False

    def layers(self) -> list[Layer]:
        layers = [input_transform(_standardise)] if self.takes_pixels else []
        for i, (in_features, out_features) in enumerate(pairwise(self.widths), start=1):
            if i > 1:
                layers += [activation("relu"), dropout(self.dropout)]
            layers.append(dense(f"fc{i}", in_features, out_features, first=i == 1))
        return layers


@dataclass(frozen=True)
class ConvNet(Network):
    """Greyscale image CNN: convolutions with ReLU and max pooling, then one dense ReLU layer."""

    side: int = DIGIT_IMAGE_SIZE
    channels: Sequence[int] = (32, 64)
    hidden: int = 128
    classes: int = 10

    def layers(self) -> list[Layer]:
        pooled_side, remainder = divmod(self.side, 2 ** len(self.channels))
        if remainder:
            raise ValueError(
                f"a side of {self.side} cannot be halved {len(self.channels)} times"
            )
        layers = [
            input_transform(
                lambda pixels: _standardise(pixels).reshape(-1, self.side, self.side, 1)
            )
        ]
        for i, channel_pair in enumerate(pairwise([1, *self.channels]), start=1):
            conv = convolution(f"conv{i}", *channel_pair, first=i == 1)
            # ReLU and max pooling commute, so pool first to run ReLU on a quarter of the values.
            layers += [conv, max_pool(), activation("relu")]
        return [
            *layers,
            flatten_channels(),
            dense("fc1", self.channels[-1] * pooled_side**2, self.hidden),
            activation("relu"),
            dense("fc2", self.hidden, self.classes),
        ]


@dataclass(frozen=True)
class VisionTransformer(Network):
    """Greyscale ViT: patch and learned position embeddings, transformer blocks and mean pooling."""

    side: int = DIGIT_IMAGE_SIZE
    patch: int = 7
    width: int = 64
    blocks: int = 2
    heads: int = 2
    head_width: int = 64
    inner: int = 128
    classes: int = 10

    def layers(self) -> list[Layer]:
        pixel_indices = np.array(patch_layout(self.side, self.patch))
        return [
            input_transform(
                lambda pixels: _standardise(pixels).take(pixel_indices, axis=1)
            ),
            dense("embed", self.patch**2, self.width, first=True),
            learned_positions(
                "pos", len(pixel_indices), self.width, POSITION_INIT_BOUND
            ),
            *_blocks(self.blocks, self.width, self.heads, self.head_width, self.inner),
            token_mean(),
            norm("norm", self.width),
            dense("head", self.width, self.classes),
        ]


@dataclass(frozen=True)
class SequenceTransformer(Network):
    """Transformer for sequences with ``inputs`` features per token. Each table row is one token.

    Uses either rotary position embeddings or learned embeddings for up to ``max_length`` positions.
    """

    inputs: int
    width: int = 512
    blocks: int = 6
    heads: int = 8
    classes: int = 2
    dropout: float = 0.1
    expansion: int = 4
    rotary: bool = True
    max_length: int = 512

    def layers(self) -> list[Layer]:
        width = self.width
        head_dim = self.width // self.heads
        if width % self.heads or (self.rotary and head_dim % 2):
            raise ValueError(
                f"width {width} does not divide into {self.heads} even heads"
            )
        position_embedding = learned_positions(
            "pos", self.max_length, width, POSITION_INIT_BOUND
        )
        block_args = self.blocks, width, self.heads, head_dim, self.expansion * width
        return [
            input_transform(
                lambda values: values.reshape(len(values), -1, self.inputs)
            ),
            dense("embed", self.inputs, width, first=True),
            *([] if self.rotary else [position_embedding]),
            *_blocks(*block_args, self.rotary, self.dropout),
            norm("norm", width),
            token_mean(),
            dense("head1", width, width // 2),
            activation("gelu"),
            dropout(self.dropout),
            dense("head2", width // 2, self.classes),
        ]
