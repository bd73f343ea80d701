"""Batch and streaming inference. Weights are sent to the executors to avoid moving the data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkfit.functions.expressions import quoted
from sparkfit.functions.scores import argmax, softmax
from sparkfit.operators.neural.layers import Layer, BatchContext, chain
from sparkfit.operators.neural.networks import Network
from sparkfit.runtime.frames import (
    aliased_columns,
    parallelism,
    to_list_array,
    to_matrix,
)
from sparkfit.runtime.patterns import replace_column
from sparkfit.sources.weights import load_tensors

MAX_BROADCAST_WEIGHTS = 100_000_000
# Target number of input values (or token pairs) per forward pass, sized to fit in the CPU cache.
VALUES_PER_PASS = 16_384
MAX_ROWS_PER_PASS = 256


@dataclass
class Model:
    """A network and a weight loader called within tasks. The weights' dtype sets the precision."""

    network: Network
    fetch_weights: Callable[[], Mapping[str, np.ndarray]]
    stop_before_output: bool = False

    @classmethod
    def stored(cls, weights_df: DataFrame, name: str, network: Network) -> Model:
        """Load and broadcast weights from a tensor table. Fails if they don't match the network."""
        if network.size > MAX_BROADCAST_WEIGHTS:
            raise ValueError(
                "too many weights to broadcast; score from a checkpoint folder"
            )
        tensors = load_tensors(weights_df, name, network.shapes)
        broadcast_weights = weights_df.sparkSession.sparkContext.broadcast(tensors)
        return cls(network, lambda: broadcast_weights.value)

    def feature_extractor(self) -> Model:
        """Return a copy of this model without its output layer."""
        return Model(self.network, self.fetch_weights, stop_before_output=True)

    @cached_property
    def _loaded(self) -> tuple[Layer, Mapping[str, np.ndarray]]:
        layers = self.network.layers()
        return (
            chain(*(layers[:-1] if self.stop_before_output else layers)),
            self.fetch_weights(),
        )

    def forward(self, x: np.ndarray, **context: np.ndarray) -> np.ndarray:
        """Run a forward pass on one small batch within a task."""
        layer, weights = self._loaded
        dtype = next(iter(weights.values())).dtype
        return layer.run(x.astype(dtype), BatchContext(weights, **context))[0].astype(
            np.float64
        )

    def outputs(self, x: np.ndarray) -> np.ndarray:
        """Run batched inference on a non-empty matrix of any size within a task."""
        return np.concatenate(
            [self.forward(x[chunk]) for chunk in _batch_slices(*x.shape)]
        )


def _scatter(
    outputs: list[np.ndarray], row_indices: list[np.ndarray], length: int
) -> pa.Array:
    """Build an Arrow array with the output rows at ``row_indices`` and nulls elsewhere."""
    if not outputs:
        return pa.nulls(length, pa.list_(pa.float64()))
    source_indices = np.full(length, -1)
    source_indices[np.concatenate(row_indices)] = np.arange(sum(map(len, row_indices)))
    return to_list_array(np.concatenate(outputs)).take(
        pa.array(source_indices, mask=source_indices < 0)
    )


def _batch_slices(row_count: int, values_per_row: int) -> list[slice]:
    batch_size = min(MAX_ROWS_PER_PASS, VALUES_PER_PASS // max(values_per_row, 1) + 1)
    return [
        slice(start, start + batch_size) for start in range(0, row_count, batch_size)
    ]


def apply_models(df: DataFrame, column: str, models: Mapping[str, Model]) -> DataFrame:
    """Replace an array column with one output column per named model. Nulls are propagated."""

    def score_batch(vectors: pa.Array) -> list[pa.Array]:
        valid_indices = np.flatnonzero(
            vectors.is_valid().to_numpy(zero_copy_only=False)
        )
        inputs = to_matrix(
            vectors.drop_null(), vectors.type.value_type.to_pandas_dtype()
        )
        return [
            _scatter(
                [model.outputs(inputs)] if len(inputs) else [],
                [valid_indices],
                len(vectors),
            )
            for model in models.values()
        ]

    schema = ", ".join(f"{quoted(name)} array<double>" for name in models)
    return replace_column(df, column, schema, score_batch)


def with_predictions(scored_df: DataFrame) -> DataFrame:
    """Add ``probabilities``, ``prediction`` and ``confidence`` columns derived from ``logits``."""
    return scored_df.selectExpr(
        "*", f"{softmax('logits')} AS probabilities"
    ).selectExpr(
        "*",
        f"{argmax('logits')} AS prediction",
        "array_max(probabilities) AS confidence",
    )


def classify(df: DataFrame, column: str, model: Model) -> DataFrame:
    """Replace an array column with logits, probabilities, prediction and confidence."""
    return with_predictions(apply_models(df, column, {"logits": model}))


def classify_sequences(
    df: DataFrame,
    sequence_column: str,
    position_column: str,
    values_column: str,
    model: Model,
) -> DataFrame:
    """Classify sequences of any length in windows of the network's ``max_length`` positions.

    ``df`` has one row per sequence and position. Tokens with a null ``values_column`` are
    zero-filled and masked from attention. Returns one row per sequence and ``window_no`` with the
    token count (``tokens``), the masked token count (``hidden``) and the classification, which is
    null if every token is masked.
    """
    max_length = model.network.max_length
    num_features = model.network.inputs
    sequence_key = quoted(sequence_column)
    position = quoted(position_column)
    values = quoted(values_column)
    token_expr = (
        f"struct({position} % {max_length} AS position, {values} IS NOT NULL AS visible, "
        f"coalesce({values}, array_repeat(0F, {num_features})) AS inputs)"
    )

    def score_windows(windows: pa.ListArray) -> list[pa.Array]:
        tokens = windows.flatten()
        lengths = windows.value_lengths().to_numpy()
        inputs = to_matrix(tokens.field("inputs"))
        positions = tokens.field("position").to_numpy()
        visible = tokens.field("visible").to_numpy(zero_copy_only=False)
        offsets = lengths.cumsum() - lengths
        any_visible = np.logical_or.reduceat(visible, offsets)
        outputs, row_indices = [], []
        # Batch windows of equal length together to avoid padding.
        for seq_len in np.unique(lengths[any_visible]).tolist():
            window_indices = np.flatnonzero(any_visible & (lengths == seq_len))
            for chunk in _batch_slices(len(window_indices), seq_len * max(seq_len, 32)):
                token_indices = offsets[window_indices[chunk], None] + np.arange(
                    seq_len
                )
                row_indices.append(window_indices[chunk])
                outputs.append(
                    model.forward(
                        inputs[token_indices],
                        positions=positions[token_indices],
                        visible=visible[token_indices],
                    )
                )
        return [_scatter(outputs, row_indices, len(windows))]

    spark = df.sparkSession
    # Attention is compute-heavy for its input size, so AQE must not coalesce small partitions.
    num_partitions = max(
        parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    windows_df = (
        df.selectExpr(
            sequence_key,
            f"int({position} DIV {max_length}) AS window_no",
            f"{token_expr} AS token",
        )
        .repartition(num_partitions, sequence_key, "window_no")
        .groupBy(sequence_key, "window_no")
        .agg(
            *aliased_columns(
                tokens="int(count(*))",
                hidden="int(count_if(NOT token.visible))",
                content="sort_array(collect_list(token))",
            )
        )
        .coalesce(parallelism(spark))
    )
    return with_predictions(
        replace_column(windows_df, "content", "logits array<double>", score_windows)
    )
