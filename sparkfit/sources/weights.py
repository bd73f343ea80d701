"""Model weights stored as a table with one row per model and tensor."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.expressions import text
from sparkfit.runtime.frames import collect_bounded, create_small_dataframe
from sparkfit.sources.tables import SCHEMAS

MAX_TENSORS = 10_000


class InvalidCheckpointError(ValueError):
    """Raised when a stored model is missing, incomplete or has invalid tensor shapes or values."""


def load_tensors(
    weights_df: DataFrame, model_name: str, shapes: Mapping[str, tuple[int | None, ...]]
) -> dict[str, np.ndarray]:
    """Load a model's tensors, which must match ``shapes`` exactly. None matches any length."""
    model_df = weights_df.filter(f"model_name = {text(model_name)}")
    table = collect_bounded(model_df, MAX_TENSORS, "tensors")
    names = table["tensor_name"].to_pylist()
    if not names:
        raise InvalidCheckpointError(f"there is no model named {model_name!r}")
    if set(names) != set(shapes):
        mismatched = sorted(set(names) ^ set(shapes))
        raise InvalidCheckpointError(
            f"{model_name} has missing or unexpected tensors: {mismatched}"
        )
    tensors = {}
    for name, shape, weights in zip(
        names, table["shape"].to_pylist(), table["weights"]
    ):
        values, expected = weights.values.to_numpy(zero_copy_only=False), shapes[name]
        shape_matches = len(shape) == len(expected) and all(
            e in (None, s) for s, e in zip(shape, expected)
        )
        if not shape_matches or values.size != math.prod(shape):
            raise InvalidCheckpointError(
                f"{model_name} {name}: {values.size} values of shape {shape}, expected {expected}"
            )
        if not np.isfinite(values).all():
            raise InvalidCheckpointError(
                f"{model_name} {name} holds values that are not finite"
            )
        tensors[name] = values.astype(np.float64).reshape(shape)
    return tensors


def tensors_to_dataframe(
    spark: SparkSession, model_name: str, tensors: Mapping[str, np.ndarray]
) -> DataFrame:
    """Convert a model's tensors to a DataFrame that ``load_tensors`` can read."""
    records = (
        (model_name, name, list(tensor.shape), tensor.astype(np.float32).ravel())
        for name, tensor in tensors.items()
    )
    return create_small_dataframe(spark, records, SCHEMAS["model_weights"])
