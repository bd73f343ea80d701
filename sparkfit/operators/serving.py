"""Score JSON prediction requests and build JSON responses."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparkfit.functions.expressions import constant, text
from sparkfit.operators.neural.checkpoints import Checkpoint
from sparkfit.operators.neural.scoring import Model, classify
from sparkfit.runtime.frames import aliased_columns
from sparkfit.sources.requests import (
    SINGLE_ROUTE,
    explode_accepted_vectors,
    check_requests,
)

RESPONSE_FIELDS = ("prediction", "probabilities", "confidence")
PREDICTION_SCHEMA = (
    "request_id bigint, route string, position int, prediction int, probabilities array<double>, "
    "confidence double, model_version string"
)


@dataclass(frozen=True)
class ModelService:
    """A versioned transformer that scores each request vector as a one-token sequence.

    ``bounds`` has a lower and an upper limit for each input, if inputs were clamped in training.
    """

    model: Model
    version: str
    bounds: Sequence[Sequence[float]] | None = None

    @classmethod
    def from_checkpoint(cls, checkpoint: Checkpoint, version: str) -> ModelService:
        """Create a service from a checkpoint. Request vectors are complete and need no imputation."""
        fill_values, bounds = (
            checkpoint.extras.get(name, {}) for name in ("fills", "bounds")
        )
        input_bounds = [
            bounds.get(column, (-math.inf, math.inf)) for column in fill_values
        ]
        return cls(checkpoint.model(), version, input_bounds or None)

    def check(self, requests_df: DataFrame) -> DataFrame:
        """Validate requests against the model's input dimension."""
        return check_requests(requests_df, self.model.network.inputs)

    def predict(self, validated_df: DataFrame) -> DataFrame:
        """Return one prediction per feature vector in the accepted requests."""
        version_expr = f"{text(self.version)} AS model_version"
        vectors_df = explode_accepted_vectors(validated_df)
        if self.bounds:
            bounds_sql = constant(self.bounds, "array<array<double>>")
            clamp_expr = f"zip_with(features, {bounds_sql}, (x, to) -> least(greatest(x, to[0]), to[1]))"
            vectors_df = vectors_df.withColumn("features", expr(clamp_expr))
        scored_df = classify(vectors_df, "features", self.model)
        return scored_df.selectExpr(
            "request_id", "route", "position", *RESPONSE_FIELDS, version_expr
        )


def build_json_responses(predictions_df: DataFrame) -> DataFrame:
    """Build one JSON ``response`` per request. Each group's size is bounded by its request body."""
    prediction_struct = (
        f"struct(position, struct({', '.join(RESPONSE_FIELDS)}) AS answer)"
    )
    fields = (f"answers[0].{name} AS {name}" for name in RESPONSE_FIELDS)
    single_json = f"to_json(struct({', '.join(fields)}, model_version))"
    batch_json = "to_json(struct(answers AS predictions, model_version))"
    response_expr = f"IF(route = {text(SINGLE_ROUTE)}, {single_json}, {batch_json})"
    return (
        predictions_df.groupBy("request_id", "route", "model_version")
        .agg(
            *aliased_columns(
                answers=f"sort_array(collect_list({prediction_struct})).answer"
            )
        )
        .selectExpr("request_id", f"{response_expr} AS response")
    )
