"""Batch validation and scoring of logged prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfit.operators.neural.checkpoints import Checkpoint
from sparkfit.operators.neural.networks import SequenceTransformer
from sparkfit.operators.neural.scoring import Model
from sparkfit.operators.serving import ModelService, build_json_responses
from sparkfit.runtime.folders import Folder, resolve_output_folder
from sparkfit.runtime.frames import ensure_min_partitions, staged
from sparkfit.sources.requests import (
    explode_accepted_vectors,
    check_requests,
    get_rejected_requests,
)
from sparkfit.sources.tables import FEATURES, read_table

NETWORK = SequenceTransformer(inputs=len(FEATURES), width=64)
MODEL_VERSION = "1.0.0"


def load_service(weights: DataFrame, checkpoint_dir: str | None = None) -> ModelService:
    """Load the serving model from ``checkpoint_dir`` if given, otherwise from ``weights``.

    Fails if the weights are missing or have the wrong shape.
    """
    if checkpoint_dir is None:
        return ModelService(Model.stored(weights, "serving", NETWORK), MODEL_VERSION)
    checkpoint = Checkpoint.load(Folder(weights.sparkSession, checkpoint_dir))
    return ModelService.from_checkpoint(checkpoint, MODEL_VERSION)


def _load_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "predict_requests")
    return requests.selectExpr("request_id", "route", "body").distinct()


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each request's status; write accepted vectors and rejected requests to separate tables."""
    output = resolve_output_folder(spark, output_dir, "validate_requests")
    validated_df = staged(
        check_requests(_load_distinct_requests(spark, data_dir), NETWORK.inputs)
    )
    output.write_table("vectors", explode_accepted_vectors(validated_df))
    output.write_table("rejected", get_rejected_requests(validated_df))
    vector_count_expr = "IF(status = 'ok', size(vectors), 0) AS vectors"
    return validated_df.selectExpr("request_id", "status", vector_count_expr)


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Score every vector of the valid requests; write JSON responses and rejected requests."""
    output = resolve_output_folder(spark, output_dir, "score_requests")
    service = load_service(read_table(spark, data_dir, "model_weights"), checkpoint_dir)
    validated_df = staged(service.check(_load_distinct_requests(spark, data_dir)))
    output.write_table("rejected", get_rejected_requests(validated_df))
    predictions = output.write_table(
        "predictions", service.predict(ensure_min_partitions(validated_df))
    )
    output.write_table("responses", build_json_responses(predictions))
    return predictions.drop("route")
