"""Schemas and a reader for the jobs' input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEATURES = [f"feature_{i}" for i in range(20)]
HOME_FEATURES = [
    "transaction_date",
    "house_age",
    "station_distance",
    "store_count",
    "latitude",
    "longitude",
]
HOME_MEASURES = [*HOME_FEATURES, "unit_price"]
FLOWER_MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

_LOG_TIMESTAMP_FIELDS = "logged_at timestamp_ntz, received_at timestamp_ntz"

SCHEMAS = {
    "taxi_steps": (
        "episode_id bigint, t int, run_id bigint, learner string, learning_rate double, "
        "phase string, state int, action int, reward double, next_state int, done boolean, "
        f"truncated boolean, {_LOG_TIMESTAMP_FIELDS}"
    ),
    "pole_steps": (
        "episode_id bigint, t int, run_id bigint, episode_no int, phase string, "
        "state array<float>, action int, probs array<float>, reward double, done boolean, "
        f"{_LOG_TIMESTAMP_FIELDS}"
    ),
    "training_log": (
        "log_id bigint, run_id bigint, hidden_dim int, learning_rate double, epoch int, "
        f"phase string, batch_no int, batch_rows int, loss double, correct int, {_LOG_TIMESTAMP_FIELDS}"
    ),
    "predict_requests": (
        "request_id bigint, route string, body string, sent_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "feature_rows": (
        f"row_id bigint, {', '.join(f'{name} double' for name in FEATURES)}, "
        "response double, target bigint"
    ),
    "campaign_contacts": (
        "contact_id bigint, age bigint, job string, marital string, education string, "
        "in_default string, balance bigint, housing string, loan string, contact string, "
        "call_day bigint, call_month string, duration bigint, campaign bigint, pdays bigint, "
        "previous bigint, poutcome string, branch string, opened_on date, old_rating bigint, "
        "remark string, y string"
    ),
    "home_deals": (
        "deal_no bigint, source_file string, transaction_date double, house_age double, "
        "station_distance double, store_count int, latitude double, longitude double, "
        "unit_price double"
    ),
    "flower_samples": (
        "sample_id bigint, sepal_length double, sepal_width double, petal_length double, "
        "petal_width double, label int"
    ),
    "census_lines": "line_id bigint, raw_line string",
    "point_lines": "line_id bigint, source_file string, raw_line string",
    "digit_images": "image_id bigint, source_file string, pixels array<smallint>, label int",
    "model_weights": (
        "model_name string, tensor_name string, shape array<int>, weights array<float>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
