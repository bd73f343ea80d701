"""Synthetic classification data of any size, for benchmarks and smoke tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.draws import normal
from sparkfit.functions.scores import is_positive
from sparkfit.runtime.frames import parallelism

ROWS_PER_TASK = 2_000_000


def generate_linear_boundary_samples(
    spark: SparkSession,
    num_rows: int,
    width: int = 20,
    noise_std: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Generate standard normal ``features`` and a binary ``target`` for x0 + x1 / 2 + noise > 0.

    Each row is deterministic given the seed and its ``sample_no``.
    """
    if width < 2:
        raise ValueError("the boundary needs two features")
    features = ", ".join(normal(f"samples:{seed}:{i}", "id") for i in range(width))
    noise = normal(f"samples:{seed}:noise", "sample_no")
    target = is_positive(f"features[0] + 0.5D * features[1] + {noise_std}D * {noise}")
    num_partitions = max(parallelism(spark), num_rows // ROWS_PER_TASK)
    return (
        spark.range(0, num_rows, numPartitions=num_partitions)
        .selectExpr("id AS sample_no", f"array({features}) AS features")
        .selectExpr("*", f"{target} AS target")
    )
