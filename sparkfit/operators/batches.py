"""Mini-batches for stochastic training, from independent sampling or full shuffled epochs."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from sparkfit.functions.draws import random_key, stream_seed, uniform
from sparkfit.functions.expressions import constant, number, quoted
from sparkfit.operators.ordering import with_rank
from sparkfit.runtime.frames import (
    broadcast_if_small,
    collect_bounded,
    create_small_dataframe,
)

# Sample indices are generated in driver memory. Above this limit, use shuffled epochs instead.
MAX_SAMPLED_ROWS = 10_000_000
POOL_RANGES = 256


def sample_batches(
    df: DataFrame,
    id_column: str,
    batch_sizes: Sequence[int],
    steps: int,
    seed: int = 42,
    row_count: int | None = None,
) -> DataFrame:
    """Sample an independent batch, uniformly without replacement, for each batch size and step.

    Returns the sampled rows with ``series`` (the index into ``batch_sizes``) and ``step`` (1-based).

    To avoid shuffling the full table, row indices are sampled first, which determines the overlap
    between batches. The distinct indices are then mapped to the rows with the smallest random keys.
    By symmetry this gives the same distribution, and a filter on the key selects those rows.
    """
    total_rows = df.count() if row_count is None else row_count
    if not 1 <= min(batch_sizes) <= max(batch_sizes) <= total_rows:
        raise ValueError(
            f"cannot draw batches of {list(batch_sizes)} from {total_rows} rows"
        )
    if not 0 < steps * sum(batch_sizes) <= MAX_SAMPLED_ROWS:
        raise ValueError(
            f"steps times batch sizes must come to between 1 and {MAX_SAMPLED_ROWS} draws"
        )

    rng = np.random.default_rng(stream_seed(f"batches:{seed}"))
    samples = [
        (series, step, rng.choice(total_rows, size, replace=False, shuffle=False))
        for series, size in enumerate(batch_sizes)
        for step in range(1, steps + 1)
    ]
    unique_indices = np.unique(np.concatenate([indices for *_, indices in samples]))
    assignments_df = create_small_dataframe(
        df.sparkSession,
        (
            (series, step, np.searchsorted(unique_indices, indices))
            for series, step, indices in samples
        ),
        "series int, step int, tickets array<bigint>",
    ).selectExpr("series", "step", "explode(tickets) AS _ticket")
    pool_df = _build_sample_pool(df, id_column, len(unique_indices), total_rows, seed)
    assignments_df = broadcast_if_small(assignments_df, steps * sum(batch_sizes))
    return pool_df.join(assignments_df, "_ticket").selectExpr(
        "series", "step", *map(quoted, df.columns)
    )


def _build_sample_pool(
    df: DataFrame, id_column: str, min_rows: int, total_rows: int, seed: int
) -> DataFrame:
    """Sample at least ``min_rows`` rows and add ``_ticket``, a 0-based index in random order."""
    key = uniform(f"batch pool:{seed}", quoted(id_column))
    fraction = min(1.0, (min_rows + 10 * math.sqrt(min_rows) + 100) / total_rows)
    while True:
        pool_df = df.filter(f"{key} < {number(fraction)}").selectExpr(
            "*",
            f"{key} AS _key",
            f"int({key} / {number(fraction)} * {POOL_RANGES - 1}) AS _range",
        )
        range_counts = collect_bounded(
            pool_df.groupBy("_range").count(), POOL_RANGES, "key ranges"
        )
        sizes = np.zeros(POOL_RANGES, np.int64)
        sizes[range_counts["_range"].to_numpy()] = range_counts["count"].to_numpy()
        if sizes.sum() >= min_rows:
            break
        if fraction == 1:
            raise ValueError(f"expected {total_rows} rows but found {sizes.sum()}")
        fraction = min(1.0, 2 * fraction)
    range_offsets = constant((sizes.cumsum() - sizes).tolist(), "array<bigint>")
    rank_in_range = (
        f"row_number() OVER (PARTITION BY _range ORDER BY _key, {quoted(id_column)})"
    )
    return pool_df.selectExpr(
        "*", f"{range_offsets}[_range] + {rank_in_range} - 1 AS _ticket"
    )


def assign_epoch_batches(
    df: DataFrame,
    id_column: str,
    epochs: int,
    batch_size: int,
    group_columns: Sequence[str] = (),
    shuffle_where: str = "TRUE",
    seed: int = 42,
) -> DataFrame:
    """Repeat each row once per ``epoch`` and assign it a ``batch_no`` and a ``slot`` in that batch.

    Each group defined by ``group_columns`` is batched separately. Groups matching ``shuffle_where``
    are reshuffled every epoch; the others are ordered by their integer ids.
    """
    row_id = quoted(id_column)
    shuffle_key = random_key(f"epochs:{seed}", "epoch", row_id)
    repeated_df = df.selectExpr(
        f"explode(sequence(0, {epochs - 1})) AS epoch", "*"
    ).selectExpr("*", f"IF({shuffle_where}, {shuffle_key}, {row_id}) AS _order")
    return with_rank(
        repeated_df, ["epoch", *group_columns], ["_order"], "_place"
    ).selectExpr(
        "epoch",
        *map(quoted, df.columns),
        f"_place DIV {batch_size} AS batch_no",
        f"int(_place % {batch_size}) AS slot",
    )
