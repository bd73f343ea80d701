"""Discounted returns and policy-gradient losses for episodes of any length.

Each episode is split into blocks of consecutive steps. A window sums the rewards within a block,
where the discount factors stay far from underflow. A table with one row per block then supplies the
discounted return of the later blocks, along with the episode's mean and standard deviation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from sparkfit.functions.expressions import number, quoted
from sparkfit.runtime.frames import aliased_columns

MAX_BLOCK_STEPS = 65_536
SMALLEST_BLOCK_FACTOR = 1e-100
SMALLEST_DOUBLE = 5e-324
# A standard deviation below this fraction of the mean return is treated as rounding error.
ROUNDING_TOLERANCE = 1e-12


def with_returns(
    steps_df: DataFrame, discount: float = 0.95, max_block_steps: int = MAX_BLOCK_STEPS
) -> DataFrame:
    """Add ``discounted_return`` and ``standardized_return`` to distinct steps with a ``reward``.

    A missing step adds no reward but still counts towards discounting. Standardisation uses the
    episode's mean and sample standard deviation, and gives 0 where the latter is 0 or undefined.
    """
    if not 0 <= discount <= 1:
        raise ValueError("the discount lies between 0 and 1")
    block_size, horizon = _block_layout(discount, max_block_steps)
    discount_sql = number(discount)
    step_discount = f"pow({discount_sql}, t % {block_size})"
    block_window = (
        "PARTITION BY episode_id, _block ORDER BY t DESC ROWS UNBOUNDED PRECEDING"
    )
    # A non-nullable join key avoids a null filter on one side, so both sides reuse one shuffle.
    block_expr = f"coalesce(t DIV {block_size}, 0)"
    # A step's return is _near + _far * _carry, where _carry is the return at the next block's start.
    local_returns_df = steps_df.selectExpr(
        "*", f"{block_expr} AS _block", f"reward * {step_discount} AS _worth"
    ).selectExpr(
        "*",
        f"sum(_worth) OVER ({block_window}) / {step_discount} AS _near",
        f"pow({discount_sql}, {block_size} - t % {block_size}) AS _far",
    )
    block_stats_df = _compute_block_stats(
        local_returns_df, discount**block_size, horizon
    )
    return_expr = "(_near + _far * _carry)"
    has_variance = f"_deviation > {number(ROUNDING_TOLERANCE)} * abs(_mean)"
    return local_returns_df.join(
        block_stats_df.hint("merge"), ["episode_id", "_block"]
    ).selectExpr(
        *map(quoted, steps_df.columns),
        f"{return_expr} AS discounted_return",
        f"IF({has_variance}, ({return_expr} - _mean) / _deviation, 0D) AS standardized_return",
    )


def _compute_block_stats(
    local_returns_df: DataFrame, block_discount: float, horizon: int | str
) -> DataFrame:
    """Compute each block's ``_carry`` and the ``_mean`` and ``_deviation`` of its episode's returns."""
    blocks_df = local_returns_df.groupBy("episode_id", "_block").agg(
        *aliased_columns(
            head="sum(_worth)",
            size="count(*)",
            near="avg(_near)",
            far="avg(_far)",
            near_variance="var_pop(_near)",
            far_variance="var_pop(_far)",
            covariance="covar_pop(_near, _far)",
        )
    )
    lookahead_frame = (
        f"ORDER BY _block RANGE BETWEEN 1 FOLLOWING AND {horizon} FOLLOWING"
    )
    later_blocks = f"collect_list(struct(_block, head)) OVER (PARTITION BY episode_id {lookahead_frame})"
    discounted_block_return = (
        f"later.head * pow({number(block_discount)}, later._block - _block - 1)"
    )
    episode_window = "OVER (PARTITION BY episode_id)"
    sum_of_squares = f"greatest(sum(size * (own_variance + pow(own_mean - _mean, 2))) {episode_window}, 0)"
    stddev = f"sqrt(try_divide({sum_of_squares}, sum(size) {episode_window} - 1))"
    return (
        blocks_df.selectExpr("*", f"{later_blocks} AS heads")
        .selectExpr(
            "*",
            f"aggregate(heads, 0D, (total, later) -> total + {discounted_block_return}) AS _carry",
        )
        .selectExpr(
            "*",
            "near + _carry * far AS own_mean",
            "near_variance + _carry * (2 * covariance + _carry * far_variance) AS own_variance",
        )
        .selectExpr(
            "*",
            f"sum(size * own_mean) {episode_window} / sum(size) {episode_window} AS _mean",
        )
        .selectExpr(
            "episode_id", "_block", "_carry", "_mean", f"{stddev} AS _deviation"
        )
    )


def _block_layout(discount: float, max_block_steps: int) -> tuple[int, int | str]:
    """Return the block size and the number of blocks until the discount underflows to exactly 0."""
    if discount == 0:
        return 1, 1
    if discount == 1:
        return max_block_steps, "UNBOUNDED"
    block_size = max(
        1, min(max_block_steps, int(math.log(SMALLEST_BLOCK_FACTOR, discount)))
    )
    return block_size, min(
        math.ceil(math.log(SMALLEST_DOUBLE, discount) / block_size) + 1, 2**31 - 1
    )


def episode_losses(returns_df: DataFrame, *episode_columns: str) -> DataFrame:
    """Compute steps, total_reward and two policy-gradient losses per episode.

    ``returns_df`` is the output of ``with_returns``. With p the ``logged_chance`` of the action
    taken, ``log_loss`` sums -ln(p) times the standardised return (Williams, 1992), and
    ``chance_loss`` sums -p times the standardised return.
    """
    return returns_df.groupBy("episode_id", *episode_columns).agg(
        *aliased_columns(
            steps="count(*)",
            total_reward="sum(reward)",
            log_loss="coalesce(sum(-ln(logged_chance) * standardized_return), 0D)",
            chance_loss="coalesce(sum(-logged_chance * standardized_return), 0D)",
        )
    )
