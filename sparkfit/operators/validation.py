"""Single-pass column profiling and rule-based data validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import IntegralType

from sparkfit.functions.expressions import quoted, text

# Narrow integer types and their widths in bits.
NARROW_TYPES = {"tinyint": 8, "smallint": 16}

PROFILE_SCHEMA = (
    "column_name string, row_count bigint, null_count bigint, min_value bigint, "
    "max_value bigint, narrow_type string"
)


class ColumnProfile(NamedTuple):
    """A column's row and null counts, plus the min, max and narrowest type for integer columns."""

    column_name: str
    row_count: int
    null_count: int
    min_value: int | None = None
    max_value: int | None = None
    narrow_type: str | None = None


def profile_columns(df: DataFrame) -> list[ColumnProfile]:
    """Profile every column in one aggregation. Raise ``ValueError`` if the DataFrame is empty."""
    fields = df.schema.fields
    agg_exprs = [
        (
            f"array(count({quoted(field.name)}), min({quoted(field.name)}), max({quoted(field.name)}))"
            if isinstance(field.dataType, IntegralType)
            else f"array(count({quoted(field.name)}))"
        )
        for field in fields
    ]
    row_count, *column_stats = df.selectExpr("count(*)", *agg_exprs).first()
    if row_count == 0:
        raise ValueError("the table is empty")
    profiles = []
    for field, (non_null_count, *int_stats) in zip(fields, column_stats):
        if int_stats:
            int_stats.append(
                _narrowest_type(*int_stats) or field.dataType.simpleString()
            )
        profiles.append(
            ColumnProfile(field.name, row_count, row_count - non_null_count, *int_stats)
        )
    return profiles


def _narrowest_type(min_value: int | None, max_value: int | None) -> str | None:
    for type_name, bits in NARROW_TYPES.items():
        if (
            min_value is not None
            and -(1 << bits - 1) <= min_value
            and max_value < 1 << bits - 1
        ):
            return type_name
    return None


def narrow_integers(df: DataFrame, profiles: Sequence[ColumnProfile]) -> DataFrame:
    """Downcast each integer column to the narrowest type that fits its profiled range."""
    return df.withColumns(
        {
            profile.column_name: expr(
                f"CAST({quoted(profile.column_name)} AS {profile.narrow_type})"
            )
            for profile in profiles
            if profile.narrow_type
        }
    )


def check_rules(
    df: DataFrame, rules: Mapping[str, Column | str], id_column: str | None = None
) -> DataFrame:
    """Count the rows that fail each validation rule. A null result counts as a failure.

    Return one row per rule with the columns rule, checked, failed, first_failed (the smallest
    failing ID, if any), ok and message.
    """
    if not rules:
        raise ValueError("there are no rules to check")
    predicates = [
        expr(rule) if isinstance(rule, str) else rule for rule in rules.values()
    ]
    result_cols = [f"holds_{index}" for index in range(len(rules))]
    summary_sql = ", ".join(
        f"named_struct('rule', {text(name)}, 'checked', count(*), "
        f"'failed', count_if({passed} IS NOT TRUE), 'first_failed', min(IF({passed}, NULL, id)))"
        for name, passed in zip(rules, result_cols)
    )
    return (
        df.select(
            quoted(id_column) if id_column else lit(None).cast("long"), *predicates
        )
        .toDF("id", *result_cols)
        .selectExpr(f"array({summary_sql}) AS tallies")
        .selectExpr("inline(tallies)")
        .selectExpr(
            "*",
            "failed = 0 AS ok",
            "IF(failed = 0, NULL, format_string('%s fails for %d of %d rows', rule, failed, "
            "checked)) AS message",
        )
    )
