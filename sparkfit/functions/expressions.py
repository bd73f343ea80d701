"""SQL identifiers, literals and basic numeric expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing spaces, dots and hyphens."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format a value as a double literal without losing precision."""
    if value is None:
        return "double(NULL)"
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Format a string literal. Dollar signs are escaped because Spark substitutes ``${...}``."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def constant(value: Any, data_type: str) -> str:
    """Build an array or map literal that is a single plan node regardless of its size."""
    return f"from_json({text(json.dumps(value))}, {text(data_type)})"


def bind_once(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and let ``body`` refer to it as ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def is_finite(value: str) -> str:
    """Build a predicate that is true for finite numbers, false for NaN or infinity, null for null.

    Written as two comparisons so the predicate can be pushed down to the Parquet scan.
    """
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def all_finite(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the given columns are finite."""
    return " AND ".join(is_finite(quoted(column)) for column in columns)


def clamp(value: str, lower: float, upper: float) -> str:
    """Clamp a value to ``[lower, upper]``, preserving null and NaN."""
    low, high = number(lower), number(upper)
    return (
        f"CASE WHEN {value} < {low} THEN {low} "
        f"WHEN {value} > {high} AND NOT isnan({value}) THEN {high} ELSE {value} END"
    )


def array_from_columns(
    columns: Iterable[str], element_type: str = "double", bias: bool = False
) -> str:
    """Combine columns into an array, appending a 1 if ``bias`` is set."""
    elements = [quoted(column) for column in columns] + ["1"] * bias
    return (
        "array("
        + ", ".join(f"CAST({element} AS {element_type})" for element in elements)
        + ")"
    )


def weighted_sum(columns: Sequence[str], weights: Sequence[float]) -> str:
    """Compute the dot product of the given columns with fixed weights."""
    terms = (
        f"{quoted(c)} * {number(w)}" for c, w in zip(columns, weights, strict=True)
    )
    return "(" + " + ".join(terms) + ")"


def category_key(tag: str, value: str) -> str:
    """Build a non-null string key, prefixed with ``tag``, for a nullable category of any type."""
    return f"concat_ws(':', {text(tag)}, string({value}))"


def with_pushdown_barrier(columns: Mapping[str, str]) -> str:
    """Project columns behind a predicate pushdown barrier so each is evaluated only once.

    Spark pushes a filter below a projection by inlining the projected expressions, regardless of
    their cost. It cannot push a filter below this single-row generator.
    """
    values = ", ".join(columns.values())
    names = ", ".join(map(quoted, columns))
    return f"inline(array(struct({values}))) AS ({names})"
