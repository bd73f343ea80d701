"""Parse raw text lines from files or a DataFrame into typed rows.

Malformed lines are flagged rather than silently dropped, so a job can quarantine them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.expressions import (
    is_finite,
    quoted,
    with_pushdown_barrier,
    text,
)

INTEGER_PATTERN = "[0-9]{1,9}"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


@dataclass(frozen=True)
class Field:
    """A field of a comma-separated line: its name, SQL type and validation regex."""

    name: str
    data_type: str = "string"
    pattern: str = "[^,]++"


def parse_delimited(
    lines_df: DataFrame,
    fields: Sequence[Field],
    line_column: str = "raw_line",
    missing: str = "?",
) -> DataFrame:
    """Parse headerless, unquoted, space-padded CSV lines, adding ``status`` and a column per field.

    Fields are left-trimmed, then set to null if empty or equal to the ``missing`` token. The
    status is ``complete``, ``incomplete`` (at least one null field) or ``malformed`` (wrong field
    count or an invalid value; all fields are null). Blank lines are skipped.
    """
    line = quoted(line_column)
    missing_pattern = rf"\Q{missing}\E"

    def build_match_expr(field_patterns: list[str]) -> str:
        line_pattern = (
            r"\A" + ",".join(f" *+{pattern}" for pattern in field_patterns) + r"\z"
        )
        return f"{line} RLIKE {text(line_pattern)}"

    # Derive the status from the whole line, so filtering on it does not split the line again.
    is_complete = build_match_expr(
        [rf"(?!{missing_pattern}(?:,|\z))(?:{field.pattern})" for field in fields]
    )
    is_parseable = build_match_expr(
        [f"(?:{field.pattern}|{missing_pattern})?" for field in fields]
    )
    status = (
        f"CASE WHEN {is_complete} THEN 'complete' WHEN {is_parseable} THEN 'incomplete' "
        "ELSE 'malformed' END"
    )
    value_exprs = [
        f"CAST(nullif(nullif(ltrim(_parts[{i}]), ''), {text(missing)}) AS {field.data_type}) "
        f"AS {quoted(field.name)}"
        for i, field in enumerate(fields)
    ]
    return (
        lines_df.filter(f"ltrim({line}) != ''")
        .selectExpr("*", f"{status} AS status")
        .selectExpr(
            "*", f"IF(status = 'malformed', NULL, split({line}, ',')) AS _parts"
        )
        .selectExpr(*map(quoted, lines_df.columns), "status", *value_exprs)
    )


def parse_numeric(
    lines_df: DataFrame, width: int | str, line_column: str = "raw_line"
) -> DataFrame:
    """Parse lines of whitespace-separated numbers, adding ``well_formed``, ``features`` and ``y``.

    ``#`` starts a comment, and lines without tokens are skipped. A line is well formed if it
    contains exactly ``width`` finite decimal numbers, the last of which is ``y``. ``width`` is an
    integer or a SQL expression.
    """
    content = f"substring_index({quoted(line_column)}, '#', 1)"
    token_pattern = text(r"[^ \t\r]+")
    number_pattern = text(rf"\A{DECIMAL_PATTERN}\z")
    numbers = (
        f"transform(regexp_extract_all({content}, {token_pattern}, 0), "
        f"_token -> IF(_token RLIKE {number_pattern}, double(_token), double('nan')))"
    )
    is_well_formed = (
        f"size(_numbers) = {width} AND forall(_numbers, _each -> {is_finite('_each')})"
    )
    return (
        lines_df.filter(f"{content} RLIKE {token_pattern}")
        .selectExpr("*", with_pushdown_barrier({"_numbers": numbers}))
        .selectExpr("*", f"{is_well_formed} AS well_formed")
        .selectExpr(
            *map(quoted, lines_df.columns),
            "well_formed",
            "IF(well_formed, slice(_numbers, 1, size(_numbers) - 1), NULL) AS features",
            "IF(well_formed, element_at(_numbers, -1), NULL) AS y",
        )
    )


class ParsedTextFile(NamedTuple):
    """The parsed rows of a text file, and the ``raw_line`` of each rejected line."""

    rows: DataFrame
    rejected: DataFrame


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the non-null ``raw_line`` values to a new folder of plain text files."""
    lines_df.select("raw_line").dropna().write.text(path, lineSep="\n")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a folder of part files into ``raw_line``, splitting only on LF."""
    return spark.read.text(path, lineSep="\n").toDF("raw_line")


def read_delimited(
    spark: SparkSession, path: str, fields: Sequence[Field], missing: str = "?"
) -> ParsedTextFile:
    """Read a headerless, comma-separated file and parse it with ``parse_delimited``."""
    parsed_df = parse_delimited(read_lines(spark, path), fields, missing=missing)
    valid_df = parsed_df.filter("status != 'malformed'").drop("raw_line", "status")
    return ParsedTextFile(
        valid_df, parsed_df.filter("status = 'malformed'").select("raw_line")
    )


def read_numeric(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> ParsedTextFile:
    """Read a file of whitespace-separated numbers into the given columns as doubles."""
    parsed_df = parse_numeric(read_lines(spark, path), len(columns))
    value_exprs = [*(f"features[{i}]" for i in range(len(columns) - 1)), "y"]
    valid_df = parsed_df.filter("well_formed").selectExpr(*value_exprs).toDF(*columns)
    return ParsedTextFile(
        valid_df, parsed_df.filter("NOT well_formed").select("raw_line")
    )
