"""Stateless validation of JSON prediction requests, for both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkfit.functions.expressions import (
    bind_once,
    quoted,
    with_pushdown_barrier,
    text,
)

SINGLE_ROUTE = "/predict"
BATCH_ROUTE = "/batch_predict"

_VECTOR_PATTERN = r"\[[-+0-9.eE,\s]*+\]"
_VECTOR_LIST_PATTERN = rf"\A\[\s*+(?:{_VECTOR_PATTERN}[,\s]*+)*+\]\z"
_ENVELOPE_SCHEMA = (
    "parts array<struct<features: string, batch: string, seal: string>>, broken string"
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'broken')"
)
# The parser rejects numbers over 1,000 characters. A double needs fewer than the 320 digits kept.
_EXCESS_DIGITS_PATTERN = r"(?<![0-9])([0-9]{320})[0-9]++"


def _parse_body_sql(body: str) -> str:
    """Build SQL that extracts ``features`` and ``batch`` from a JSON body as strings.

    The result is null unless the body is a valid JSON object. Other keys are only syntax-checked.
    The parser ignores anything after the first value, so the body is wrapped in an array and
    followed by its own hash. A body that closes the array early cannot pass the hash check.
    """
    # The parser strips quotes, so mask a string's leading bracket to avoid reading it as an array.
    for bracket in ("[", r"\u005b", r"\u005B"):
        body = f"replace({body}, '\"' || {text(bracket)}, '\"_')"
    envelope = f"""concat('{{"parts":[', {body}, ',{{"seal":"', _seal, '"}}]}}')"""
    is_valid = "_read.broken IS NULL AND size(_read.parts) = 2 AND get(_read.parts, 1).seal = _seal"
    parsed = f"from_json({envelope}, {text(_ENVELOPE_SCHEMA)}, {_STRICT_JSON_OPTIONS})"
    return bind_once("_read", parsed, f"IF({is_valid}, _read.parts[0], NULL)")


def check_requests(requests_df: DataFrame, width: int) -> DataFrame:
    """Validate each request's ``route`` and JSON ``body``, adding ``status`` and ``vectors``.

    The single route requires ``features``, a vector of ``width`` finite numbers; the batch route
    requires ``batch``, a non-empty array of such vectors. The status is the first match among
    ``bad_route``, ``bad_json``, ``missing_field``, ``bad_type``, ``bad_size`` and ``ok``.
    ``vectors`` is null unless the status is ``ok``. For duplicate keys, the last value is used.
    """
    single_route = text(SINGLE_ROUTE)
    batch_route = text(BATCH_ROUTE)
    normalized_body = f"regexp_replace(body, {text(_EXCESS_DIGITS_PATTERN)}, '$1')"
    request = f"coalesce({_parse_body_sql('body')}, {_parse_body_sql(normalized_body)})"
    features = "_request.features"
    wrapped_features = f"IF({features} LIKE '[%', '[' || {features} || ']', {features})"
    vectors_json = f"IF(route = {single_route}, {wrapped_features}, _request.batch)"
    has_overflow = (
        "arrays_overlap(flatten(_vectors), array(double('inf'), double('-inf')))"
    )
    status = f"""CASE
        WHEN NOT coalesce(route IN ({single_route}, {batch_route}), FALSE) THEN 'bad_route'
        WHEN _request IS NULL THEN 'bad_json'
        WHEN _listed IS NULL THEN 'missing_field'
        WHEN _vectors IS NULL OR {has_overflow} THEN 'bad_type'
        WHEN size(_vectors) = 0 OR exists(_vectors, _each -> size(_each) != {width}) THEN 'bad_size'
        ELSE 'ok' END"""
    vectors = f"IF(_listed RLIKE {text(_VECTOR_LIST_PATTERN)}, from_json(_listed, 'array<array<double>>'), NULL)"
    output_exprs = {
        "status": "_status",
        "vectors": "IF(_status = 'ok', _vectors, NULL)",
    }
    return (
        requests_df.selectExpr("*", "sha2(body, 256) AS _seal")
        .selectExpr("*", f"{request} AS _request")
        .selectExpr("*", f"{vectors_json} AS _listed")
        .selectExpr("*", f"{vectors} AS _vectors")
        .selectExpr("*", f"{status} AS _status")
        .selectExpr(
            *map(quoted, requests_df.columns), with_pushdown_barrier(output_exprs)
        )
    )


def explode_accepted_vectors(validated_df: DataFrame) -> DataFrame:
    """Return one row per vector of an accepted request: request_id, route, position, features."""
    return validated_df.selectExpr(
        "request_id", "route", "posexplode(vectors) AS (position, features)"
    )


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their body and rejection status."""
    return validated_df.filter("status != 'ok'").select(
        "request_id", "route", "body", "status"
    )
