"""Detect licences by hashing normalized text, using only Spark SQL.

Copies of a licence differ in case, punctuation, line wrapping, copyright lines, spelling and holder
name. Normalization removes these differences, so copies can be matched by a hash join against the
catalogue's digests. Lookups cover the whole document, each full paragraph and line, and the terms
of a short licence from their opening phrase to their closing phrase. A licence that is only
mentioned, or whose terms were modified, does not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    concat,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from sparkfit.llm.columns import bind_once, select_corpus_columns, text_or_empty_string
from sparkfit.llm.licenses import CATEGORIES, iter_license_texts
from sparkfit.runtime.frames import broadcast_if_small, create_small_dataframe

# Equivalent spellings in licence text, mapped to their canonical form.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "whilst": "while",
}
_LINE_START = r"(?md)^[^\p{L}\p{N}\n©(]*+"
# A copyright statement extends to the end of the line, or to a licence notice on the same line.
_COPYRIGHT = (
    r"(?:copyright\h*(?:\(c\)|©|\d{4}|[<\[{])|\(c\)\h*\d{4}|©)"
    r".*?(?=all rights reserved|(?:licen[cs]ed|released|distributed) under|$)"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-h])[.)]\h"
# The patterns below apply to normalized text with newlines removed.
# Matches the terms of the short licences by their opening and closing phrases.
_TERMS = (
    "permissionisherebygranted.{1,1500}?dealingsinthesoftware"
    "|permissiontousecopy.{1,1000}?performanceofthissoftware"
    "|redistributionanduse.{1,2000}?possibilityofsuchdamage"
)
_DISCLAIMER = "innoeventshall"
# Phrases that name the holder in a licence with a disclaimer, mapped to their anonymized form.
_HOLDER_PHRASES = {
    "(?:neitherthename.{1,200}?may|thename.{1,200}?maynot)beusedtoendorse": "nonamemayendorse",
    "softwareisprovidedby.{1,100}?asis": "softwareisprovidedasis",
    "providedasisand.{1,100}?disclaims?all": "providedasisanddisclaimsall",
    f"{_DISCLAIMER}.{{1,100}}?beliable": f"{_DISCLAIMER}beliable",
}
# Matches a clause number that is no longer at the start of a line after rewrapping.
_CLAUSE_NUMBER = r"\d(?=redistributions|nonamemayendorse)"


def normalize_license_text(text: Column) -> Column:
    """Normalize text to lowercase letters, digits and newlines.

    Also strips copyright statements and list markers, and standardizes spelling.
    """
    normalized = regexp_replace(
        lower(text), f"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_MARKER})", ""
    )
    normalized = regexp_replace(
        replace(normalized, lit("&"), lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )
    for variant, canonical in SPELLING_VARIANTS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return normalized


def _remove_newlines(text: Column) -> Column:
    return replace(text, lit("\n"), lit(""))


def _digest(normalized: Column) -> Column:
    text = anonymized = _remove_newlines(normalized)
    for pattern, replacement in _HOLDER_PHRASES.items():
        anonymized = regexp_replace(anonymized, pattern, replacement)
    anonymized = regexp_replace(anonymized, _CLAUSE_NUMBER, "")
    return sha2(when(text.contains(_DISCLAIMER), anonymized).otherwise(text), 256)


def build_standard_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in licence texts as ``license``, ``category`` and ``text`` columns."""
    return create_small_dataframe(
        spark, iter_license_texts(), "license string, category string, text string"
    )


def read_catalogue(spark: SparkSession, path: str, category: str) -> DataFrame:
    """Read a catalogue of licences in the given category, one licence per file.

    ``path`` can be a file, directory or glob. Each licence is named after its file, without any
    ``.txt`` extension.
    """
    license_name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(path, wholetext=True)
    return files.select(license_name, lit(category), "value").toDF(
        "license", "category", "text"
    )


def find_license_matches(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``scope``, ``number``, ``license`` and ``category`` per matching part.

    ``scope`` is ``document``, ``terms``, ``paragraph`` or ``line``, and ``number`` is the part's
    zero-based index within that scope. To add custom full licence texts, pass the union of
    ``build_standard_catalogue`` and ``read_catalogue``. Small catalogues are broadcast. Entries
    with no letters or digits never match.
    """
    catalogue = (
        build_standard_catalogue(documents.sparkSession)
        if catalogue is None
        else catalogue
    )
    digest = _digest(normalize_license_text(text_or_empty_string())).alias("digest")
    catalogue_digests = catalogue.select(digest, "license", "category").distinct()

    def split_into_parts(text: Column) -> Column:
        def enumerate_parts(scope: str, parts: Column) -> Column:
            def to_struct(part: Column, index: Column) -> Column:
                fields = (
                    lit(scope).alias("scope"),
                    index.alias("number"),
                    part.alias("part"),
                )
                return struct(*fields)

            return transform(parts, to_struct)

        return concat(
            enumerate_parts("document", array(text)),
            enumerate_parts(
                "terms", regexp_extract_all(_remove_newlines(text), lit(_TERMS), 0)
            ),
            enumerate_parts("paragraph", split(text, r"\n\n+")),
            enumerate_parts("line", split(text, "\n")),
        )

    exploded_parts = inline(
        bind_once(normalize_license_text(col("text")), split_into_parts)
    )
    candidates = (
        select_corpus_columns(documents)
        .select("doc_id", exploded_parts)
        .filter(col("part").rlike(r"[^\n]"))
    )
    candidates = candidates.select(
        "doc_id", "scope", "number", _digest(col("part")).alias("digest")
    )
    return candidates.join(
        broadcast_if_small(catalogue_digests, catalogue.count()), "digest"
    ).drop("digest")


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses`` and the most restrictive ``category`` for each row.

    "All rights reserved" often precedes a licence, so it only determines the category when no other
    licence matches. Rows with no match, including those with null or empty text or a null id, are
    ``unknown``. Duplicate rows get the same result, extra columns are ignored, and empty input
    produces empty output.
    """
    strictness = array_position(lit(list(CATEGORIES[:-1])), col("category"))
    matches_by_doc = find_license_matches(documents, catalogue).groupBy("doc_id")
    matches_by_doc = matches_by_doc.agg(
        sort_array(collect_set("license")).alias("licenses"),
        F.max(struct(strictness, "category"))["category"].alias("category"),
    )
    return (
        select_corpus_columns(documents)
        .join(matches_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(licenses, array()) AS licenses",
            "coalesce(category, 'unknown') AS category",
        )
    )
