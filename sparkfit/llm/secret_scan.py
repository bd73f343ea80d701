"""Detect credentials in text using regex patterns and a compression-based novelty score.

Identifiers, placeholders and words resemble their context or common code vocabulary, so they
compress to a few bytes with a dictionary built from both. Keys and passwords do not. A candidate's
novelty is the number of bytes it adds to a zstandard frame, relative to random characters.
Candidates are values in a sensitive context: after a credential keyword or token prefix, or as the
password in a URL.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    greatest,
    lit,
    struct,
    substr,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sparkfit.llm.columns import select_corpus_columns, text_or_empty_string

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")

# Common words in code and config identifiers and placeholders, in alphabetical order.
IDENTIFIER_WORDS = (
    "access account admin application authentication authorization base64 bucket cache certificate "
    "changeme client config configuration connection context credentials current database default "
    "development dummy encoded encrypted encryption endpoint environ environment example file "
    "generate goes handler header here insert instance internal key local manager master name "
    "options params password path placeholder private process production provider public redacted "
    "refresh replace request response sample secret server service session settings sha256 signing "
    "storage store string test this token user username value variable with your"
).split()
# Character sequences commonly used in dummy keys.
SEQUENCES = (
    "01234567890123456789abcdef",
    "abcdefghijklmnopqrstuvwxyz",
    "qwertyuiopasdfghjklzxcvbnm",
)
# Approximate frequencies of the letters a to z in English words, per thousand.
_LETTER_FREQUENCIES_PER_MILLE = (
    "78 20 40 38 110 14 30 23 86 2 10 53 27 72 61 28 2 73 87 67 33 10 9 3 16 4"
)
_LETTER_FREQUENCIES = dict(
    zip(
        string.ascii_lowercase,
        map(int, _LETTER_FREQUENCIES_PER_MILLE.split()),
        strict=True,
    )
)
_VOWELS = "aeiouy"
# Letters are word-like if they are 2 ** WORD_LOG_ODDS_THRESHOLD times more likely under the word
# model than at random. At most one in that many random keys is misclassified as word-like.
WORD_LOG_ODDS_THRESHOLD = 10

_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
# Matches the text just before a sensitive value: a credential keyword in an assignment or in
# prose, an Authorization header scheme, or the username in a URL.
_KEYWORD_PATTERN = (
    r"""(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credential|signature)"""
    r"""(?:[\w.-]{0,24}["'\]]{0,2}[ \t]*(?:=>|:=|[:=])|[ \t]+is[ \t]|[ \t])[ \t]*["'`]?"""
    r"""(?:(?:bearer|basic)[ \t]+)?|bearer[ \t]+|://[\w.%+-]{1,64}:|PRIVATE KEY-----\s+"""
)
# Token prefixes used by well-known services.
_TOKEN_PREFIX_PATTERN = r"\b(?:AIza|A[KS]IA|eyJ|gh[opsu]_|github_pat_|glpat-|hf_|npm_|pypi-|[rs]k[-_]|xox[abps]-)"
_VALUE_PATTERN = r"[A-Za-z0-9+/_.=~!#$%^&*-]*[A-Za-z0-9+/_=~!#$%^&*-]"


class Finding(NamedTuple):
    """A detected span in code points, end-exclusive. ``novelty`` is set only for kind ``novel``."""

    kind: str
    start: int
    end: int
    novelty: float | None = None


@dataclass(frozen=True)
class SecretScanner:
    """Reports four kinds of findings, sorted by start offset and then in the order below.

    - ``assign``: a password, secret, token or API key assigned a value of six or more characters.
    - ``access``: ``AKIA`` followed by 16 or more uppercase letters and digits.
    - ``hex``: 24 or more lowercase hexadecimal digits.
    - ``novel``: a sensitive value that meets both ``min_length`` and ``min_novelty``. The
      compression dictionary holds only ``identifiers`` and ``context`` characters on either side,
      so a separate check skips word-like values that have no known token prefix. When nested in
      another finding, this kind distinguishes a real key from a placeholder.

    Findings of the same kind never overlap. Null or empty text has no findings. Each row is scanned
    in full and independently, so duplicate rows, null ids, extra columns and empty input need no
    special handling.
    """

    min_length: int = 12
    min_novelty: float = 0.75
    context: int = 1024
    identifiers: tuple[str, ...] = (*IDENTIFIER_WORDS, *SEQUENCES)

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``findings`` for every row, in one pass without a shuffle."""
        return select_corpus_columns(documents).select(
            "doc_id", self.findings(col("text")).alias("findings")
        )

    def redact(self, documents: DataFrame, replacement: str = "[SECRET]") -> DataFrame:
        """Replace each group of overlapping findings with ``replacement``, keeping all columns."""
        text = col("text")

        def make_state(output: Column, cursor: Column) -> Column:
            return struct(output.alias("kept"), cursor.alias("resume"))

        def redact_finding(acc: Column, finding: Column) -> Column:
            output, cursor = acc["kept"], acc["resume"]
            preceding_text = substr(text, cursor + 1, finding["start"] - cursor)
            masked = concat(output, preceding_text, lit(replacement))
            output = when(finding["start"] >= cursor, masked).otherwise(output)
            return make_state(output, greatest(cursor, finding["end"]))

        def append_remainder(acc: Column) -> Column:
            return concat(acc["kept"], substr(text, acc["resume"] + 1))

        initial_state = make_state(lit(""), lit(0))
        redacted = aggregate(
            self.findings(text_or_empty_string()),
            initial_state,
            redact_finding,
            append_remainder,
        )
        return documents.withColumn("text", redacted)

    def findings(self, text: Column) -> Column:
        """Return the findings in a non-null text column as an array of structs."""
        return_type = DataType.fromDDL(
            "array<struct<kind string, start int, end int, novelty double>>"
        )
        arrow_type = to_arrow_type(return_type)
        prefilter = f"(?i:{_ASSIGNMENT_PATTERN}|{_KEYWORD_PATTERN})|{_ACCESS_KEY_PATTERN}|{_HEX_PATTERN}|{_TOKEN_PREFIX_PATTERN}"

        def scan_batch(texts: pa.Array) -> pa.Array:
            # Prefilter with one linear-time regex to skip the many texts with no possible match.
            has_match = pc.match_substring_regex(texts, prefilter).to_numpy(
                zero_copy_only=False
            )
            row_findings = [[] for _ in has_match]
            for i in np.flatnonzero(has_match):
                row_findings[i] = self.find(texts[i].as_py())
            return pa.array(row_findings, arrow_type)

        return arrow_udf(scan_batch, return_type)(text)

    def find(self, text: str) -> list[Finding]:
        """Return the findings in a single string."""
        assignments = (
            m
            for m in re.finditer(_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        )
        matches = (
            assignments,
            re.finditer(_ACCESS_KEY_PATTERN, text),
            re.finditer(_HEX_PATTERN, text),
        )
        matches_by_kind = zip(PATTERN_KINDS, matches, strict=True)
        findings = [
            Finding(kind, *match.span())
            for kind, kind_matches in matches_by_kind
            for match in kind_matches
        ]
        for start, end in self._candidates(text):
            novelty = self.novelty(text, start, end)
            if novelty >= self.min_novelty and not _is_word_like(text[start:end]):
                findings.append(Finding("novel", start, end, novelty))
        return sorted(
            findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return a span's compressed size relative to random text over the same alphabet.

        Random strings score 1 or more. Other occurrences of the value are excluded from the
        compression dictionary, so that repeating a secret does not hide it.
        """
        value = text[start:end]
        context_text = text[max(0, start - self.context) : end + self.context].replace(
            value, " "
        )
        case_fns = str.upper, str.title, str.lower
        case_variants = (
            case_fn(word) for case_fn in case_fns for word in self.identifiers
        )
        content = ("_".join(case_variants) + context_text).encode(errors="replace")
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTOPT,
            window_log=15,
            hash_log=13,
            chain_log=14,
            search_log=5,
            min_match=3,
            write_content_size=False,
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        # A compressible prefix stops zstandard from storing a short input uncompressed.
        prefix = content[:64]
        added_bytes = len(compressor.compress(prefix + value.encode())) - len(
            compressor.compress(prefix)
        )
        return added_bytes / _estimate_random_compressed_size(value)

    def _candidates(self, text: str) -> Iterable[tuple[int, int]]:
        keyword_ends = (
            m.end() for m in re.finditer(_KEYWORD_PATTERN, text, re.I | re.A)
        )
        prefix_starts = (
            m.start() for m in re.finditer(_TOKEN_PREFIX_PATTERN, text, re.A)
        )
        for start, end in _values(text, sorted({*keyword_ends, *prefix_starts})):
            if end - start >= self.min_length:
                yield start, end


def _values(text: str, starts: list[int]) -> Iterator[tuple[int, int]]:
    """Yield non-overlapping value spans at ``starts``. Line-wrapped base64 counts as one value."""
    pattern = re.compile(
        rf"(?:[A-Za-z0-9+/]{{60,76}}\r?\n(?=[A-Za-z0-9+/=]+\r?$))*{_VALUE_PATTERN}",
        re.M,
    )
    cursor = 0
    for start in starts:
        if start >= cursor and (match := pattern.match(text, start)):
            cursor = match.end()
            yield match.span()


def _is_word_like(value: str) -> bool:
    """Check whether a value has few segments, like an identifier, and non-random letters."""
    if re.match(_TOKEN_PREFIX_PATTERN, value) or not re.search(
        r"[g-z]", value.lower().removeprefix("0x")
    ):
        return False
    segments = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+", value)
    is_single_long_word = (
        len(segments) == 1 and len(value) >= 32 and not value.isdigit()
    )
    return (
        4 * len(segments) <= len(value)
        and not is_single_long_word
        and _word_log_odds(value) >= WORD_LOG_ODDS_THRESHOLD
    )


def _word_log_odds(value: str) -> float:
    """Return the log2 likelihood ratio of a value's letters as words versus uniformly random text.

    The word model uses letter frequencies, favors vowel-consonant alternation and penalizes case
    changes.
    """
    vowel_total = sum(_LETTER_FREQUENCIES[letter] for letter in _VOWELS)
    consonant_total = sum(_LETTER_FREQUENCIES.values()) - vowel_total
    is_mixed_case = value not in (value.lower(), value.upper())
    log_odds = 0.0
    for run in re.findall(r"[A-Za-z]+", value):
        vowel_prob, upper_prob = 0.3, 0.5
        for letter in run:
            is_vowel = letter.lower() in _VOWELS
            weight = (
                vowel_prob / vowel_total
                if is_vowel
                else (1 - vowel_prob) / consonant_total
            )
            log_odds += math.log2(
                len(_LETTER_FREQUENCIES) * weight * _LETTER_FREQUENCIES[letter.lower()]
            )
            if is_mixed_case:
                log_odds += math.log2(
                    2 * (upper_prob if letter.isupper() else 1 - upper_prob)
                )
            vowel_prob = 0.15 if is_vowel else 0.55
            upper_prob = 0.5 if letter.isupper() else 0.1
    return log_odds


def _estimate_random_compressed_size(value: str) -> float:
    """Estimate the zstandard size of random text over this alphabet, raw or entropy-coded."""
    alphabet_size = max(len(set(value)), 16)
    return min(len(value), 12 + len(value) * np.log2(alphabet_size) / 8)
