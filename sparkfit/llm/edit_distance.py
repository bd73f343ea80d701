"""Bounded edit distance between strings, as Spark SQL expressions."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    get,
    getbit,
    least,
    length,
    lit,
    log2,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from sparkfit.llm.columns import bind_once

MAX_EDITS = 30


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings, using binary search."""
    min_length = least(length(left), length(right))

    def extend_prefix(matched: Column, exponent: Column) -> Column:
        probe = matched + F.pow(lit(2), exponent).cast("int")
        is_match = (probe <= min_length) & (F.left(left, probe) == F.left(right, probe))
        return when(is_match, probe).otherwise(matched)

    return aggregate(
        sequence(log2(min_length + 1).cast("int"), lit(0)), lit(0), extend_prefix
    )


def parity_sketch(line: Column) -> Column:
    """Build 64-bit parity bitmaps of a string's character unigram and bigram counts."""

    def compute_parity(hashes: Column) -> Column:
        one = lit(1).cast("long")
        zero = lit(0).cast("long")
        return aggregate(
            hashes,
            zero,
            lambda acc, pos: acc.bitwiseXOR(call_function("shiftleft", one, pos)),
        )

    def build_sketch(codes: Column) -> Column:
        bigrams = transform(codes, lambda code, i: F.hash(code, get(codes, i + 1)))
        return struct(
            compute_parity(codes).alias("singles"),
            compute_parity(bigrams).alias("pairs"),
        )

    return bind_once(_code_points(line), build_sketch)


def passes_sketch_filter(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether two parity sketches could come from strings within ``max_edits`` edits.

    There are no false negatives: one edit flips at most two unigram bits and four bigram bits.
    """
    unigram_diff, bigram_diff = (
        bit_count(left[n].bitwiseXOR(right[n])) for n in ("singles", "pairs")
    )
    return (bigram_diff <= 4 * max_edits) & (unigram_diff <= 2 * max_edits)


def bounded_levenshtein(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``max_edits + 1``.

    The common prefix and suffix are stripped first. The remainder is compared in linear time.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"the band holds 0 to {MAX_EDITS} edits, not {max_edits}")

    def strip_and_reverse(pair: Column) -> Column:
        return bind_once(
            common_prefix_length(pair[0], pair[1]),
            lambda prefix_len: transform(
                pair, lambda s: reverse(substr(s, prefix_len + 1))
            ),
        )

    stripped = bind_once(
        bind_once(array(left, right), strip_and_reverse), strip_and_reverse
    )
    distance = bind_once(
        transform(stripped, _code_points),
        lambda pair: _banded_levenshtein(pair[0], pair[1], max_edits),
    )
    passes_length_filter = F.abs(length(left) - length(right)) <= max_edits
    return when(passes_length_filter, distance).otherwise(max_edits + 1)


def _code_points(string: Column) -> Column:
    characters = when(string != "", split(string, "")).otherwise(array())
    return transform(characters, lambda character: F.ascii(character))


def _banded_levenshtein(
    row_codes: Column, column_codes: Column, max_edits: int
) -> Column:
    """Compute edit distance with Myers' bit-vector algorithm on a diagonal band (Hyyrö, 2003).

    Bit k represents diagonal k - max_edits of the distance matrix. ``up`` and ``down`` flag
    vertical deltas of +1 and -1 relative to the cell above. The distance is tracked along the
    diagonal that ends in the bottom-right cell, where it is non-decreasing.
    """
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    above_matrix_mask = (1 << max_edits) - 1
    length_diff = size(row_codes) - size(column_codes)

    def lit_long(value: int) -> Column:
        return lit(value).cast("long")

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(lit_long(band_mask))

    def make_state(up: Column, down: Column, distance: Column) -> Column:
        return struct(up.alias("up"), down.alias("down"), distance.alias("distance"))

    def build_match_mask(code: Column, i: Column) -> Column:
        hits = (
            get(row_codes, i + (k - max_edits)).eqNullSafe(code) for k in range(width)
        )
        return reduce(
            operator.add, (shiftleft(h.cast("long"), k) for k, h in enumerate(hits))
        )

    def advance(state: Column, match_mask: Column) -> Column:
        up, down = state["up"], state["down"]
        carry = (match_mask.bitwiseAND(up) + up).bitwiseXOR(up)

        def compute_next_state(diag_zero: Column) -> Column:
            horiz_pos = down.bitwiseOR(bitwise_nor(diag_zero, up))
            horiz_neg = diag_zero.bitwiseAND(up)
            shifted = shiftright(diag_zero, 1)
            distance = (
                state["distance"] + 1 - getbit(diag_zero, length_diff + max_edits)
            )
            return make_state(
                horiz_neg.bitwiseOR(bitwise_nor(shifted, horiz_pos)),
                shifted.bitwiseAND(horiz_pos),
                distance,
            )

        diag_zero = (
            carry.bitwiseOR(match_mask).bitwiseOR(down).bitwiseAND(lit_long(band_mask))
        )
        return when(state["distance"] > max_edits, state).otherwise(
            bind_once(diag_zero, compute_next_state)
        )

    initial = make_state(
        lit_long(band_mask ^ above_matrix_mask),
        lit_long(above_matrix_mask),
        F.abs(length_diff),
    )
    return aggregate(transform(column_codes, build_match_mask), initial, advance)[
        "distance"
    ]
