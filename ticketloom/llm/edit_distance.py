"""Banded bit-parallel edit distance check, implemented with built-in column expressions only."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bit_count,
    bit_get,
    bitwise_not,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    octet_length,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from ticketloom.functions.arrays import let

MAX_EDITS = 14


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the character-level Levenshtein distance between two strings is at most `max_edits`."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"The band of one integer holds 0 to {MAX_EDITS} edits.")

    def suffix_distance(prefix_length: Column) -> Column:
        suffixes = [
            characters(substr(text, prefix_length + 1)) for text in (left, right)
        ]
        return let(
            suffixes[0],
            lambda row_chars: let(
                suffixes[1],
                lambda col_chars: _banded_distance(row_chars, col_chars, max_edits),
            ),
        )

    return (F.abs(F.length(left) - F.length(right)) <= max_edits) & (
        let(_common_prefix_length(left, right), suffix_distance) <= max_edits
    )


def bigram_parity_sketch(text: Column) -> Column:
    """Build a 64-bit sketch in which each character bigram flips one bit. One edit changes at most four bits."""

    def build_sketch(chars: Column) -> Column:
        bigram_hashes = transform(
            chars, lambda char, index: F.hash(char, get(chars, index + 1))
        )
        one = lit(1).cast("bigint")
        return aggregate(
            bigram_hashes,
            one,
            lambda sketch, bit: sketch.bitwiseXOR(_shift_left(one, bit)),
        )

    return let(characters(text), build_sketch)


def sketches_may_match(left: Column, right: Column, max_edits: int) -> Column:
    """Return false only if two `bigram_parity_sketch` values prove the edit distance exceeds `max_edits`.

    Returns true if either sketch is null.
    """
    return coalesce(bit_count(left.bitwiseXOR(right)) <= 4 * max_edits, lit(True))


def characters(text: Column) -> Column:
    """Split a string into an array of characters."""
    return array_remove(split(text, ""), "")


def _shift_left(value: Column, bits: Column) -> Column:
    return call_function("shiftleft", value, bits)


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Find the length of the common prefix by binary search. May overshoot if the strings are equal."""

    def extend_prefix(length: Column, exponent: Column) -> Column:
        step = _shift_left(lit(1), exponent)
        is_match = substr(left, length + 1, step) == substr(right, length + 1, step)
        return when(is_match, length + step).otherwise(length)

    return aggregate(
        sequence(log2(octet_length(left) + 1).cast("int"), lit(0)),
        lit(0),
        extend_prefix,
    )


def _banded_distance(row_chars: Column, col_chars: Column, max_edits: int) -> Column:
    """Return the edit distance between two arrays, or any value above `max_edits` if it exceeds that limit.

    The array sizes must differ by at most `max_edits`. For each column of the dynamic programming matrix, the
    2 x `max_edits` + 1 cells around the diagonal are packed into integer bit vectors. `rises` and `falls` mark the
    positive and negative vertical deltas (Myers 1999; Hyyrö 2003).
    """
    band_width = 2 * max_edits + 1
    band_mask = 2**band_width - 1
    length_diff = size(row_chars) - size(col_chars)

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        return struct(
            vertical_pos.alias("rises"),
            vertical_neg.alias("falls"),
            distance.alias("distance"),
        )

    def advance_column(state: Column, col_index: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                vertical_pos
            )
            return (
                carry.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
            )
            shifted_zero = shiftright(diagonal_zero, 1)
            next_vertical_pos = (
                diagonal_zero.bitwiseAND(vertical_pos)
                .bitwiseOR(bitwise_not(shifted_zero.bitwiseOR(horizontal_pos)))
                .bitwiseAND(band_mask)
            )
            return make_state(
                next_vertical_pos,
                shifted_zero.bitwiseAND(horizontal_pos),
                state["distance"] + 1 - bit_get(diagonal_zero, length_diff + max_edits),
            )

        char_matches = [
            get(row_chars, col_index + (bit - max_edits)) == get(col_chars, col_index)
            for bit in range(band_width)
        ]
        match_mask = reduce(
            lambda a, b: a + b,
            (
                when(is_match, 2**bit).otherwise(0)
                for bit, is_match in enumerate(char_matches)
            ),
        )
        return when(state["distance"] > max_edits, state).otherwise(
            let(let(match_mask, compute_diagonal_zero), compute_next_state)
        )

    initial_state = make_state(
        lit(band_mask - (2**max_edits - 1)), lit(2**max_edits - 1), F.abs(length_diff)
    )
    return aggregate(
        transform(col_chars, lambda _, index: index), initial_state, advance_column
    )["distance"]
