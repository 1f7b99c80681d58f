"""Bitmap operations on dense integer sets stored as 64-bit words.

Line numbers, ids, frames and time steps occur in dense ranges. Grouping them by word index and
aggregating with ``bit_or`` deduplicates them and reduces the row count by up to 64x before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    expr,
    length,
    pmod,
    shiftright,
    when,
)

WORD_SIZE = 64


def _shift_left(pattern: int, value: Column | str) -> Column:
    bit_offset = pmod(value, WORD_SIZE).cast("int")
    return call_function("shiftleft", expr(f"{pattern}L"), bit_offset)


def word_index(value: Column | str) -> Column:
    """Return the index of the word containing ``value``."""
    return shiftright(value, 6)


def bit_mask(value: Column | str) -> Column:
    """Return a mask with only the bit for ``value`` set."""
    return _shift_left(1, value)


def range_mask(first: Column | str, last: Column | str) -> Column:
    """Return a mask for ``first`` to ``last`` inclusive. Both must be in the same word."""
    return clear_bits(_shift_left(-1, first), _shift_left(-2, last))


def clear_bits(bits: Column, mask: Column) -> Column:
    """Clear the bits that are set in ``mask``."""
    return bits.bitwiseAND(bitwise_not(mask))


def has(bits: Column, value: Column | str) -> Column:
    """Return whether the bit for ``value`` is set."""
    return bits.bitwiseAND(bit_mask(value)) != 0


def bits_below(bits: Column, value: Column | str) -> Column:
    """Clear the bit for ``value`` and all higher bits."""
    return clear_bits(bits, _shift_left(-1, value))


def max_in_word(word_idx: Column, bits: Column) -> Column:
    """Return the largest integer stored in a word, or null if no bits are set."""
    return when(bits != 0, word_idx * WORD_SIZE + length(F.bin(bits)) - 1)
