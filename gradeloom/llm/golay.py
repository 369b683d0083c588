"""Fuzzy hashing with the perfect binary Golay code.

The code has 4,096 codewords of 23 bits, each indexed by its top 12 bits. Every 23-bit segment is within
Hamming distance 3 of exactly one codeword. A segment's *nearby* codewords are those within distance 4; there are
1 or 6. Two segments that differ in at most 2 bits are both within distance 1 of an intermediate segment, so
both have that segment's codeword nearby.
"""

from __future__ import annotations

import json
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, lit, shiftright

SEGMENT_BITS, INDEX_BITS, _CHECK_BITS = 23, 12, 11

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_MAX_ERROR_BITS = 4


def nearby_codewords(segment: Column) -> tuple[Column, Column]:
    """Return a base index and an array of masks. XORing the base with each mask gives a nearby codeword's index."""
    check_bits = [_syndrome(index << _CHECK_BITS) for index in range(2**INDEX_BITS)]
    base_index = shiftright(segment, _CHECK_BITS).cast("int")
    syndrome = get(_table_literal(check_bits, "array<int>"), base_index).bitwiseXOR(
        segment.bitwiseAND(2**_CHECK_BITS - 1)
    )
    return base_index, get(
        _table_literal(_build_syndrome_table(), "array<array<int>>"),
        syndrome.cast("int"),
    )


def _syndrome(word: int) -> int:
    """Return the remainder of a word modulo the generator polynomial, which is 0 for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        if word >> (shift + _CHECK_BITS):
            word ^= _GENERATOR_POLYNOMIAL << shift
    return word


def _build_syndrome_table() -> list[list[int]]:
    """Map each syndrome to the top 12 bits of its error patterns of Hamming weight at most 4."""
    errors_by_syndrome: list[list[int]] = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(_MAX_ERROR_BITS + 1):
        for bits in combinations(range(SEGMENT_BITS), weight):
            error = sum(1 << bit for bit in bits)
            errors_by_syndrome[_syndrome(error)].append(error >> _CHECK_BITS)
    return errors_by_syndrome


def _table_literal(table: list, data_type: str) -> Column:
    """Embed a lookup table in the query plan as a single literal."""
    return from_json(lit(json.dumps(table, separators=(",", ":"))), data_type)
