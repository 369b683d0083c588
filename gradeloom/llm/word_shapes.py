"""Tokenize text and map each token to its word shape, vectorized over all characters in a batch.

A token is a run of letters and digits, or any other single non-whitespace character. Its shape encodes the
letter case, number type or punctuation mark, and whether the token directly follows the previous one. A few
cue words have dedicated shapes.
"""

from __future__ import annotations

import string
from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from gradeloom.llm.corpus import to_code_points

# Words of up to 8 ASCII letters that introduce PII or appear within it. Words in the same entry share a shape.
CUES = {
    "title": "mr mrs ms dr prof herr frau mme mlle sr sra".split(),
    "at": ["at"],
    "dot": ["dot"],
    "domain": "com org net edu gov info".split(),
    "phone": "phone tel mobile fax call telefon".split(),
    "card": "card visa amex karte carte tarjeta".split(),
    "secret": "token key apikey secret password bearer".split(),
}

_NUMBER_LENGTHS = (1, 2, 3, 4, 5, 8, 12, 19)
_LONG_CODE = 16
_SHAPE_NAMES = [
    *("line end", "lower", "title", "upper", "initial", "mixed", "symbol"),
    *("code", "long code", "long upper code", "octet", "card number"),
    *(f"number {rank}" for rank in range(len(_NUMBER_LENGTHS) + 1)),
    *(f"cue {name}" for name in CUES),
    *string.punctuation,
]
_SHAPE_IDS = {name: shape_id for shape_id, name in enumerate(_SHAPE_NAMES)}

# Each named shape has two variants: preceded by whitespace, or adjacent to the previous token.
N_SHAPES = 2 * len(_SHAPE_NAMES)
LINE_END = 0

_SPACE = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_MARK = 8


class Tokens(NamedTuple):
    """Token code point offsets (end exclusive), token shapes, and the token count of each non-blank line."""

    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    line_lengths: np.ndarray


def passes_luhn(digits: str) -> bool:
    """Return whether a digit string passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


class ShapeTokenizer:
    """A word shape tokenizer with precomputed character class and cue word lookup tables."""

    def __init__(self) -> None:
        # Code points beyond this table are clipped to its last entry, which has class _MARK.
        self._classes = np.fromiter(
            map(_character_class, map(chr, range(2**16))), np.uint8
        )
        cues = {
            int.from_bytes(word.encode(), "little"): _SHAPE_IDS[f"cue {name}"]
            for name in CUES
            for word in CUES[name]
        }
        self._cue_words, self._cue_shapes = np.array(
            sorted(cues.items()), np.uint64
        ).T.copy()
        self._mark_shapes = np.array(
            [_SHAPE_IDS.get(chr(code), _SHAPE_IDS["symbol"]) for code in range(128)]
        )

    def tokenize(self, text: str) -> Tokens:
        chars = to_code_points(text)
        classes = self._classes.take(chars, mode="clip")
        is_word_char = (classes != _SPACE) & (classes != _MARK)
        is_continuation = np.append(False, is_word_char[1:] & is_word_char[:-1])[
            : len(chars)
        ]
        starts = np.flatnonzero((classes != _SPACE) & ~is_continuation)
        if not len(starts):
            return Tokens(starts, starts, starts, starts)
        ends = np.flatnonzero((classes != _SPACE) & ~np.roll(is_continuation, -1)) + 1
        line_indices = np.searchsorted(np.flatnonzero(chars == ord("\n")), starts)
        is_adjacent = np.append(False, starts[1:] == ends[:-1])

        # The class of each token's first character, and the bitwise OR of its remaining characters' classes.
        first_class = classes[starts]
        rest_classes = np.bitwise_or.reduceat(classes * is_continuation, starts)
        shapes = _letter_shapes(first_class, rest_classes, ends - starts)
        is_mark = first_class == _MARK
        shapes[is_mark] = self._mark_shapes.take(chars[starts[is_mark]], mode="clip")
        for token_index in np.flatnonzero((first_class | rest_classes) == _DIGIT):
            shapes[token_index] = _number_shape(
                text[starts[token_index] : ends[token_index]]
            )
        encoded_words = _encode_short_words(chars, starts, ends - starts)
        cue_indices = np.minimum(
            np.searchsorted(self._cue_words, encoded_words), len(self._cue_words) - 1
        )
        is_cue = self._cue_words[cue_indices] == encoded_words
        shapes[is_cue] = self._cue_shapes[cue_indices[is_cue]]
        return Tokens(
            starts,
            ends,
            2 * shapes + is_adjacent,
            np.unique(line_indices, return_counts=True)[1],
        )


def _character_class(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    return (
        _DIGIT
        if character in string.digits
        else _SPACE if character.isspace() else _MARK
    )


def _letter_shapes(
    first_class: np.ndarray, rest_classes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    has_digit = (first_class | rest_classes) & _DIGIT > 0
    conditions = {
        "long upper code": ((first_class | rest_classes) == _UPPER | _DIGIT)
        & (lengths >= _LONG_CODE),
        "long code": has_digit & (lengths >= _LONG_CODE),
        "code": has_digit,
        "lower": (first_class | rest_classes) == _LOWER,
        "initial": lengths == 1,
        "upper": (first_class | rest_classes) == _UPPER,
        "title": rest_classes == _LOWER,
    }
    return np.select(
        list(conditions.values()),
        [_SHAPE_IDS[name] for name in conditions],
        _SHAPE_IDS["mixed"],
    )


def _number_shape(digits: str) -> int:
    if len(digits) == 3 and int(digits) <= 255:
        return _SHAPE_IDS["octet"]
    if 13 <= len(digits) <= 19 and passes_luhn(digits):
        return _SHAPE_IDS["card number"]
    return _SHAPE_IDS[f"number {bisect_left(_NUMBER_LENGTHS, len(digits))}"]


def _encode_short_words(
    chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack each lowercased token of up to 8 characters into one integer. Longer tokens map to 0."""
    lowercased = np.append(
        np.minimum(chars, 255).astype(np.uint8) | 0x20, np.zeros(7, np.uint8)
    )
    byte_windows = np.ndarray(len(chars), "<u8", lowercased, strides=(1,))
    masks = np.array([2 ** (8 * length) - 1 for length in range(9)] + [0], np.uint64)
    return byte_windows[starts] & masks.take(lengths, mode="clip")
