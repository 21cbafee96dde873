"""Vectorized pre-tokenization, equivalent to applying `vocabularies.SPLIT_PATTERN` to each text in a batch."""

import sys

import numpy as np
import pyarrow as pa
import regex

from tallyroll.llm.segments import (
    Segments,
    lengths_to_bounds,
    split_segments,
    flatten_bytes,
)

_LETTER, _NUMBER, _SPACE = 1, 2, 3
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to the pattern's class: letter, number, whitespace, or zero for other."""
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    char_classes = np.zeros(len(characters), np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def pretokenize(texts: pa.Array, char_classes: np.ndarray) -> Segments:
    """Split each text into the pattern's matches, using the lookup table from `build_character_classes`."""
    data, bounds = flatten_bytes(texts)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    byte_classes = np.frombuffer(
        bytearray(data).translate(char_classes[:256].tobytes()), np.uint8
    )
    byte_classes[non_ascii] = np.repeat(char_classes[code_points], widths)

    # A piece is a run of one class, except that the last whitespace character before another class is split off.
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_start[bounds] = False
    is_last_space = (byte_classes == _SPACE) & is_start[1:]
    char_bounds = lengths_to_bounds(widths)
    first_bytes = non_ascii[char_bounds[:-1]]
    last_bytes = non_ascii[char_bounds[1:] - 1]
    is_last_space[first_bytes], is_last_space[last_bytes] = (
        is_last_space[last_bytes],
        False,
    )
    is_start[:-1] |= is_last_space
    # If that character is an ASCII space, it becomes the prefix of the next piece.
    is_start[1:] &= ~(is_last_space & (data == ord(" ")))
    is_start[bounds] = True

    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    remaining_bytes = (
        bounds[np.searchsorted(bounds, apostrophes, "right")] - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes > len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return split_segments(data, bounds, is_start[:-1])
