r"""Find the match boundaries of the byte-level pre-tokenizer regex, vectorized over a batch.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Matches are runs of a single character class, with three exceptions: a whitespace run excludes its
last character when more text follows, a space attaches to the next match, and a contraction is a
separate match.
"""

from __future__ import annotations

import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_UNKNOWN, _LETTER, _DIGIT, _OTHER, _WHITE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_char_class_cache = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points via `tokenizers` (cached), since classes vary by Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.unique(
        code_points[_char_class_cache[code_points] == _UNKNOWN]
    ):
        matches = (
            char_class
            for char_class, char in _CHAR_CLASS_EXAMPLES.items()
            if len(split(char + chr(code_point))) == 1
        )
        _char_class_cache[code_point] = next(matches, _WHITE)
    return _char_class_cache[code_points]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    char_classes = _classify_code_points(np.arange(256))[data]
    is_multibyte = data >= 0x80
    multibyte_data = data[is_multibyte]
    code_points = np.frombuffer(
        multibyte_data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_classes[is_multibyte] = _classify_code_points(code_points)[
        np.cumsum(multibyte_data >= 0xC0) - 1
    ]
    return char_classes


def find_match_boundaries(data: np.ndarray, is_text_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets, 0 through `len(data)`, where a match starts or ends.

    Matching restarts at each text boundary. The first and last offsets must be text boundaries.
    """
    char_classes = _classify_bytes(data)
    is_match_boundary = is_text_boundary.copy()
    class_changes = char_classes[:-1] != char_classes[1:]
    is_match_boundary[1:-1] |= class_changes & (data[:-1] != ord(" "))

    last_whitespace = np.flatnonzero(
        class_changes & (char_classes[:-1] == _WHITE) & ~is_text_boundary[1:-1]
    )
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    is_match_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_match_boundary[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[data[starts + offset] == letter]
        is_match_boundary[starts + 1] = False
        is_match_boundary[starts + 1 + len(suffix)] = True
    return is_match_boundary
