r"""Pre-tokenize texts into the words that a byte-level tokenizer encodes independently.

These tokenizers define a word as a match of the pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on nearby characters, so word boundary detection
is vectorized over the whole batch using character classes.
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

from shelfwatch.llm.words import CHARACTER_START, Ragged

_SYMBOL, _LETTER, _DIGIT, _SPACE = range(4)

# Suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

# Code points that Unicode only recently assigned as letters or digits. The ``tokenizers`` library
# treats them as symbols, and token ids must not depend on which library has newer Unicode tables.
_RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()


class Pretokenizer:
    """Splits text by the pattern, keeping every occurrence of ``added_tokens`` as a single word."""

    def __init__(self, added_tokens: Iterable[bytes] = ()):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._whole_word = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self._classes = _character_classes()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of UTF-8 encoded words and each text's offsets into that array."""
        text_bytes = Ragged.from_binary(texts)
        data = text_bytes.values.tobytes()
        added_token_spans = [
            match.span()
            for start, end in pairwise(text_bytes.offsets.tolist())
            for match in self._whole_word.finditer(data, start, end)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bytes.offsets] = is_boundary[
            np.array(added_token_spans, np.intp)
        ] = True

        code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        is_char_start = np.append(
            np.frombuffer(data.translate(CHARACTER_START), bool), True
        )
        is_boundary[is_char_start] = _mark_word_starts(
            code_points, self._classes[code_points], is_boundary[is_char_start]
        )
        for start, end in added_token_spans:
            is_boundary[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_boundary)
        return Ragged(
            text_bytes.values, word_offsets
        ).to_binary(), word_offsets.searchsorted(text_bytes.offsets)


def _mark_word_starts(
    code_points: np.ndarray, classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a word boundary mask with an entry before each character and after the last.

    No rule matches across ``hard_boundaries``.
    """
    starts = hard_boundaries.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; attach it to the word if it is a space.
    is_whitespace = classes == _SPACE
    is_last_whitespace = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    )
    starts[:-2] |= is_last_whitespace
    starts[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
    for suffix in _CONTRACTION_SUFFIXES:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~hard_boundaries[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        starts[positions + 1] = False
        starts[positions + 1 + len(suffix)] = True
    return starts


def _character_classes() -> np.ndarray:
    all_chars = str(
        np.arange(sys.maxunicode + 1, dtype="<u4"), "utf-32-le", "surrogatepass"
    )
    classes = np.full(len(all_chars), _SYMBOL, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    for span in _RECENT_CODE_POINTS:
        bounds = [int(bound, 16) for bound in span.split("-")]
        classes[bounds[0] : bounds[-1] + 1] = _SYMBOL
    return classes
