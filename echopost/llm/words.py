"""Words and windows of words. A word is a run of characters other than ASCII white space.

Inside tasks both are represented by 64-bit hashes, computed for many texts at once.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from echopost.llm.tasks import ragged_indices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WindowHashes(NamedTuple):
    """The hashes of several texts laid end to end, and how many each text has."""

    values: np.ndarray
    counts: np.ndarray


def word_count(text: Column) -> Column:
    """The number of words in a text, 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map whole numbers one to one to 64-bit numbers that look random."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_words(texts: Sequence[bytes], lower: bool = False) -> WindowHashes:
    """Hash every word of the texts, with A-Z in lower case if asked."""
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    borders = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = borders[0::2], borders[1::2]
    text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])

    # A word is read eight bytes at a time; each such limb is mixed with its place, and the limbs are added up.
    word, place = ragged_indices((ends - starts + 7) // 8)
    at = starts[word] + 8 * place
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    left = ends[word] - at
    limbs = mix_hash64(
        (eights[at] & _LOW_BYTES[np.minimum(left, 8)])
        + left.astype(np.uint64) * _GOLDEN_GAMMA
    )
    return WindowHashes(
        np.add.reduceat(limbs, np.flatnonzero(place == 0)),
        np.diff(np.searchsorted(starts, text_ends)),
    )


def hash_windows(words: WindowHashes, width: int) -> WindowHashes:
    """Hash every run of ``width`` words. A text with fewer words has one window, and one without words none."""
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    text, place = ragged_indices(counts)
    ends = np.cumsum(words.counts)
    padded = np.insert(words.values, np.repeat(ends, width - 1), 0)
    rolled = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        rolled *= _FIRST_MULTIPLIER
        rolled += padded[offset : offset + len(rolled)]
    starts = ends - words.counts + (width - 1) * np.arange(len(ends))
    return WindowHashes(mix_hash64(rolled[starts[text] + place]), counts)
