"""Vectorized word tokenization for batches of texts, with hashes that are stable across processes."""

import sys
import unicodedata
from functools import cache, cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelftally.llm.tasks import sizes_to_offsets

# Character classes as bit flags. Uncased letters and combining marks count as lowercase.
LOWER, UPPER, DIGIT, STOP, PUNCTUATION, SYMBOL, SPACE, NEWLINE = (
    1 << bit for bit in range(8)
)
LETTER = LOWER | UPPER
VISIBLE = LETTER | DIGIT | STOP | PUNCTUATION | SYMBOL

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CODE_POINT_LIMIT = 0x34000
_HASH_BATCH_SIZE = 1 << 14


class CharacterTables(NamedTuple):
    """Lookup tables indexed by code point: character class, lowercase form, and hash of the lowercase form."""

    kinds: np.ndarray
    lower: np.ndarray
    hashes: np.ndarray


@cache
def characters() -> CharacterTables:
    """Return the character lookup tables, built once per process."""
    by_category = {"L": LOWER, "M": LOWER, "N": DIGIT, "P": PUNCTUATION, "Z": SPACE}
    chars = list(map(chr, range(_CODE_POINT_LIMIT)))
    kinds = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    categories = map(unicodedata.category, chars)
    kinds[: len(chars)] = [
        UPPER if name == "Lu" else by_category.get(name[0], SYMBOL)
        for name in categories
    ]
    for overrides, kind in (
        ("#%&*@\\", SYMBOL),
        (".?!。？！", STOP),
        ("\t\v\f\r\x85", SPACE),
        ("\n", NEWLINE),
    ):
        kinds[list(map(ord, overrides))] = kind
    lower = np.arange(len(kinds), dtype=np.uint32)
    lower[: len(chars)] = [ord(char.lower()[0]) for char in chars]
    return CharacterTables(kinds, lower, splitmix64(lower))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit values using SplitMix64."""
    values = values.astype(np.uint64) + _HASH_MULTIPLIER
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive word hashes."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:num_ngrams].astype(np.uint64)
    for offset in range(1, ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_ngrams]
    return hashes


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, each followed by a newline, and the offsets of the texts."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets([len(text) + 1 for text in texts])


class Words:
    """A batch of texts tokenized into maximal runs of characters whose class is in ``char_classes``.

    The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: list[str], char_classes: int = VISIBLE):
        self._points, text_offsets = to_code_points(texts)
        self._kinds = characters().kinds[self._points]
        self._made_of = char_classes
        boundaries = np.flatnonzero(
            np.diff(self._kinds & char_classes != 0, prepend=False)
        )
        self._starts = boundaries[::2]
        self.lengths = boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def kinds(self) -> np.ndarray:
        """A bitmask of the character classes in each word and its trailing separators."""
        return np.bitwise_or.reduceat(self._kinds, self._starts)

    def hashes(self, max_chars: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word, optionally truncated to ``max_chars`` characters."""
        lengths = (
            self.lengths if max_chars is None else np.minimum(self.lengths, max_chars)
        )
        return splitmix64(
            self._running_hash[self._starts + lengths]
            - self._running_hash[self._starts]
        )

    def spellings(self) -> list[bytes]:
        """Return each text's lowercased words as UTF-8, with a space after each word."""
        is_word_char = self._kinds & self._made_of != 0
        lowercased = np.where(
            is_word_char, characters().lower[self._points], np.uint32(ord(" "))
        )
        joined = (
            lowercased[is_word_char | np.roll(is_word_char, 1)]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        return [
            joined[start:end].encode()
            for start, end in pairwise(sizes_to_offsets(self.lengths + 1)[self.bounds])
        ]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(sizes_to_offsets(mask)[self.bounds])

    @cached_property
    def _running_hash(self) -> np.ndarray:
        """Exclusive prefix sums of the character hashes, each weighted by a factor for its position in its word.

        The factors are independent of each other, so repeating patterns don't cancel out.
        """
        increments = np.ones(len(self._points), np.int32)
        increments[:1] = 0
        increments[self._starts] -= np.diff(self._starts, prepend=0)
        positions = increments.cumsum(out=increments)
        factors = splitmix64(~np.arange(positions.max(initial=0) + 1)) | np.uint64(1)
        prefix_sums = np.zeros(len(self._points) + 1, np.uint64)
        for start in range(0, len(self._points), _HASH_BATCH_SIZE):
            batch = slice(start, start + _HASH_BATCH_SIZE)
            prefix_sums[1:][batch] = characters().hashes.take(
                self._points[batch]
            ) * factors.take(positions[batch])
        return prefix_sums.cumsum(out=prefix_sums)
