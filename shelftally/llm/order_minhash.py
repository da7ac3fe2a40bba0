"""Order MinHash sketches (Marçais et al., "Locality-sensitive hashing for the edit distance")."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

import numpy as np
from pyspark.sql import Column

from shelftally.llm.alignment import has_common_subsequence
from shelftally.llm.words import DIGIT, LETTER, Words, hash_ngrams, splitmix64

_RANKS_PER_BATCH = 1 << 20
_EPSILON = 1e-6

# Texts with at least this count and fraction of distinct shingles also get a finer sketch for prefiltering.
# The prefilter very rarely rejects a similar pair.
_PREFILTER_SHINGLES = 64
_PREFILTER_SHARE = 0.95
_PREFILTER_SAMPLES = 128
_PREFILTER_PICKS = 5
_PREFILTER_FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity criterion for texts, and the sketch parameters used to generate candidate pairs.

    A text is represented as its sequence of ``shingle_words``-word shingles; a shorter text is a single shingle. Two
    texts are similar if at least ``threshold`` of the columns in their best alignment match. This equals the Jaccard
    similarity of their shingles when edits preserve order, and is lower when passages have been moved.

    A sketch has ``samples`` keys. Each key combines the ``picks`` lowest-ranked shingles under one hash function, in
    text order. With the defaults, texts exactly at the threshold have a one-in-a-billion chance of sharing no key.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 40
    picks: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.samples, self.picks) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and the other settings must be positive"
            )

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return a text's shingle hashes, in order."""
        return (
            hash_ngrams(words, min(self.shingle_words, len(words)))
            if len(words)
            else np.zeros(1, np.uint64)
        )

    def labelled_shingles(self, words: np.ndarray) -> np.ndarray:
        """Hash each shingle with its occurrence index, so that repeated shingles get distinct hashes."""
        shingles = self.shingles(words)
        sorted_shingles = np.sort(shingles)
        if (sorted_shingles[1:] == sorted_shingles[:-1]).any():
            occurrence_index = np.arange(
                len(sorted_shingles)
            ) - sorted_shingles.searchsorted(sorted_shingles)
            shingles[np.argsort(shingles, kind="stable")] += occurrence_index.astype(
                np.uint64
            ) << np.uint64(32)
        return splitmix64(shingles)

    def keys(self, labelled_shingles: np.ndarray) -> np.ndarray:
        """Compute the sketch keys from a text's labelled shingles."""
        num_picks = min(self.picks, len(labelled_shingles))
        positions = np.arange(len(labelled_shingles), dtype=np.uint64)
        batch_size = max(_RANKS_PER_BATCH // len(labelled_shingles), 1)
        selected_positions = []
        for start in range(0, self.samples, batch_size):
            # The low 32 bits of a rank store the shingle's position, so selecting ranks also yields the positions.
            ranks = self._rankings[start : start + batch_size, None] * (
                labelled_shingles << np.uint64(32)
            )
            ranks |= positions
            ranks.partition(num_picks - 1, axis=1)
            selected_positions.append(ranks[:, :num_picks].astype(np.uint32))
        in_text_order = labelled_shingles[
            np.sort(np.concatenate(selected_positions), axis=1)
        ]
        return (in_text_order @ self._place_factors[:num_picks] + self._rankings).view(
            np.int64
        )

    def screen_keys(self, words: np.ndarray) -> np.ndarray | None:
        """Compute a finer sketch, used to filter out candidates whose passages are in a different order.

        Returns None for short texts, and for repetitive texts where an edit would shift later occurrence indices.
        Those texts skip the prefilter and go straight to alignment.
        """
        shingles = self.shingles(words)
        if len(np.unique(shingles)) < max(
            _PREFILTER_SHINGLES, _PREFILTER_SHARE * len(shingles)
        ):
            return None
        return self._screen.keys(self.labelled_shingles(words)).astype(np.int32)

    @cached_property
    def least_screen_keys(self) -> int:
        """Minimum number of ``screen_keys`` that similar texts share with high probability: a low binomial quantile."""
        min_overlap = math.ceil(self.threshold * _PREFILTER_SHINGLES - 1)
        match_prob = math.comb(min_overlap, _PREFILTER_PICKS) / math.comb(
            _PREFILTER_SHINGLES, _PREFILTER_PICKS
        )
        num_keys = _PREFILTER_SAMPLES
        pmf = (
            math.comb(num_keys, count)
            * match_prob**count
            * (1 - match_prob) ** (num_keys - count)
            for count in range(num_keys)
        )
        return sum(tail < _PREFILTER_FALSE_NEGATIVE_RATE for tail in accumulate(pmf))

    def are_similar(self, words: np.ndarray, other_words: np.ndarray) -> bool:
        """Verify a pair by aligning its shingles."""
        shingles = self.shingles(words)
        other_shingles = self.shingles(other_words)
        min_match_ratio = self.threshold / (1 + self.threshold)
        return has_common_subsequence(
            shingles,
            other_shingles,
            math.ceil(
                (len(shingles) + len(other_shingles)) * min_match_ratio - _EPSILON
            ),
        )

    def is_enough(self, matches: Column, size: Column, other_size: Column) -> Column:
        """Check whether ``matches`` meets the similarity threshold for texts with the given shingle counts."""
        return matches >= (size + other_size - matches) * self.threshold - _EPSILON

    @cached_property
    def _screen(self) -> "OrderMinHash":
        return replace(self, samples=_PREFILTER_SAMPLES, picks=_PREFILTER_PICKS)

    @cached_property
    def _rankings(self) -> np.ndarray:
        return splitmix64(np.arange(self.samples)) | np.uint64(1)

    @cached_property
    def _place_factors(self) -> np.ndarray:
        return splitmix64(np.arange(self.picks) + self.samples) | np.uint64(1)


def hash_word_sequences(texts: list[str]) -> list[np.ndarray]:
    """Hash each text's lowercased alphanumeric words, falling back to runs of other symbols if it has none."""
    return [hashes for hashes, _ in tokenize_with_hashes(texts)]


def tokenize_with_hashes(texts: list[str]) -> Iterator[tuple[np.ndarray, bytes]]:
    """Yield each text's word hashes (see ``hash_word_sequences``) and its normalized words as bytes."""
    words = Words(texts, LETTER | DIGIT)
    for text, hashes, normalized_text in zip(
        texts, np.split(words.hashes(), words.bounds[1:-1]), words.spellings()
    ):
        if text and not normalized_text:
            symbols = Words([text])
            hashes, (normalized_text,) = symbols.hashes(), symbols.spellings()
        yield hashes, normalized_text
