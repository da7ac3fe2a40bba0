"""Heuristic labelling functions that vote on text quality, and a label model that estimates their reliability.

No function depends on length or vocabulary, so short texts and all space-delimited languages are treated alike.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelftally.llm.words import (
    DIGIT,
    LETTER,
    LOWER,
    NEWLINE,
    STOP,
    SYMBOL,
    UPPER,
    Words,
    hash_ngrams,
    splitmix64,
)

BAD, GOOD, ABSTAIN = range(3)

# Added to the word count when computing ratios, so that a single flagged word can't mark a short text as bad.
SMOOTHING_PSEUDOCOUNT = 6


class WordRepetitionFeatures(Words):
    """Words with flags for repeating the previous word, a recent word, any earlier word, or an earlier trigram."""

    def __init__(self, texts: list[str]):
        super().__init__(texts)
        self.hash = self.hashes()
        per_text_hashes = self.hash ^ splitmix64(np.arange(len(texts)))[self.texts]
        self.echoes = _seen_within(per_text_hashes, 1)
        self.seen_just_before = _seen_within(per_text_hashes, 4)
        self.seen_before = _seen_before(per_text_hashes)
        self.ends_seen_run = np.zeros(len(per_text_hashes), bool)
        self.ends_seen_run[2:] = _seen_before(hash_ngrams(per_text_hashes, 3))

    def has(self, kind_mask: int) -> np.ndarray:
        """Return whether each word, or the separator after it, contains any character class in ``kind_mask``."""
        return self.kinds & kind_mask != 0


class LabellingFunction(NamedTuple):
    """A heuristic that votes on the fraction of words flagged by ``faulty``, abstaining between its two thresholds."""

    name: str
    faulty: Callable[[WordRepetitionFeatures], np.ndarray]
    good_below: float
    bad_above: float


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", lambda words: words.has(SYMBOL), 0.1, 0.3),
    LabellingFunction("no_letters", lambda words: ~words.has(LETTER), 0.15, 0.35),
    LabellingFunction(
        "not_plain",
        lambda words: words.has(SYMBOL | DIGIT) | ~words.has(LOWER),
        0.2,
        0.4,
    ),
    LabellingFunction(
        "shouting", lambda words: words.has(UPPER) & ~words.has(LOWER), 0.2, 0.5
    ),
    LabellingFunction(
        "choppy",
        lambda words: words.has(STOP | SYMBOL) & ~words.has(NEWLINE),
        0.25,
        0.45,
    ),
    LabellingFunction("run_together", lambda words: words.lengths > 30, 0.05, 0.3),
    LabellingFunction("stutter", lambda words: words.echoes, 0.1, 0.3),
    LabellingFunction(
        "close_repeats", lambda words: words.seen_just_before, 0.15, 0.33
    ),
    LabellingFunction("small_vocabulary", lambda words: words.seen_before, 0.6, 0.8),
    LabellingFunction("repeated_runs", lambda words: words.ends_seen_run, 0.3, 0.55),
)


def votes(
    words: WordRepetitionFeatures, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return the vote matrix, with a row per text and a column per labeller. Texts without words get only ``BAD``."""
    columns = []
    for labeller in labellers:
        flagged_counts = words.count(labeller.faulty(words))
        flagged_ratio = np.where(
            words.counts > 0, flagged_counts / (words.counts + SMOOTHING_PSEUDOCOUNT), 1
        )
        columns.append(
            np.select(
                [
                    flagged_ratio > labeller.bad_above,
                    flagged_ratio < labeller.good_below,
                ],
                [BAD, GOOD],
                ABSTAIN,
            )
        )
    return np.stack(columns, axis=1).astype(np.uint8)


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) and confusion matrices, where ``habits[labeller, vote, label]`` is P(vote | label)."""

    shares: np.ndarray
    habits: np.ndarray

    @classmethod
    def estimate(
        cls, patterns: np.ndarray, counts: np.ndarray, max_iterations: int = 500
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation over the distinct vote patterns (Dawid and Skene).

        Each labeller detects only one kind of low-quality text, so initialisation treats two ``BAD`` votes as decisive.
        """
        bad_votes = (patterns == BAD).sum(axis=1)
        prob_good = np.clip(1 - bad_votes / min(2, patterns.shape[1]), 0, 1)
        one_hot_votes = patterns[:, :, None] == np.arange(3)
        # The prior credits each labeller with a few correct votes. This prevents label switching, and keeps a
        # clean corpus from being split into two classes.
        confusion_prior = 0.1 + 2 * (np.arange(3)[:, None] == np.arange(2))
        for _ in range(max_iterations):
            class_counts = (
                np.stack([1 - prob_good, prob_good], axis=1) * counts[:, None]
            )
            confusion = np.einsum(
                "plv,pc->lvc", one_hot_votes, class_counts
            ) + confusion_prior * (1 + counts.sum() / 1000)
            model = cls(
                (class_counts.sum(axis=0) + 1) / (counts.sum() + 2),
                confusion / confusion.sum(axis=1, keepdims=True),
            )
            prob_good, prev_prob_good = model.posterior(patterns), prob_good
            if np.allclose(prob_good, prev_prob_good, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each vote pattern."""
        log_joint = np.log(self.habits[np.arange(patterns.shape[1]), patterns]).sum(
            axis=1
        ) + np.log(self.shares)
        return (1 + np.tanh((log_joint[:, GOOD] - log_joint[:, BAD]) / 2)) / 2

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.habits[:, :ABSTAIN] * self.shares
        return joint.trace(axis1=1, axis2=2) / joint.sum(axis=(1, 2))


def _seen_within(hashes: np.ndarray, window_size: int) -> np.ndarray:
    seen = np.zeros(len(hashes), bool)
    for lag in range(1, window_size + 1):
        seen[lag:] |= hashes[lag:] == hashes[:-lag]
    return seen


def _seen_before(hashes: np.ndarray) -> np.ndarray:
    """Flag hashes that occurred earlier. Sorting with indices in the low bits is several times faster than argsort."""
    index_bits = np.uint64(len(hashes).bit_length())
    sorted_keys = np.sort(
        hashes << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    duplicates = sorted_keys[1:][
        sorted_keys[1:] >> index_bits == sorted_keys[:-1] >> index_bits
    ]
    seen = np.zeros(len(hashes), bool)
    seen[duplicates & (np.uint64(1) << index_bits) - np.uint64(1)] = True
    return seen
