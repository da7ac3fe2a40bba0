"""Deficit round-robin scheduling over token queues, with random access to any token.

Each window visits the queues in order. A visit adds the queue's quantum (its share of a window) to its deficit and
serves the integer part, including the fractional remainders carried over from earlier queues. The queue's balance,
positive or negative, becomes its deficit for the next window, so every window is full and every queue stays less
than one token from its share.

After ``k`` windows, the queues preceding a given queue have therefore been served the floor of ``k`` times their
total quanta. A task uses this closed form to compute the exact deficits for its own documents without replaying the
windows of other partitions. When a queue is exhausted, a new phase splits the window among the remaining queues.

A quantum smaller than one token accumulates until it reaches a full token. Flooring both boundaries of such a queue
could decrease its served count, so fractions at those boundaries are distributed by ``_count_turns_below``, which is
monotonic. Such a queue and its neighbours can deviate from their shares by a few tokens.
"""

from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelftally.llm.tasks import sizes_to_offsets, concat_ranges

# Quanta are fixed-point integers in units of 1 / 2**24 of a token.
FRACTION_BITS = 24
_QUANTA_PER_TOKEN = 1 << FRACTION_BITS


class Pieces(NamedTuple):
    """Slices of token spans: span index, start within the span, length, window index and offset within the window."""

    span: np.ndarray
    start: np.ndarray
    length: np.ndarray
    window: np.ndarray
    offset: np.ndarray


class Schedule(ABC):
    """Assigns each queue's tokens to ``window_count`` windows, normally at least ``least_turn`` tokens at a time."""

    window_count: int
    least_turn: int = 1

    def cut(
        self, queues: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Pieces:
        """Split non-empty token spans into per-window pieces. Each span is identified by its queue and start offset."""
        search_bounds = np.zeros_like(starts), np.full_like(
            starts, self.window_count - 1
        )
        first_window, last_window = (
            self._window_of(queues, token, *search_bounds)
            for token in (starts, starts + lengths - 1)
        )
        is_dense = (last_window - first_window) * self.least_turn < lengths
        counts = (last_window - first_window + 1) * is_dense
        span_windows = [
            np.stack(
                [
                    np.repeat(np.arange(len(queues)), counts),
                    concat_ranges(first_window, counts),
                ]
            )
        ]

        # For sparse spans (fewer turns than windows), look up each turn to skip the windows that do not serve them.
        counts = -(-lengths // self.least_turn) * ~is_dense
        span = np.repeat(np.arange(len(queues)), counts)
        token = (
            starts[span]
            + concat_ranges(np.zeros_like(counts), counts) * self.least_turn
        )
        stop = np.minimum(token + self.least_turn, (starts + lengths)[span])
        while len(span):
            window = self._window_of(
                queues[span], token, first_window[span], last_window[span]
            )
            span_windows.append(np.stack([span, window]))
            token = self.served(queues[span], window)
            span, token, stop = np.stack([span, token, stop])[:, token < stop]
        span_windows = np.hstack(span_windows)
        span_windows = span_windows[:, np.lexsort(span_windows[::-1])]
        span, window = span_windows[:, np.diff(span_windows, prepend=-1).any(axis=0)]

        slot_start, slot_end, slot_offset = self.slot(queues[span], window)
        start = np.maximum(slot_start, starts[span])
        end = np.minimum(slot_end, (starts + lengths)[span])
        pieces = (
            span,
            start - starts[span],
            end - start,
            window,
            slot_offset + start - slot_start,
        )
        return Pieces(*(values[end > start] for values in pieces))

    @abstractmethod
    def served(self, queue: np.ndarray, window: np.ndarray) -> np.ndarray:
        """Return the cumulative number of tokens served from a queue by the end of a window."""

    @abstractmethod
    def slot(
        self, queue: np.ndarray, window: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end of the queue's token range served in a window, and its offset in that window."""

    def _window_of(
        self, queue: np.ndarray, token: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        while (low < high).any():
            middle = (low + high) // 2
            is_served = self.served(queue, middle) > token
            low = np.where(is_served, low, middle + 1)
            high = np.where(is_served, middle, high)
        return low


@dataclass(frozen=True)
class RoundRobin(Schedule):
    """A schedule that stores each phase's first window, tokens already served per queue, and prefix sums of quanta.

    The prefix sums (``marks``) are the queue boundaries. ``is_fine`` flags those adjacent to a sub-token quantum.
    """

    first_windows: np.ndarray
    served_before: np.ndarray
    marks: np.ndarray
    is_fine: np.ndarray
    window_count: int

    @classmethod
    def plan(
        cls, token_counts: Sequence[int], weights: Sequence[float], window_size: int
    ) -> "RoundRobin":
        """Schedule all tokens of every queue. Zero-weight queues wait until the others can no longer fill a window."""
        totals = np.array(token_counts, np.int64)
        shares = np.array(weights, float)
        served = np.zeros_like(totals)
        window_count = 0
        phases = []
        while (remaining := totals - served).any():
            quanta = _allocate_quanta(remaining, shares, window_size)
            boundaries, is_sub_token = sizes_to_offsets(quanta), (quanta > 0) & (
                quanta < _QUANTA_PER_TOKEN
            )
            is_fine = np.isin(
                boundaries,
                [boundaries[:-1][is_sub_token], boundaries[1:][is_sub_token]],
            )

            def count_served(num_windows: int) -> np.ndarray:
                return np.diff(_quanta_to_tokens(boundaries, is_fine, num_windows))

            candidate_lengths = range(1, int(remaining.sum()) // window_size + 2)
            phase_length = bisect_left(
                candidate_lengths,
                True,
                key=lambda n: bool((count_served(n) > remaining).any()),
            )
            phases.append((window_count, served, boundaries, is_fine))
            served = served + count_served(phase_length)
            window_count = window_count + phase_length
        return cls(
            *(np.array([phase[i] for phase in phases]) for i in range(4)), window_count
        )

    def served(self, queue: np.ndarray, window: np.ndarray) -> np.ndarray:
        phase, elapsed = self._phase(window)
        low, high = (
            self._reached(phase, boundary_idx, elapsed + 1)
            for boundary_idx in (queue, queue + 1)
        )
        return self.served_before[phase, queue] + high - low

    def slot(
        self, queue: np.ndarray, window: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        phase, elapsed = self._phase(window)
        low, high = (
            self._reached(phase, boundary_idx, np.array([elapsed, elapsed + 1]))
            for boundary_idx in (queue, queue + 1)
        )
        return *(self.served_before[phase, queue] + high - low), low[1] - low[0]

    def _phase(self, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        phase = self.first_windows.searchsorted(window, side="right") - 1
        return phase, window - self.first_windows[phase]

    def _reached(
        self, phase: np.ndarray, boundary_idx: np.ndarray, num_windows: np.ndarray
    ) -> np.ndarray:
        return _quanta_to_tokens(
            self.marks[phase, boundary_idx],
            self.is_fine[phase, boundary_idx],
            num_windows,
        )


@dataclass(frozen=True)
class SharedQueue(Schedule):
    """A nested round-robin that splits the turns of one ``queue`` among its members by their share of its ``tokens``.

    A member is served only once its deficit reaches ``least_turn`` tokens; a smaller deficit carries over. Its deviation
    from its share is at most ``least_turn`` tokens times the bit length of the number of turns.

    A member is identified by a pair of cumulative token offsets: its start and its end. The member list is never
    materialized, so the number of members is unbounded.
    """

    turns: RoundRobin
    queue: int
    tokens: int
    least_turn: int = 1

    @property
    def window_count(self) -> int:
        return self.turns.window_count

    def served(self, queue: np.ndarray, window: np.ndarray) -> np.ndarray:
        low, high = self._below(
            self.turns.served(np.full_like(window, self.queue), window), queue.T
        )
        return high - low

    def slot(
        self, queue: np.ndarray, window: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        *token_range, offset = self.turns.slot(np.full_like(window, self.queue), window)
        low, high = (
            self._below(np.array(token_range), boundary) for boundary in queue.T
        )
        return *(high - low), offset + low[1] - low[0]

    def _below(self, served: np.ndarray, boundary: np.ndarray) -> np.ndarray:
        """Count how many of the queue's first ``served`` tokens go to members below ``boundary``.

        The members' tokens are split into buckets of one turn each. Adjacent members share the bucket that contains
        their boundary, and a partial final bucket is served last.
        """
        turn_size = self.least_turn
        aligned_total = self.tokens // turn_size * turn_size
        (turns, turn_offset), (bucket, bucket_offset) = (
            divmod(np.minimum(tokens, aligned_total), turn_size)
            for tokens in (served, boundary)
        )
        below, through, next_below, next_through = (
            _count_turns_below(
                turns + turn_delta,
                bucket + bucket_delta,
                max(aligned_total // turn_size, 1),
            )
            for turn_delta in (0, 1)
            for bucket_delta in (0, 1)
        )
        completed = below * turn_size + (through - below) * bucket_offset
        in_progress = np.where(
            next_below > below,
            turn_offset,
            (next_through > through) * np.minimum(turn_offset, bucket_offset),
        )
        return (
            completed
            + in_progress
            + np.maximum(np.minimum(served, boundary) - aligned_total, 0)
        )


def _quanta_to_tokens(
    quanta: np.ndarray, is_fine: np.ndarray, num_windows: np.ndarray | int
) -> np.ndarray:
    """Return the whole tokens accrued over ``num_windows``. Integer and fractional parts are split to avoid overflow."""
    fractions = quanta & _QUANTA_PER_TOKEN - 1
    carry = num_windows * fractions >> FRACTION_BITS
    if is_fine.any():
        carry = np.where(
            is_fine,
            _count_turns_below(num_windows, fractions, _QUANTA_PER_TOKEN),
            carry,
        )
    return num_windows * (quanta >> FRACTION_BITS) + carry


def _count_turns_below(
    turns: np.ndarray | int, boundary: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Count how many of the first ``turns`` go to buckets below ``boundary``, alternating between halves recursively.

    Every bucket gets one turn before any gets a second. The error at a boundary is at most half a turn per level.
    """
    full_rounds, turns = divmod(turns, num_buckets)
    count = full_rounds * boundary
    for _ in range(num_buckets.bit_length()):
        is_upper = boundary >= num_buckets >> 1
        count = count + is_upper * (turns >> 1)
        boundary = boundary - is_upper * (num_buckets >> 1)
        turns = turns + is_upper >> 1
        num_buckets = num_buckets + is_upper >> 1
    return count + turns * boundary


def _allocate_quanta(
    remaining: np.ndarray, weights: np.ndarray, window_size: int
) -> np.ndarray:
    """Split a window among the queues by weight, capping each queue at its remaining tokens."""
    max_quanta = np.minimum(remaining, window_size) * _QUANTA_PER_TOKEN

    def scale_weights(exponent: float) -> np.ndarray:
        return np.minimum(weights * 2.0**exponent, max_quanta).astype(np.int64)

    low, high = -500.0, 500.0
    for _ in range(64):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if scale_weights(middle).sum() <= window_size * _QUANTA_PER_TOKEN
            else (low, middle)
        )
    quanta = scale_weights(low)
    return quanta + np.diff(
        np.minimum(
            sizes_to_offsets(max_quanta - quanta),
            window_size * _QUANTA_PER_TOKEN - quanta.sum(),
        )
    )
