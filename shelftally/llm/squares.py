"""Online detection of periodic runs in a sequence via squares (based on Kosolobov, "Online square detection").

A square is a substring immediately followed by a copy of itself. Each completed block of power-of-two size gets a
"catcher", which compares the block with the text's suffix while the text ends two to four block sizes past the block.
The first half of every square contains such a block, so each square is detected by the time it ends, even though only
two catchers per block size are active at once.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from typing import NamedTuple

_DIRECT_COMPARE_LIMIT = 64
_HASH_MODULUS = (1 << 89) - 1
_HASH_BASE = 0x9E3779B97F4A7C15


class Run(NamedTuple):
    """A maximal span in which each word equals the one ``period`` positions earlier, with the smallest such period."""

    start: int
    length: int
    period: int


def detect_runs(words: Iterable[Hashable], min_length: int) -> Iterator[Run]:
    """Yield each run of at least two periods and ``min_length`` words as soon as the word after it is read."""
    text = _FingerprintedText()
    min_block_size = 1 << ((min_length + 3) // 4).bit_length() - 1
    seen_words = text.words
    # Blocks with the same end position share one entry, keyed by their last word so that other words skip them.
    catchers: dict[Hashable, list[int]] = defaultdict(list)
    # Both hold (period, start): candidate squares keyed by the text length that would complete them, and open runs.
    pending_squares: dict[int, list[tuple[int, int]]] = defaultdict(list)
    active_runs: list[tuple[int, int]] = []

    for end, word in enumerate(words, start=1):
        seen_words.append(word)
        if active_runs:
            for period, start in [
                run for run in active_runs if seen_words[-1 - run[0]] != word
            ]:
                active_runs.remove((period, start))
                yield Run(start, end - 1 - start, period)

        for block_end in catchers.get(word, ()):
            if (
                seen_words[block_end - min_block_size]
                == seen_words[end - min_block_size]
            ):
                period = end - block_end
                block_size = max(min_block_size, 1 << period.bit_length() >> 2)
                if block_end % block_size == 0 and not _is_part_of_known_run(
                    active_runs, period, block_end - block_size
                ):
                    if (
                        start := text.repeat_start(
                            block_end - block_size, block_size, period
                        )
                    ) is not None:
                        pending_squares[start + max(min_length, 2 * period)].append(
                            (period, start)
                        )

        if end in pending_squares:
            for period, start in sorted(pending_squares.pop(end)):
                if not _is_part_of_known_run(
                    active_runs, period, start
                ) and text.repeats(start, end - start - period, period):
                    active_runs.append((period, start))

        if end % min_block_size == 0:
            catchers[word].append(end)
            if (expired_end := end - 4 * (end & -end)) > 0:
                catchers[seen_words[expired_end - 1]].remove(expired_end)

    yield from (
        Run(start, len(seen_words) - start, period) for period, start in active_runs
    )


def _is_part_of_known_run(
    active_runs: list[tuple[int, int]], period: int, start: int
) -> bool:
    """Return whether a repetition from ``start`` to the end of the text is already covered by an active run."""
    return any(
        run_start <= start and period % run_period == 0
        for run_period, run_start in active_runs
    )


class _FingerprintedText:
    """Buffer of the words read so far. Long spans are compared by lazily computed 89-bit Karp-Rabin fingerprints."""

    def __init__(self) -> None:
        self.words: list[Hashable] = []
        self._prefixes = [0]

    def repeats(self, start: int, size: int, period: int) -> bool:
        """Return whether the ``size`` words at ``start`` occur again ``period`` positions later."""
        direct_size = min(size, _DIRECT_COMPARE_LIMIT)
        copy_start = start + period
        if (
            start < 0
            or self.words[start : start + direct_size]
            != self.words[copy_start : copy_start + direct_size]
        ):
            return False
        return size == direct_size or self._fingerprint(
            start, size
        ) == self._fingerprint(copy_start, size)

    def repeat_start(self, start: int, size: int, period: int) -> int | None:
        """Return the start of the repetition containing a block, or None if absent or found by the previous block."""
        if not self.repeats(start, size, period) or self.repeats(
            start - size, size, period
        ):
            return None
        while size := size // 2:
            if self.repeats(start - size, size, period):
                start -= size
        return start

    def _fingerprint(self, start: int, size: int) -> int:
        prefix_hashes = self._prefixes
        for word in self.words[len(prefix_hashes) - 1 : start + size]:
            prefix_hashes.append(
                (prefix_hashes[-1] * _HASH_BASE + hash(word)) % _HASH_MODULUS
            )
        return (
            prefix_hashes[start + size]
            - prefix_hashes[start] * pow(_HASH_BASE, size, _HASH_MODULUS)
        ) % _HASH_MODULUS
