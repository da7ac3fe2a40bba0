"""Banded alignment of two sequences of hashes."""

import numpy as np

_ROWS_PER_BATCH = 128
_INITIAL_BAND_WIDTH = 64


def has_common_subsequence(
    first: np.ndarray, second: np.ndarray, min_matches: int
) -> bool:
    """Return whether the sequences have a common subsequence of at least ``min_matches`` elements. The result is exact.

    Such an alignment can skip only a limited number of elements, so it stays in a band around the diagonal. The search
    starts with a narrow band and widens it until it succeeds or covers every feasible alignment.
    """
    if min(len(first), len(second)) < min_matches:
        return False
    first, second = first[_is_in(first, second)], second[_is_in(second, first)]
    max_skips_first = len(first) - min_matches
    max_skips_second = len(second) - min_matches
    if min(max_skips_first, max_skips_second) < 0:
        return False
    if np.array_equal(first, second):
        return True
    band_width = _INITIAL_BAND_WIDTH
    while (
        count_banded_matches(
            first,
            second,
            min(band_width, max_skips_first),
            min(band_width, max_skips_second),
        )
        < min_matches
    ):
        if band_width >= max(max_skips_first, max_skips_second):
            return False
        band_width *= 4
    return True


def count_banded_matches(
    first: np.ndarray, second: np.ndarray, max_lag: int, max_lead: int
) -> int:
    """Count the matches of an alignment that is at least as good as the best one within the band.

    The band pairs position i only with positions i - max_lag to i + max_lead. Each row of the dynamic programming table
    is a bit vector stored in one integer, where a zero bit marks a column at which the match count increases
    (Crochemore et al., "A fast and practical bit-vector algorithm for the longest common subsequence problem").
    """
    matches_before_window = row_bits = start = end = 0
    for batch_start in range(0, len(first), _ROWS_PER_BATCH):
        shift = min(max(batch_start - max_lag, 0), end) - start
        matches_before_window += shift - (row_bits & (1 << shift) - 1).bit_count()
        start += shift
        overlap_mask = (1 << end - start) - 1
        end = min(batch_start + _ROWS_PER_BATCH + max_lead, len(second))
        window_mask = (1 << end - start) - 1
        row_bits = row_bits >> shift | window_mask ^ overlap_mask
        match_matrix = (
            first[batch_start : batch_start + _ROWS_PER_BATCH, None]
            == second[start:end]
        )
        for packed_row in np.packbits(match_matrix, axis=1, bitorder="little"):
            match_bits = row_bits & int.from_bytes(packed_row, "little")
            row_bits = (row_bits + match_bits | row_bits - match_bits) & window_mask
    return matches_before_window + end - start - row_bits.bit_count()


def _is_in(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    sorted_lookup = np.sort(lookup)
    return sorted_lookup.take(sorted_lookup.searchsorted(values), mode="clip") == values
