"""Edit-distance search over a sorted word list, using dynamic programming vectorized across queries."""

import numpy as np


def find_pairs_within_one_edit(
    sorted_words: np.ndarray, queries: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, word) index pairs within edit distance 1, searching each query's range ``starts:ends``.

    Words are rows of code points, and queries are the same length as the sorted words or one longer. Each query scans
    its range with a banded edit-distance matrix, which has one row per character of the word and only the diagonals
    reachable with one edit. Rows for the prefix shared with the previous word are reused. Once a row exceeds
    distance 1, all words with that prefix are skipped.
    """
    width = sorted_words.shape[1]
    num_diagonals = queries.shape[1] - sorted_words.shape[1] + 1
    prefix_lengths = _common_prefix_lengths(sorted_words)
    skip_table = _build_skip_table(prefix_lengths, width)
    # Cell [k, q, d] is the edit distance between the first d characters of the word and the first d + k of query q.
    matrix = np.empty((num_diagonals, len(queries), width + 1), np.int8)
    matrix[:, :, 0] = np.arange(num_diagonals)[:, None]

    query_idx = np.flatnonzero(starts < ends)
    word_idx = starts[query_idx]
    depth = np.zeros_like(query_idx)
    matches = [np.empty((2, 0), query_idx.dtype)]
    while len(query_idx):
        word_pos = word_idx * width + depth
        matrix_pos = query_idx * (width + 1) + depth
        query_pos = query_idx * queries.shape[1] + depth
        char = sorted_words.take(word_pos)
        distance = np.int8(1)
        for diagonal, cells in enumerate(matrix):
            distance = np.minimum(
                cells.take(matrix_pos) + (char != queries.take(query_pos + diagonal)),
                distance + 1,
            )
            cells.put(matrix_pos + 1, distance)
        depth += 1
        is_match = (distance <= 1) & (depth == width)
        if is_match.any():
            matches.append(np.stack([query_idx[is_match], word_idx[is_match]]))

        advancing = np.flatnonzero(is_match | (distance > 1))
        word_idx[advancing] = skip_table.take(word_pos[advancing])
        depth[advancing] = prefix_lengths.take(word_idx[advancing])
        if not (is_active := word_idx < ends.take(query_idx)).all():
            query_idx = query_idx[is_active]
            word_idx = word_idx[is_active]
            depth = depth[is_active]
    return tuple(np.hstack(matches))


def _common_prefix_lengths(sorted_words: np.ndarray) -> np.ndarray:
    """Return each word's common prefix length with the previous word, ignoring the last character, plus a 0 sentinel."""
    prefix_lengths = np.zeros(len(sorted_words) + 1, np.int64)
    prefix_lengths[1:-1] = np.logical_and.accumulate(
        sorted_words[1:, :-1] == sorted_words[:-1, :-1], axis=1
    ).sum(axis=1)
    return prefix_lengths


def _build_skip_table(prefix_lengths: np.ndarray, width: int) -> np.ndarray:
    """For each word and character position, return the index of the next word that differs at or before that position."""
    num_words = len(prefix_lengths) - 1
    mismatch_idx = np.where(
        prefix_lengths[1:, None] <= np.arange(width),
        np.arange(1, num_words + 1, dtype=np.int32)[:, None],
        num_words,
    )
    return np.ascontiguousarray(np.minimum.accumulate(mismatch_idx[::-1])[::-1])
