"""Suffix automata and vectorized greedy parsing of texts into phrases (substrings of a reference text)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

PADDING = 0

_WARMUP_LENGTH = 96


@dataclass(frozen=True)
class SuffixAutomaton:
    """Edge list of the minimal automaton whose paths from state 0 spell the substrings of a ``length``-byte text."""

    length: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        """Build the automaton online in linear time (Blumer et al.). ``reference`` must not contain ``PADDING``."""
        edges: list[dict[int, int]] = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last_state = 0
        for symbol in reference:
            state, last_state = last_state, len(edges)
            edges.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last_state
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last_state] = target = edges[state][symbol]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last_state] = clone
                while state >= 0 and edges[state][symbol] == target:
                    edges[state][symbol] = clone
                    state = suffix_links[state]
        edge_table = np.array(
            [
                (state, *edge)
                for state, out_edges in enumerate(edges)
                for edge in out_edges.items()
            ],
            np.int32,
        )
        sources, symbols, targets = edge_table.reshape(-1, 3).T
        return cls(
            len(reference), sources.copy(), symbols.astype(np.uint8), targets.copy()
        )

    def count_phrases(
        self, lanes: np.ndarray, continuation_lanes: Sequence[int] = ()
    ) -> np.ndarray:
        """Count the phrases that start in each lane (column of bytes), parsing top to bottom by longest match.

        A byte missing from the reference counts as its own phrase, and ``PADDING`` is not counted. Each lane in
        ``continuation_lanes`` resumes the parse of the previous lane. Since all lanes advance in lockstep, its start
        state is predicted from the previous lane's trailing bytes. The prediction is almost always correct, and
        mispredicted lanes are reparsed individually.
        """
        transitions, symbol_columns = self._moves()

        def parse(rows: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            phrase_counts = np.zeros_like(state)
            for symbols in rows:
                state = transitions.take(state + symbol_columns.take(symbols))
                phrase_counts += state & 1
                state >>= 1
            return state, phrase_counts

        start_states = np.zeros(lanes.shape[1], np.int32)
        continuation_lanes = np.asarray(continuation_lanes, int)
        start_states[continuation_lanes] = parse(lanes[-_WARMUP_LENGTH:], start_states)[
            0
        ][continuation_lanes - 1]
        end_states, phrase_counts = parse(lanes, start_states)
        transition_view = memoryview(transitions)
        start_states = start_states.tolist()
        end_states = end_states.tolist()
        for lane in continuation_lanes.tolist():
            if (state := end_states[lane - 1]) != start_states[lane]:
                count = 0
                for column in symbol_columns.take(lanes[:, lane]).tolist():
                    transition = transition_view[state + column]
                    state, count = transition >> 1, count + (transition & 1)
                end_states[lane], phrase_counts[lane] = state, count
        return phrase_counts

    def _moves(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the dense transition table and the byte-to-column mapping. Each entry is twice the next state's row
        offset, plus 1 if a new phrase starts. The table is several times larger than the edge list, so it isn't cached.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols, minlength=256))
        width = len(alphabet) + 2
        symbol_columns = np.ones(256, np.int32)
        symbol_columns[PADDING], symbol_columns[alphabet] = 0, np.arange(2, width)
        is_root_edge = self.sources == 0
        restart_row = np.ones(width, np.int32)
        restart_row[0] = 0
        restart_row[symbol_columns[self.symbols[is_root_edge]]] += (
            self.targets[is_root_edge] * width * 2
        )
        transitions = np.tile(restart_row, self.targets.max(initial=0) + 1)
        transitions[self.sources * width + symbol_columns[self.symbols]] = (
            self.targets * width * 2 + is_root_edge
        )
        return transitions, symbol_columns
