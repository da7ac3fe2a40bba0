"""A fixed-size memoization cache for short byte strings, with vectorized reads and writes."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelftally.llm.tasks import to_binary_array, sizes_to_offsets
from shelftally.llm.words import splitmix64

_SLOT_BYTES = 24
_CACHE_WAYS = 4
_HASH_MULTIPLIERS = splitmix64(np.arange(_SLOT_BYTES // 8)) | np.uint64(1)


class MemoCache:
    """A set-associative cache for a function from texts to byte strings, with ``capacity`` entries of 48 bytes each.

    Keys are compared in full, so there are no false hits. A new key evicts the oldest entry in its set (FIFO).
    Texts and results of 24 bytes or more are never cached. The function must map the empty text to empty bytes.
    """

    def __init__(self, function: Callable[[pa.Array], pa.Array], capacity: int):
        self._function = function
        self._keys = np.zeros(
            (max(capacity // _CACHE_WAYS, 1), _CACHE_WAYS, _SLOT_BYTES // 8), np.uint64
        )
        self._results = np.zeros_like(self._keys)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the function's result for each text, computing only the cache misses."""
        keys = _encode_slots(texts)
        set_indices = splitmix64(
            np.bitwise_xor.reduce(keys * _HASH_MULTIPLIERS, axis=1)
        ) % np.uint64(len(self._keys))
        hits = (self._keys[set_indices] == keys[:, None]).all(axis=2)
        is_miss = ~hits.any(axis=1)
        cached = _decode_slots(self._results[set_indices, hits.argmax(axis=1)])
        computed = self._function(texts.filter(is_miss))
        self._remember(set_indices[is_miss], keys[is_miss], _encode_slots(computed))
        return pc.replace_with_mask(cached, is_miss, computed)

    def _remember(
        self, set_indices: np.ndarray, keys: np.ndarray, results: np.ndarray
    ) -> None:
        cacheable_indices = np.flatnonzero(
            (_slot_lengths(keys) < _SLOT_BYTES) & (_slot_lengths(results) < _SLOT_BYTES)
        )
        updated_sets, first_indices = np.unique(
            set_indices[cacheable_indices], return_index=True
        )
        for table, slots in ((self._keys, keys), (self._results, results)):
            table[updated_sets, 1:] = table[updated_sets, :-1]
            table[updated_sets, 0] = slots[cacheable_indices[first_indices]]


def _encode_slots(values: pa.Array) -> np.ndarray:
    """Pack each value into a uint64 row: its leading bytes, zero padding, and a length byte capped at the slot width."""
    values = values.cast(pa.large_binary())
    lengths = pc.binary_length(values).to_numpy()
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values), pa.scalar(b"", values.type)
    )
    buffer = np.frombuffer(concatenated[0].as_py() + bytes(_SLOT_BYTES), np.uint8)
    slots = sliding_window_view(buffer, _SLOT_BYTES)[sizes_to_offsets(lengths)[:-1]] * (
        np.arange(_SLOT_BYTES) < lengths[:, None]
    )
    slots[:, -1] = np.minimum(lengths, _SLOT_BYTES)
    return slots.view(np.uint64)


def _decode_slots(slots: np.ndarray) -> pa.Array:
    lengths = _slot_lengths(slots)
    return to_binary_array(
        slots.view(np.uint8)[np.arange(_SLOT_BYTES) < lengths[:, None]], lengths
    )


def _slot_lengths(slots: np.ndarray) -> np.ndarray:
    return slots.view(np.uint8)[:, -1]
