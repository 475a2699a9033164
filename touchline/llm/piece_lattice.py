"""Split a batch of text into pieces by suffix-array matching.

The text is indexed once, and binary search finds the suffix-array range of every vocabulary piece.
The occurrences become the edges of a lattice, which are relaxed in order of position.
"""

from functools import lru_cache

import numpy as np

from touchline.llm.piece_model import PieceModel
from touchline.llm.rows import concat_ranges

# Word terminator: a byte that never occurs in UTF-8, so no piece matches across it.
SEPARATOR = 0xFF

_KEY_BYTES = 8
_CACHE_SLOTS = 2**21 - 9
# Too few lattice spans exceed this many bytes for vectorization to pay off beyond it.
_VECTORIZED_STEPS = 1024


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` bytes, or up to the next separator.

    ``text`` must end with a separator.
    """
    padded = np.append(text, np.full(_KEY_BYTES, SEPARATOR, np.uint8))
    keys = np.ndarray(len(text), ">u8", padded, strides=1).astype(np.uint64)
    separators = np.flatnonzero(text == SEPARATOR)
    bytes_to_separator = np.repeat(
        separators, np.diff(separators, prepend=-1)
    ) - np.arange(len(text))

    suffixes = np.argsort(keys)
    indices = np.arange(len(text))
    groups = np.zeros(len(text), np.int64)
    for offset in range(_KEY_BYTES, depth, _KEY_BYTES):
        is_long_enough = bytes_to_separator[suffixes[indices]] >= offset
        indices = indices[is_long_enough]
        groups = groups[is_long_enough]
        previous_keys = keys[suffixes[indices] + offset - _KEY_BYTES]
        groups = np.cumsum(
            (previous_keys != np.roll(previous_keys, 1))
            | (groups != np.roll(groups, 1))
        )
        is_tied = np.bincount(groups)[groups] > 1
        indices = indices[is_tied]
        groups = groups[is_tied]
        suffixes[indices] = suffixes[indices][
            np.lexsort((keys[suffixes[indices] + offset], groups))
        ]
    return suffixes


def find_piece_occurrences(
    text: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and piece id of every piece occurrence in ``text``."""
    suffixes = build_suffix_array(text, model.spellings.shape[1])
    lengths = model.lengths[model.searchable]
    low = np.zeros(len(lengths), np.int64)
    high = np.full(len(lengths), len(text))

    def find_lower_bound(
        pieces: np.ndarray, offset: int, targets: np.ndarray
    ) -> np.ndarray:
        left, right = low[pieces], high[pieces]
        while len(pending := np.flatnonzero(left < right)):
            middle = (left[pending] + right[pending]) // 2
            is_below = text[suffixes[middle] + offset] < targets[pending]
            left[pending[is_below]], right[pending[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
        return left

    # Narrow the ranges of all pieces together, one byte at a time.
    for offset, column in enumerate(model.spellings.T):
        active = np.flatnonzero((lengths > offset) & (low < high))
        low[active], high[active] = [
            find_lower_bound(active, offset, column[active] + delta) for delta in (0, 1)
        ]
    return suffixes[concat_ranges(low, high - low)], np.repeat(
        model.searchable, high - low
    )


class Segmenter:
    """Segments batches of text, using a fixed-size cache of which piece pairs may be adjacent."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._pairs = np.full(_CACHE_SLOTS, -1)
        self._verdicts = np.zeros(_CACHE_SLOTS, bool)

    def segment(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids of the separator-terminated words in ``text``, and the number of ids per word."""
        lengths = self.model.lengths
        starts, pieces = find_piece_occurrences(text, self.model)
        ends = starts + lengths[pieces] - 1

        # Split the lattice into independent spans wherever no edge crosses, and relax all spans together.
        positions = np.arange(len(text))
        max_ends = positions.copy()
        np.maximum.at(max_ends, starts, ends)
        is_span_end = np.maximum.accumulate(max_ends) == positions
        is_span_start = np.roll(is_span_end, 1)
        offsets = positions - np.maximum.accumulate(
            np.where(is_span_start, positions, 0)
        )
        steps = offsets.astype(np.min_scalar_type(offsets.max()))[ends]
        step_ends = np.cumsum(np.bincount(steps)[:_VECTORIZED_STEPS])
        *edges_by_step, remaining_edges = np.split(
            np.argsort(steps, kind="stable"), step_ends
        )

        # The last piece in the encoding of the text up to each position. Exactly one edge qualifies.
        last_piece = self.model.byte_ids[text]
        for edges in edges_by_step:
            start, piece = starts[edges], pieces[edges]
            is_valid = is_span_start[start]
            interior = np.flatnonzero(~is_valid)
            is_valid[interior] = self._may_follow(
                last_piece[start[interior] - 1], piece[interior]
            )
            last_piece[ends[edges[is_valid]]] = piece[is_valid]
        may_follow = lru_cache(1 << 16)(
            lambda *pair: self._may_follow(*np.array(pair)[:, None])[0]
        )
        for start, end, piece in zip(
            *(memoryview(values[remaining_edges]) for values in (starts, ends, pieces))
        ):
            if may_follow(last_piece.item(start - 1), piece):
                last_piece[end] = piece

        on_path = np.zeros(len(text), bool)
        cursor = np.flatnonzero(is_span_end & (text != SEPARATOR))
        while len(cursor):
            on_path[cursor] = True
            start = cursor - lengths[last_piece[cursor]] + 1
            cursor = start[~is_span_start[start]] - 1
        return last_piece[on_path], np.diff(
            np.cumsum(on_path)[text == SEPARATOR], prepend=0
        )

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        vocab_size = len(self.model.surfaces)
        pair_keys = left.astype(np.int64) * vocab_size + right
        slots = pair_keys % _CACHE_SLOTS
        is_compatible = self._verdicts[slots]
        if len(cache_misses := np.flatnonzero(self._pairs[slots] != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_results = self.model.stay_apart(*np.divmod(new_keys, vocab_size))
            is_compatible[cache_misses] = new_results[inverse]
            new_slots, first_indices = np.unique(
                new_keys % _CACHE_SLOTS, return_index=True
            )
            self._pairs[new_slots], self._verdicts[new_slots] = (
                new_keys[first_indices],
                new_results[first_indices],
            )
        return is_compatible
