"""Wu-Manber multi-pattern search (1994) over sequences of token IDs.

At each cursor, the shift table maps the window's suffix block to the distance the cursor can
advance without skipping a match. A zero shift marks a candidate: the patterns in that suffix
bucket are filtered by prefix hash, then verified token by token. The text is split into lanes
whose cursors advance together, so that each step is vectorised in NumPy.
"""

import numpy as np

from scenevault.llm.texts import concat_ranges

MAX_BLOCK_LENGTH = 3
LANE_LENGTH = 256
SLOTS_PER_PATTERN = 8
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """An index of the patterns of a fixed `length` at offsets `starts` in `source`.

    Patterns are deduplicated; `origins` returns all of their original offsets.
    """

    def __init__(self, source: np.ndarray, starts: np.ndarray, length: int) -> None:
        self.source = source
        self.length = length
        self.block = min(MAX_BLOCK_LENGTH, (length + 1) // 2)
        self.slot_bits = max(16, (len(starts) * SLOTS_PER_PATTERN).bit_length() - 1)

        max_shift = length - self.block + 1
        self.shifts = np.full(1 << self.slot_bits, max_shift, np.int8)
        for offset in range(max_shift):
            self.shifts[self._slots(source, starts + offset)] = max_shift - 1 - offset

        keys = self._bucket_keys(source, starts)
        order = np.argsort(keys)
        self.starts = starts[order].astype(np.int32)
        is_duplicate = self._equal(source, self.starts[1:], self.starts[:-1])
        self.firsts = np.flatnonzero(
            np.concatenate([[True], ~is_duplicate, [True]])
        ).astype(np.int32)
        self.keys = keys[order[self.firsts[:-1]]]

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern ID of every match, including overlapping ones."""
        candidates = self.stops(tokens)
        keys = self._bucket_keys(tokens, candidates)
        bucket_starts = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        positions = np.repeat(candidates, sizes)
        pattern_ids = concat_ranges(bucket_starts, sizes)
        is_match = self._equal(tokens, positions, self.starts[self.firsts[pattern_ids]])
        return positions[is_match], pattern_ids[is_match]

    def stops(self, tokens: np.ndarray) -> np.ndarray:
        """Return the candidate start offsets that the shift table cannot rule out."""
        n_starts = len(tokens) - self.length + 1
        cursors = np.arange(0, n_starts, LANE_LENGTH)
        lane_ends = np.minimum(cursors + LANE_LENGTH, n_starts)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(tokens, cursors + self.length - self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def origins(self, pattern_ids: np.ndarray) -> np.ndarray:
        first = self.firsts[pattern_ids]
        return self.starts[concat_ranges(first, self.firsts[pattern_ids + 1] - first)]

    def _slots(self, tokens: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return _hash(tokens, block_starts, self.block) >> (64 - self.slot_bits)

    def _bucket_keys(self, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys that sort patterns by suffix block hash, then by prefix hash."""
        n_prefix = self.length - self.block
        return (
            self._slots(tokens, starts + n_prefix) << 32
            | _hash(tokens, starts, n_prefix) >> 32
        )

    def _equal(
        self, tokens: np.ndarray, positions: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(positions), np.bool_)
        for offset in range(self.length):
            is_equal &= tokens[positions + offset] == self.source[starts + offset]
        return is_equal


def _hash(tokens: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + tokens[starts + offset]) * HASH_MULTIPLIER
    return hashes
