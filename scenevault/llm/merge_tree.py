"""Byte-pair encoding as a reduction over a binary tree.

Encodings form a monoid: `join(encode(x), encode(y)) == encode(x + y)`, with the empty sequence as
the identity. A byte string can therefore be split in half, encoded recursively and joined.

Joining relies on a property of BPE (Berglund and van der Merwe, 2023): a token sequence is the
encoding of its bytes if and only if each adjacent pair is the encoding of its own bytes. `join`
re-encodes a window around the boundary. If the window's outermost tokens are unchanged, every
adjacent pair in the result also occurs in one of three valid encodings, so the result is valid.
Otherwise the window doubles on the side that changed.
"""

import heapq

Tokens = tuple[bytes, ...]

MAX_CACHE_KEY_BYTES = 12
MAX_CACHE_ENTRIES = 1 << 17


class MergeTree:
    """BPE encoder that merges the lowest-ranked adjacent pair first, leftmost on ties."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self._tokens = {token: token for token in ranks}
        self._remembered: dict[bytes, Tokens] = {}

    def encode(self, data: bytes) -> Tokens:
        if len(data) < 2:
            return (data,) if data else ()
        middle = len(data) // 2
        return self.join(self._subtree(data[:middle]), self._subtree(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            data = b"".join(left[-n_left:] + right[:n_right])
            window = self._remembered.get(data) or self._remember(
                data, self.merge(data)
            )
            left_stable = n_left >= len(left) or window[0] == left[-n_left]
            right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            if not left_stable:
                n_left *= 2
            if not right_stable:
                n_right *= 2

    def merge(self, data: bytes) -> Tokens:
        """Encode a window from individual bytes, using a heap to apply merges in rank order."""
        size, get_rank = len(data), self.ranks.get
        token_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if token_ends[start] != middle or token_ends[middle] != end:
                continue
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            prev_start = prev_starts[start]
            next_end = token_ends[end]
            if prev_start >= 0 and (rank := get_rank(data[prev_start:end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_start, start, end))
            if (
                next_end <= size
                and (rank := get_rank(data[start:next_end])) is not None
            ):
                heapq.heappush(merge_heap, (rank, start, end, next_end))
        spans = enumerate(token_ends[:size])
        return tuple(self._tokens[data[start:end]] for start, end in spans if end)

    def _subtree(self, data: bytes) -> Tokens:
        return self._remembered.get(data) or self._remember(data, self.encode(data))

    def _remember(self, data: bytes, tokens: Tokens) -> Tokens:
        """Return `tokens`, caching short subtrees and windows because they recur across words."""
        if len(data) <= MAX_CACHE_KEY_BYTES:
            if len(self._remembered) >= MAX_CACHE_ENTRIES:
                self._remembered.clear()
            self._remembered[data] = tokens
        return tokens
