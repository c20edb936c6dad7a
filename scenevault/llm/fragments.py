"""Cache token ids per distinct word, for tokenizers that pre-tokenize with `SPLIT_PATTERN`.

A match of the pattern never crosses from a visible character into whitespace, or from an ASCII
letter or digit into ASCII punctuation, and never depends on the preceding text. Text can therefore
be split at those boundaries into fragments that encode the same in isolation as in context. Most
fragments recur, so each worker caches their token ids.

Token ids are passed around packed, as binary values of little-endian 32-bit integers.
"""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scenevault.llm.texts import TextBatch, concat_ranges

# Pre-tokenization regex that GPT-2 style byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_ID_DTYPE = np.dtype("<i4")
MAX_CACHE_BYTES = 48 << 20
SLICE_BYTES = 5 << 19

FragmentEncoder = Callable[[list[bytes]], list[bytes]]


class FragmentCache:
    """Memory-bounded cache that maps fragments to packed token ids.

    Entries are stored in flat arrays, which use a third of the memory of a dict. Lookups binary
    search the sorted `hashes`, then compare bytes to rule out collisions. Entry 0 is the empty
    fragment.
    """

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES) -> None:
        self.max_bytes = max_bytes
        self.fragments = self.ids = pa.array([b""], pa.binary())
        self.hashes = np.zeros(1, np.uint64)
        self.entries = np.zeros(1, np.int32)

    @property
    def n_bytes(self) -> int:
        return sum(
            array.nbytes
            for array in (self.fragments, self.ids, self.hashes, self.entries)
        )

    def encode(self, texts: TextBatch, encoder: FragmentEncoder) -> pa.Array:
        """Return each text's packed token ids, calling `encoder` for cache misses."""
        split_offsets = _find_split_offsets(texts)
        fragments = texts.between(split_offsets).dictionary_encode()
        entries = self._find_or_add(fragments.dictionary.cast(pa.binary()), encoder)
        packed_ids = TextBatch.of(self.ids.take(entries).take(fragments.indices))
        self._trim()
        return packed_ids.between(
            packed_ids.bounds[np.searchsorted(split_offsets, texts.bounds)]
        )

    def _find_or_add(
        self, unique_fragments: pa.Array, encoder: FragmentEncoder
    ) -> np.ndarray:
        hashes = _hash_fragments(TextBatch.of(unique_fragments))
        positions = np.searchsorted(self.hashes, hashes)
        entries = self.entries.take(positions, mode="clip")
        misses = np.flatnonzero(
            pc.not_equal(self.fragments.take(entries), unique_fragments)
        )
        misses = misses[np.argsort(hashes[misses])]
        entries[misses] = len(self.ids) + np.arange(len(misses))
        encoded = pa.array(
            encoder(to_bytes_list(unique_fragments.take(misses))), pa.binary()
        )
        self.ids = pa.concat_arrays([self.ids, encoded])
        self.fragments = pa.concat_arrays(
            [self.fragments, unique_fragments.take(misses)]
        )
        self.hashes = np.insert(self.hashes, positions[misses], hashes[misses])
        self.entries = np.insert(self.entries, positions[misses], entries[misses])
        return entries

    def _trim(self) -> None:
        """Evict the newest half while over the limit, as frequent fragments tend to come first."""
        while self.n_bytes > self.max_bytes and (n_retained := len(self.ids) // 2):
            self.fragments, self.ids = (
                self.fragments[:n_retained],
                self.ids[:n_retained],
            )
            is_retained = self.entries < n_retained
            self.hashes, self.entries = (
                self.hashes[is_retained],
                self.entries[is_retained],
            )
        pa.default_memory_pool().release_unused()


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Return a view of packed token ids as lists of integers."""
    flat = TextBatch.of(packed)
    return pa.ListArray.from_arrays(
        flat.bounds // TOKEN_ID_DTYPE.itemsize, flat.data.view(TOKEN_ID_DTYPE)
    )


def iter_id_arrays(id_lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield each id list as a NumPy view in the packed layout. Null lists yield empty arrays."""
    ids = id_lists.flatten().to_numpy().astype(TOKEN_ID_DTYPE, copy=False)
    ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    return (ids[start:end] for start, end in pairwise([0, *ends.tolist()]))


def _hash_fragments(fragments: TextBatch) -> np.ndarray:
    """Hash each fragment as the sum of its bytes, weighted by a random multiplier per position."""
    multipliers = np.random.default_rng(0).integers(2**64, size=256, dtype=np.uint64)
    positions = concat_ranges(
        np.zeros(len(fragments), np.int64), np.diff(fragments.bounds)
    )
    weighted = multipliers[positions.astype(np.uint8)] * fragments.data
    return np.add.reduceat(weighted, fragments.bounds[:-1])


def _find_split_offsets(texts: TextBatch) -> np.ndarray:
    is_boundary = np.zeros(len(texts.data) + 1, np.bool_)
    is_boundary[1:-1] = (
        texts.matching(r"[^\s\p{Z}\p{C}]")[:-1] & texts.matching(r"[ \t\r\n]")[1:]
    )
    is_boundary[1:-1] |= (
        texts.matching("[0-9A-Za-z]")[:-1] & texts.matching(r"[!-/:-@\[-`{-~]")[1:]
    )
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
