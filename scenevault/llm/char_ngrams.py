"""Hashed character n-grams of whole texts, as sparse TF-IDF vectors."""

import unicodedata
from typing import NamedTuple, Self

import numpy as np

from scenevault.llm.texts import TextBatch, code_points, map_code_points

MAX_ORDER = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SEPARATOR_CODE = 2

# Sorting dominates the cost and is fastest on slices that fit in the CPU cache.
SLICE_BYTES = 1 << 17


class SparseRows(NamedTuple):
    """CSR matrix in which row `i` spans `bounds[i]:bounds[i + 1]` and is never empty."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> Self:
        """Weight counts as `(1 + ln count) * idf` and L2-normalize each row."""
        values = (1 + np.log(self.values)) * idf[self.features]
        norms = np.sqrt(self._row_sums(values * values))
        return self._replace(values=values / np.repeat(norms, np.diff(self.bounds)))

    def times(self, weights_by_class: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                self._row_sums(self.values * weights[self.features])
                for weights in weights_by_class
            ]
        )

    def rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        offsets = self.bounds[1:-1]
        return list(
            zip(
                np.split(self.features, offsets),
                np.split(self.values, offsets),
                strict=True,
            )
        )

    def _row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])


def count_ngrams(texts: TextBatch) -> tuple[SparseRows, np.ndarray]:
    """Return n-gram counts for one slice of texts and a mask of the texts that contain a letter.

    Letters are lowercased. Characters other than Unicode letters and marks are treated as
    separators, and each text is padded with separators on both sides.
    """
    padding = MAX_ORDER - 1
    offsets = texts.in_characters(texts.bounds)
    symbols = map_code_points(code_points(texts.data), _encode_character, np.uint32)
    symbols = np.insert(symbols, np.repeat(offsets, padding), SEPARATOR_CODE)
    offsets = offsets + padding * np.arange(len(offsets))
    has_letter = np.bitwise_or.reduceat(symbols, offsets[:-1]) & 1 == 1

    row_keys = np.arange(len(offsets), dtype=np.uint32) << FEATURE_BITS
    keys = np.tile(np.repeat(row_keys[:-1], np.diff(offsets)), (MAX_ORDER, 1))
    hashes = np.zeros(offsets[-1], np.uint32)
    for order in range(MAX_ORDER):
        hashes ^= symbols[order : order + len(hashes)]
        hashes *= HASH_MULTIPLIER
        keys[order] |= hashes >> (32 - FEATURE_BITS)
    keys = keys.ravel()
    keys.sort()
    run_offsets = np.flatnonzero(
        np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    )
    unique_keys = keys[run_offsets[:-1]]
    features = (unique_keys & (N_FEATURES - 1)).astype(np.intp)
    counts = np.diff(run_offsets).astype(np.float32)
    return (
        SparseRows(features, counts, np.searchsorted(unique_keys, row_keys)),
        has_letter,
    )


def _encode_character(character: str) -> int:
    """Encode a character as an integer that is odd if and only if it is a letter."""
    category = unicodedata.category(character)[0]
    return (
        2 * ord(character.lower()[0]) + (category == "L")
        if category in "LM"
        else SEPARATOR_CODE
    )
