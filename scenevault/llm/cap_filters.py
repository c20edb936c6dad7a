"""Spherical-cap filters from a random product code (Becker, Ducas, Gama, Laarhoven, SODA 2016).

A filter is a direction; a vector passes it if their inner product is at least the cap height. Each
direction combines one of 256 random codewords from each of four coordinate blocks. With 2^32
filters, unrelated vectors rarely collide, yet the filters that a vector passes can be enumerated
from 1,024 low-dimensional inner products.

Vectors are first mapped to 64 dimensions by a random orthogonal projection and normalized per
block, so that one cap height works for any dimension and distribution. The height is lowered for
vectors that would pass fewer than `MIN_FILTERS`. Two vectors with cosine similarity 0.98 then
share a filter of a given code with 95% probability.
"""

import numpy as np

from scenevault.llm.texts import concat_ranges

N_BLOCKS = 4
BLOCK_SIZE = 16
WORDS_PER_BLOCK = 256
N_FILTERS = WORDS_PER_BLOCK**N_BLOCKS
CAP_HEIGHT = 0.69
MIN_FILTERS = 12
ROUNDING_TOLERANCE = 1e-9


class ProductCode:
    """Random product code determined by `dimension` and `seed`, so it is identical across tasks."""

    def __init__(self, dimension: int, seed: int) -> None:
        rng = np.random.default_rng([dimension, seed])
        n_dims = N_BLOCKS * BLOCK_SIZE
        self.rotation = np.linalg.qr(
            rng.normal(size=(max(dimension, n_dims), n_dims))
        ).Q[:dimension]
        self.words = _l2_normalize(
            rng.normal(size=(N_BLOCKS, WORDS_PER_BLOCK, BLOCK_SIZE))
        )

    def block_scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return contributions to a filter's inner product, indexed by (block, vector, codeword)."""
        blocks = _l2_normalize(
            (vectors @ self.rotation).reshape(-1, N_BLOCKS, BLOCK_SIZE)
        )
        return blocks.transpose(1, 0, 2) @ self.words.transpose(0, 2, 1) / N_BLOCKS

    def filters(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row index and a filter id for every filter that a vector passes."""
        return list_decode(self.block_scores(vectors), CAP_HEIGHT, MIN_FILTERS)


def list_decode(
    scores: np.ndarray, cap_height: float, min_filters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate combinations of one codeword per block whose total reaches a vector's cap height.

    A prefix is pruned if it cannot reach the height even with the best codewords of the remaining
    blocks, so every expanded prefix produces a result.
    """
    _, n_vectors, n_codewords = scores.shape
    codewords = np.argsort(-scores, axis=2)
    sorted_scores = np.take_along_axis(scores, codewords, axis=2)
    heights = np.minimum(cap_height, _nth_best_total(sorted_scores, min_filters))

    rows = np.arange(n_vectors)
    filter_ids = np.zeros(n_vectors, np.int64)
    slack = sorted_scores[:, :, 0].sum(axis=0) - heights + ROUNDING_TOLERANCE
    for block_codewords, block_scores in zip(codewords, sorted_scores, strict=True):
        score_gaps = block_scores[:, :1] - block_scores
        n_feasible = _count_at_most(score_gaps, rows, slack)
        ranks = concat_ranges(np.zeros_like(rows), n_feasible)
        rows, filter_ids, slack = (
            np.repeat(array, n_feasible) for array in (rows, filter_ids, slack)
        )
        filter_ids = filter_ids * n_codewords + block_codewords[rows, ranks]
        slack = slack - score_gaps[rows, ranks]
    return rows, filter_ids


def _nth_best_total(sorted_scores: np.ndarray, n: int) -> np.ndarray:
    totals = sorted_scores[0, :, :n]
    for block in sorted_scores[1:, :, :n]:
        sums = (totals[:, :, None] + block[:, None, :]).reshape(len(totals), -1)
        totals = np.sort(sums, axis=1)[:, -n:]
    return totals.min(axis=1)


def _count_at_most(
    sorted_values: np.ndarray, rows: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    counts = np.zeros(len(rows), np.intp)
    active = np.arange(len(rows))
    for column in sorted_values.T:
        active = active[column[rows[active]] <= limits[active]]
        if not len(active):
            break
        counts[active] += 1
    return counts


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
