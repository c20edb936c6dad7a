"""Word shingle hashing for near-duplicate signatures."""

from itertools import repeat

import numpy as np
import xxhash

from scenevault.llm.texts import TextBatch, concat_ranges

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SEED = 42
HASHES_PER_STEP = 1 << 16


def shingle_hashes(
    texts: TextBatch, shingle_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle in order, including duplicates, and counts per text.

    A shingle is `shingle_length` consecutive words, ASCII-lowercased and joined by spaces. A
    shorter text produces one shingle, and a text with no words produces none.
    """
    words = texts.words(WORD_CHARACTER)
    word_batch = TextBatch.of(texts.strings(words))
    normalized_bytes = (
        np.insert(word_batch.data, word_batch.bounds[1:], ord(" ")).tobytes().lower()
    )
    word_starts = word_batch.bounds + np.arange(len(word_batch.bounds))

    n_words = np.diff(words.bounds)
    shingle_counts = np.maximum(n_words - shingle_length + 1, n_words > 0)
    first_word_indices = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = word_starts[first_word_indices]
    ends = (
        word_starts[
            first_word_indices
            + np.repeat(np.minimum(n_words, shingle_length), shingle_counts)
        ]
        - 1
    )

    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), HASHES_PER_STEP):
        chunk = slice(chunk_start, chunk_start + HASHES_PER_STEP)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist(), strict=True)
        shingles = [normalized_bytes[start:end] for start, end in spans]
        hashes[chunk] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
    return hashes, shingle_counts
