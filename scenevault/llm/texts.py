"""Utilities for applying NumPy functions to a text column in size-limited batches."""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096


class WordSpans(NamedTuple):
    """Byte ranges of words. The words of text `i` are at indices `bounds[i] : bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBatch:
    """Texts in a contiguous UTF-8 buffer: text `i` is `data[bounds[i] : bounds[i + 1]]`."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        self.data = data
        self.bounds = bounds

    @classmethod
    def of(cls, values: pa.Array) -> Self:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        binary_values = values.cast(pa.large_binary())
        _, offsets, data = binary_values.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(binary_values) + 1, 8 * binary_values.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def slices(self, max_bytes: int = SLICE_BYTES) -> Iterator[Self]:
        """Split the batch at text boundaries. A text longer than `max_bytes` gets its own slice."""
        start = 0
        while start < len(self):
            byte_limit_end = (
                np.searchsorted(self.bounds, self.bounds[start] + max_bytes, "right")
                - 1
            )
            end = min(max(byte_limit_end, start + 1), start + SLICE_ROWS)
            bounds = self.bounds[start : end + 1]
            yield type(self)(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])
            start = end

    def ascii_lower(self) -> Self:
        return type(self)(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def matching(self, character_class: str) -> np.ndarray:
        """Return a mask of the bytes that belong to characters in a regex character class."""
        match_char = regex.compile(character_class).match
        ascii_lookup = bytes(
            bool(match_char(chr(point))) for point in range(128)
        ) + bytes(128)
        mask = np.frombuffer(bytearray(self.data).translate(ascii_lookup), np.bool_)
        non_ascii_indices = np.flatnonzero(self.data >= 0x80)
        if len(non_ascii_indices):
            non_ascii_bytes = self.data[non_ascii_indices]
            in_class = map_code_points(
                code_points(non_ascii_bytes), lambda c: bool(match_char(c)), np.bool_
            )
            mask[non_ascii_indices] = in_class[np.cumsum(non_ascii_bytes >= 0xC0) - 1]
        return mask

    def words(self, character_class: str) -> WordSpans:
        """Return the spans of maximal runs of characters in `character_class`."""
        in_word = np.concatenate([[False], self.matching(character_class), [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return WordSpans(starts, ends, np.searchsorted(starts, self.bounds))

    def between(self, offsets: np.ndarray) -> pa.Array:
        """Return a binary array view of the bytes between consecutive offsets."""
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def strings(self, words: WordSpans) -> pa.Array:
        offsets = np.append(np.column_stack([words.starts, words.ends]), len(self.data))
        return (
            self.between(offsets)
            .take(np.arange(0, len(offsets) - 1, 2))
            .view(pa.large_string())
        )

    def in_characters(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to character offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.data >> 6 == 0b10), byte_offsets
        )


def code_points(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4").astype(
        np.intp
    )


def map_code_points(
    points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through `func`, calling it once per distinct character."""
    counts = np.bincount(points)
    distinct_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_points] = [
        func(chr(point)) for point in distinct_points.tolist()
    ]
    return lookup_table[points]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    text: Column | str,
    func: Callable[[TextBatch], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one value per full text in an Arrow UDF. Only the text column is sent to Python."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for texts in TextBatch.of(batch).slices(slice_bytes)]
        )

    return arrow_udf(process_batch, return_type)(sanitize_text(text))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
