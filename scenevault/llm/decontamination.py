"""Detect benchmark contamination in documents with Wu-Manber search over word n-grams.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
is `ngram_size` consecutive words of a benchmark item; a shorter item with at least one word forms
a single n-gram. A document word is contaminated if it is part of a matching n-gram.

The benchmark is indexed in shards of at most `shard_bytes` of text (or one oversized item), and
only one shard is broadcast at a time. Each shard requires one scan of the documents, and document
text is never shuffled. An index uses about six times the memory of its text.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, size, xxhash64

from scenevault.llm.runtime import share
from scenevault.llm.texts import (
    TextBatch,
    map_texts,
    concat_ranges,
    sanitize_text,
    to_struct_array,
)
from scenevault.llm.wu_manber import PatternSet
from scenevault.operators.frames import aggregate_by

WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
NGRAM_SIZE = 10
MAX_NGRAM_SIZE = 127
SHARD_BYTES = 16 << 20
SLICE_BYTES = 4 << 20
MATCH_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, items array<string>"
)

# Sort the spans and merge any that are adjacent or overlapping.
MERGE_SPANS_SQL = """
    aggregate(array_sort(spans), slice(spans, 1, 0), (done, span) ->
        IF(span.start <= try_element_at(done, -1).end,
           array_append(slice(done, 1, size(done) - 1), named_struct(
               'start', element_at(done, -1).start,
               'end', greatest(element_at(done, -1).end, span.end))),
           array_append(done, span)))"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return `doc_id, n_words, n_hit, spans, items` for each input row of `doc_id, text`.

    `spans` holds the zero-based, half-open ranges of contaminated words. `items` holds the
    distinct `item_id`s of the `benchmark` rows with a matching n-gram, sorted as strings.

    Null text is treated as empty in both tables. An item with a null id still matches but is not
    listed. Duplicate items count once; duplicate documents and null document ids are preserved.
    An empty benchmark produces no matches. Other columns are ignored.
    """

    def union_shard_matches(acc_df: DataFrame | None, match: Column) -> DataFrame:
        matches_df = documents.select(
            "doc_id",
            xxhash64("text").alias("content"),
            lit(int(acc_df is None)).alias("repeats"),
            inline(F.array(match)),
        )
        return (
            matches_df
            if acc_df is None
            else acc_df.union(matches_df.filter("size(spans) > 0"))
        )

    per_document_df = aggregate_by(
        _fold_shards(benchmark, ngram_size, shard_bytes, union_shard_matches, None),
        ["doc_id", "content", "n_words"],
        repeats="int(sum(repeats))",
        n_parts="size(collect_set(spans))",
        spans="flatten(collect_set(spans))",
        items="array_sort(array_distinct(flatten(collect_set(items))))",
    )
    return per_document_df.selectExpr(
        "doc_id",
        "n_words",
        f"IF(n_parts = 1, spans, {MERGE_SPANS_SQL}) AS spans",
        "items",
        "explode(array_repeat(true, repeats))",
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit",
        "spans",
        "items",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows for which `find_contamination` reports a match, preserving all columns."""

    def drop_shard_matches(clean_df: DataFrame, match: Column) -> DataFrame:
        return clean_df.filter(size(match["spans"]) == 0)

    return _fold_shards(
        benchmark, ngram_size, shard_bytes, drop_shard_matches, documents
    )


class BenchmarkIndex:
    """N-gram index of benchmark items. One `PatternSet` per length keeps Wu-Manber shifts long."""

    def __init__(
        self, items: Sequence[tuple[str | None, str]], ngram_size: int
    ) -> None:
        self.item_ids = [item_id for item_id, _ in items]
        words, self.bounds = _tokenize_words(
            TextBatch.of(pa.array([text for _, text in items], pa.string()))
        )
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy().view(np.uint32)
        n_words = np.diff(self.bounds)
        lengths = np.minimum(n_words, ngram_size)
        self.pattern_sets = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_mask = lengths == length
            starts = concat_ranges(
                self.bounds[:-1][item_mask], n_words[item_mask] - length + 1
            )
            self.pattern_sets.append(PatternSet(word_ids, starts, length))

    def match(self, texts: TextBatch) -> pa.Array:
        words, bounds = _tokenize_words(texts)
        vocab_indices = pc.index_in(words, self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        word_ids = vocab_indices.to_numpy().view(np.uint32)
        is_matched = np.zeros(len(word_ids), np.bool_)
        items_by_row = defaultdict(set)
        for pattern_set in self.pattern_sets:
            starts, patterns = pattern_set.find(word_ids)
            rows = np.searchsorted(bounds, starts, "right") - 1
            within_document = starts + pattern_set.length <= bounds[rows + 1]
            starts, patterns, rows = (
                array[within_document] for array in (starts, patterns, rows)
            )
            for offset in range(pattern_set.length):
                is_matched[starts + offset] = True
            for row, row_patterns in _group_by_key(rows, patterns):
                source_offsets = pattern_set.origins(np.unique(row_patterns))
                item_indices = np.unique(
                    np.searchsorted(self.bounds, source_offsets, "right") - 1
                )
                items_by_row[row].update(self.item_ids[i] for i in item_indices)

        spans = [()] * len(texts)
        item_ids = [()] * len(texts)
        for row, matched_ids in items_by_row.items():
            span_edges = np.diff(
                is_matched[bounds[row] : bounds[row + 1]], prepend=False, append=False
            )
            spans[row] = list(
                map(tuple, np.flatnonzero(span_edges).reshape(-1, 2).tolist())
            )
            item_ids[row] = sorted(matched_ids - {None})
        return to_struct_array(
            n_words=np.diff(bounds),
            spans=pa.array(
                spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            ),
            items=pa.array(item_ids, pa.list_(pa.string())),
        )


def _fold_shards(
    benchmark: DataFrame,
    ngram_size: int,
    shard_bytes: int,
    fold_fn: Callable[[DataFrame | None, Column], DataFrame],
    acc_df: DataFrame | None,
) -> DataFrame:
    """Fold each shard's `text` matches with `fold_fn`, checkpointing before the next broadcast."""
    if not 1 <= ngram_size <= MAX_NGRAM_SIZE:
        raise ValueError(f"a window has 1 to {MAX_NGRAM_SIZE} words")
    for shard, next_shard in pairwise(
        chain(_iter_shards(benchmark, shard_bytes), [None])
    ):
        index = share(benchmark.sparkSession, BenchmarkIndex(shard, ngram_size))
        match = map_texts(
            "text",
            lambda texts, bc=index: bc.value.match(texts),
            MATCH_SCHEMA,
            SLICE_BYTES,
        )
        acc_df = fold_fn(acc_df, match)
        if next_shard is not None:
            acc_df = acc_df.checkpoint()
            index.unpersist()
    return acc_df


def _iter_shards(benchmark: DataFrame, shard_bytes: int) -> Iterator[list[Row]]:
    items_df = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    shard, total_bytes = [], 0
    for item in items_df.toLocalIterator():
        item_bytes = len(f"{item.item_id}{item.text}".encode())
        if shard and total_bytes + item_bytes > shard_bytes:
            yield shard
            shard, total_bytes = [], 0
        shard.append(item)
        total_bytes += item_bytes
    yield shard


def _tokenize_words(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    lowercased = texts.ascii_lower()
    words = lowercased.words(WORD_CHARACTER)
    return lowercased.strings(words), words.bounds


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys)
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    return zip(
        unique_keys.tolist(), np.split(values[order], group_starts)[1:], strict=True
    )
