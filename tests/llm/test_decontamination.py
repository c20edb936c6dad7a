import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scenevault.llm import plans
from scenevault.llm.decontamination import (
    SHARD_BYTES,
    drop_contaminated,
    find_contamination,
)
from scenevault.llm.wu_manber import PatternSet
from scenevault.operators.frames import create_local_dataframe
from tests.compare import assert_tables_equal, run_sql
from tests.llm.samples import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic benchmark items. The first two overlap.
NUMBERED_WORDS = [f"w{number}" for number in range(40)]
BENCHMARK_ITEMS = [
    (2, " ".join(NUMBERED_WORDS[:25])),
    (10, " ".join(NUMBERED_WORDS[12:])),
    (3, "Two, WORDS!"),
    (3, "Two, WORDS!"),
    (4, "Ünï"),
    (None, "without an id"),
    (5, None),
    (6, "?!"),
]
CONTAMINATED_DOCS = [
    (100, f"{generate_text(1, 50_000)} {' '.join(NUMBERED_WORDS).upper()}"),
    (101, f"{'-'.join(NUMBERED_WORDS[:10])} gap {' '.join(NUMBERED_WORDS[13:24])} gap"),
    (102, " ".join(NUMBERED_WORDS[:9])),
    (103, " ".join(NUMBERED_WORDS[9:18]) + " two"),
    (104, "words ünï"),
]


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination_report(doc_id, text):
    words = split(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split(item)) for item_id, item in BENCHMARK_ITEMS if split(item)
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    runs = [
        list(run)
        for is_match, run in groupby(range(len(words)), matched_positions.__contains__)
        if is_match
    ]
    spans = [(run[0], run[-1] + 1) for run in runs]
    return (
        doc_id,
        len(words),
        len(matched_positions),
        spans,
        sorted(map(str, item_ids - {None})),
    )


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_dataframe(spark, items, "item_id long, text string")
    )


@given(
    st.integers(1, 12), st.integers(2, 5), st.integers(0, 900), st.integers(0, 2**32)
)
def test_pattern_search_finds_all_occurrences(length, n_symbols, n_words, seed):
    rng = np.random.default_rng(seed)
    source = rng.integers(n_symbols, size=30, dtype=np.uint32)
    words = rng.integers(n_symbols, size=n_words, dtype=np.uint32)
    words = np.insert(words, min(250, n_words), source[: seed % 30])
    patterns = PatternSet(source, np.arange(31 - length), length)
    starts, pattern_ids = patterns.find(words)
    matches = [
        (start, source_offset)
        for start, pattern_id in zip(starts, pattern_ids, strict=True)
        for source_offset in patterns.origins(np.array([pattern_id]))
    ]
    text_words = words.tolist()
    source_words = source.tolist()
    assert sorted(matches) == [
        (start, source_offset)
        for start in range(len(text_words))
        for source_offset in range(31 - length)
        if text_words[start : start + length]
        == source_words[source_offset : source_offset + length]
    ]


def test_shift_table_skips_most_positions_in_unrelated_text():
    source, words = np.random.default_rng(0).integers(
        5_000, size=(2, 20_000), dtype=np.uint32
    )
    assert len(PatternSet(source, np.arange(2_000), 10).stops(words)) < len(words) / 100


@pytest.mark.parametrize(
    "shard_bytes", [SHARD_BYTES, 120], ids=["one shard", "several shards"]
)
def test_edge_case_and_contaminated_rows_match_brute_force(spark, shard_bytes):
    rows = make_edge_case_rows() + CONTAMINATED_DOCS + CONTAMINATED_DOCS[1:2]
    docs_df = documents(spark, rows).coalesce(2)
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS)
    expected = [reference_contamination_report(*row) for row in rows]
    actual = find_contamination(
        docs_df, benchmark_df, shard_bytes=shard_bytes
    ).collect()
    assert to_sorted_tuples(
        (*row[:3], list(map(tuple, row.spans)), row["items"]) for row in actual
    ) == to_sorted_tuples(expected)

    clean_df = drop_contaminated(docs_df, benchmark_df, shard_bytes=shard_bytes)
    expected_clean = [
        row for row, report in zip(rows, expected, strict=True) if not report[2]
    ]
    assert clean_df.columns == docs_df.columns
    assert to_sorted_tuples(
        clean_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected_clean)


def test_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert result_df.collect() == [(1, 2, 0, [], [])]
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    actual = plans.benchmark_overlap(spark, sample_dir).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_tables_equal(actual, run_sql(sample_dir, plans.BENCHMARK_OVERLAP_SQL))
