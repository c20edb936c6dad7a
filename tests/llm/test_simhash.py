import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from scenevault.llm import plans, simhash
from scenevault.llm.corpus import Corpus
from scenevault.llm.gray_index import FANOUT, GrayIndex, gray_rank
from scenevault.operators.frames import create_local_dataframe
from tests.llm.brute_force import find_connected_components
from tests.llm.samples import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    hash_array = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hash_array >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def generate_similar_fingerprints(size):
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng, fingerprints = random.Random(size), []
    while len(fingerprints) < size:
        value = (
            rng.choice(fingerprints)
            if fingerprints and rng.random() < 0.9
            else rng.getrandbits(64)
        )
        value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        if value not in fingerprints:
            fingerprints.append(value)
    return fingerprints


def test_neighbours_in_gray_order_differ_in_one_bit():
    gray_codes = np.argsort(gray_rank(np.arange(1024, dtype=np.uint64)))
    assert set(np.bitwise_count(gray_codes[1:] ^ gray_codes[:-1])) == {1}


def test_root_to_leaf_path_stores_each_fingerprint_bit_once():
    index = GrayIndex(np.array(generate_similar_fingerprints(100), np.uint64))
    assert [level.width for level in index.levels] == [
        FANOUT**depth for depth in (4, 3, 2, 1, 0)
    ]
    for position, value in enumerate(index.fingerprints.tolist()):
        path = [
            (masks[position // w], bits[position // w])
            for w, masks, bits in index.levels
        ]
        assert sum(int(mask) for mask, _ in path) == 2**64 - 1
        assert sum(int(bits) for _, bits in path) == value


@pytest.mark.parametrize("size", [0, 1, 2, 5, 64, 1_700])
@pytest.mark.parametrize("max_distance", [0, 3, 7])
def test_index_finds_each_pair_within_max_distance_once(size, max_distance):
    fingerprints = generate_similar_fingerprints(size)
    batches = GrayIndex(np.array(fingerprints, np.uint64)).close_pairs(max_distance)
    actual = [
        sorted(pair) for batch in batches for pair in np.column_stack(batch).tolist()
    ]
    pairs = combinations(sorted(fingerprints), 2)
    assert sorted(actual) == [
        [a, b] for a, b in pairs if (a ^ b).bit_count() <= max_distance
    ]


@pytest.mark.usefixtures("many_tasks")
def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = generate_similar_fingerprints(1_500)
    fingerprints += fingerprints[:1] * 700
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_dataframe(
        spark, enumerate(signed), "doc_id long, fingerprint long"
    )
    result_df = simhash.with_component_id(fingerprints_df, max_bucket_size=40).select(
        "doc_id", "component_id"
    )
    assert sorted(result_df.collect()) == sorted(
        reference_components(dict(enumerate(fingerprints))).items()
    )


@pytest.mark.parametrize("length", [1, 3, 5])
def test_edge_case_fingerprints_match_reference(spark, length):
    actual = (
        documents(spark, make_edge_case_rows())
        .select(simhash.fingerprint("text", length))
        .collect()
    )
    expected = [
        reference_fingerprint(text, length) for _, text in make_edge_case_rows()
    ]
    assert [value % 2**64 for (value,) in actual] == expected


def test_handles_null_and_duplicate_ids(spark):
    text = generate_text(1, 3_000)
    other_text = generate_text(2, 50)
    rows = [
        (7, text),
        (7, text),
        (9, text.upper() + " more"),
        (None, text),
        (9, other_text),
    ]
    rows += [(None, "alone"), (None, "alone"), (3, None), (4, " ")]
    docs_df = documents(spark, rows)
    components_df = simhash.near_duplicates(docs_df).select("doc_id", "component_id")
    assert to_sorted_tuples(components_df.collect()) == to_sorted_tuples(
        [
            (7, 7),
            (7, 7),
            (9, 7),
            (None, 7),
            (9, 9),
            (None, None),
            (None, None),
            (3, 3),
            (4, 3),
        ]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples([(7, text), (9, other_text), (None, "alone"), (3, None)])


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = Corpus(spark, sample_dir).documents.collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in rows}
    component_ids = reference_components(fingerprints)
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert sorted(plans.simhash_groups(spark, sample_dir).collect()) == expected
