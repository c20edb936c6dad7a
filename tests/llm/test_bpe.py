import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from scenevault.llm import bpe, plans
from scenevault.llm.corpus import Corpus
from scenevault.llm.fragments import SPLIT_PATTERN
from scenevault.llm.merge_tree import MergeTree
from scenevault.llm.texts import TextBatch
from scenevault.operators.frames import create_local_dataframe
from tests.llm.samples import documents, make_edge_case_rows

AB_BYTES = st.text("ab", max_size=40).map(str.encode)
TEXTS = st.text(" \n\r\xa0\x85\x1cthe1'sé.,日🙂") | st.text(
    st.characters(max_codepoint=0x52F)
)


@pytest.fixture(scope="module")
def codec():
    return plans.load_byte_pair_codec()


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=codec.tree.ranks,
        special_tokens={},
    )


def reference_bpe_encode(ranks, data):
    tokens = [bytes([byte]) for byte in data]
    while merges := ranks.keys() & (pairs := [a + b for a, b in pairwise(tokens)]):
        index = pairs.index(min(merges, key=ranks.get))
        tokens[index : index + 2] = [pairs[index]]
    return tuple(tokens)


@settings(max_examples=500)
@given(st.lists(st.text("ab", min_size=2, max_size=5), unique=True), AB_BYTES, AB_BYTES)
def test_join_matches_encoding_concatenated_bytes_for_any_ranks(words, left, right):
    ranks = {word.encode(): rank for rank, word in enumerate(["a", "b", *words])}
    tree = MergeTree(ranks)
    joined = tree.join(tree.encode(left), tree.encode(right))
    assert (
        joined == tree.encode(left + right) == reference_bpe_encode(ranks, left + right)
    )


def test_join_expands_window_for_cascading_merges():
    tree = MergeTree({b"a": 0, b"aa": 1})
    assert tree.join((b"a",), (b"aa",) * 1_000) == (*[b"aa"] * 1_000, b"a")


@settings(deadline=None)
@given(st.lists(TEXTS))
def test_token_ids_match_tiktoken_and_round_trip(codec, library, texts):
    ids = codec.encode(TextBatch.of(pa.array(texts, pa.string())))
    assert ids.tolist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).tolist() == [text.encode() for text in texts]


def test_edge_case_rows_round_trip(spark, library):
    codec = plans.load_byte_pair_codec()
    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    encoded_df = bpe.encode_texts(documents(spark, make_edge_case_rows()), codec)
    assert encoded_df.collect() == [
        (doc_id, library.encode_ordinary(text)) for doc_id, text in rows
    ]
    decoded_df = bpe.decode_ids(encoded_df, codec)
    assert decoded_df.collect() == [(doc_id, text.encode()) for doc_id, text in rows]
    assert bpe.round_trip(documents(spark, []), codec).count() == 0


def test_handles_null_token_ids_and_invalid_utf8(spark):
    codec = plans.load_byte_pair_codec()
    null_ids_df = create_local_dataframe(
        spark, [(1, None)], "doc_id long, token_ids array<int>"
    )
    assert bpe.decode_ids(null_ids_df, codec).collect() == [(1, b"")]
    # Deliberately corrupted for the test: 0xFF is not valid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert (
        bpe.round_trip(invalid_df, codec).first().decoded
        == "a\N{REPLACEMENT CHARACTER}".encode()
    )


def test_decode_raises_on_unknown_token_id(codec):
    with pytest.raises(IndexError):
        codec.decode(pa.array([[10**6]], pa.list_(pa.int32())))


def test_sample_corpus_checksums_match_tiktoken(spark, sample_dir, library):
    expected = []
    for row in Corpus(spark, sample_dir).documents.collect():
        ids = np.array(library.encode_ordinary(row.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(plans.byte_pair_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
