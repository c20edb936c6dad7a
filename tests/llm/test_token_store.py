import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from scenevault.llm import plans
from scenevault.llm.corpus import Corpus
from scenevault.llm.fragments import FragmentCache, unpack_ids, resolve_vocabulary_path
from scenevault.llm.library_tokenizer import LibraryTokenizer
from scenevault.llm.texts import TextBatch
from scenevault.llm.token_store import ROW_INDEX_STRIDE, TokenStore
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)

END = 2
N_STRIPED = 20_000


def make_reference_encoder(vocabulary_name):
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(vocabulary_name))
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def encode_texts(tokenizer, texts):
    return unpack_ids(
        tokenizer.encode(TextBatch.of(pa.array(texts, pa.string())))
    ).tolist()


@pytest.fixture(scope="module")
def expected_ids():
    return make_reference_encoder(plans.LIBRARY_VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer():
    return plans.load_library_tokenizer()


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory):
    """Return a token store with even doc IDs spanning multiple ORC stripes, and its directory."""
    store_dir = tmp_path_factory.mktemp("striped")
    store = TokenStore(spark, str(store_dir))
    docs_df = documents(
        spark, [(2 * i, generate_text(i, 12)) for i in range(N_STRIPED)]
    )
    store.write(docs_df, plans.load_library_tokenizer(), END, stripe_bytes=1 << 18)
    return store, store_dir


@settings(deadline=None)
@given(
    st.lists(st.text(" \n\t\r\xa0\x85\x1caZé1'st.,-日🙂"), max_size=5)
    | st.lists(st.text())
)
def test_fragment_encoding_matches_full_text_encoding(tokenizer, expected_ids, texts):
    assert encode_texts(tokenizer, texts) == list(map(expected_ids, texts))


def test_cache_eviction_does_not_change_results(expected_ids):
    tokenizer = plans.load_library_tokenizer()
    tokenizer.cache = FragmentCache(max_bytes=20_000)
    for seed in range(5):
        assert encode_texts(tokenizer, [generate_text(seed, 400)]) == [
            expected_ids(generate_text(seed, 400))
        ]
        assert 0 < tokenizer.cache.n_bytes <= 20_000


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocabulary_name = "word_bpe_49k.json"
    texts = EDGE_CASE_TEXTS[1:]
    expected = list(map(make_reference_encoder(vocabulary_name), texts))
    assert (
        encode_texts(LibraryTokenizer(resolve_vocabulary_path(vocabulary_name)), texts)
        == expected
    )


@pytest.mark.usefixtures("many_tasks")
def test_edge_case_rows_round_trip_sorted_across_files(spark, tmp_path, expected_ids):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, reversed(make_edge_case_rows())),
        plans.load_library_tokenizer(),
        END,
    )
    rows = store.read().orderBy("start").collect()
    assert to_sorted_tuples(
        (row.doc_id, row.token_ids) for row in rows
    ) == to_sorted_tuples(
        (doc_id, [*expected_ids(text), END]) for doc_id, text in make_edge_case_rows()
    )
    token_counts = [len(row.token_ids) for row in rows]
    assert [row.n_tokens for row in rows] == token_counts
    assert [row.start for row in rows] == [0, *accumulate(token_counts[:-1])]
    files = sorted((tmp_path / "tokens").glob("*.orc"))
    stored_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1
    assert (
        stored_ids
        == [row.doc_id for row in rows]
        == [None, None, *sorted(stored_ids[2:])]
    )


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), plans.load_library_tokenizer(), END)
    assert store.read().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, [(1, "a")]), plans.load_library_tokenizer(), END)


def test_stripes_have_run_length_encoding_row_indexes_and_bloom_filters(spark, striped):
    file = min((striped[1] / "tokens").glob("*.orc"))
    apache = spark.sparkContext._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(apache.hadoop.conf.Configuration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(file)), options)
    assert len(reader.getStripes()) > 1
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert [encoding.getKind().name() for encoding in footer.getColumnsList()][1:] == [
        "DIRECT_V2"
    ] * 6


def test_stripes_within_a_file_are_read_in_parallel(spark, striped):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    partition_ids_df = (
        TokenStore(session, str(striped[1]))
        .read()
        .selectExpr("spark_partition_id() AS task")
    )
    partition_counts = partition_ids_df.groupBy("task").count().collect()
    assert len(partition_counts) > len(list((striped[1] / "tokens").glob("*.orc")))
    assert sum(row["count"] for row in partition_counts) == N_STRIPED


@pytest.mark.parametrize(("doc_id", "n_found"), [(4_010, 1), (4_011, 0)])
def test_lookup_prunes_non_matching_row_groups(spark, striped, doc_id, n_found):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    result_df = TokenStore(session, str(striped[1])).look_up([doc_id])
    assert len(result_df.collect()) == n_found
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= n_found * ROW_INDEX_STRIDE


def test_stored_sample_corpus_matches_reference_encoding(
    spark, sample_dir, expected_ids
):
    expected, offset = [], 0
    for row in Corpus(spark, sample_dir).documents.orderBy("doc_id").collect():
        token_ids = np.array([*expected_ids(row.text), END], "<u4")
        expected.append((row.doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert sorted(plans.stored_token_ids(spark, sample_dir).collect()) == expected
