"""Predefined pipelines that each apply an operator to a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from scenevault.llm import bpe, decontamination, embedding_dedup, html_text, simhash
from scenevault.llm.corpus import Corpus
from scenevault.llm.fragments import resolve_vocabulary_path
from scenevault.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from scenevault.llm.library_tokenizer import LibraryTokenizer
from scenevault.llm.token_store import TokenStore, ids_crc32
from scenevault.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from scenevault.operators.frames import ensure_parallelism
from scenevault.session import scratch_folder

LIBRARY_VOCABULARY = "byte_bpe_50k.json"
RANKS_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 2

# Documents held out from training to evaluate classifier accuracy.
TOXICITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 <=> 0"
LANGUAGE_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 <=> 2"

# Reference implementation of `benchmark_overlap` in DuckDB SQL.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id, NULL AS item, text FROM documents
    UNION ALL SELECT true, NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT is_item, doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT DISTINCT item, size, array_to_string(words[i : i + size - 1], ' ') AS phrase
    FROM (SELECT item, words, least(len(words), 10) AS size,
                 unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS i
          FROM split WHERE is_item AND len(words) > 0)
), phrases AS (
    SELECT doc_id, size, unnest(list_transform(range(1, len(words) - size + 2), lambda i:
        {'i': i, 'phrase': array_to_string(words[i : i + size - 1], ' ')}), recursive := true)
    FROM split, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(i, i + size)) AS position
          FROM phrases JOIN windows USING (size, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE NOT is_item
"""


def train_toxicity_model(corpus: Corpus) -> ToxicityModel:
    return fit_toxicity(
        corpus.documents, corpus.labels.filter(f"NOT ({TOXICITY_HOLDOUT_FILTER})")
    )


def train_language_model(corpus: Corpus) -> LanguageModel:
    return fit_language_model(
        ensure_parallelism(corpus.documents.filter(f"NOT ({LANGUAGE_HOLDOUT_FILTER})"))
    )


def load_library_tokenizer() -> LibraryTokenizer:
    return LibraryTokenizer(resolve_vocabulary_path(LIBRARY_VOCABULARY))


def load_byte_pair_codec() -> bpe.BytePairCodec:
    return bpe.BytePairCodec(resolve_vocabulary_path(RANKS_VOCABULARY))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels and return each document's toxicity score and passages."""
    corpus = Corpus(spark, data_dir)
    return score_toxicity(
        ensure_parallelism(corpus.documents), train_toxicity_model(corpus)
    ).selectExpr(
        "doc_id",
        f"{TOXICITY_HOLDOUT_FILTER} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}) AS predicted",
        "passages",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store and read back offsets, lengths and checksums."""
    store = TokenStore(spark, scratch_folder(spark, "tokens"))
    store.write(
        Corpus(spark, data_dir).documents, load_library_tokenizer(), END_OF_DOCUMENT_ID
    )
    checksum = ids_crc32("token_ids").alias("ids_crc32")
    return store.read().select("doc_id", "start", "n_tokens", checksum)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from each HTML page."""
    return html_text.extract_text(ensure_parallelism(Corpus(spark, data_dir).pages))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate cluster for each document."""
    return simhash.near_duplicates(
        ensure_parallelism(Corpus(spark, data_dir).documents)
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents and predict the language of every document."""
    corpus = Corpus(spark, data_dir)
    return identify_languages(
        ensure_parallelism(corpus.documents), train_language_model(corpus)
    ).selectExpr(
        "doc_id", f"{LANGUAGE_HOLDOUT_FILTER} AS held_out", "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate count and cluster for each embedding."""
    return embedding_dedup.find_near_duplicates(Corpus(spark, data_dir).embeddings)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    corpus = Corpus(spark, data_dir)
    overlap = decontamination.find_contamination(
        ensure_parallelism(corpus.documents), corpus.benchmark
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report checksums of both results."""
    return encode_with_checksums(
        ensure_parallelism(Corpus(spark, data_dir).documents)
    ).drop("token_ids")


def encode_with_checksums(documents: DataFrame) -> DataFrame:
    """Return `doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids` for each document."""
    return bpe.round_trip(documents, load_byte_pair_codec()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
