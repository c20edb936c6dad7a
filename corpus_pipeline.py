"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes the Spark session, the previous stage's output, and the corpus directory holding
its training or reference data. The four filter stages only drop rows and preserve all input
columns, regardless of name. Each text is evaluated in full, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from scenevault.llm import plans
from scenevault.llm.corpus import Corpus
from scenevault.llm.decontamination import drop_contaminated
from scenevault.llm.language import filter_by_language
from scenevault.llm.simhash import drop_near_duplicates
from scenevault.llm.toxicity import drop_toxic
from scenevault.operators.frames import ensure_parallelism
from scenevault.session import scratch_folder
from scenevault.sources import storage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5. Keeps null, empty and duplicate texts."""
    return drop_toxic(docs, plans.train_toxicity_model(Corpus(spark, sf_dir)))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as a single corpus language with probability above 0.5.

    Texts with no letters, including null and empty texts, are dropped. The input `lang` column
    is ignored and may be null. Duplicates are kept.
    """
    return filter_by_language(docs, plans.train_language_model(Corpus(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each connected component of SimHash near-duplicates.

    Exact duplicates share a component, as do all texts with no words. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_length=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Keeps null and empty texts."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row, with checksums of the ids and decoded text. Nulls have no ids."""
    return plans.encode_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared scratch directory."""
    docs = ensure_parallelism(Corpus(spark, sf_dir).documents)
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        output_path = storage.join(scratch_dir, name)
        stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
