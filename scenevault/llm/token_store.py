"""ORC storage for token ids, sorted by ascending document id.

    tokens/   one row per document: doc_id, shard, offset, n_tokens, token_ids
    shards/   one row per file of `tokens`: shard, first_token, n_tokens, n_documents

ORC run-length encodes every integer column, in stripes that Spark reads in parallel. Each stripe
has a row index with min/max statistics and a Bloom filter on `doc_id` for every
`ROW_INDEX_STRIDE` rows, so a filter on `doc_id` can skip files, stripes and row groups using
their metadata. `shards` is written last, so its presence marks the store as complete.
"""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from scenevault.llm.fragments import (
    TOKEN_ID_DTYPE,
    SLICE_BYTES,
    iter_id_arrays,
    unpack_ids,
)
from scenevault.llm.library_tokenizer import LibraryTokenizer
from scenevault.llm.runtime import configure_session, share
from scenevault.llm.texts import TextBatch, sanitize_text
from scenevault.operators.frames import aggregate_by
from scenevault.operators.joins import size_checked_join
from scenevault.sources import storage

TOKENS_SCHEMA = (
    "doc_id long, shard long, offset long, n_tokens long, token_ids array<int>"
)
SHARDS_SCHEMA = "shard long, first_token long, n_tokens long, n_documents long"
STRIPE_BYTES = 16 << 20
ROW_INDEX_STRIDE = 1_000
BLOOM_FALSE_POSITIVE_RATE = 0.01

# Each row holds a whole document, so use far smaller batches than the default of thousands of rows.
ROWS_PER_BATCH = 256
ORC_BATCH_SIZE_CONFIGS = (
    "spark.sql.orc.columnarReaderBatchSize",
    "spark.sql.orc.columnarWriterBatchSize",
)


class TokenStore:
    """Token store rooted at `folder`, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self.tokens_folder = storage.join(folder, "tokens")
        self.shards_folder = storage.join(folder, "shards")
        for config_key in ORC_BATCH_SIZE_CONFIGS:
            if spark.conf.get(config_key, None) is None:
                spark.conf.set(config_key, ROWS_PER_BATCH)

    def write(
        self,
        documents: DataFrame,
        tokenizer: LibraryTokenizer,
        eos_token_id: int,
        stripe_bytes: int = STRIPE_BYTES,
    ) -> None:
        """Tokenize each `doc_id, text` row in full, append `eos_token_id`, and write a new store.

        Null or empty text produces only the EOS token. All rows are stored, including duplicates.
        Null ids sort first, and ties are broken by a hash of the text. Other columns are ignored,
        and empty input creates an empty store. Fails if the store already exists.
        """
        broadcast_tokenizer = share(self.spark, tokenizer)
        eos_token = pa.scalar(
            np.array(eos_token_id, TOKEN_ID_DTYPE).tobytes(), pa.large_binary()
        )
        empty_separator = pa.scalar(b"", pa.large_binary())

        def tokenize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard = TaskContext.get().partitionId()
            tokens_written = 0
            for batch in batches:
                encoded_slices = map(
                    broadcast_tokenizer.value.encode,
                    TextBatch.of(batch["text"]).slices(SLICE_BYTES),
                )
                token_ids = unpack_ids(
                    pc.binary_join_element_wise(
                        pa.concat_arrays(encoded_slices), eos_token, empty_separator
                    )
                )
                offsets = tokens_written + token_ids.offsets.to_numpy().astype(np.int64)
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(token_ids), shard),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": token_ids,
                    }
                )

        # Sort before tokenizing, because texts are smaller than their token ids.
        sort_keys = (col("doc_id"), xxhash64("text"))
        texts = documents.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        options = {
            "compression": "zstd",
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": ROWS_PER_BATCH,
            "orc.create.index": True,
            "orc.row.index.stride": ROW_INDEX_STRIDE,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": BLOOM_FALSE_POSITIVE_RATE,
        }
        sorted_texts.mapInArrow(tokenize_partition, TOKENS_SCHEMA).write.options(
            **options
        ).orc(self.tokens_folder)

        shard_sizes = aggregate_by(
            self._tokens(), ["shard"], n_tokens="sum(n_tokens)", n_documents="count(*)"
        )
        shard_sizes.selectExpr(
            "shard",
            "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS first_token",
            "n_tokens",
            "n_documents",
        ).write.orc(self.shards_folder)

    def read(self) -> DataFrame:
        """Return `doc_id, start, n_tokens, token_ids`, where `start` is the global token offset."""
        shards = self.spark.read.schema(SHARDS_SCHEMA).orc(self.shards_folder)
        joined = size_checked_join(
            self._tokens(), shards.select("shard", "first_token"), ["shard"]
        )
        return joined.selectExpr(
            "doc_id", "first_token + offset AS start", "n_tokens", "token_ids"
        )

    def look_up(self, doc_ids: Sequence[int]) -> DataFrame:
        """Read documents by id, using predicate pushdown to skip row groups that cannot match."""
        return self.read().filter(col("doc_id").isin(list(doc_ids)))

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(TOKENS_SCHEMA).orc(self.tokens_folder)


def ids_crc32(token_ids: Column | str) -> Column:
    """Compute the CRC-32 of each token id array, encoded as little-endian uint32 values."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        return pa.array(map(zlib.crc32, iter_id_arrays(id_lists)), pa.int64())

    return arrow_udf(compute_checksums, "long")(token_ids)
