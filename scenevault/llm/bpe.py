"""Byte-level BPE encoding and decoding of a text column, using a merge ranks file.

Texts are pre-tokenized with `SPLIT_PATTERN`, and each match is encoded by a `MergeTree`. Token ids
match the output of tiktoken without special tokens. None of these operators shuffle.

Null text is treated as an empty string and produces no ids; null ids decode to empty bytes. Rows
are processed independently, so null `doc_id`s and duplicate rows pass through, and empty input
produces empty output. Other columns are ignored.
"""

import base64
import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from scenevault.llm.fragments import (
    TOKEN_ID_DTYPE,
    SLICE_BYTES,
    SPLIT_PATTERN,
    FragmentCache,
    iter_id_arrays,
    unpack_ids,
)
from scenevault.llm.merge_tree import MergeTree
from scenevault.llm.runtime import share
from scenevault.llm.texts import TextBatch, map_texts, to_struct_array

IDS_PER_LEAF = 4096


class BytePairCodec:
    """BPE codec loaded from a vocabulary file with one base64 token and its rank per line."""

    def __init__(self, path: str | Path) -> None:
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a token for some byte")
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        self.packed = {
            token: rank.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
            for token, rank in ranks.items()
        }
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.tree = MergeTree(ranks)
        self.cache = FragmentCache()

    def encode(self, texts: TextBatch) -> pa.ListArray:
        return unpack_ids(
            self.cache.encode(
                texts, lambda misses: list(map(self._encode_fragment, misses))
            )
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        return pa.array(
            [self._concatenate(ids) for ids in iter_id_arrays(token_ids)], pa.binary()
        )

    def _encode_fragment(self, fragment: bytes) -> bytes:
        tokens = []
        for piece in map(str.encode, self.pattern.findall(fragment.decode())):
            tokens += (piece,) if piece in self.packed else self.tree.encode(piece)
        return b"".join(map(self.packed.__getitem__, tokens))

    def _concatenate(self, ids: np.ndarray) -> bytes:
        if len(ids) > IDS_PER_LEAF:
            mid = len(ids) // 2
            return self._concatenate(ids[:mid]) + self._concatenate(ids[mid:])
        tokens = self.tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()


def encode_texts(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize `doc_id, text` rows into `doc_id, token_ids`."""
    shared_codec = share(documents.sparkSession, codec)
    ids = map_texts(
        "text",
        lambda texts: shared_codec.value.encode(texts),
        "array<int>",
        SLICE_BYTES,
    )
    return documents.select("doc_id", ids.alias("token_ids"))


def decode_ids(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `doc_id, token_ids` rows into `doc_id, decoded`. An unknown id raises an error.

    `decoded` is binary because a token sequence may end in the middle of a character.
    """
    shared_codec = share(encoded.sparkSession, codec)

    def decode(token_ids: pa.Array) -> pa.Array:
        return shared_codec.value.decode(token_ids)

    return encoded.select(
        "doc_id", arrow_udf(decode, "binary")("token_ids").alias("decoded")
    )


def round_trip(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode in a single pass, returning `doc_id, token_ids, ids_sha256, decoded`.

    `ids_sha256` is the hash of the ids in the training shard format: little-endian unsigned
    32-bit integers.
    """
    shared_codec = share(documents.sparkSession, codec)

    def encode_and_decode(texts: TextBatch) -> pa.Array:
        ids = shared_codec.value.encode(texts)
        hashes = pa.array(
            [hashlib.sha256(row).hexdigest() for row in iter_id_arrays(ids)]
        )
        return to_struct_array(
            token_ids=ids, ids_sha256=hashes, decoded=shared_codec.value.decode(ids)
        )

    schema = "token_ids array<int>, ids_sha256 string, decoded binary"
    result = map_texts("text", encode_and_decode, schema, SLICE_BYTES)
    return documents.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )
