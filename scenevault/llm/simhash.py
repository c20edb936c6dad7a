"""Near-duplicate document detection using SimHash fingerprints and Gray-order indexes.

Texts are read once and never shuffled. Identical fingerprints are deduplicated into one node
before the search. Nodes are sharded so that every near-duplicate pair shares a shard, and each
shard is searched with a `GrayIndex`. Shards emit a spanning forest instead of all matching pairs.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, create_map, explode, expr, lit, struct

from scenevault.llm.components import assign_component_ids, build_spanning_forest
from scenevault.llm.gray_index import GrayIndex
from scenevault.llm.runtime import configure_session
from scenevault.llm.shingles import shingle_hashes
from scenevault.llm.texts import TextBatch, map_texts
from scenevault.operators.frames import aggregate_by, union_all
from scenevault.operators.joins import size_checked_join

SHINGLE_LENGTH = 3
MAX_DISTANCE = 3
SHARD_SIZE = 2048
MAX_BUCKET_SIZE = 32_768


def near_duplicates(
    documents: DataFrame,
    shingle_length: int = SHINGLE_LENGTH,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for each `doc_id, text` row.

    Fingerprints are signed 64-bit integers that match at a Hamming distance of at most
    `max_distance`. `component_id` is the minimum `doc_id` in the connected component. Text that is
    null or has no words gets fingerprint zero and is matched as usual. Duplicate rows are
    preserved. Rows with null ids are matched too; a component with only null ids gets a null
    `component_id`. Other columns are ignored, and empty input produces an empty result.
    """
    configure_session(documents.sparkSession)
    fingerprints = documents.select(
        "doc_id", fingerprint("text", shingle_length).alias("fingerprint")
    )
    return with_component_id(fingerprints, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_length: int = SHINGLE_LENGTH,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, preserving all columns.

    The row with the minimum `doc_id` is kept. Null ids sort last, and ties are broken by a hash
    of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    configure_session(documents.sparkSession)
    row_key = expr(
        "struct(doc_id IS NULL AS unnamed, doc_id AS id, xxhash64(text) AS content)"
    )
    fingerprints = documents.select(
        row_key.alias("doc_id"),
        fingerprint("text", shingle_length).alias("fingerprint"),
    )
    dedup_status = aggregate_by(
        with_component_id(fingerprints, max_distance),
        ["doc_id"],
        stays="bool_or(doc_id = component_id)",
        repeats="count(*)",
    )
    duplicate_keys = dedup_status.filter("NOT stays OR repeats > 1").checkpoint()

    keyed_rows = documents.select(row_key.alias("doc_id"), struct("*").alias("row"))
    deduplicated = size_checked_join(
        keyed_rows, duplicate_keys.select("doc_id"), ["doc_id"], "left_anti"
    )
    retained_duplicate_keys = duplicate_keys.filter("stays").select("doc_id")
    if not retained_duplicate_keys.isEmpty():
        exact_duplicates = size_checked_join(
            keyed_rows, retained_duplicate_keys, ["doc_id"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["doc_id"])
        )
    return deduplicated.select("row.*")


def fingerprint(text: Column | str, shingle_length: int = SHINGLE_LENGTH) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingle hashes."""
    if shingle_length < 1:
        raise ValueError("a shingle has at least one word")
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)

    def compute_simhash(texts: TextBatch) -> pa.Array:
        hashes, shingle_counts = shingle_hashes(texts, shingle_length)
        histogram_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
        bit_counts = [
            np.bincount(
                histogram_offsets + byte_values, minlength=len(texts) * 256
            ).reshape(-1, 256)
            @ byte_to_bits
            for byte_values in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
        return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))

    return map_texts(text, compute_simhash, "long")


def with_component_id(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add `component_id` to `doc_id, fingerprint` rows."""
    if max_distance < 0 or 2**max_distance > max_bucket_size:
        raise ValueError("max_distance must lie between 0 and log2(max_bucket_size)")
    fingerprints = fingerprints.withColumnRenamed("fingerprint", "node").checkpoint()
    nodes = aggregate_by(
        fingerprints, ["node"], first_id="min(doc_id)", n_rows="count(*)"
    ).checkpoint()
    near_matches = assign_component_ids(
        nodes, _find_edges(nodes, max_distance, max_bucket_size)
    )
    exact_matches = nodes.filter("n_rows > 1").selectExpr(
        "node", "first_id AS component_id"
    )
    components = aggregate_by(
        near_matches.union(exact_matches), ["node"], component_id="min(component_id)"
    )
    return size_checked_join(fingerprints, components, ["node"], "left").selectExpr(
        "doc_id",
        "node AS fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
    )


def _find_edges(nodes: DataFrame, max_distance: int, max_bucket_size: int) -> DataFrame:
    """Group whole buckets into shards and search each shard for edges with its own index."""

    def search_shard(shard: pa.Table) -> pa.Table:
        index = GrayIndex(np.unique(shard["node"].to_numpy()).view(np.uint64))
        pairs = index.close_pairs(max_distance)
        a, b = build_spanning_forest(
            (left.view(np.int64), right.view(np.int64)) for left, right in pairs
        )
        return pa.table({"a": a, "b": b})

    assignments, n_assignments = _assign_buckets(nodes, max_distance, max_bucket_size)
    shard_sql = (
        f"pmod(xxhash64(mask, bits), {n_assignments // SHARD_SIZE + 1}) AS shard"
    )
    return (
        assignments.selectExpr(shard_sql, "node")
        .groupBy("shard")
        .applyInArrow(search_shard, "a long, b long")
    )


def _assign_buckets(
    nodes: DataFrame, max_distance: int, max_bucket_size: int
) -> tuple[DataFrame, int]:
    """Assign nodes to size-limited buckets and return the assignments and their count.

    A bucket holds nodes with the same `bits` under a `mask`, and every matching pair shares at
    least one bucket. If the remaining bits are split into `max_distance + 1` blocks, a matching
    pair must agree on a whole block. A bucket can therefore be replaced by one set of sub-buckets
    per block without losing any pair. Splitting repeats until no bucket is oversized.
    """
    n_blocks = max_distance + 1
    to_split, masks = nodes.selectExpr("node", "0L AS mask"), [0]
    finalized = []
    n_assignments = nodes.count() * n_blocks
    while True:
        refined_masks = create_map(
            *chain.from_iterable(
                (_signed_long_literal(mask), _refine_masks(mask, n_blocks))
                for mask in masks
            )
        )
        assignments = to_split.select(
            "node", explode(refined_masks[col("mask")]).alias("mask")
        )
        assignments = assignments.selectExpr("*", "node & mask AS bits")
        bucket_sizes = aggregate_by(assignments, ["mask", "bits"], size="count(*)")
        oversized_buckets = bucket_sizes.filter(f"size > {max_bucket_size}")
        masks, n_to_split = oversized_buckets.selectExpr(
            "collect_set(mask)", "sum(size)"
        ).first()
        if not masks:
            return union_all([*finalized, assignments]), n_assignments
        flagged = size_checked_join(
            assignments, oversized_buckets, ["mask", "bits"], "left"
        )
        finalized.append(flagged.filter("size IS NULL").drop("size"))
        to_split = (
            flagged.filter("size IS NOT NULL").select("node", "mask").checkpoint()
        )
        n_assignments += n_to_split * max_distance


def _refine_masks(mask: int, n_blocks: int) -> Column:
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return array(
        *(
            _signed_long_literal(mask | sum(free_bits[block::n_blocks]))
            for block in range(n_blocks)
        )
    )


def _signed_long_literal(bits: int) -> Column:
    return lit((bits + 2**63) % 2**64 - 2**63).cast("long")
