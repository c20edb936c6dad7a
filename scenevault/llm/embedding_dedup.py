"""Find near-duplicate embeddings: list-decode to spherical-cap filters, join on them and verify.

Identical vectors are first deduplicated into one weighted node, which is stored with its filter
ids but without its vector. Vectors are joined back from the input only for nodes that share a
filter with another node. A skewed filter bucket is split into tiles, and each pair of tiles forms
a separate cell, so no task holds an unbounded group. Candidate pairs are materialized only in a
cell's matrix product, and are reduced to per-node counts and a spanning forest. Each pair is
counted exactly once, under the lowest filter id its nodes share.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from scenevault.llm.cap_filters import N_FILTERS, ProductCode
from scenevault.llm.components import assign_component_ids, build_spanning_forest
from scenevault.llm.runtime import configure_session, stored
from scenevault.llm.texts import concat_ranges
from scenevault.operators.frames import aggregate_by, with_columns
from scenevault.operators.joins import counted_join, lookup_join, size_checked_join

MIN_COSINE = 0.98
N_CODES = 3
TILE_SIZE = 512
ROWS_PER_PACK = 2048
VECTORS_PER_STEP = 512

BUCKET = ["label", "dimension", "filter"]
CELL = [*BUCKET, "low_tile", "high_tile"]

# 128-bit hash of the label and vector, used as a join key so results need not carry the vectors.
DIGEST = "struct(xxhash64(0, label, embedding) AS high, xxhash64(1, label, embedding) AS low)"
COMPARABLE = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    n_codes: int = N_CODES,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return `vec_id, n_links, component_id, kept` for each row of `vec_id, embedding, label`.

    Two rows are linked if they have the same label and dimension and their cosine similarity, in
    double precision, is at least `min_cosine`. There are no false positives. Each of the `n_codes`
    codes misses about 5% of pairs at similarity 0.98, and fewer above it, so three codes miss 1 in
    8,000; a lower `min_cosine` needs more codes. `n_links` counts the other directly linked rows,
    `component_id` is the minimum `vec_id` in the connected component, and `kept` is true if that
    is the row's own id.

    A row is never linked if its label is null, or its vector is null, empty, all zeros or has a
    null or non-finite element. Duplicate rows are linked to each other and preserved in the output.
    Rows with a null id can be linked too, and a component with only null ids gets a null
    `component_id`. Other columns are ignored, and empty input produces empty output.
    """
    configure_session(embeddings.sparkSession)
    keyed_df = embeddings.selectExpr(
        "vec_id", "label", "embedding", f"IF({COMPARABLE}, {DIGEST}, NULL) AS digest"
    )
    nodes_df = _build_nodes(keyed_df.filter(COMPARABLE), n_codes)
    verified_df = _verify_candidates(
        _build_candidate_cells(nodes_df, keyed_df, tile_size), min_cosine
    ).checkpoint()
    edges_df = verified_df.filter("parent IS NOT NULL").selectExpr(
        "node AS a", "parent AS b"
    )
    linked_df = aggregate_by(verified_df, ["node"], n_linked="sum(n_linked)").join(
        assign_component_ids(nodes_df, edges_df).hint("merge"), "node"
    )
    components_df = lookup_join(nodes_df, linked_df, ["node"], "left").selectExpr(
        "digest",
        "weight - 1 + coalesce(n_linked, 0) AS n_links",
        "coalesce(component_id, first_id) AS component_id",
    )
    return (
        lookup_join(keyed_df, components_df.filter("n_links > 0"), ["digest"], "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0L) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _build_nodes(rows: DataFrame, n_codes: int) -> DataFrame:
    """Store one node per distinct label and vector, with its id, metadata and filter ids."""
    distinct_df = aggregate_by(
        rows, ["label", "embedding"], first_id="min(vec_id)", weight="count(*)"
    )
    keyed_df = with_columns(distinct_df, digest=DIGEST, dimension="size(embedding)")
    nodes_df = keyed_df.withColumn(
        "filters", _matching_filter_ids("embedding", n_codes)
    ).drop("embedding")
    return stored(
        nodes_df.withColumn("node", monotonically_increasing_id()), "vector-nodes"
    )


def _matching_filter_ids(embedding_col: str, n_codes: int) -> Column:
    """Return the ids of the filters each vector matches. Ids are unique across all codes."""

    def decode_filters(vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().to_numpy()
        matches = []
        for dimension in np.unique(dimensions).tolist():
            codes = [ProductCode(dimension, seed) for seed in range(n_codes)]
            indices = np.flatnonzero(dimensions == dimension)
            for chunk in np.split(
                indices, range(VECTORS_PER_STEP, len(indices), VECTORS_PER_STEP)
            ):
                unit_vectors = _l2_normalize(
                    vectors.take(chunk).flatten().to_numpy().reshape(len(chunk), -1)
                )
                for code_index, code in enumerate(codes):
                    rows, filters = code.filters(unit_vectors)
                    matches.append(
                        np.stack([chunk[rows], code_index * N_FILTERS + filters])
                    )
        rows, filters = np.hstack(matches)
        order = np.argsort(rows)
        offsets = np.searchsorted(rows[order], np.arange(len(vectors) + 1))
        return pa.ListArray.from_arrays(offsets, filters[order])

    return arrow_udf(decode_filters, "array<long>")(embedding_col)


def _build_candidate_cells(
    nodes: DataFrame, rows: DataFrame, tile_size: int
) -> DataFrame:
    """Group nodes into cells by filter, batching small cells so one UDF call verifies each `pack`.

    Similar vectors share most of their filters, so buckets with identical members are deduplicated.
    """
    exploded_df = nodes.selectExpr(
        "node", "label", "dimension", "explode(filters) AS filter"
    )
    shared_buckets_df = aggregate_by(exploded_df, BUCKET, size="count(*)").filter(
        "size > 1"
    )
    collisions_df = size_checked_join(
        exploded_df, shared_buckets_df, BUCKET
    ).checkpoint()
    signatures_df = aggregate_by(
        collisions_df, [*BUCKET, "size"], members="bit_xor(xxhash64(node))"
    )
    buckets_df = aggregate_by(
        signatures_df, ["label", "dimension", "size", "members"], filter="min(filter)"
    )
    buckets_df = with_columns(
        buckets_df, n_tiles=f"int(ceil(size / {tile_size}))"
    ).checkpoint()
    n_buckets, n_rows = buckets_df.selectExpr(
        "count(*)", "coalesce(sum(size * n_tiles), 0)"
    ).first()
    shared_filters_df = aggregate_by(
        counted_join(
            collisions_df, buckets_df.select(*BUCKET, "n_tiles"), n_buckets, BUCKET
        ),
        ["node"],
        shared="collect_list(struct(filter, n_tiles))",
    )
    candidates_df = lookup_join(
        nodes.drop("filters", "first_id"), shared_filters_df, ["node"], "inner"
    )
    members_df = _with_vectors(candidates_df.checkpoint(), rows).selectExpr(
        "node",
        "weight",
        "label",
        "dimension",
        "embedding",
        "shared.filter AS filters",
        "inline(shared)",
    )
    return (
        members_df.selectExpr("*", "int(pmod(xxhash64(node), n_tiles)) AS tile")
        .selectExpr("*", "explode(sequence(0, n_tiles - 1)) AS other")
        .selectExpr(
            "*", "least(tile, other) AS low_tile", "greatest(tile, other) AS high_tile"
        )
        .withColumn("pack", pmod(xxhash64(*CELL), lit(n_rows // ROWS_PER_PACK + 1)))
        .drop("n_tiles", "other")
    )


def _with_vectors(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each node to its `embedding`. Each task shuffles at most one row per digest."""
    matched_df = counted_join(
        rows, nodes.select("digest"), nodes.count(), ["digest"], "left_semi"
    )
    return lookup_join(
        nodes, matched_df.select("digest", "embedding").distinct(), ["digest"], "inner"
    )


def _verify_candidates(cells: DataFrame, min_cosine: float) -> DataFrame:
    """Return `node, n_linked, parent`: partial counts of linked rows and spanning forest edges."""

    def verify_batch(table: pa.Table) -> pa.Table:
        batch = _CellBatch(table)
        n_linked = np.zeros(len(table), np.int64)

        def count_and_yield_edges() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for left, right in batch.links(min_cosine):
                np.add.at(n_linked, left, batch.weights[right])
                np.add.at(n_linked, right, batch.weights[left])
                yield batch.nodes[left], batch.nodes[right]

        children, parents = build_spanning_forest(count_and_yield_edges())
        counts = pa.table({"node": batch.nodes, "n": n_linked}).filter(n_linked > 0)
        counts = counts.group_by("node", use_threads=False).aggregate([("n", "sum")])
        forest = pa.table({"node": children, "parent": parents})
        joined = counts.join(forest, "node", use_threads=False)
        return joined.rename_columns({"n_sum": "n_linked"})

    return cells.groupBy("pack").applyInArrow(
        verify_batch, "node long, n_linked long, parent long"
    )


class _RaggedArray(NamedTuple):
    values: np.ndarray
    bounds: np.ndarray

    def of_rows(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flatten the selected rows into parallel arrays of positions in `rows` and values."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        return (
            np.repeat(np.arange(len(rows)), sizes),
            self.values[concat_ranges(self.bounds[rows], sizes)],
        )


class _CellBatch:
    """A batch of complete cells, with rows sorted by cell and tile."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by([(name, "ascending") for name in (*CELL, "tile")])
        self.keys = {name: table[name].to_numpy() for name in (*CELL, "tile")}
        self.nodes = table["node"].to_numpy()
        self.weights = table["weight"].to_numpy()
        self.vectors, self.filters = (
            _RaggedArray(column.values.to_numpy(), column.offsets.to_numpy())
            for column in (
                table[name].combine_chunks() for name in ("embedding", "filters")
            )
        )

    def links(self, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each cell's linked row pairs, skipping pairs that share a lower filter id."""
        key_changed = np.any(
            [self.keys[name][1:] != self.keys[name][:-1] for name in CELL], axis=0
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1), len(self.nodes)]
        ):
            rows = np.arange(start, end)
            low_tile, high_tile = (
                self.keys["low_tile"][start],
                self.keys["high_tile"][start],
            )
            left, right = (
                rows[self.keys["tile"][rows] == tile] for tile in (low_tile, high_tile)
            )
            is_new_pair = ~self._share_a_filter(
                left, right, below=self.keys["filter"][start]
            )
            is_new_pair &= left[:, None] < right
            if is_new_pair.any():
                cosines = self._unit_vectors(left) @ self._unit_vectors(right).T
                left_indices, right_indices = np.nonzero(
                    is_new_pair & (cosines >= min_cosine)
                )
                yield left[left_indices], right[right_indices]

    def _share_a_filter(
        self, left: np.ndarray, right: np.ndarray, below: int
    ) -> np.ndarray:
        sides = [self.filters.of_rows(rows) for rows in (left, right)]
        common_ids = np.intersect1d(*(filters[filters < below] for _, filters in sides))
        indicators = [
            np.zeros((len(rows), len(common_ids)), np.float32) for rows in (left, right)
        ]
        for matrix, (positions, filters) in zip(indicators, sides, strict=True):
            columns = np.searchsorted(common_ids, filters)
            is_common = np.append(common_ids, -1)[columns] == filters
            matrix[positions[is_common], columns[is_common]] = 1
        return indicators[0] @ indicators[1].T > 0

    def _unit_vectors(self, rows: np.ndarray) -> np.ndarray:
        return _l2_normalize(self.vectors.of_rows(rows)[1].reshape(len(rows), -1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
