from functools import partial
from itertools import product

import numpy as np
import pytest

from scenevault.llm import embedding_dedup, plans
from scenevault.llm.cap_filters import MIN_FILTERS, ProductCode, list_decode
from scenevault.llm.corpus import Corpus
from scenevault.llm.embedding_dedup import N_CODES, find_near_duplicates
from scenevault.operators import joins
from scenevault.operators.frames import create_local_dataframe
from tests.llm.brute_force import find_connected_components
from tests.llm.samples import to_sorted_tuples, with_conflicting_columns


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, label string"
    return with_conflicting_columns(create_local_dataframe(spark, rows, schema))


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_deduplicate(rows):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    neighbour_counts = zip(
        ids.tolist(), (adjacency.sum(axis=1) - 1).tolist(), strict=True
    )
    return sorted(
        (vec_id, n, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n in neighbour_counts
    )


def test_list_decode_returns_exactly_the_filters_meeting_threshold():
    scores = np.random.default_rng(0).normal(size=(3, 40, 7))
    rows, filters = list_decode(scores, cap_height=2.5, min_filters=4)
    for row in range(40):
        totals = np.array(
            [sum(combination) for combination in product(*scores[:, row])]
        )
        expected = np.flatnonzero(totals >= min(2.5, np.sort(totals)[-4]))
        assert sorted(filters[rows == row]) == expected.tolist()


@pytest.mark.parametrize("dimension", [3, 64, 768])
def test_pairs_at_similarity_threshold_share_a_filter(dimension):
    rng = np.random.default_rng(1)
    vectors, noise = unit(rng.normal(size=(2, 1_000, dimension)))
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    neighbours = 0.98 * vectors + np.sqrt(1 - 0.98**2) * orthogonal
    matched_rows = set()
    for code in (ProductCode(dimension, seed) for seed in range(N_CODES)):
        left_filters, right_filters = (
            set(zip(*code.filters(side), strict=True)) for side in (vectors, neighbours)
        )
        assert MIN_FILTERS <= len(left_filters) / 1_000 < 2 * MIN_FILTERS
        matched_rows |= {row for row, _ in left_filters & right_filters}
    assert len(matched_rows) >= 997


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "max_rows", [0, joins.MAX_BROADCAST_ROWS], ids=["shuffled", "broadcast"]
)
def test_tiled_clusters_and_chains_match_brute_force(spark, monkeypatch, max_rows):
    for join in (joins.counted_join, joins.size_checked_join):
        monkeypatch.setattr(
            embedding_dedup, join.__name__, partial(join, max_rows=max_rows)
        )
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(300, 64)))
    cluster = base_vectors[0] + 0.017 * rng.normal(size=(250, 64))
    angles = 0.15 * np.arange(12)[:, None]
    chain = np.cos(angles) * base_vectors[1] + np.sin(angles) * base_vectors[2]
    vectors = np.vstack(
        [base_vectors, cluster, chain, [cluster[0]] * 200, 3 * base_vectors[:20]]
    )
    labels = rng.choice(["a", "b"], len(vectors), p=[0.9, 0.1]).tolist()
    ids = rng.permutation(len(vectors)).tolist()
    rows = list(zip(ids, vectors.tolist(), labels, strict=True))
    result_df = find_near_duplicates(embeddings(spark, rows), tile_size=40)
    assert sorted(result_df.collect()) == brute_force_deduplicate(rows)


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [(vec_id, vector, "a") for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], "a")]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1e300, 1e300], "a"),
        (31, [1e-300, 1e-300], "a"),
        (None, [1.0, 1.0], "a"),
    ]
    rows += [(40, [1.0], "a"), (40, [1.0], "a"), (None, [-1.0], "a")]
    expected_groups = [(30, 2, 30, True), (31, 2, 30, False), (None, 2, 30, False)]
    expected_groups += [(40, 1, 40, True), (40, 1, 40, True), (None, 0, None, True)]
    result_df = find_near_duplicates(embeddings(spark, rows))
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        expected_singletons + expected_groups
    )
    assert find_near_duplicates(embeddings(spark, [])).count() == 0


def test_vectors_differing_only_by_signed_zero_are_exact_duplicates(spark):
    rows = [(1, [1.0, 0.0], "a"), (2, [1.0, -0.0], "a"), (3, [1.0, 0.01], "a")]
    assert sorted(
        find_near_duplicates(embeddings(spark, rows)).collect()
    ) == brute_force_deduplicate(rows)


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    expected = brute_force_deduplicate(Corpus(spark, sample_dir).embeddings.collect())
    assert sorted(plans.embedding_groups(spark, sample_dir).collect()) == expected
