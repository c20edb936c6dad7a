import random

import pytest

from scenevault.llm.components import connected_components
from scenevault.operators.frames import create_local_dataframe
from tests.llm.brute_force import find_connected_components


@pytest.mark.usefixtures("many_tasks")
def test_merges_path_and_star_components_across_blocks(spark):
    rng = random.Random(5)
    path = rng.sample(range(-500, 500), 1_000)
    edges = list(zip(path, path[1:], strict=False))
    edges += [(3_000, leaf) for leaf in range(1_000, 2_000)]
    edges += [
        (rng.randrange(4_000, 4_400), rng.randrange(4_000, 4_400)) for _ in range(200)
    ]
    edges += [edges[0], (5_000, 5_000)]
    result_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), links_per_block=300
    )
    assert sorted(result_df.collect()) == sorted(
        find_connected_components([], edges).items()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        connected_components(
            create_local_dataframe(spark, [], "a long, b long")
        ).count()
        == 0
    )
