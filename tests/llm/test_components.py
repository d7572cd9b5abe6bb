import random

from stocktake.llm.components import EDGE_SCHEMA, find_connected_components


def test_finds_chain_and_star_components_across_tasks(spark):
    chain = random.Random(1).sample(range(-100, 100), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(999, leaf) for leaf in range(500, 540)],
        (700, 700),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges + edges[:5], EDGE_SCHEMA), links_per_task=40
    )
    expected = [(node, min(chain)) for node in sorted(chain)[1:]] + [
        (node, 500) for node in [*range(501, 540), 999]
    ]
    assert sorted(map(tuple, components_df.collect())) == expected
