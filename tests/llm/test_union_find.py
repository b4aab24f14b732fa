"""Test connected components with edges spread across many partitions."""

from collections import defaultdict

from tests.support import rows
from tillbook.llm.union_find import components


def test_handles_chain_star_and_duplicate_edges_across_partitions(spark):
    chain = [(n, n + 1) for n in range(-150, 150)]
    star = [(1000, n) for n in range(1001, 1300)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star[:9], (2000, 2000)], "node bigint, neighbour bigint"
    )
    nodes_by_component = defaultdict(list)
    for node, component in rows(components(edges_df.repartition(9), slice_links=40)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(-150, 151)),
        list(range(1000, 1300)),
        [2000],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
