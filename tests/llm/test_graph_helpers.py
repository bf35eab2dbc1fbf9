import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import reference_connected_components
from textlens.llm.components import EDGES_SCHEMA, connected_components
from textlens.llm.tiling import build_tiles


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_match_reference_on_path_star_and_pairs(
    spark, links_per_task
):
    ids = random.Random(0).sample(range(-5000, 5000), 400)
    edges = (
        list(zip(ids[:150], ids[1:150]))
        + [(ids[150], leaf) for leaf in ids[151:300]] * 2
    )
    edges += list(zip(ids[300::2], ids[301::2])) + [(ids[0], ids[0])]
    random.Random(1).shuffle(edges)
    result = connected_components(
        spark.createDataFrame(edges, EDGES_SCHEMA), links_per_task
    )
    roots = reference_connected_components(ids, edges)
    assert collect_sorted_rows(result) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_tiles_are_bounded_and_cover_all_pairs_with_an_unsettled_node(spark):
    members = [(1, node, node % 3 > 0) for node in range(240)] + [
        (2, 7, False),
        (3, 8, True),
        (3, 9, True),
    ]
    nodes_by_tile = defaultdict(list)
    for row in build_tiles(
        spark.createDataFrame(members, "bucket bigint, node bigint, settled boolean"),
        20,
    ).collect():
        nodes_by_tile[row.bucket, row.tile].append(row.node)
    covered_pairs = {
        pair
        for nodes in nodes_by_tile.values()
        for pair in combinations(sorted(nodes), 2)
    }
    assert covered_pairs >= {
        pair
        for pair in combinations(range(240), 2)
        if pair[0] % 3 == 0 or pair[1] % 3 == 0
    }
    assert {bucket for bucket, _ in nodes_by_tile} == {1} and max(
        map(len, nodes_by_tile.values())
    ) < 70
