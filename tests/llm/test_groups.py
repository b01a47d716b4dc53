import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.support import compute_expected_components, table
from tests.support import collect_sorted_rows
from tillbook.llm.groups import find_connected_components
from tillbook.llm.tiles import TILE_KEY, replicate_to_tiles
from tillbook.plans.staging import stage


@pytest.mark.parametrize("links_per_task", [60, 1000])
def test_connected_components_are_independent_of_graph_contraction_depth(
    spark, links_per_task
):
    ids = random.Random(1).sample(range(-(10**12), 10**12), 400)
    edges = [
        *zip(ids[:200], ids[1:200]),
        *((ids[200], leaf) for leaf in ids[201:380]),
        *zip(ids[380::2], ids[381::2]),
    ]
    components = find_connected_components(
        table(spark, edges, "id long, linked_id long"), links_per_task
    )
    assert dict(collect_sorted_rows(components)) == compute_expected_components(
        ids, edges
    )


def test_tiles_are_bounded_and_cover_each_pair_once_except_within_most_common_label(
    spark,
):
    rows = [
        (int(member_id >= 300), member_id, 1, max(member_id, 199))
        for member_id in range(310)
    ]
    members = table(spark, rows, "cell long, id long, weight long, label long")
    tiles = defaultdict(list)
    for *tile_key, part, member_id in collect_sorted_rows(
        replicate_to_tiles(members, 30, stage), *TILE_KEY, "part", "id"
    ):
        tiles[tuple(tile_key)].append((member_id, part))
    pair_counts = Counter(
        (left_id, right_id)
        for (_, low_part, high_part), tile_members in tiles.items()
        for (left_id, left_part), (right_id, right_part) in combinations(
            sorted(tile_members), 2
        )
        if {left_part, right_part} == {low_part, high_part}
    )
    assert pair_counts == {
        (a, b): 1
        for a, b in combinations(range(310), 2)
        if b >= 200 and (a >= 300) == (b >= 300)
    }
    assert max(map(len, tiles.values())) <= 80
