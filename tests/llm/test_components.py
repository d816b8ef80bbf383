import random
from collections import Counter
from itertools import combinations, pairwise

from tabwright.llm.buckets import split_into_tiles
from tabwright.llm.components import connected_components
from tabwright.sources.scratch import create_local_dataframe
from tests.support import rows_of


def test_path_and_star_components_are_labeled_with_min_node(spark, separate_partitions):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((100, n) for n in range(101, 300)),
        *((n, 500) for n in range(300, 500)),
        (900, 900),
    ]
    result_df = connected_components(
        create_local_dataframe(spark, edges * 2, "node bigint, parent bigint")
    )
    expected = [
        (node, min_node)
        for min_node, stop in pairwise([0, 100, 300, 501])
        for node in range(min_node + 1, stop)
    ]
    assert rows_of(result_df) == expected


def test_tiles_are_bounded_and_cover_each_cross_anchor_pair_once(spark):
    anchors = {
        node: 0 if node < 60 else 60 if node < 65 else -1 - node for node in range(90)
    }
    buckets = {1: range(90), 2: range(60), 3: (0, 1, 70)}
    rows = [
        (bucket, node, anchors[node], 1)
        for bucket, nodes in buckets.items()
        for node in nodes
    ]
    members_df = create_local_dataframe(
        spark, rows, "bucket bigint, node bigint, anchor bigint, load int"
    )
    tiles = (
        split_into_tiles(members_df, members_df.filter("bucket < 3"), block_load=10)
        .toPandas()
        .sort_values("node")
    )
    pair_counts = Counter(
        (left.bucket, left.node, right.node)
        for _, tile in tiles.groupby(["bucket", "tile"])
        for left, right in combinations(tile.itertuples(), 2)
        if left.side + right.side == 0 and left.anchor != right.anchor
    )
    all_pairs = (
        (bucket, *pair)
        for bucket, nodes in buckets.items()
        for pair in combinations(nodes, 2)
    )
    assert pair_counts == Counter(
        (bucket, left, right)
        for bucket, left, right in all_pairs
        if anchors[left] != anchors[right]
    )
    assert tiles.groupby(["bucket", "tile"]).size().max() <= 30
    assert 2 not in set(tiles.bucket)
