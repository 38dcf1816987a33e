"""Test the generic operators against plain Python references, using many partitions and one hot key."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from operator import itemgetter

import pytest

from screenlens.catalog.roles import filter_roles
from screenlens.operators import overlap
from screenlens.operators.columns import zip_by_position
from screenlens.operators.graph import (
    connected_components,
    find_communities,
    hop_distances,
    traverse_chains,
)
from screenlens.operators.groups import (
    concat_by_group,
    keep_first,
    median_by_group,
    top_per_group,
)
from screenlens.operators.joins import edit_distance_join
from screenlens.operators.merge import merge_rows
from screenlens.operators.ordering import number_rows, sample_rows, split_evenly
from tests.support.by_hand import edit_distance, group_by

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def many_partitions(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None, *"abcdefghijklmnopqrs"]
    return [
        (seq, rng.choice(keys), rng.randint(-9, 9) ** 5)
        for seq in rng.sample(range(-(10**7), 10**7), 900)
    ]


@pytest.fixture
def frame(spark, rows):
    return spark.createDataFrame(rows, "seq BIGINT, key STRING, value BIGINT")


def test_rows_are_numbered_across_partitions(frame, rows):
    numbered = number_rows(frame, ["seq"], start=1)
    assert numbered.rdd.getNumPartitions() > 1
    assert sorted(numbered.collect()) == [
        (row_number, *row) for row_number, row in enumerate(sorted(rows), 1)
    ]


@pytest.mark.parametrize("n_shards", [7, 1000])
def test_shards_are_contiguous_and_balanced(frame, rows, n_shards):
    shards = group_by(
        enumerate(sorted(rows)),
        lambda indexed_row: indexed_row[0] * n_shards // len(rows) + 1,
    )
    expected = [
        (*row, shard, pos)
        for shard, group in shards.items()
        for pos, (_, row) in enumerate(group)
    ]
    assert sorted(split_evenly(frame, ["seq"], n_shards).collect()) == expected


def test_smaller_sample_is_subset_of_larger_with_same_seed(frame):
    small, large = (
        set(sample_rows(frame.repartition(n), n, "seq", seed=1).collect())
        for n in (5, 20)
    )
    assert len(small) == 5 and small < large
    assert small != set(sample_rows(frame, 5, "seq", seed=2).collect())


def test_selects_first_and_top_n_rows_per_group(frame, rows):
    groups = group_by(sorted(rows), itemgetter(1)).values()
    assert set(keep_first(frame, ["key"], ["seq"], count_as="n").collect()) == {
        (*group[0], len(group)) for group in groups
    }
    expected_top = {
        (*row, rank) for group in groups for rank, row in enumerate(group[:40], 1)
    }
    assert set(top_per_group(frame, ["key"], ["seq"], 40).collect()) == expected_top


def test_concat_by_group_preserves_order_across_blocks(frame, rows):
    result = concat_by_group(
        frame, ["key"], "seq", {"listed": "string(value)"}, ["value"], {"n": "1"}, "|"
    )
    groups = group_by(sorted(rows), itemgetter(1)).values()
    expected = {
        (*group[0], "|".join(str(row[2]) for row in group), len(group))
        for group in groups
    }
    assert (
        set(result.select("seq", "key", "value", "listed", "n").collect()) == expected
    )


@pytest.mark.parametrize(("column", "place"), [("seq", 0), ("value", 2)])
def test_median_is_exact(frame, rows, column, place):
    expected = {
        key: statistics.median(row[place] for row in group)
        for key, group in group_by(rows, itemgetter(1)).items()
    }
    assert dict(median_by_group(frame, ["key"], column, "median").collect()) == expected


def test_zip_by_position_truncates_to_shortest_array(spark):
    data = [(1, [1, 2], [3, 4]), (2, [5, 6], [7]), (3, None, [8])]
    zipped = zip_by_position(
        spark.createDataFrame(data, "id INT, a ARRAY<INT>, b ARRAY<INT>"), ["a", "b"]
    )
    assert sorted(zipped.collect()) == [
        (1, 0, 1, 3, True),
        (1, 1, 2, 4, True),
        (2, 0, 5, 7, False),
    ]


def test_merge_actions(spark):
    target = spark.createDataFrame(
        [(1, "old"), (2, None), (3, "old")], "id INT, value STRING"
    )
    source = spark.createDataFrame([(2, None), (3, None), (4, "new")], target.schema)
    assert sorted(merge_rows(target, source, ["id"]).collect()) == [
        (1, "old", "kept"),
        (2, None, "unchanged"),
        (3, None, "updated"),
        (4, "new", "inserted"),
    ]


@pytest.mark.parametrize(
    ("exact", "keep", "expected"),
    [
        (True, False, {"Art Director", "Mia", None}),
        (False, False, {"Mia", None}),
        (True, True, {"Director"}),
    ],
)
def test_role_filters(spark, exact, keep, expected):
    credits = spark.createDataFrame(
        [("Director",), ("Art Director",), ("Mia",), (None,)], "role_name STRING"
    )
    assert {
        row.role_name
        for row in filter_roles(credits, ["Director"], exact, keep).collect()
    } == expected


def test_edit_distance_join_matches_brute_force(spark):
    rng = random.Random(5)
    texts = list({"".join(rng.choices("abé", k=rng.randrange(11))) for _ in range(220)})
    left = spark.createDataFrame([(1, text) for text in texts], "key INT, a STRING")
    all_pairs = {
        (a, b, edit_distance(a, b)) for a, b in product(filter(None, texts), repeat=2)
    }
    result = edit_distance_join(left, left.toDF("key", "b"), ["key"], "a", "b", 2).drop(
        "key"
    )
    assert sorted(result.collect()) == sorted(
        pair for pair in all_pairs if pair[2] <= 2
    )


class TestOverlap:
    @pytest.fixture
    def sets(self, monkeypatch):
        """Generate sets with three hot items, and lower TILE_SIZE so those items are split across tiles."""
        monkeypatch.setattr(overlap, "TILE_SIZE", 4)
        rng = random.Random(9)
        small_sets = [
            set(rng.choices(range(40), [30] * 3 + [1] * 37, k=rng.randint(1, 25)))
            for _ in range(120)
        ]
        return small_sets + [
            set(range(1000)),
            set(range(300, 1000)),
            set(range(301, 1000)),
        ]

    @pytest.fixture
    def members(self, spark, sets):
        counts = Counter(item for items in sets for item in items)
        rows = [
            (set_id, item, len(items), counts[item])
            for set_id, items in enumerate(sets)
            for item in items
        ]
        return spark.createDataFrame(
            rows, "set_id BIGINT, item BIGINT, set_size BIGINT, item_count BIGINT"
        )

    @pytest.mark.parametrize("min_shared", [2, 3, 5])
    def test_overlapping_pairs_match_brute_force(self, sets, members, min_shared):
        all_pairs = [
            (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
        ]
        actual = [
            (*sorted(row[:2]), row.n_shared)
            for row in overlap.find_overlapping_pairs(members, min_shared).collect()
        ]
        assert sorted(actual) == [pair for pair in all_pairs if pair[2] >= min_shared]

    def test_similar_sets_match_brute_force_jaccard(self, sets, members):
        threshold = Fraction(7, 10)
        pairs = combinations(range(len(sets)), 2)
        expected = [
            [a, b]
            for a, b in pairs
            if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
        ]
        assert (
            sorted(
                sorted(row[:2])
                for row in overlap.find_similar_sets(members, threshold).collect()
            )
            == expected
        )


class TestGraphs:
    @staticmethod
    def members(groups):
        return sorted(sorted(row.node for row in group) for group in groups)

    def test_connected_components_of_long_chains(self, spark):
        edges = (
            spark.range(300).filter("id != 199").selectExpr("id AS a", "id + 1 AS b")
        )
        components = group_by(
            connected_components(edges).collect(), itemgetter(1)
        ).values()
        assert self.members(components) == [list(range(200)), list(range(200, 301))]

    def test_hop_distances_in_cycle_graph(self, spark):
        edges = spark.range(19).selectExpr(
            "id AS hub", "explode(array(id, (id + 1) % 19)) AS node"
        )
        distances = hop_distances(edges, spark.range(1).toDF("node"))
        assert dict(distances.collect()) == {
            node: min(node, 19 - node) for node in range(19)
        }

    def test_traverses_long_chain_ending_in_cycle(self, spark):
        chain = spark.range(3000).selectExpr(
            "id AS node",
            "if(id = 2999, 1500, id + 1) AS next",
            "id IN (2, 2900) AS is_start",
        )
        expected = [(0, None, None), (1, None, None)]
        expected += [(node, 2, node - 2) for node in range(2, 1500)]
        expected += [(node, 2900, (node - 2900) % 1500) for node in range(1500, 3000)]
        assert sorted(traverse_chains(chain).collect()) == expected

    def test_recovers_communities_despite_shared_hub(self, spark):
        rng = random.Random(2)
        edges = {(node, 0) for node in rng.sample(range(120), 50)}
        expected = [list(range(start, start + 15)) for start in range(0, 120, 15)]
        edges |= {
            (node, 1 + hub)
            for hub in range(120)
            for node in rng.sample(expected[hub % 8], 7)
        }
        node_degree = Counter(node for node, _ in edges)
        hub_degree = Counter(hub for _, hub in edges)
        rows = [(node, hub, node_degree[node], hub_degree[hub]) for node, hub in edges]
        result = find_communities(
            spark.createDataFrame(rows, ["node", "hub", "node_degree", "hub_degree"])
        )
        communities = group_by(result.collect(), itemgetter("label")).values()
        assert self.members(communities) == expected
