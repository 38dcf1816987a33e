"""Tests for the shuffle volume and results of the co-star pair search, using synthetic credits."""

from collections import Counter

import pytest

from screenlens.catalog.network import CastNetwork
from screenlens.operators.overlap import find_overlapping_pairs
from screenlens.sources.tables import SCHEMAS
from tests.support.plans import count_shuffled_rows


@pytest.fixture
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def build_network(spark, credits):
    rows = [
        (seq, score, None, title, None, None, None, person)
        for seq, title, score, person in credits
    ]
    return CastNetwork(spark.createDataFrame(rows, SCHEMAS["credits"]))


def test_pairs_with_single_cooccurrence_are_shuffled_once(spark, no_broadcasts):
    """Each set contains its grid row, its grid column and an item shared by all. Only the first cell has two sets."""
    grid_size = 100
    cells = [
        divmod(set_id % grid_size**2, grid_size) for set_id in range(grid_size**2 + 1)
    ]
    sets = [(row, grid_size + column, -1) for row, column in cells]
    item_counts = Counter(item for items in sets for item in items)
    rows = [
        (set_id, item, len(items), item_counts[item])
        for set_id, items in enumerate(sets)
        for item in items
    ]
    members_df = spark.createDataFrame(
        rows, "set_id BIGINT, item BIGINT, set_size BIGINT, item_count BIGINT"
    )
    pairs_df = find_overlapping_pairs(members_df, 3)
    n_cooccurrences = grid_size * grid_size * (grid_size - 1) // 2
    assert 0.9 * n_cooccurrences < count_shuffled_rows(pairs_df) < 1.5 * n_cooccurrences
    assert pairs_df.collect() == [(0, grid_size**2, 3)]


def test_costar_counts_handle_nulls_and_duplicate_credits(spark, no_broadcasts):
    works = [
        ("One", None),
        ("One", ""),
        ("Two", "5%"),
        ("Three", None),
        ("Four", None),
        (None, "5%"),
        ("", "6%"),
    ]
    credits = [(*work, person) for work in works for person in ("Ann", "Bo", None, "")]
    credits += [(*work, "Cy") for work in works[:4]] + [
        (*work, "Di") for work in works[3:]
    ]
    indexed_credits = [(seq, *credit) for seq, credit in enumerate(credits)]
    costars_df = build_network(spark, indexed_credits * 2).frequent_costars()
    assert sorted(costars_df.collect()) == [
        ("Ann", "Bo", 4),
        ("Ann", "Cy", 3),
        ("Bo", "Cy", 3),
    ]


def test_empty_credits_return_no_pairs(spark, no_broadcasts):
    assert build_network(spark, []).frequent_costars().isEmpty()
