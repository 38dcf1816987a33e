"""Exact set similarity joins that use prefix filtering to avoid pairing all sets that contain a frequent item.

The input ``members`` has one row per ``set_id`` and ``item``, with ``set_size`` and ``item_count``, the number of
sets containing the item. With items in ascending frequency order, two sets that overlap enough must share one of
their rarest items, their *prefix* (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in
Data Cleaning", ICDE 2006). Only prefixes are joined; frequent items are then looked up for the candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, expr, percentile_approx, row_number

from screenlens.operators.graph import connected_components, replace_with_roots
from screenlens.operators.groups import top_per_group
from screenlens.operators.joins import skew_safe_join
from screenlens.operators.partitions import rebalance_scan
from screenlens.sources.workspace import checkpoint

# An item in more prefixes than this is salted into tiles of about this size, which are joined in separate tasks.
TILE_SIZE = 500

# The prefix cutoff comes from a quantile sketch. The margin, several times its error, keeps the prefix long enough.
_SKETCH_ACCURACY, _SKETCH_MARGIN = 2000, 0.005


def find_overlapping_pairs(members: DataFrame, min_shared: int) -> DataFrame:
    """Return all set pairs with at least ``min_shared`` (two or more) items in common as ``a``, ``b``, ``n_shared``.

    A set's tail is its ``min_shared - 1`` most frequent items, and its prefix is the rest. In each pair, ``a`` is the
    set whose tail starts at the rarer item, so every shared item is in both prefixes or in the tail of ``a``.
    A frequent item therefore pairs only sets that also contain ``min_shared - 1`` even more frequent items.

    Most candidates match on one prefix item and fail the lookup of the first tail item, so matches are counted in
    that lookup's shuffle, and only the pairs that pass it are shuffled again.
    """
    tail_size = min_shared - 1
    members = members.filter(f"set_size >= {min_shared} AND item_count > 1").selectExpr(
        "set_id", "item", "struct(item_count, item) AS rarity"
    )
    most_frequent = top_per_group(members, ["set_id"], [desc("rarity")], tail_size)
    tails = most_frequent.groupBy("set_id").agg(
        expr("sort_array(collect_list(rarity)) AS tail")
    )
    prefixes = skew_safe_join(members, tails, ["set_id"]).filter("rarity < tail[0]")
    membership_lookup = members.selectExpr("set_id", "item", "1 AS is_held")

    def probe_tail_item(pairs: DataFrame, tail_index: int) -> DataFrame:
        probed = pairs.join(membership_lookup, ["set_id", "item"], "left")
        counted = probed.withColumn(
            "n_shared", expr("n_shared + ifnull(is_held, 0)")
        ).drop("item", "is_held")
        return counted.filter(f"n_shared > {tail_index + 1}")

    matches = _self_join_prefixes(
        prefixes.selectExpr("item", "struct(tail[0] AS tail_start, set_id) AS owner")
    )
    matches = matches.selectExpr(
        "a.set_id AS a", "b.set_id AS set_id", "a.tail_start.item AS item"
    )
    pairs = probe_tail_item(_count_cooccurrences(matches), 0)
    pairs = skew_safe_join(
        pairs, tails.selectExpr("set_id AS a", "tail.item AS tail"), ["a"]
    )
    for tail_index in range(1, tail_size):
        pairs = probe_tail_item(
            pairs.selectExpr("*", f"tail[{tail_index}] AS item"), tail_index
        )
    return pairs.selectExpr("a", "set_id AS b", "n_shared")


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all set pairs whose Jaccard ``similarity`` is at least ``threshold``, as ``a``, ``b`` and ``n_shared``."""
    prefixes = _select_prefixes(members, float(1 - threshold))

    def meets_threshold(numerator: str, denominator: str) -> str:
        return f"{numerator} * {threshold.denominator} >= {denominator} * {threshold.numerator}"

    candidates = (
        _self_join_prefixes(
            prefixes.selectExpr("item", "struct(set_size, set_id) AS owner")
        )
        .filter(meets_threshold("a.set_size", "b.set_size"))
        .selectExpr(
            "a.set_id AS a", "b.set_id AS b", "a.set_size + b.set_size AS n_both"
        )
        .distinct()
    )
    return (
        _count_shared(candidates, members)
        .filter(meets_threshold("n_shared", "(n_both - n_shared)"))
        .selectExpr(
            "a", "b", "n_shared", "n_shared / (n_both - n_shared) AS similarity"
        )
    )


def majority_components(members: DataFrame, known_edges: DataFrame) -> DataFrame:
    """Find connected components (``node``, ``root``), linking each set to any larger set containing over half of it.

    ``known_edges`` are additional ``a``-``b`` edges, and ``members`` does not need ``item_count``. Each set is first
    compared only with the largest set containing each of its prefix items, which connects any number of near-duplicate
    sets in linear work. After that, prefixes are joined only to sets in other components.
    """
    largest_set = expr("max(struct(set_size, set_id)) AS largest")
    item_stats = members.groupBy("item").agg(
        expr("count(*) AS item_count"), largest_set
    )
    members_with_stats = skew_safe_join(members, item_stats, ["item"])
    shared_members = checkpoint(
        members_with_stats.filter("item_count > 1").select("set_id", "set_size", "item")
    )
    prefixes = checkpoint(
        _select_prefixes(members_with_stats, 0.5).filter("largest.set_id != set_id")
    )

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        return (
            _count_shared(candidates.distinct(), shared_members)
            .filter("2 * n_shared > set_size")
            .select("a", "b")
        )

    def with_root(df: DataFrame) -> DataFrame:
        return replace_with_roots(
            df.selectExpr("item", "set_size", "set_id", "set_id AS root"), "root", roots
        )

    initial_edges = verify_pairs(
        prefixes.selectExpr("set_id AS a", "largest.set_id AS b", "set_size")
    )
    roots = connected_components(checkpoint(known_edges.union(initial_edges)))

    postings = with_root(shared_members).selectExpr(
        "item", "root AS other_root", "struct(set_size, set_id) AS holder"
    )
    other_roots = skew_safe_join(
        with_root(prefixes), postings.select("item", "other_root").distinct(), ["item"]
    )
    matches = skew_safe_join(
        other_roots.filter("root != other_root"), postings, ["item", "other_root"]
    )
    larger_matches = matches.filter("struct(set_size, set_id) < holder")
    new_edges = checkpoint(
        verify_pairs(
            larger_matches.selectExpr("set_id AS a", "holder.set_id AS b", "set_size")
        )
    )
    return (
        roots if new_edges.isEmpty() else connected_components(new_edges.union(roots))
    )


def _select_prefixes(members: DataFrame, share: float) -> DataFrame:
    """Select the rarest items of each set, covering at least the fraction ``share`` of the set, rounded up."""
    ranked = members.withColumn("rarity", expr("item_count + hash(item) / 4294967296"))
    bound = percentile_approx(
        "rarity", min(1.0, share + _SKETCH_MARGIN), _SKETCH_ACCURACY
    )
    return skew_safe_join(
        ranked, ranked.groupBy("set_id").agg(bound.alias("last")), ["set_id"]
    ).filter("rarity <= last")


def _count_shared(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct overlapping pairs ``a``, ``b`` with their intersection size as ``n_shared``."""
    a_items = skew_safe_join(
        candidates, members.selectExpr("set_id AS a", "item"), ["a"]
    )
    shared_items = skew_safe_join(
        a_items, members.selectExpr("set_id AS b", "item"), ["b", "item"], "left_semi"
    )
    return shared_items.groupBy(*candidates.columns).agg(expr("count(*) AS n_shared"))


def _count_cooccurrences(matches: DataFrame) -> DataFrame:
    """Count each distinct row as ``n_shared``, partitioned and sorted for a join on ``set_id`` and ``item``.

    A window shares its sort with that join, whereas an aggregate would also hold every pair in a hash table.
    """
    pair_window = Window.partitionBy("set_id", "item", "a").orderBy("a")
    unbounded_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "n_shared": count("*").over(unbounded_window),
        "_place": row_number().over(pair_window),
    }
    return (
        matches.repartition("set_id", "item")
        .withColumns(window_cols)
        .filter("_place = 1")
        .drop("_place")
    )


def _self_join_prefixes(prefixes: DataFrame) -> DataFrame:
    """Self-join on ``item``, returning ``owner`` pairs with ``a < b`` once per shared prefix item."""
    prefixes = checkpoint(prefixes)
    tile_counts = (
        prefixes.groupBy("item")
        .agg(expr(f"count(*) DIV {TILE_SIZE} + 1 AS n_tiles"))
        .filter("n_tiles > 1")
    )
    tiled = skew_safe_join(
        rebalance_scan(prefixes), tile_counts, ["item"], "left"
    ).fillna({"n_tiles": 1})
    salted = tiled.selectExpr(
        "item", "owner AS a", "pmod(xxhash64(owner), n_tiles) AS tile"
    )
    replicated = tiled.selectExpr(
        "item", "owner AS b", "explode(sequence(0, n_tiles - 1)) AS tile"
    )
    return salted.join(replicated, ["item", "tile"]).filter("a < b").select("a", "b")
