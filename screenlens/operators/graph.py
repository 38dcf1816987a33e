"""Iterative graph algorithms built on joins and aggregations. Every pass is checkpointed to the shared directory.

Bipartite graphs are given as links from a ``node`` to a ``hub``. Nodes that share a hub are neighbours, but node pairs
are never materialized: messages pass through the hub, so the cost of a pass is linear in the number of links.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, zeroifnull

from screenlens.operators.groups import keep_first, keep_last
from screenlens.operators.joins import skew_safe_join
from screenlens.sources.workspace import Scratch, checkpoint

# With a fixed hash seed, nodes keep merging into the same low-hash roots, so dense graphs converge quickly.
# The seed changes periodically because the bound on the number of passes assumes independent hashes.
_PASSES_PER_HASH = 6


def connected_components(edges: DataFrame, max_files: int | None = None) -> DataFrame:
    """Return each endpoint of the ``a``-``b`` edges as ``node``, with ``root``, a representative of its component.

    Each pass contracts every node into its neighbour with the lowest hash. This removes a constant fraction of the
    nodes regardless of topology, so passes get cheaper and their number is logarithmic even for one long
    chain (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    with Scratch(edges.sparkSession, max_files) as scratch:
        merges = []
        for pass_no in count():
            merges.append(
                scratch.save(
                    _find_min_hash_neighbours(edges, seed=pass_no // _PASSES_PER_HASH)
                )
            )
            contracted = replace_with_roots(
                replace_with_roots(edges, "a", merges[-1]), "b", merges[-1]
            )
            remaining = (
                contracted.filter("a != b")
                .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
                .distinct()
            )
            edges, n_edges = scratch.save_counted(remaining)
            if n_edges == 0:
                break
        roots = merges.pop()
        for earlier_merges in reversed(merges):
            roots = replace_with_roots(earlier_merges, "root", roots)
        return checkpoint(scratch.save(roots))


def hop_distances(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` and its ``distance``, the minimum number of hubs on a path from any source.

    Uses breadth-first search. Each time the distance doubles, the links of already expanded nodes are pruned,
    so traversing a long, sparse tail does not scan the whole graph at every step.
    """
    with Scratch(links.sparkSession) as scratch:
        levels = [scratch.save(sources.selectExpr("node", "0 AS distance"))]
        for distance in count(1):
            if distance >= 4 and distance.bit_count() == 1:
                links = scratch.save(
                    skew_safe_join(links, _union(levels[:-1]), ["node"], "left_anti")
                )
            hubs = (
                skew_safe_join(links, levels[-1], ["node"], "left_semi")
                .select("hub")
                .distinct()
            )
            neighbours = (
                skew_safe_join(links, hubs, ["hub"], "left_semi")
                .select("node")
                .distinct()
            )
            # Any visited neighbour of the frontier is in one of the last two levels.
            unvisited = neighbours.join(_union(levels[-2:]), "node", "left_anti")
            frontier, n_found = scratch.save_counted(
                unvisited.withColumn("distance", lit(distance))
            )
            if n_found == 0:
                return checkpoint(_union(levels))
            levels.append(frontier)


def traverse_chains(nodes: DataFrame) -> DataFrame:
    """Follow ``next`` from every ``is_start`` node and return each ``node``, its nearest ``start`` and ``hops``.

    Ties go to the smallest start, and both columns are null for unreachable nodes. Pointer jumping doubles the stride
    on each pass, so a chain of thousands of nodes takes about a dozen passes, and cycles need no special handling.
    """
    with Scratch(nodes.sparkSession) as scratch:
        initial_best = "if(is_start, struct(0L AS hops, node AS start), NULL) AS best"
        state = scratch.save(nodes.selectExpr("node", "next", initial_best))
        stride = 1
        while True:
            # Invariant: nodes fewer than ``stride`` hops from a start are resolved, and ``next`` points that far ahead.
            best_candidate = expr(
                f"min(struct(best.hops + {stride} AS hops, best.start)) AS offer"
            )
            candidates = (
                state.dropna().groupBy(expr("next AS node")).agg(best_candidate)
            )
            successors = state.selectExpr("node AS next", "next AS after_next")
            joined = skew_safe_join(
                state.join(candidates, "node", "left"), successors, ["next"], "left"
            )
            stride *= 2
            state, n_frontier = scratch.save_counted(
                joined.selectExpr(
                    "node", "after_next AS next", "ifnull(best, offer) AS best"
                ),
                condition=f"best.hops = {stride - 1}",
            )
            if n_frontier == 0:
                return checkpoint(state.select("node", "best.start", "best.hops"))


def find_communities(
    links: DataFrame, min_gain: float = 1e-3, max_passes: int = 100
) -> DataFrame:
    """Return each node's community ``label`` and ``n_inside``, the number of its hubs with that label.

    ``links`` must also have ``node_degree`` and ``hub_degree``. A node's initial label is its lowest-degree shared hub.
    In each pass, hubs and then nodes adopt the label that is most over-represented among their links, which prevents
    one label from dominating the graph. In between, small communities merge into larger ones where that increases
    modularity, which single-node moves cannot achieve (Liu and Murata, "Advanced modularity-specialized
    label propagation algorithm for detecting communities in networks", Physica A 389, 2010).

    Stops when a pass increases modularity by less than ``min_gain`` and returns the best labels found.
    """
    with Scratch(links.sparkSession) as scratch:
        links, n_links = scratch.save_counted(links)
        nodes = keep_first(links, ["node"], ["hub_degree = 1", "hub_degree", "hub"])
        nodes = nodes.selectExpr("node", "hub AS label", "node_degree AS degree")
        modularity = -1.0
        for _ in range(max_passes):
            hubs = scratch.save(_propagate_labels(links, "hub", nodes, n_links))
            link_counts = scratch.save(_count_links_between_labels(links, nodes, hubs))
            hubs = scratch.save(
                replace_with_roots(
                    hubs, "label", _find_label_merges(link_counts, n_links)
                )
            )
            updated_nodes, metrics = scratch.save_measured(
                _propagate_labels(links, "node", hubs, n_links),
                surplus=zeroifnull(F.sum("surplus")),
            )
            gain = metrics["surplus"] / max(n_links, 1) - modularity
            if gain < min_gain:
                return checkpoint(
                    (updated_nodes if gain > 0 else nodes).select(
                        "node", "label", "n_inside"
                    )
                )
            nodes, modularity = updated_nodes, modularity + gain
    raise RuntimeError(f"The communities did not settle in {max_passes} passes.")


def replace_with_roots(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots from ``merges``, leaving unmatched nodes unchanged."""
    joined = skew_safe_join(
        df, merges.selectExpr(f"node AS {column}", "root AS _root"), [column], "left"
    )
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``root``, the node with the lowest hash among itself and its neighbours."""
    root_expr = f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS root"
    candidates = edges.selectExpr("explode(array(a, b)) AS node", root_expr)
    return candidates.groupBy("node").agg(
        expr(f"min_by(root, xxhash64(root, {seed})) AS root")
    )


def _propagate_labels(
    links: DataFrame, side: str, neighbour_labels: DataFrame, n_links: int
) -> DataFrame:
    """Assign each vertex on ``side`` the label whose count among its linked vertices most exceeds the expected count.

    The sum of that ``surplus`` over one side, divided by the number of links, is the modularity (Barber, 2007).
    """
    volumes = neighbour_labels.groupBy("label").agg(expr("sum(degree) AS volume"))
    votes = skew_safe_join(
        links, neighbour_labels, ["hub" if side == "node" else "node"]
    )
    vote_counts = votes.groupBy(side, expr(f"{side}_degree AS degree"), "label").agg(
        expr("count(*) AS n_inside")
    )
    surplus = expr(f"n_inside - degree * (volume / {n_links})")
    candidates = (
        skew_safe_join(vote_counts, volumes, ["label"])
        .withColumn("surplus", surplus)
        .drop("volume")
    )
    return keep_last(candidates, [side], ["surplus", "xxhash64(label)"])


def _count_links_between_labels(
    links: DataFrame, nodes: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Return the ``count`` of links between labels ``a`` and ``b`` in both directions, including within a label."""
    labelled_links = skew_safe_join(
        links, nodes.selectExpr("node", "label AS a"), ["node"]
    )
    labelled_links = skew_safe_join(
        labelled_links, hubs.selectExpr("hub", "label AS b"), ["hub"]
    )
    return (
        labelled_links.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .groupBy("a", "b")
        .count()
    )


def _find_label_merges(link_counts: DataFrame, n_links: int) -> DataFrame:
    """Map each label (``node``) whose best merge target is larger to the ``root`` that this target resolves to."""
    volumes = link_counts.groupBy("a").agg(expr("sum(count) AS volume_a"))
    pairs = skew_safe_join(
        skew_safe_join(link_counts.filter("a != b"), volumes, ["a"]),
        volumes.toDF("b", "volume_b"),
        ["b"],
    )
    gains = pairs.selectExpr(
        "*", f"count - volume_a * (volume_b / {2 * n_links}) AS gain"
    ).filter("gain > 0")
    best_pairs = keep_last(gains, ["a"], ["gain", "xxhash64(b)"])
    merges = best_pairs.filter("array(volume_a, a) < array(volume_b, b)").selectExpr(
        "a AS node", "b AS root"
    )
    return replace_with_roots(merges, "root", merges)


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
