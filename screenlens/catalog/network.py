"""Graph analytics on people who share works.

The network is stored as a bipartite person-work graph. Person-person edges would grow quadratically with cast size,
and a single talk show can include 40% of all people.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, greatest, least, struct

from screenlens.catalog.works import WORK_KEY, filter_named_credits, number_works
from screenlens.operators.columns import fill_missing
from screenlens.operators.graph import (
    connected_components,
    find_communities,
    hop_distances,
)
from screenlens.operators.joins import skew_safe_join
from screenlens.operators.overlap import find_overlapping_pairs, find_similar_sets
from screenlens.operators.solver import solve_two_sided
from screenlens.sources.workspace import checkpoint


class CastNetwork:
    """Bipartite graph of people and works, built from credits that have both a person and a title.

    Each person or work uses the ``seq`` of its first credit as its id, which is compact, unique and deterministic.
    """

    def __init__(self, credits: DataFrame):
        members = (
            filter_named_credits(credits)
            .groupBy(*WORK_KEY, "person")
            .agg(expr("min(seq) AS seq"))
        )
        members = checkpoint(members)
        self._credits = credits
        self.people = members.groupBy("person").agg(
            expr("min(seq) AS person_id"), expr("count(*) AS n_works")
        )
        self.works = members.groupBy(*WORK_KEY).agg(
            expr("min(seq) AS work_id"), expr("count(*) AS cast_size")
        )
        edges = skew_safe_join(
            skew_safe_join(members, self.works, WORK_KEY), self.people, ["person"]
        )
        self.links = checkpoint(
            edges.select("person_id", "n_works", "work_id", "cast_size")
        )

    def frequent_costars(self, min_shared: int = 3) -> DataFrame:
        """Return all pairs of people who share at least ``min_shared`` works, with ``person_a < person_b``."""
        filmographies = self.links.withColumnsRenamed(
            {
                "person_id": "set_id",
                "n_works": "set_size",
                "work_id": "item",
                "cast_size": "item_count",
            }
        )
        pairs = _resolve_ordered_pairs(
            find_overlapping_pairs(filmographies, min_shared),
            self.people.select("person_id", "person"),
        )
        return pairs.selectExpr("a AS person_a", "b AS person_b", "n_shared")

    def similar_casts(
        self, threshold: Fraction = Fraction(7, 10), min_cast_size: int = 5
    ) -> DataFrame:
        """Return all pairs of works, by catalog index, whose casts have Jaccard similarity of at least ``threshold``."""
        casts = self.links.filter(f"cast_size >= {min_cast_size}").withColumnsRenamed(
            {
                "work_id": "set_id",
                "cast_size": "set_size",
                "person_id": "item",
                "n_works": "item_count",
            }
        )
        catalog = number_works(fill_missing(self._credits).select(*WORK_KEY).distinct())
        catalog_rows = self.works.join(catalog, WORK_KEY).select(
            "work_id", struct("row_index", "title")
        )
        return _resolve_ordered_pairs(
            find_similar_sets(casts, threshold), catalog_rows
        ).selectExpr(
            "a.row_index AS work_a",
            "b.row_index AS work_b",
            "a.title AS title_a",
            "b.title AS title_b",
            "n_shared",
            "similarity",
        )

    def components(self) -> DataFrame:
        """Return each person's connected component, labelled with the member name that sorts first."""
        # A person and a work with the same id come from the same credit, so they can safely share a node.
        roots = connected_components(
            self.links.selectExpr("person_id AS a", "work_id AS b")
        )
        return self._in_named_groups(roots, "root", "component").select(
            "person", "component", "component_size"
        )

    def communities(self) -> DataFrame:
        """Return each person's community and the fraction of their works that belong to it.

        Communities are labelled with the member name that sorts first.
        """
        memberships = self._in_named_groups(
            find_communities(self._two_sided()), "label", "community"
        )
        return memberships.selectExpr(
            "person",
            "community",
            "community_size",
            "n_works",
            "n_inside / n_works AS inside_share",
        )

    def degrees_of_separation(self) -> DataFrame:
        """Return each person's shortest distance in hops from the person with the most works; null if unreachable."""
        source_person = checkpoint(
            self.people.orderBy(desc("n_works"), "person").limit(1)
        )
        distances = hop_distances(
            self._two_sided(), source_person.selectExpr("person_id AS node")
        )
        person_distances = self.people.join(
            distances.withColumnRenamed("node", "person_id"), "person_id", "left"
        )
        return person_distances.select(
            "person",
            source_person.select("person").scalar().alias("hub_person"),
            "distance",
        )

    def influence(
        self, damping: float = 0.85, base: float = 0.15, tolerance: float = 5e-4
    ) -> DataFrame:
        """Compute PageRank, splitting each person's score evenly across their works and each work's across its cast.

        A person's score is ``base`` plus ``damping`` times their incoming contributions. Solving for influence per
        work makes the linear system symmetric. A residual of at most ``tolerance * base`` bounds the relative error
        of every score by ``tolerance``.
        """
        nodes = self.people.selectExpr(
            "person",
            "person_id AS node",
            "n_works AS diagonal",
            f"{base}D AS target",
            f"{base * tolerance}D AS allowed",
        )
        edges = self._two_sided().selectExpr(
            "*", "1 AS weight", f"{damping}D / hub_degree AS hub_factor"
        )
        return solve_two_sided(nodes, edges).selectExpr(
            "person",
            "diagonal AS n_works",
            f"greatest(diagonal * solution, {base}D) AS influence",
        )

    def _two_sided(self) -> DataFrame:
        return self.links.withColumnsRenamed(
            {
                "person_id": "node",
                "n_works": "node_degree",
                "work_id": "hub",
                "cast_size": "hub_degree",
            }
        )

    def _in_named_groups(
        self, nodes: DataFrame, group_column: str, label_column: str
    ) -> DataFrame:
        members = self.people.join(
            nodes.withColumnRenamed("node", "person_id"), "person_id"
        )
        groups = members.groupBy(group_column).agg(
            F.min("person").alias(label_column),
            count("*").alias(f"{label_column}_size"),
        )
        return skew_safe_join(members, groups, [group_column])


def _resolve_ordered_pairs(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace the ids ``a`` and ``b`` with values from a two-column lookup table, with the smaller value in ``a``."""
    for side in ("a", "b"):
        pairs = skew_safe_join(pairs, lookup.toDF(side, f"value_{side}"), [side])
    value_columns = ["value_a", "value_b"]
    return pairs.withColumns(
        {"a": least(*value_columns), "b": greatest(*value_columns)}
    ).drop(*value_columns)
