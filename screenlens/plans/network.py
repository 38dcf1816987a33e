"""Graph analytics jobs on the co-star network, which links people credited on the same work."""

from pyspark.sql import DataFrame, SparkSession

from screenlens.catalog.network import CastNetwork
from screenlens.sources.tables import read_table


def frequent_costars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of people who have worked together at least three times."""
    return _load_cast_network(spark, data_dir).frequent_costars()


def similar_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of works whose casts have a high Jaccard similarity.

    Typical matches are sequels, alternate spellings and duplicates caused by a changed score.
    """
    return _load_cast_network(spark, data_dir).similar_casts()


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-star network."""
    return _load_cast_network(spark, data_dir).components()


def cast_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of people who work together far more often than expected by chance."""
    return _load_cast_network(spark, data_dir).communities()


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path distances, in co-star hops, from the most prolific person to everyone else."""
    return _load_cast_network(spark, data_dir).degrees_of_separation()


def person_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's network centrality, normalized to a mean of 1."""
    return _load_cast_network(spark, data_dir).influence()


def _load_cast_network(spark: SparkSession, data_dir: str) -> CastNetwork:
    return CastNetwork(read_table(spark, data_dir, "credits"))
