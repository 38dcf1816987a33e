"""K-means clustering of embeddings (Lloyd's algorithm), using exact integers for identical results on any cluster.

Each iteration scans the vectors once and shuffles only per-task partial sums. Only the centroids are collected to the
driver and sent back to the executors, and their size is bounded by the parameters.
"""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, sha2

from screenlens.llm.nearest_centroid import max_abs, find_nearest_centroids
from screenlens.llm.ragged import sizes_to_offsets, segment_sum
from screenlens.operators.partitions import rebalance_scan
from screenlens.sources.tables import write_table
from screenlens.sources.workspace import new_scratch_folder, distribute_package

_LONG_LIMIT = 2**63


def quantise(embeddings: DataFrame, width: int = 64, scale: int = 64) -> DataFrame:
    """Quantise each ``embedding`` component x to floor(scale * x) and materialize ``vec_id`` and ``vector`` for reuse.

    Drops embeddings that are null, do not have ``width`` dimensions, or have a component that is null, non-finite or
    overflows a 64-bit integer once scaled. Duplicate rows and null ids are kept, and other columns are ignored.
    """
    scaled = f"{scale} * double(x)"
    # Spark treats NaN as greater than any number, so the range check also rejects it.
    is_valid = f"size(embedding) = {width} AND forall(embedding, x -> abs({scaled}) < {_LONG_LIMIT}D)"
    vectors = rebalance_scan(embeddings.select("vec_id", "embedding")).filter(is_valid)
    quantised = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scaled})) AS vector",
    )
    return write_table(
        quantised, new_scratch_folder(embeddings.sparkSession, "vectors")
    )


def fit_centroids(
    vectors: DataFrame, n_clusters: int = 16, n_iterations: int = 3, seed: int = 1
) -> np.ndarray:
    """Run k-means and return one centroid per row: ``n_clusters`` of them, unless there are fewer vectors.

    The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, with ties broken by vector and
    null ids last. Each iteration updates the centroid of every non-empty cluster to the floor of the cluster's mean.
    """
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_rows = (
        vectors.orderBy(id_hash.asc_nulls_last(), "vector").limit(n_clusters).collect()
    )
    centroids = np.array([row.vector for row in initial_rows], np.int64)
    for _ in range(n_iterations if initial_rows else 0):
        totals = (
            _compute_partial_sums(vectors, centroids)
            .groupBy("cluster", "place")
            .agg(F.sum("total"), F.sum("size"))
        )
        centroids = centroids.copy()
        for cluster, dim, total, size in totals.collect():
            centroids[cluster, dim] = int(total) // size
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return ``vec_id``, the index of the nearest centroid as ``cluster``, and the squared ``distance`` to it.

    Ties resolve to the lowest index. A distance that overflows 64 bits is null, but the assignment is still exact.
    """

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            clusters, distances, _ = find_nearest_centroids(
                _batch_to_matrix(batch), centroids
            )
            overflows = distances >= _LONG_LIMIT
            distances = pa.array(
                np.where(overflows, 0, distances).astype(np.int64), mask=overflows
            )
            yield pa.record_batch(
                [batch["vec_id"], clusters.astype(np.int32), distances],
                names=column_names,
            )

    column_names = ["vec_id", "cluster", "distance"]
    distribute_package(vectors.sparkSession)
    return vectors.mapInArrow(
        assign_partition, "vec_id BIGINT, cluster INT, distance BIGINT"
    )


def with_inertia(assignments: DataFrame) -> DataFrame:
    """Add per-cluster and overall inertia (the sum of squared distances), each null if it overflows 64 bits."""
    materialized = write_table(
        assignments, new_scratch_folder(assignments.sparkSession, "clusters")
    )
    distance = expr(f"ifnull(CAST(distance AS DECIMAL(28)), {_LONG_LIMIT})")
    sums = {
        cluster: int(total)
        for cluster, total in materialized.groupBy("cluster")
        .agg(F.sum(distance))
        .collect()
    }

    def to_long_literal(total: int) -> str:
        return f"{total}L" if total < _LONG_LIMIT else "bigint(NULL)"

    by_cluster = ", ".join(
        to_long_literal(sums.get(cluster, 0))
        for cluster in range(max(sums, default=0) + 1)
    )
    return materialized.selectExpr(
        "*",
        f"array({by_cluster})[cluster] AS cluster_inertia",
        f"{to_long_literal(sum(sums.values()))} AS inertia",
    )


def _compute_partial_sums(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Compute the component sum (``total``) and vector count (``size``) per task, cluster and dimension (``place``)."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(centroids.shape, object)
        sizes = np.zeros(len(centroids), np.int64)
        for matrix in map(_batch_to_matrix, filter(len, batches)):
            clusters = find_nearest_centroids(matrix, centroids).cluster
            counts = np.bincount(clusters, minlength=len(centroids))
            dtype = np.int64 if max_abs(matrix) * len(matrix) < _LONG_LIMIT else object
            totals += segment_sum(
                matrix[np.argsort(clusters)].astype(dtype), sizes_to_offsets(counts)
            ).astype(object)
            sizes += counts
        clusters, dims = np.nonzero(np.broadcast_to(sizes[:, None], totals.shape))
        decimal_totals = pa.array(
            map(Decimal, totals[clusters, dims]), pa.decimal128(38)
        )
        yield pa.record_batch(
            {
                "cluster": clusters,
                "place": dims,
                "total": decimal_totals,
                "size": sizes[clusters],
            }
        )

    distribute_package(vectors.sparkSession)
    return vectors.select("vector").mapInArrow(
        sum_partition, "cluster BIGINT, place BIGINT, total DECIMAL(38), size BIGINT"
    )


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
