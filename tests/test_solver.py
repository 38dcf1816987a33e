"""Tests for the two-sided solver's shuffle volume per iteration and its handling of edge-case links."""

import numpy as np
import pytest

from screenlens.operators.solver import solve_two_sided
from screenlens.sources.bucketed import BucketedTable
from screenlens.sources.workspace import Scratch
from tests.support.plans import count_shuffled_rows


def generate_nodes_df(spark, n_nodes, diagonal):
    return spark.range(n_nodes).selectExpr(
        "id AS node", f"{diagonal} AS diagonal", "1D AS target", "1e-9D AS allowed"
    )


def test_iteration_does_not_shuffle_links(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    n_per_side = 500
    shuffled_row_counts = []
    original_save_measured = Scratch.save_measured

    def spy_save_measured(scratch, df, **metrics):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_save_measured(scratch, df, **metrics)

    monkeypatch.setattr(Scratch, "save_measured", spy_save_measured)
    links_df = spark.range(n_per_side * n_per_side).selectExpr(
        f"id % {n_per_side} AS node",
        f"id DIV {n_per_side} AS hub",
        "1 AS weight",
        f"0.5D / {n_per_side} AS hub_factor",
    )
    solution_rows = solve_two_sided(
        generate_nodes_df(spark, n_per_side, n_per_side), links_df
    ).collect()
    assert [row.solution for row in solution_rows] == pytest.approx(
        [2 / n_per_side] * n_per_side
    )
    assert 0 < max(shuffled_row_counts) < n_per_side * n_per_side / 2


def test_skewed_null_hub_is_salted_and_duplicate_links_are_summed(spark, monkeypatch):
    n_nodes = 400
    rows_per_key = []
    original_write = BucketedTable.write

    def spy_write(df, keys, *args):
        rows_per_key.extend(row["count"] for row in df.groupBy(*keys).count().collect())
        original_write(df, keys, *args)

    monkeypatch.setattr(BucketedTable, "write", spy_write)
    link_rows = [(node, None, 1, 0.001) for node in range(1, n_nodes)] + [
        (1, 7, 2, 0.1),
        (1, 7, 2, 0.1),
        (2, 7, 1, 0.1),
    ]
    links_df = spark.createDataFrame(
        link_rows, "node BIGINT, hub BIGINT, weight INT, hub_factor DOUBLE"
    )
    tables_before = spark.catalog.listTables()
    solution_rows = (
        solve_two_sided(generate_nodes_df(spark, n_nodes, 5), links_df)
        .orderBy("node")
        .collect()
    )

    null_hub_weights = np.sign(np.arange(n_nodes))
    small_hub_weights = np.pad([0, 4, 1], (0, n_nodes - 3))
    matrix = (
        5 * np.eye(n_nodes)
        - 0.001 * np.outer(null_hub_weights, null_hub_weights)
        - 0.1 * np.outer(small_hub_weights, small_hub_weights)
    )
    assert [row.solution for row in solution_rows] == pytest.approx(
        np.linalg.solve(matrix, np.ones(n_nodes))
    )
    assert max(rows_per_key) < n_nodes / 8
    assert spark.catalog.listTables() == tables_before
