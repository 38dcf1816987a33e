"""Helpers for inspecting a DataFrame's executed physical plan and its metrics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def executed_plan_nodes(df: DataFrame) -> list:
    """Execute the DataFrame and return the nodes of its final physical plan."""
    df.toArrow()
    return list(_walk_plan(df._jdf.queryExecution().executedPlan()))


def exchanged_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle or broadcast exchange."""
    return [
        set(node.schema().fieldNames())
        for node in executed_plan_nodes(df)
        if node.nodeName().endswith("Exchange")
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total number of records written across all shuffles."""
    shuffles = [
        node for node in executed_plan_nodes(df) if node.nodeName() == "Exchange"
    ]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def sum_scan_metric(df: DataFrame, metric: str, column: str | None = None) -> int:
    """Sum a metric such as ``numFiles`` over the Parquet scans, optionally only those that read ``column``."""
    scans = [
        node
        for node in executed_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    ]
    matching_scans = [
        scan for scan in scans if column in (None, *scan.schema().fieldNames())
    ]
    return sum(scan.metrics().apply(metric).value() for scan in matching_scans)


def _walk_plan(node) -> Iterator:
    yield node
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    else:
        children = node.children()
        for index in range(children.size()):
            yield from _walk_plan(children.apply(index))
