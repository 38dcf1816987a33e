"""Per-URL fetch history, kept as an aggregate that later attempts can be merged into incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_url_histories(captures: DataFrame) -> DataFrame:
    """Aggregate captures into one history row per ``url``.

    Each row has the latest successful page or null (``current``), the latest attempt (``last``), whether any attempt
    returned 404 (``was_missing``), and the number of ``attempts``.
    """
    return merge_histories(to_single_attempt_histories(captures))


def to_single_attempt_histories(captures: DataFrame) -> DataFrame:
    """Convert each capture to a history row with a single attempt."""
    return captures.selectExpr(
        "url",
        "if(status = 200, struct(fetched_at, page_id, page_kind), NULL) AS current",
        "struct(fetched_at, page_id, status) AS last",
        "status <=> 404 AS was_missing",
        "1L AS attempts",
    )


def merge_histories(histories: DataFrame) -> DataFrame:
    """Merge histories by ``url``. Order does not matter, so a late-arriving capture never overwrites a newer page."""
    return histories.groupBy("url").agg(
        *(F.max(name).alias(name) for name in ("current", "last", "was_missing")),
        F.sum("attempts").alias("attempts")
    )
