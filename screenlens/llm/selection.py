"""Filter documents by an operator's keep/reject decisions, preserving all columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count, struct

from screenlens.operators.groups import keep_first
from screenlens.sources.tables import write_table
from screenlens.sources.workspace import new_scratch_folder


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``rejected_df``, using a null-safe anti join.

    The rejected ids are materialized first so Spark knows their size and can broadcast a small set to avoid a shuffle.
    """
    return _join_on_doc_id(
        docs, _materialize_ids(rejected_df.select("doc_id").distinct()), "left_anti"
    )


def deduplicate_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` marked ``kept``, plus all rows with a null id. Expects a decision for every row.

    Among rows with the same id, the one whose text sorts first is retained.
    """
    grouped = decisions_df.dropna(subset="doc_id").groupBy("doc_id")
    id_stats_df = grouped.agg(bool_or("kept").alias("kept"), count("*").alias("n"))
    rejected_or_duplicate_ids = _materialize_ids(
        id_stats_df.filter("NOT kept OR n > 1").drop("n")
    )
    unique_df = _join_on_doc_id(docs, rejected_or_duplicate_ids, "left_anti")
    duplicate_ids = rejected_or_duplicate_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unique_df
    duplicates_df = _join_on_doc_id(docs, duplicate_ids, "left_semi").select(
        "doc_id", struct("*").alias("row")
    )
    return unique_df.union(
        keep_first(duplicates_df, ["doc_id"], ["row.text", "to_json(row)"]).select(
            "row.*"
        )
    )


def _materialize_ids(ids: DataFrame) -> DataFrame:
    folder = new_scratch_folder(ids.sparkSession, "verdicts")
    return write_table(ids.sortWithinPartitions("doc_id"), folder, compression="zstd")


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)
