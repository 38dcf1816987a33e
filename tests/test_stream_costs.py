"""Tests that ingesting 1,000 new rows touches under 10% of 1,000,000 stored rows, using synthetic data."""

import pytest

from screenlens.plans.inputs import read_lexicon
from screenlens.streaming.catalog import TitleCatalog
from screenlens.streaming.crawl import ReviewFetchLag
from screenlens.streaming.sentiment import WeeklySentiment
from tests.support.plans import sum_scan_metric

N_STORED, N_NEW = 1_000_000, 1000

# All rows share one title to simulate a hot key, such as a talk show. Half of the new credits and reviews replace
# stored rows spread across the table, and half of the new fetches arrive up to two days late.
ORIGINAL_ID_EXPR = f"if(id >= {N_STORED} AND id % 2 = 0, (id - {N_STORED}) * 997, id)"
SEQ_EXPR = f"{ORIGINAL_ID_EXPR} * 100 - int(id >= {N_STORED}) AS seq"
COLUMN_EXPRS_BY_JOB = {
    TitleCatalog: [
        SEQ_EXPR,
        "'' AS critic_score",
        "'' AS audience_score",
        "'Talk' AS title",
        "'' AS role_name",
        "'' AS box_office",
        "'' AS release_year",
        f"string({ORIGINAL_ID_EXPR}) AS person",
    ],
    WeeklySentiment: [
        SEQ_EXPR,
        "'talk' AS url",
        "'Talk' AS title",
        "'-' AS review_title",
        "'-' AS review_text",
        f"string({ORIGINAL_ID_EXPR}) AS review_author",
        f"date_from_unix_date(int({ORIGINAL_ID_EXPR} % 90000)) AS review_date",
    ],
    ReviewFetchLag: [
        "id AS page_id",
        "'talk' AS url",
        "200 AS status",
        "if(id % 3 = 0, 'reviews', 'title') AS page_kind",
        f"timestamp_seconds(id * 3 - if(id >= {N_STORED} AND id % 2 = 0, (id - {N_STORED}) * 172, 0)) AS fetched_at",
    ],
}


def ingest_batch(job, start_id, end_id):
    batch_df = job.spark.range(start_id, end_id).selectExpr(
        *COLUMN_EXPRS_BY_JOB[type(job)]
    )
    batch_df.write.mode("append").parquet(f"{job.folder}/inbox")
    job_run = job.start(f"{job.folder}/inbox")
    job_run.awaitTermination()
    return job_run


@pytest.mark.parametrize(
    "stream", [TitleCatalog, WeeklySentiment], ids=lambda stream: stream.__name__
)
def test_state_lookups_are_limited_to_batch_keys(spark, built, tmp_path, stream):
    job = stream(
        spark,
        str(tmp_path),
        *([read_lexicon(spark, built.folder)] if stream.table == "reviews" else []),
    )
    ingest_batch(job, 0, N_STORED)
    input_progress, changes_progress, results_progress = (
        query.lastProgress
        for query in ingest_batch(job, N_STORED, N_STORED + N_NEW).queries
    )
    assert [
        progress.numInputRows
        for progress in (input_progress, changes_progress, results_progress)
    ] == [N_NEW, N_NEW, N_NEW * 3 // 2]
    assert changes_progress.stateOperators[0].numRowsTotal == N_STORED + N_NEW // 2
    for (state_operator,) in (
        changes_progress.stateOperators,
        results_progress.stateOperators,
    ):
        assert 0 < state_operator.numRowsUpdated < state_operator.numRowsTotal / 10
        assert state_operator.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0


def test_fetch_batch_scans_only_affected_days(spark, tmp_path, monkeypatch):
    job = ReviewFetchLag(spark, str(tmp_path))
    scan_dfs = []
    ingest_batch(job, 0, N_STORED)

    def spy_fetches_in(slots):
        scan_dfs.append(ReviewFetchLag.fetches_in(job, slots))
        return scan_dfs[-1]

    monkeypatch.setattr(job, "fetches_in", spy_fetches_in)
    ingest_batch(job, N_STORED, N_STORED + N_NEW)
    assert (
        N_NEW
        < sum(sum_scan_metric(scan_df, "numOutputRows") for scan_df in scan_dfs)
        < N_STORED / 10
    )
