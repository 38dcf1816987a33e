"""Tests that page lookups exceeding one filter's capacity are split into ID spans without shuffling the HTML."""

import pyarrow.parquet as pq
import pytest

from screenlens.operators.membership import KEYS_PER_WORD
from screenlens.operators.spans import Spans, in_turn
from screenlens.pages.captures import FILTER_WORDS_SETTING, get_pages_by_id
from screenlens.pages.extraction import extract_raw_fields
from screenlens.pages.store import PageStore
from screenlens.plans import collection
from screenlens.sources.tables import write_table
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.plans import exchanged_columns, sum_scan_metric

PAGE_COLUMNS = [
    "id AS page_id",
    "string(id) AS url",
    "200 AS status",
    "'<p>' || id AS html",
    "'title' AS page_kind",
    "now() AS fetched_at",
]


def make_session_with_filter_size(spark, n_ids):
    session = spark.newSession()
    session.conf.set(FILTER_WORDS_SETTING, n_ids // KEYS_PER_WORD)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    ("ids", "n_spans"),
    [
        ([], 1),
        ([None, *range(100)], 1),
        ([-(2**63), *range(250), *range(10**6, 10**9, 10**7), 2**63 - 1], 4),
    ],
    ids=["none", "just enough", "crowded and distant"],
)
def test_spans_cover_each_id_once_within_capacity(spark, ids, n_spans):
    ids_df = spark.createDataFrame([(id_value,) for id_value in ids], "id BIGINT")
    ids_by_span = [
        [row.id for row in ids_df.filter(predicate).collect()]
        for predicate in Spans.holding(ids_df, "id", 100).conditions()
    ]
    assert sum(ids_by_span, []) == [
        id_value for id_value in ids if id_value is not None
    ]
    assert len(ids_by_span) == n_spans and max(map(len, ids_by_span)) <= 100


def test_read_amplification_depends_on_file_layout(spark, tmp_path):
    spans = Spans("id", [999, 1999, 2499])
    df = spark.range(0, 4000, 1, 4)
    assert spans.readings_of(write_table(df, f"{tmp_path}/ordered")) == 1.25
    assert (
        spans.readings_of(write_table(df.repartition(4, "id"), f"{tmp_path}/mixed"))
        == 4
    )
    assert spans.readings_of(df) == float("inf")


@pytest.mark.parametrize("is_stored", [False, True], ids=["files", "store"])
def test_spans_prune_scans_and_parse_few_false_positives(spark, tmp_path, is_stored):
    session = make_session_with_filter_size(spark, 260)
    captures = write_table(
        session.range(0, 8000, 1, 32).selectExpr(*PAGE_COLUMNS), f"{tmp_path}/files"
    )
    if is_stored:
        PageStore.write(captures, f"{tmp_path}/store")
        captures = PageStore.open(session, f"{tmp_path}/store")
    pages = get_pages_by_id(
        captures, session.range(0, 8000, 8).toDF("page_id"), "title"
    )
    assert (
        len(pages.candidates) == 4
        and sum(span_df.count() for span_df in pages.candidates) < 1100
    )
    assert (
        sum(
            sum_scan_metric(span_df, "numOutputRows", "html")
            for span_df in pages.candidates
        )
        < 9000
    )
    raw_fields_df = extract_raw_fields(pages, ["url"], ["reviews"])
    assert not any(
        "html" in columns
        for df in (*pages.candidates, raw_fields_df)
        for columns in exchanged_columns(df)
    )
    assert sorted(int(row.url) for row in raw_fields_df.collect()) == list(
        range(0, 8000, 8)
    )


def test_pipelines_match_reference_with_multiple_spans(
    spark, sample, tmp_path, monkeypatch
):
    for table_name in ("people", "titles", "title_index"):
        pq.write_table(sample.arrow(table_name), tmp_path / f"{table_name}.parquet")
    captures = sample.arrow("captured_pages").sort_by("page_id")
    captures_dir = tmp_path / "captured_pages.parquet"
    captures_dir.mkdir()
    for offset in range(0, len(captures), 50):
        pq.write_table(
            captures[offset : offset + 50], captures_dir / f"{offset}.parquet"
        )
    span_counts = []
    monkeypatch.setattr(
        "screenlens.pages.extraction.in_turn",
        lambda span_dfs: span_counts.append(len(span_dfs)) or in_turn(span_dfs),
    )

    credits_df = collection.profiles_and_credits(
        make_session_with_filter_size(spark, 100), str(tmp_path)
    )
    assert_same_rows(credits_df, by_hand.run_profile_pipeline(sample)[1])
    assert_same_rows(
        collection.review_dataset(
            make_session_with_filter_size(spark, 24), str(tmp_path)
        ),
        by_hand.run_review_pipeline(sample)[0],
    )
    assert len(span_counts) == 3 and min(span_counts) > 1
