"""Test that interrupted jobs recover without data loss or duplicates, using injected failures."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from screenlens.plans import end_to_end, streams, streams_sql
from screenlens.plans.inputs import read_lexicon
from screenlens.sources import stored_tables
from screenlens.sources.stored_tables import KeyedTable
from screenlens.sources.workspace import Scratch, get_shared_folder
from screenlens.streaming.catalog import TitleCatalog
from screenlens.streaming.crawl import BlockEpisodes, CrawlHealth, ReviewFetchLag
from screenlens.streaming.pages import ReviewIngestion
from screenlens.streaming.sentiment import ReviewSentiment, WeeklySentiment
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows


def fail_on_call(monkeypatch, module, name, call_number):
    """Patch a function to raise only on the given call (1-based), and return the list of recorded calls."""
    original, calls = getattr(module, name), []

    def call_or_fail(*args):
        calls.append(args)
        if len(calls) == call_number:
            raise OSError("stopped")
        return original(*args)

    monkeypatch.setattr(module, name, call_or_fail)
    return calls


def write_input_files(table, input_dir, n_files):
    input_dir.mkdir()
    for index in range(n_files):
        pq.write_table(
            table.take(list(range(index, len(table), n_files))),
            input_dir / f"{index}.parquet",
        )
    return str(input_dir)


class TestKeyedTable:
    SCHEMA = "id INT, revision INT, value STRING"

    def test_precedence_idempotency_and_snapshots(self, spark, tmp_path):
        table = KeyedTable(
            spark, str(tmp_path), self.SCHEMA, ["id"], ["revision"], max_steps=2
        )
        changes = [
            [(1, 5, "a"), (2, 1, "b")],
            [(1, 4, "late")],
            [(2, 1, "c"), (3, 1, "d")],
            [],
            [(3, 2, "e")],
        ]
        for version, rows in enumerate(changes):
            table.write(spark.createDataFrame(rows, self.SCHEMA), version)
        replayed = table.write(spark.createDataFrame([(9, 9, "again")], self.SCHEMA), 4)
        assert replayed.collect() == [(3, 2, "e")]
        assert sorted(table.read().collect()) == [(1, 5, "a"), (2, 1, "c"), (3, 2, "e")]
        assert {Path(file).parent.name for file in table.read().inputFiles()} == {
            "000000000004-snapshot"
        }

    def test_failed_merge_leaves_table_unchanged(self, spark, tmp_path, monkeypatch):
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["id"])
        table.write(spark.createDataFrame([(1, 1, "old")], self.SCHEMA), 0)
        incoming = spark.createDataFrame([(1, 2, "new")], self.SCHEMA)
        with pytest.raises(PySparkException):
            table.write(
                incoming.selectExpr(
                    "id", "revision", "string(raise_error('stopped')) AS value"
                ),
                1,
            )
        fail_on_call(monkeypatch, stored_tables, "mark_finished", 1)
        with pytest.raises(OSError):
            table.merge(incoming)
        assert table.read().collect() == [(1, 1, "old")]
        assert table.merge(incoming).collect() == [(1, 2, "new", "updated")]
        assert table.read().collect() == [(1, 2, "new")]


@pytest.mark.parametrize(
    ("stream", "sql"),
    [
        (TitleCatalog, streams_sql.MAINTAINED_CATALOG_SQL),
        (ReviewSentiment, streams_sql.SCORED_REVIEWS_SQL),
        (WeeklySentiment, streams_sql.WEEKLY_SENTIMENT_SQL),
        (CrawlHealth, streams_sql.CRAWL_HEALTH_SQL),
        (BlockEpisodes, streams_sql.BLOCK_EPISODES_SQL),
        (ReviewFetchLag, streams_sql.REVIEW_FETCH_LAG_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_recovers_from_mid_batch_failure(
    spark, built, tmp_path, monkeypatch, stream, sql
):
    lexicon_args = (
        [read_lexicon(spark, built.folder)] if stream.table == "reviews" else []
    )
    input_dir = write_input_files(built.arrow(stream.table), tmp_path / "inbox", 3)
    fail_on_call(monkeypatch, stored_tables, "mark_finished", 2)
    with pytest.raises(StreamingQueryException):
        stream(spark, str(tmp_path), *lexicon_args).start(
            input_dir, files_per_batch=1
        ).awaitTermination()
    restarted = stream(spark, str(tmp_path), *lexicon_args)
    restarted.start(input_dir, files_per_batch=1).awaitTermination()
    assert_same_rows(restarted.result(), built.query(sql).to_pylist())


def test_stream_preserves_counts_on_failure_after_commit(
    spark, built, tmp_path, monkeypatch
):
    input_dir = write_input_files(built.arrow("captured_pages"), tmp_path / "inbox", 3)
    original = stored_tables.mark_finished

    def commit_and_fail(*args):
        original(*args)
        monkeypatch.undo()
        raise OSError("stopped")

    monkeypatch.setattr(stored_tables, "mark_finished", commit_and_fail)
    stream = CrawlHealth(spark, str(tmp_path))
    with pytest.raises(StreamingQueryException):
        stream.start(input_dir, files_per_batch=1).awaitTermination()
    stream.start(input_dir, files_per_batch=1).awaitTermination()
    assert_same_rows(
        stream.result(), built.query(streams_sql.CRAWL_HEALTH_SQL).to_pylist()
    )


@pytest.mark.parametrize(
    ("step", "call"), [("publish", 2), ("mark_finished", 3)], ids=["changes", "results"]
)
def test_downstream_query_recovers_from_failure_after_commit(
    spark, built, tmp_path, monkeypatch, step, call
):
    reviews = built.arrow("reviews").sort_by([("seq", "descending")])
    stream = WeeklySentiment(spark, str(tmp_path), read_lexicon(spark, built.folder))
    input_dir = write_input_files(reviews[:200], tmp_path / "inbox", 1)
    original = getattr(stored_tables, step)
    calls = []
    stream.start(input_dir).awaitTermination()

    def commit_and_fail(*args):
        calls.append(original(*args))
        if len(calls) == call:
            raise OSError("stopped")

    monkeypatch.setattr(stored_tables, step, commit_and_fail)
    pq.write_table(reviews[200:], f"{input_dir}/earlier reviews.parquet")
    with pytest.raises(StreamingQueryException):
        stream.start(input_dir).awaitTermination()
    query = stream.start(input_dir, every="1 second")
    query.processAllAvailable()
    query.stop()
    assert_same_rows(
        stream.result(), built.query(streams_sql.WEEKLY_SENTIMENT_SQL).to_pylist()
    )


def test_stream_processes_each_file_exactly_once(spark, built, tmp_path):
    input_dir = write_input_files(built.arrow("captured_pages"), tmp_path / "inbox", 2)
    stream = ReviewIngestion(spark, str(tmp_path))
    query = stream.start(input_dir, every="1 second", files_per_batch=1)
    query.processAllAvailable()
    query.stop()
    stream.start(input_dir).awaitTermination()
    pages = [page for page in by_hand.fetched(built) if page["page_kind"] == "reviews"]
    assert_same_rows(
        stream.result(),
        [row for page in pages for row in by_hand.extract_stored_reviews(page)],
    )


def test_backfill_is_idempotent(spark, built, tmp_path):
    first_run_rows = collect_rows(
        streams.stream_crawl_health(spark, built.folder, tmp_path)
    )
    assert_same_rows(
        streams.stream_crawl_health(spark, built.folder, tmp_path), first_run_rows
    )


@pytest.mark.parametrize("as_folder", [True, False])
def test_rerun_ingests_new_source_rows(spark, built, tmp_path, as_folder):
    captures = built.arrow("captured_pages")
    table_path = tmp_path / "captured_pages.parquet"
    if as_folder:
        write_input_files(captures[:9], table_path, 2)
    else:
        pq.write_table(captures[:9], table_path)
    streams.stream_crawl_health(spark, str(tmp_path), tmp_path / "out")
    pq.write_table(
        *(
            (captures[9:], table_path / "later.parquet")
            if as_folder
            else (captures, table_path)
        )
    )
    result = streams.stream_crawl_health(spark, str(tmp_path), tmp_path / "out")
    assert_same_rows(result, built.query(streams_sql.CRAWL_HEALTH_SQL).to_pylist())
    assert (tmp_path / "out" / "inbox").exists() != as_folder


def test_restarted_pipeline_skips_completed_stages(spark, built, tmp_path, monkeypatch):
    expected = collect_rows(end_to_end.listing_to_sentiment(spark, built.folder))
    commits = fail_on_call(monkeypatch, end_to_end, "mark_finished", 3)
    with pytest.raises(OSError):
        end_to_end.listing_to_sentiment(spark, built.folder, tmp_path)
    assert_same_rows(
        end_to_end.listing_to_sentiment(spark, built.folder, tmp_path), expected
    )
    assert [Path(folder).name[0] for _, folder in commits] == list("123345")
    assert expected and {folder.name for folder in tmp_path.glob("[1-5]*/*/")} == {
        "people",
        "profiles",
        "credits",
        "titles",
        "reviews",
        "labelled_reviews",
        "rejects",
        "report",
    }


def test_scratch_context_removes_only_its_own_tables(spark):
    shared_folder = Path(urlparse(get_shared_folder(spark)).path)
    with Scratch(spark) as outer:
        outer_df = outer.save(spark.range(3))
        with Scratch(spark) as inner:
            assert inner.save_counted(spark.range(5), "id > 0")[1] == 4
            assert len(list(shared_folder.glob("scratch-*"))) == 2
        assert outer_df.count() == 3
    assert not list(shared_folder.glob("scratch-*"))


def test_shared_folder_uses_session_checkpoint_dir(spark, tmp_path):
    original_folder = get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", f"{tmp_path}/")
    first = get_shared_folder(session)
    second = get_shared_folder(session)
    spark.sparkContext.setCheckpointDir(original_folder)
    assert first == second and Path(urlparse(first).path).parent == tmp_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
