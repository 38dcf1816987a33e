"""Test totals and CSV output of sharded and micro-batch runs. Failures and corrupt files are synthetic."""

import json
from itertools import accumulate
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from screenlens.plans import files, streams
from screenlens.plans.collection_sql import RESOLVE_TITLES_SQL
from screenlens.sources import layouts, stored_tables
from screenlens.streaming import pages
from screenlens.streaming.pages import ReviewExport, ReviewIngestion
from tests.support import by_hand
from tests.support.compare import assert_same_rows, read_csv_files, collect_rows
from tests.test_outputs import REVIEWS_HEADER, to_string_rows, read_csv_records
from tests.test_recovery import write_input_files, fail_on_call


def get_expected_reviews_by_page(tables):
    captures = [
        page for page in by_hand.fetched(tables) if page["page_kind"] == "reviews"
    ]
    return {page["page_id"]: by_hand.extract_stored_reviews(page) for page in captures}


def get_expected_daily_totals(tables):
    reviews_by_page = get_expected_reviews_by_page(tables)
    totals = []
    review_pages = [
        page for page in tables.rows("captured_pages") if page["page_kind"] == "reviews"
    ]
    for day, captures in sorted(
        by_hand.group_by(review_pages, lambda page: page["fetched_at"].date()).items()
    ):
        counts = [
            len(reviews_by_page[page["page_id"]])
            for page in captures
            if page["status"] == 200
        ]
        metrics = {
            "n_ok": len(counts),
            "n_completed": sum(map(bool, counts)),
            "n_reviews": sum(counts),
        }
        totals.append({"fetch_date": day, "n_pages": len(captures)} | metrics)
        totals[-1] |= {
            f"{name}_so_far": sum(row[f"n_{name}"] for row in totals)
            for name in ("pages", "reviews")
        }
    return totals


def assert_exported(folder, tables):
    written = [
        record
        for records in read_csv_files(folder / "reviews")
        for record in records[1:]
    ]
    assert sorted(written) == sorted(
        to_string_rows(
            sum(get_expected_reviews_by_page(tables).values(), []), layouts.REVIEWS
        )
    )


def test_streaming_export_writes_reviews_and_daily_totals(spark, tables, tmp_path):
    assert_same_rows(
        streams.stream_review_export(spark, tables.folder, tmp_path),
        get_expected_daily_totals(tables),
    )
    assert_exported(tmp_path, tables)


@pytest.mark.parametrize(
    ("module", "step", "n_visible"),
    [(pages, "publish", 1), (stored_tables, "mark_finished", 2)],
)
def test_failed_export_recovers_without_loss_or_duplicates(
    spark, built, tmp_path, monkeypatch, module, step, n_visible
):
    input_dir = write_input_files(built.arrow("captured_pages"), tmp_path / "inbox", 3)
    export = ReviewExport(spark, str(tmp_path))
    fail_on_call(monkeypatch, module, step, 2)
    with pytest.raises(StreamingQueryException):
        export.start(input_dir, files_per_batch=1).awaitTermination()
    batches = sorted((tmp_path / "reviews").iterdir())
    assert len(batches) == n_visible
    assert len(read_csv_records(batches[0], REVIEWS_HEADER)) == sum(
        row["n_reviews"] for row in collect_rows(export.batch_totals())
    )
    export.start(input_dir).awaitTermination()
    assert_same_rows(export.result(), get_expected_daily_totals(built))
    assert_exported(tmp_path, built)


def test_ingestion_totals_match_batch_totals(spark, tables):
    rows = collect_rows(streams.ingest_totals(spark, tables.folder))
    reviews_by_page = get_expected_reviews_by_page(tables)
    assert sum(row["pages_read"] for row in rows) == len(reviews_by_page)
    assert sum(row["reviews_produced"] for row in rows) == sum(
        map(len, reviews_by_page.values())
    )


def test_ingestion_totals_survive_restart_and_missing_report(spark, built, tmp_path):
    captures = built.arrow("captured_pages")
    reviews_by_page = get_expected_reviews_by_page(built)
    expected = []
    (tmp_path / "in box").mkdir()
    for batch_no in range(3):
        batch = captures.take(list(range(batch_no, len(captures), 3)))
        pq.write_table(batch, tmp_path / "in box" / f"[{batch_no}] 100%.parquet")
        ReviewIngestion(spark, str(tmp_path)).start(
            f"{tmp_path}/in box"
        ).awaitTermination()
        counts = [
            len(reviews_by_page[page_id])
            for page_id in batch["page_id"].to_pylist()
            if page_id in reviews_by_page
        ]
        expected.append(
            {
                "batch_no": batch_no,
                "pages_read": len(counts),
                "reviews_produced": sum(counts),
            }
        )
    reports = sorted((tmp_path / "totals").glob("*.json"))
    assert [json.loads(report.read_text()) for report in reports] == [
        row | {"origin": "observed"} for row in expected
    ]

    reports[1].unlink()
    totals = ReviewIngestion(spark, str(tmp_path)).totals()
    assert_same_rows(totals.drop("pages_so_far", "reviews_so_far"), expected)
    assert max(totals.collect())[-2:] == (
        len(reviews_by_page),
        sum(map(len, reviews_by_page.values())),
    )


def test_reviews_are_partitioned_by_worklist_shard(
    spark, built, tables, make_tables, tmp_path
):
    if tables is built:
        header = ",".join(layouts.TITLES.values())
        searches = [
            (row["title"], row["person"])
            for row in built.rows("title_index")
            if '"' not in row["title"]
        ]
        lines = [f'0,"{title}","{person}, Di",,,,,' for title, person in searches]
        shards = [
            (10**7 + n, "titles", f"é/{n}.csv", 0, "\n".join([header, *lines[n:]]))
            for n in (0, 40)
        ]
        rows = {
            name: [tuple(row.values()) for row in built.rows(name)]
            for name in ("title_index", "captured_pages")
        }
        tables = make_tables(
            csv_exports=[tuple(row.values()) for row in built.rows("csv_exports")]
            + shards,
            **rows,
        )
    worklist = by_hand.get_valid_records(tables, "titles")
    titles = by_hand.to_table_rows(
        worklist, tuple(layouts.data_columns(layouts.TITLES))
    )
    urls = {
        row["seq"]: row["title_url"]
        for row in tables.query(RESOLVE_TITLES_SQL, titles=titles).to_pylist()
    }
    reviews, visits = by_hand.run_review_pipeline(tables, titles=titles)
    reviews_by_page = by_hand.group_by(reviews, itemgetter("page_url"))
    for seq, (row, (outcome, page_url)) in enumerate(
        zip(worklist, visits, strict=True)
    ):
        row |= {
            "lead_name": row["cast_list"].partition(", ")[0],
            "title_url": urls.get(seq),
            "outcome": outcome,
        }
        row |= {
            "reason": outcome,
            "reviews": reviews_by_page[page_url],
            "n_reviews": len(reviews_by_page[page_url]),
        }
    shards = by_hand.group_by(worklist, itemgetter("file_path"))
    for rows in shards.values():
        for row, running_total in zip(
            rows, accumulate(row["n_reviews"] for row in rows)
        ):
            row["reviews_so_far"] = running_total

    assert_same_rows(files.reviews_from_csv(spark, tables.folder, tmp_path), worklist)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejects"),
        [row for row in worklist if not row["reviews"]],
    )
    report = [
        json.loads(line)
        for file in tmp_path.glob("report/*.json")
        for line in file.read_text().splitlines()
    ]
    assert sorted(entry["file_path"] for entry in report) == sorted(shards)
    for entry in report:
        shard_reviews = [
            review for row in shards[entry["file_path"]] for review in row["reviews"]
        ]
        folder = tmp_path / "reviews" / f"shard={entry['shard']}"
        assert entry["reviews_produced"] == len(
            shard_reviews
        ) and folder.exists() == bool(shard_reviews)
        assert not shard_reviews or sorted(
            read_csv_records(folder, REVIEWS_HEADER)
        ) == sorted(to_string_rows(shard_reviews, layouts.REVIEWS))
