"""Test the Arrow batch size limits that bound Python worker memory, using synthetic pages."""

from datetime import datetime

from screenlens.collection.people import build_people_directory
from screenlens.collection.profiles import ProfileRun
from screenlens.pages.extraction import extract_listing_names
from screenlens.pages.fields import extract_fields, text
from screenlens.plans.streams import ingest_incremental
from screenlens.session import (
    BATCH_BYTES_SETTING,
    changed_settings,
    limit_arrow_batch_size,
)
from screenlens.sources.tables import SCHEMAS, write_table

N_PAGES = 120
PADDING = "x" * 100_000


def write_large_captures(spark, folder, page_kind, html):
    rows = [
        (n, f"site/p{n}", 200, html + PADDING, page_kind, datetime(2024, 1, 1))
        for n in range(N_PAGES)
    ]
    captures = spark.createDataFrame(rows, SCHEMAS["captured_pages"]).coalesce(1)
    return write_table(captures, f"{folder}/captured_pages.parquet", compression="zstd")


def test_extract_fields_splits_large_batches_and_keeps_keys_aligned(spark, batch_bytes):
    headlines = [None if n % 7 == 0 else f"{n}{PADDING}" for n in range(N_PAGES)]
    rows = [
        (n, "news", headline and f"<h1>{headline}")
        for n, headline in enumerate(headlines)
    ]
    pages = spark.createDataFrame(
        rows, "id INT, page_kind STRING, html STRING"
    ).coalesce(1)
    extracted = extract_fields(pages, ["headline"], {"headline": text("news", ".//h1")})
    assert extracted.select("id", "headline").collect() == list(enumerate(headlines))
    assert max(batch_bytes("out")) < 1 << 20


def test_listing_extraction_limits_input_batch_size(spark, tmp_path, batch_bytes):
    html = "<div class='desc'><span>1-50 of 6,000 names.</span></div><h3 class='lister-item-header'><a>Al Bo</a></h3>"
    names = extract_listing_names(
        write_large_captures(spark, tmp_path, "listing", html)
    )
    assert build_people_directory(names).count() == N_PAGES
    assert max(batch_bytes("in")) < 3 << 20
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_session_batch_size_is_not_overridden(spark):
    with changed_settings(
        spark, {BATCH_BYTES_SETTING: "12345"}
    ), limit_arrow_batch_size(spark):
        assert spark.conf.get(BATCH_BYTES_SETTING) == "12345"


def test_profile_extraction_limits_input_batch_size(spark, tmp_path, batch_bytes):
    captures = write_large_captures(
        spark, tmp_path, "profile", "<h1 class='celebrity-bio__h1'>Al Bo</h1>"
    )
    run = ProfileRun(
        spark.range(N_PAGES).selectExpr("id AS seq", "'p' || id AS slug"),
        captures,
        "site/",
    )
    assert [row.reason for row in run.rejected_people().collect()] == [
        "no_picture"
    ] * N_PAGES
    assert max(batch_bytes("in")) < 3 << 20


def test_review_ingestion_limits_input_batch_size(spark, tmp_path, batch_bytes):
    html = (
        "<div class='parent'><h3><a>Orbit</a></h3></div><a class='title'>Fine</a><div class='content'>Good.</div>"
        "<span class='display-name-link'><a>al</a></span><span class='review-date'>1 May 2020</span>"
    )
    write_large_captures(spark, tmp_path, "reviews", html)
    reviews = ingest_incremental(spark, str(tmp_path), str(tmp_path / "ingested"))
    assert sorted(reviews.select("page_id", "review_text").collect()) == [
        (n, "Good.") for n in range(N_PAGES)
    ]
    assert max(batch_bytes("in")) < 3 << 20
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None
