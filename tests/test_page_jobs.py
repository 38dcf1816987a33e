"""Compare the HTML parsing jobs with a row-by-row reference implementation that uses its own parser."""

import re
from itertools import groupby
from operator import itemgetter
from urllib.parse import parse_qs, urlsplit

import pytest

from screenlens.plans import collection, end_to_end, merges, pages, steps, streams
from screenlens.plans.catalog_sql import TITLE_CATALOG_SQL
from screenlens.plans.sentiment_sql import REVIEW_SENTIMENT_SQL
from tests.support import by_hand
from tests.support.by_hand import get_latest_pages, fetched, group_by
from tests.support.compare import assert_same_rows, collect_rows


def get_expected_filmography(tables):
    return [
        row
        for page in get_latest_pages(tables, "profile")
        for row in by_hand.extract_filmography(page)
    ]


def test_listing_names(spark, tables):
    assert_same_rows(
        pages.extract_listing_names(spark, tables.folder), by_hand.listing_names(tables)
    )
    assert_same_rows(
        steps.cap_listing(spark, tables.folder), by_hand.capped_names(tables)
    )


def test_people_directory(spark, tables):
    assert_same_rows(
        collection.people_directory(spark, tables.folder),
        by_hand.people_directory(tables),
    )


def test_slug_collisions(spark, tables):
    names = [row["name"] for row in by_hand.listing_names(tables)]
    expected = [
        {
            "slug": slug,
            "n_names": len(distinct),
            "n_listed": len(slug_names),
            "name_list": " | ".join(distinct),
        }
        for slug, slug_names in group_by(
            names, lambda name: by_hand.fold_accents(by_hand.slug_of(name))
        ).items()
        if len(distinct := sorted(set(slug_names))) > 1
    ]
    assert_same_rows(pages.slug_collisions(spark, tables.folder), expected)


def test_listing_chain_traversal(spark, tables):
    ranges = {
        page["url"]: by_hand.listing_range(page)
        for page in get_latest_pages(tables, "listing")
    }
    next_urls = by_hand.links(tables, "next")
    paths_by_url = {url: [] for url in ranges}
    for start_url in (
        url for url in ranges if (ranges[url]["range_text"] or "").startswith("1-")
    ):
        url, visited = start_url, set()
        while url in ranges and url not in visited:
            paths_by_url[url].append((len(visited), start_url))
            visited.add(url)
            url = (
                next_urls.get(url)
                if (ranges[url]["range_end"] or 0) < 250_000
                else None
            )
    expected = [
        dict(
            zip(("url", "hops", "start_url"), (url, *min(paths, default=(None, None))))
        )
        for url, paths in paths_by_url.items()
    ]
    assert_same_rows(pages.listing_chain_walk(spark, tables.folder), expected)


def test_links(spark, tables):
    expected = [
        {"url": url, "link_kind": kind, "target_url": target}
        for kind in by_hand.LINK_SELECTORS
        for url, target in by_hand.links(tables, kind).items()
    ]
    assert_same_rows(pages.extract_links(spark, tables.folder), expected)


def test_search_hits(spark, tables):
    expected = []
    for page in get_latest_pages(tables, "search"):
        (title,) = parse_qs(urlsplit(page["url"]).query).get("title", [None])
        person = page["tree"].first(by_hand.LINK_SELECTORS["person_hit"][1])
        for rank, hit in enumerate(
            page["tree"].select(by_hand.LINK_SELECTORS["title_hit"][1]), 1
        ):
            if (
                title
                and not page["url"].endswith("%")
                and (url := by_hand.resolve_link(page, hit))
            ):
                name = person and person.shown()
                expected.append(
                    {"title": title, "person": name, "hit_rank": rank, "title_url": url}
                )
    assert_same_rows(pages.extract_search_hits(spark, tables.folder), expected)


def test_profiles(spark, tables):
    expected = [
        by_hand.profile_of(page) for page in get_latest_pages(tables, "profile")
    ]
    assert_same_rows(pages.extract_profiles(spark, tables.folder), expected)


@pytest.mark.parametrize(
    "job", [pages.extract_listing_names, pages.extract_profiles, pages.extract_reviews]
)
def test_inline_svg_and_mathml_do_not_affect_extracted_fields(
    spark, built, make_tables, job
):
    markup = '<svg class="i"/><svg><title/><style/><style>a{}</style><path d="M0 0"/></svg><math><mspace/></math>'
    captures = [
        page
        | {"html": page["html"] and re.sub("(?=<(?:a|h1|p) )", markup, page["html"])}
        for page in built.rows("captured_pages")
    ]
    modified_tables = make_tables(
        captured_pages=[tuple(page.values()) for page in captures]
    )
    assert_same_rows(
        job(spark, modified_tables.folder), collect_rows(job(spark, built.folder))
    )


def test_filmography_rows(spark, tables):
    expected = [
        row | {"n_cells": len(row["cells"]), "cells": "\n".join(row["cells"])}
        for row in get_expected_filmography(tables)
    ]
    assert_same_rows(pages.extract_filmography_rows(spark, tables.folder), expected)


def test_credit_rows_preserve_cell_positions(spark, tables, tmp_path):
    rows_by_validity = group_by(
        get_expected_filmography(tables), lambda row: len(row["cells"]) in (5, 6)
    )
    expected = [
        row
        | dict(
            zip(
                by_hand.CREDIT_COLUMNS,
                [*by_hand.pad_to_six_cells(row["cells"]), row["name"]],
            )
        )
        | {"had_empty_cell": "" in row["cells"]}
        for row in rows_by_validity[True]
    ]
    assert_same_rows(pages.shape_credit_rows(spark, tables.folder, tmp_path), expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejects").drop("reason"),
        rows_by_validity[False],
    )


def test_profile_pipeline(spark, tables):
    profiles, credits, rejects = by_hand.run_profile_pipeline(tables)
    assert_same_rows(collection.profile_dataset(spark, tables.folder), profiles)
    assert_same_rows(collection.profiles_and_credits(spark, tables.folder), credits)
    assert_same_rows(collection.split_rejects(spark, tables.folder), rejects)


def test_profile_change_history(spark, tables, settings):
    # Use many small partitions so that versions span partition boundaries.
    settings(
        {
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    profiles = [
        by_hand.profile_of(page)
        for page in fetched(tables)
        if page["page_kind"] == "profile"
    ]
    expected = []
    for captures in group_by(
        filter(by_hand.is_complete, profiles), itemgetter("url")
    ).values():
        runs = [
            list(run)
            for _, run in groupby(captures, itemgetter(*by_hand.PROFILE_COLUMNS))
        ]
        starts = [run[0]["fetched_at"] for run in runs] + [None]
        expected += [
            run[0]
            | {
                "version_no": n,
                "valid_from": starts[n - 1],
                "valid_to": starts[n],
                "n_captures": len(run),
            }
            for n, run in enumerate(runs, 1)
        ]
    assert_same_rows(pages.profile_change_history(spark, tables.folder), expected)


def test_reviews(spark, tables):
    expected = [
        row
        for page in get_latest_pages(tables, "reviews")
        for row in by_hand.extract_page_reviews(page)
    ]
    assert_same_rows(pages.extract_reviews(spark, tables.folder), expected)
    assert_same_rows(steps.parse_review_dates(spark, tables.folder), expected)


def test_zips_authors_and_dates_by_position(spark, tables):
    expected = []
    for page in get_latest_pages(tables, "reviews"):
        authors, dates = page["tree"].select(by_hand.AUTHOR_SELECTOR), page[
            "tree"
        ].select(by_hand.DATE_SELECTOR)
        aligned = len(authors) == len(dates)
        expected += [
            page
            | {
                "pos": pos,
                "review_author": author.shown(),
                "date_text": date.shown(),
                "aligned": aligned,
            }
            for pos, (author, date) in enumerate(zip(authors, dates))
        ]
    assert_same_rows(steps.zip_by_position(spark, tables.folder), expected)


def test_counters_and_coverage(spark, tables):
    coverage = []
    for page in get_latest_pages(tables, "reviews"):
        loaded, advertised = len(
            page["tree"].select("#main .review-container")
        ), by_hand.parse_advertised_count(page)
        has_more = None if advertised is None else loaded < advertised
        coverage.append(
            page
            | {
                "loaded": loaded,
                "advertised": advertised,
                "has_more": has_more,
                "range_end": None,
            }
        )
    listings = [
        page | by_hand.listing_range(page) | {"advertised": None}
        for page in get_latest_pages(tables, "listing")
    ]
    assert_same_rows(pages.review_page_coverage(spark, tables.folder), coverage)
    assert_same_rows(steps.parse_counters(spark, tables.folder), coverage + listings)


def test_review_pipeline(spark, tables):
    reviews, visits = by_hand.run_review_pipeline(tables)
    totals = [
        {
            "outcome": outcome,
            "n_titles": sum(visit_outcome == outcome for visit_outcome, _ in visits),
            "n_pages": len(
                {
                    url
                    for visit_outcome, url in visits
                    if visit_outcome == outcome and url
                }
            ),
            "n_reviews": len(reviews) if outcome == "completed" else 0,
        }
        for outcome in (
            "unresolved",
            "no_title_page",
            "no_reviews_link",
            "no_reviews_page",
            "no_reviews",
            "completed",
        )
    ]
    assert_same_rows(collection.review_dataset(spark, tables.folder), reviews)
    assert_same_rows(collection.run_totals(spark, tables.folder), totals)


def test_layout_drift(spark, tables):
    required_selectors = {
        "listing": [by_hand.NAME_SELECTOR, by_hand.RANGE_SELECTOR],
        "title": [by_hand.LINK_SELECTORS["reviews"][1]],
        "reviews": [by_hand.TITLE_SELECTOR, by_hand.COUNTER_SELECTOR],
    }

    def is_broken(page):
        if page["page_kind"] == "profile":
            return not by_hand.is_complete(by_hand.profile_of(page))
        return not all(map(page["tree"].first, required_selectors[page["page_kind"]]))

    expected = []
    monitored = [page for page in fetched(tables) if page["page_kind"] != "search"]
    for (kind, day), group in group_by(
        monitored, lambda page: (page["page_kind"], page["fetched_at"].date())
    ).items():
        n_broken = sum(map(is_broken, group))
        counts = {
            "n_pages": len(group),
            "n_broken": n_broken,
            "broken_share": n_broken / len(group),
        }
        expected.append({"page_kind": kind, "fetch_date": day} | counts)
    assert_same_rows(pages.layout_drift_report(spark, tables.folder), expected)


def test_profile_upsert(spark, tables):
    saved = sorted(tables.rows("person_profiles"), key=itemgetter("seq"))
    captured = sorted(
        map(by_hand.profile_of, get_latest_pages(tables, "profile")),
        key=itemgetter("fetched_at", "page_id"),
    )
    existing = {row["name"]: row for row in saved if row["name"]}
    incoming = {
        row["name"]: row for row in captured if row["name"] and by_hand.is_complete(row)
    }
    assert_same_rows(
        merges.upsert_profiles(spark, tables.folder),
        by_hand.upsert_rows(existing, incoming, by_hand.PROFILE_COLUMNS),
    )


def test_review_upsert(spark, tables, tmp_path):
    key = itemgetter("url", "review_author")
    saved = sorted(tables.rows("reviews"), key=itemgetter("seq"))
    collected = sorted(
        by_hand.run_review_pipeline(tables)[0],
        key=itemgetter("page_url", "pos"),
        reverse=True,
    )
    existing, incoming = (
        {key(row): row for row in rows if all(key(row))} for rows in (saved, collected)
    )
    expected = by_hand.upsert_rows(existing, incoming, by_hand.REVIEW_COLUMNS)
    assert_same_rows(merges.upsert_reviews(spark, tables.folder, tmp_path), expected)
    missing_key_rows = [row for row in saved + collected if not all(key(row))]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select(*by_hand.REVIEW_COLUMNS),
        missing_key_rows,
    )


def test_streamed_reviews(spark, tables):
    captures = [page for page in fetched(tables) if page["page_kind"] == "reviews"]
    expected = [
        row for page in captures for row in by_hand.extract_stored_reviews(page)
    ]
    assert_same_rows(streams.ingest_incremental(spark, tables.folder), expected)


def test_streamed_credits(spark, tables):
    latest_pages = {
        page["url"]: page for page in fetched(tables) if page["page_kind"] == "profile"
    }
    rows = [
        row
        for page in latest_pages.values()
        for row in by_hand.extract_filmography(page)
        if by_hand.is_complete(row)
    ]
    expected = [credit for credit in map(by_hand.shifted_credit, rows) if credit]
    assert_same_rows(streams.stream_profile_credits(spark, tables.folder), expected)


def test_end_to_end_pipeline(spark, tables):
    people = by_hand.to_table_rows(by_hand.people_directory(tables), ("slug",))
    credits = by_hand.to_table_rows(
        by_hand.run_profile_pipeline(tables, people=people)[1], by_hand.CREDIT_COLUMNS
    )
    titles = [
        tuple(row.values())
        for row in tables.query(TITLE_CATALOG_SQL, credits=credits).to_pylist()
    ]
    reviews = by_hand.run_review_pipeline(tables, titles=titles)[0]
    labelled = tables.query(
        REVIEW_SENTIMENT_SQL,
        reviews=by_hand.to_table_rows(reviews, by_hand.REVIEW_COLUMNS),
    ).to_pylist()
    expected = [reviews[row["seq"]] | row for row in labelled]
    assert_same_rows(end_to_end.listing_to_sentiment(spark, tables.folder), expected)
