"""Tests for aspect sentiment, crew filtering, credit repair, and collection from CSV files or search pages."""

import re
import string
from collections import Counter
from datetime import date
from statistics import fmean

from screenlens.catalog.roles import CREW_TERMS
from screenlens.plans import catalog, collection, files, pages, sentiment
from screenlens.plans.catalog_sql import TITLE_CATALOG_SQL
from screenlens.plans.collection_sql import RESOLVE_TITLES_SQL
from screenlens.plans.sentiment_sql import REVIEW_SENTIMENT_SQL, SCORE_SENTIMENT_SQL
from screenlens.sentiment.aspects import ASPECTS
from tests.support import by_hand
from tests.support.compare import assert_same_rows, read_csv_files, collect_rows
from tests.support.word_by_word import normalise_total


def as_tuples(rows):
    return [tuple(row.values()) for row in rows]


class TestAspects:
    def test_scores_known_sentences(self, spark, make_tables):
        texts = [
            "Good PLOT, plot and music.\xa0Bad plot!  Subplot good. 3.5 for (acting)",
            "plot",
            "good cast",
        ]
        authors = ["a", "a", None]
        reviews = [
            (seq, "u", "t", "h", text, authors[seq], date(2020, 1, 1))
            for seq, text in enumerate(texts)
        ]
        tables = make_tables(
            reviews=reviews, lexicon=[("good", "word", 2), ("bad", "word", -2)]
        )
        result_df = sentiment.aspect_sentiment(spark, tables.folder)
        expected = [
            (
                "u",
                "plot",
                2,
                3,
                1,
                1,
                (normalise_total(2) + normalise_total(-2.292)) / 3,
            ),
            ("u", "music", 1, 1, 1, 0, normalise_total(2)),
            ("u", "acting", 1, 1, 0, 0, 0.0),
        ]
        assert_same_rows(
            result_df, [dict(zip(result_df.columns, row)) for row in expected]
        )

    def test_matches_reference_on_full_tables(self, spark, tables):
        mentions = [
            (row["url"], aspect, row["seq"], sentence)
            for row in tables.query(REVIEW_SENTIMENT_SQL).to_pylist()
            for sentence in re.split(r"(?<=[.!?])\s+", row["review_text"])
            for aspect in {
                token.strip(string.punctuation).lower() for token in sentence.split()
            }
            & set(ASPECTS)
        ]
        review_rows = [
            (seq, None, None, None, mention[3], None, None)
            for seq, mention in enumerate(mentions)
        ]
        scores = (
            tables.query(SCORE_SENTIMENT_SQL, reviews=review_rows)
            .sort_by("seq")["text_score"]
            .to_pylist()
        )
        expected = [
            {
                "url": url,
                "aspect": aspect,
                "n_reviews": len({mention[2] for mention, _ in group}),
                "n_sentences": len(group),
                "n_positive": sum(score >= 0.05 for _, score in group),
                "n_negative": sum(score <= -0.05 for _, score in group),
                "mean_score": fmean(score for _, score in group),
            }
            for (url, aspect), group in by_hand.group_by(
                zip(mentions, scores), lambda pair: pair[0][:2]
            ).items()
        ]
        assert_same_rows(sentiment.aspect_sentiment(spark, tables.folder), expected)


def test_catalog_without_crew_matches_catalog_of_acting_credits(spark, tables):
    acting_credits = [
        row
        for row in tables.rows("credits")
        if not any(term in (row["role_name"] or "") for term in CREW_TERMS)
    ]
    expected = tables.query(
        TITLE_CATALOG_SQL, credits=as_tuples(acting_credits)
    ).to_pylist()
    assert_same_rows(catalog.catalog_without_crew(spark, tables.folder), expected)


def test_shifted_credits_are_repaired_or_quarantined(spark, make_tables, tmp_path):
    # Synthetic malformed rows, each paired with its expected repair (None if it cannot be repaired).
    valid_credit = ("90%", "80%", "Harbor", "Mia", "-", "2019", "Ann")
    cases = [
        (
            ("90%", "80%", "Harbor", "$5M", "2019-21", "Bo"),
            ("90%", "80%", "Harbor", None, "$5M", "2019-21", "Bo"),
        ),
        (
            ("90%", "Harbor", "Tom", "-", "2019", "Cy"),
            ("90%", None, "Harbor", "Tom", "-", "2019", "Cy"),
        ),
        (
            ("80%", "Harbor", "Tom", "-", "2019", "Di"),
            (None, "80%", "Harbor", "Tom", "-", "2019", "Di"),
        ),
        (
            ("No Score Yet", "7%", "99%", None, "-", "Ed"),
            ("No Score Yet", "7%", "99%", None, "-", None, "Ed"),
        ),
        (
            ("Harbor", "Flo", None, None, None, None),
            (None, None, "Harbor", None, None, None, "Flo"),
        ),
        (("90%", "80%", "-", "2019", "Gus", None), None),
        ((" 90%", "Harbor", "Tom", "-", "2019", "Hal"), None),
        ((None,) * 6, None),
    ]
    malformed_rows = [(seq, *values, None) for seq, (values, _) in enumerate(cases)]
    expected = [
        dict(
            zip(["seq", *by_hand.CREDIT_COLUMNS], (row[0], *repair) if repair else row),
            repaired=repair is not None,
        )
        for row, (_, repair) in zip(malformed_rows, cases)
    ]
    tables = make_tables(credits=[*malformed_rows, (99, *valid_credit)])
    assert_same_rows(
        catalog.repair_shifted_credits(spark, tables.folder, tmp_path), expected
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/credits"),
        expected + tables.rows("credits")[-1:],
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), expected[-3:])


def test_profiles_from_people_csv(spark, tables, tmp_path):
    people = by_hand.get_valid_records(tables, "people")
    profiles, credits, rejects = by_hand.run_profile_pipeline(
        tables, people=by_hand.to_table_rows(people, ("slug",))
    )
    n_credits = Counter(credit["person_seq"] for credit in credits)
    expected = [
        people[row["person_seq"]]
        | row
        | {
            "birthday": row["birth_date"] and row["birth_date"].isoformat(),
            "n_credits": n_credits[row["person_seq"]],
        }
        for row in profiles
    ]
    assert_same_rows(files.profiles_from_csv(spark, tables.folder, tmp_path), expected)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rejects"), rejects)
    written_birthdays = [
        record[3]
        for records in read_csv_files(tmp_path / "profiles")
        for record in records[1:]
    ]
    assert written_birthdays == [row["birthday"] or "" for row in expected]


def test_reviews_from_captured_search_pages(spark, tables):
    hits = as_tuples(collect_rows(pages.extract_search_hits(spark, tables.folder)))
    title_urls_sql = f"SELECT seq, title_url FROM titles LEFT JOIN ({RESOLVE_TITLES_SQL}) USING (seq)"
    resolved_titles = tables.query(title_urls_sql, title_index=hits)
    reviews, visits = by_hand.run_review_pipeline(tables, title_index=hits)
    reviews_by_page = by_hand.group_by(reviews, lambda row: row["page_url"])
    expected = [
        review | title | {"outcome": outcome}
        for title, (outcome, page_url) in zip(
            resolved_titles.sort_by("seq").to_pylist(), visits, strict=True
        )
        for review in reviews_by_page.get(page_url)
        or [dict.fromkeys(by_hand.REVIEW_COLUMNS) | {"pos": 0}]
    ]
    assert_same_rows(
        collection.reviews_from_search_pages(spark, tables.folder), expected
    )
