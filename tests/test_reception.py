"""Test the shuffles and results of the per-person sentiment report, using synthetic rows."""

import pytest

from screenlens.sentiment.reception import person_sentiment
from screenlens.sources.tables import SCHEMAS
from tests.support.plans import exchanged_columns

SUMMARY_SCHEMA = "url STRING, title STRING, n_reviews BIGINT, n_positive BIGINT, n_negative BIGINT, mean_score DOUBLE"

CREDITS = [
    ("One", None, "Ann"),
    ("One", "", "Ann"),
    ("One", None, "Bo"),
    ("One", None, None),
    ("One", "5%", "Ann"),
    ("One", "5%", "Cy"),
    ("Two", "6%", "Ann"),
    ("Two", "6%", ""),
    (None, None, "Bo"),
    ("Led by nobody", None, None),
    ("Led by nobody", None, "Cy"),
    ("Unreviewed", None, "Di"),
    ("Unlisted", None, "Ed"),
]
SEARCH_HITS = [
    ("One", "Ann", 1, "one"),
    ("One", "Ann", 2, "blank"),
    ("Two", "Ann", None, "two"),
    ("", "Bo", 1, "blank"),
    ("Led by nobody", "", 1, "two"),
    ("Unreviewed", "Di", 1, "unreviewed"),
    ("Unlisted", "Ed", 1, None),
]

# Two URLs have identical metrics and must still count as two titles.
SUMMARIES = [
    ("one", "One", 4, 2, 1, 0.5),
    ("two", "Two", 4, 2, 1, 0.5),
    ("blank", "", 1, 0, 1, -1.0),
    (None, "Unlisted", 9, 9, 0, 1.0),
]


@pytest.fixture
def report(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def build_report(credits):
        rows = [
            (seq, score, None, title, None, None, None, name)
            for seq, (title, score, name) in enumerate(credits)
        ]
        return person_sentiment(
            spark.createDataFrame(rows * 2, SCHEMAS["credits"]),
            spark.createDataFrame(SEARCH_HITS * 2, SCHEMAS["title_index"]),
            spark.createDataFrame(SUMMARIES, SUMMARY_SCHEMA),
        )

    return build_report


def test_people_are_shuffled_once_each_for_work_url_and_aggregation(report):
    person_shuffles = [
        columns for columns in exchanged_columns(report(CREDITS)) if "person" in columns
    ]
    assert len(person_shuffles) == 3
    assert sum("title" in columns for columns in person_shuffles) == 1


def test_urls_are_deduplicated_per_person_across_works_and_credits(report):
    assert sorted(report(CREDITS).collect()) == [
        ("Ann", 2, 8, 4, 2, 0.5),
        ("Bo", 2, 5, 2, 2, -0.25),
        ("Cy", 2, 8, 4, 2, 0.5),
    ]


def test_empty_credits_produce_empty_report(report):
    assert report([]).isEmpty()
