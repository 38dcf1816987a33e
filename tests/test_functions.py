"""Tests for the column functions against manually computed expected values."""

import sys
from datetime import date

import pytest
from pyspark.sql.functions import col

from screenlens.functions import dates, names, numbers, text, urls
from tests.support.by_hand import fold_accents
from tests.support.odd_tables import FOOTER

CASES = {
    names.slugify: {
        "Ann O'Day": "ann_oday",
        "Ann B. Lee": "ann_lee",
        "Ann Lee Jr.": "ann_jr.",
        "Zoë": "zoë",
        "Ann  Lee": "ann__lee",
        "Ann O’Day": "ann_o’day",
        "Ann\xa0B\tLee": "ann_lee",
        "": "",
    },
    names.fold_accents: {
        "zoë_weiß": "zoe_weiss",
        "søren_þ": "soren_th",
        "ÉÆ": "EÆ",
        "йё’": "йё’",
        "vệ": "ve",
    },
    dates.parse_review_date: {
        "5 March 2021": date(2021, 3, 5),
        "05 MARCH 2021": date(2021, 3, 5),
        "29 February 2020": date(2020, 2, 29),
        "5 Mar 2021": None,
        "31 February 2021": None,
        "5 March 21": None,
        "5 March 2021\n": None,
        "0 May 2020": None,
    },
    dates.parse_birth_date: {
        "Jul 9, 1956": date(1956, 7, 9),
        " jul\xa0 09,\n1956": date(1956, 7, 9),
        "1956-07-09": None,
        "July 9, 1956": None,
        "Feb 30, 1956": None,
        "Not Available": None,
        "Jul 9,1956": None,
    },
    dates.parse_stored_birth_date: {
        " 1956-07-09\t": date(1956, 7, 9),
        "Jul 9, 1956": date(1956, 7, 9),
        "1956-07": None,
    },
    numbers.parse_percent: {
        "90%": 90,
        "0%": 0,
        "100%": 100,
        "101%": None,
        "90": None,
        " 90%": None,
        "0090%": None,
    },
    numbers.parse_dollars: {
        "$5.2M": 5_200_000,
        "$4,210": 4210,
        "$1.1B": 1_100_000_000,
        "$0.5": 1,
        "$0.49999999999999": 0,
        "$1.0005K": 1001,
        "$1.0000000005B": 1_000_000_001,
        "$" + "0" * 40 + "7": 7,
        "$0": 0,
        "$999999999999999": 10**15 - 1,
        "$999999999999999.5": None,
        "$1000000B": None,
        "$" + "9" * 40: None,
        "-": None,
        "$5.M": None,
        "$,5": None,
        "$5m": None,
        "5M": None,
    },
    numbers.parse_year: {
        "2015-2016": 2015,
        "2019, 2017": 2019,
        "199": None,
        " 2019": None,
        "٢٠١٩": None,
    },
    numbers.parse_review_count: {
        "1,234 Reviews": 1234,
        "\n 7\xa0Reviews": 7,
        "Many": None,
        "": None,
        "1" * 19: None,
    },
    numbers.parse_range_end: {
        "1,201-1,250 of 9,000 names.": 1250,
        "1-2-3": 2,
        "50 of 1-9": None,
        "1-": None,
    },
    text.trim_space: {"\xa0\t a b \n\N{IDEOGRAPHIC SPACE}": "a b", " \n ": ""},
    text.collapse_space: {"a b": "a b", "a \n\tb\xa0c  ": "a b c "},
    text.flatten_newlines: {"a\n\nb": "a  b"},
    text.first_item: {"Al Roe, Jr., Bo Ray": "Al Roe", "a,b": "a,b", ", b": "", "": ""},
    text.missing_as_null: {
        "None": None,
        "": None,
        "<NA>": None,
        " None": " None",
        "none": "none",
    },
    text.expand_negations: {
        "I didn't, I can't": "I did not, I ca not",
        "DON'T isn’t": "DON'T isn’t",
    },
    text.strip_vote_footer: {
        f"Fine. 3 out of 4 {FOOTER}": "Fine.  ",
        f"Fine. 950 out of 1,200 {FOOTER}": f"Fine. 950 out of 1,200 {FOOTER}",
        f"1,200 out of 950 {FOOTER}": "1, ",
        f"12 out of 34 {FOOTER.replace('.', '!')}5 out of 6 {FOOTER}": "  ",
        f"3 out of 4 {FOOTER.replace('.', chr(10))}": f"3 out of 4 {FOOTER.replace('.', chr(10))}",
    },
    urls.canonical_title_url: {
        "/title/t1/reviews/?ref_=tt_ql_urv": "/title/t1",
        "/title/t1/reviews": "/title/t1/reviews",
    },
    urls.host_of: {
        "https://A.example:80/x://y": "A.example:80",
        "http://a?b": "a?b",
        "a.example/x": "",
    },
}


def apply(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "value STRING")
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_cases_and_null(spark, function):
    expected = CASES[function] | {None: None}
    assert apply(spark, function, expected) == expected


def test_label_is_stripped_only_when_followed_by_space(spark):
    expected = {
        "\n Birthday:\n  Jul 9, 1956\n": "Jul 9, 1956",
        "Birthday:\nJul 9, 1956": "Birthday:Jul 9, 1956",
    }
    assert (
        apply(spark, lambda value: text.clean_field_text(value, "Birthday: "), expected)
        == expected
    )


def test_accent_folding_matches_reference_for_all_printable_unicode(spark):
    printable_chars = "".join(
        filter(str.isprintable, map(chr, range(sys.maxunicode + 1)))
    )
    assert apply(spark, names.fold_accents, [printable_chars]) == {
        printable_chars: fold_accents(printable_chars)
    }
