"""Fuzz text processing against plain Python, using thousands of random strings built from edge-case fragments."""

import csv
import io
import math
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from screenlens.functions import dates, names, numbers, text
from screenlens.plans import files, sentiment
from screenlens.sources import layouts
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import FOOTER
from tests.support.word_by_word import full_valence_sum, normalise_total

FIELD_FRAGMENTS = [
    '"',
    '"',
    ",",
    "\n",
    "\r\n",
    " ",
    "\t",
    "\\",
    "a",
    "é",
    "🎬",
    "#",
    "'",
    "\0",
    "\x1a",
    "\N{BOM}",
    "\x85",
]
FOOTER_FRAGMENTS = [
    "1",
    "23",
    ",",
    " ",
    " out of ",
    "4 out of 5",
    f" {FOOTER}",
    f" {FOOTER.replace('.', '7')}",
]


def generate_random_texts(fragments, n_texts, max_fragments=6, seed=1):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(n_texts)
    ]


def generate_texts_from_slots(*slots):
    rng = random.Random(2)
    return ["".join(map(rng.choice, slots)) for _ in range(4000)]


def dollars(amount):
    if match := re.fullmatch(r"\$([0-9]([0-9,]*[0-9])?(\.[0-9]+)?)([KMB]?)", amount):
        exact = Fraction(match[1].replace(",", "")) * 1000 ** ["", "K", "M", "B"].index(
            match[4]
        )
        return (
            rounded
            if (rounded := math.floor(exact + Fraction(1, 2))) < 10**15
            else None
        )


def make_footer_remover(count_pattern):
    return lambda body: re.sub(
        f"{count_pattern} out of {count_pattern} " + FOOTER.replace("?", r"\?"),
        " ",
        body,
    )


DAYS = ["0", "1", "09", "29", "30", "31", "32", "001", "+1", "١"]
YEARS = ["1900", "2000", "2023", "1582", "0001", "9999", "0000", "99", "20230"]
SPACES = [" ", " ", " ", " ", "  ", "\xa0", ""]

FUNCTION_CASES = {
    "dollars": (
        numbers.parse_dollars,
        dollars,
        [
            "$" + suffix
            for suffix in generate_random_texts(
                [*"0459,..KMB", "9" * 7, "0" * 25, "9" * 45], 8000
            )
        ],
    ),
    "review date": (
        dates.parse_review_date,
        lambda raw: by_hand.parse_date(raw, r"\d\d? \w+ \d{4}", "%d %B %Y"),
        generate_texts_from_slots(
            DAYS, SPACES, ["February", "october", "MAY", "Feb", "Auguſt"], SPACES, YEARS
        ),
    ),
    "birth date": (
        dates.parse_birth_date,
        lambda raw: by_hand.parse_date(
            " ".join(raw.split()), r"\w{3} \d\d?, \d{4}", "%b %d, %Y"
        ),
        generate_texts_from_slots(
            SPACES,
            ["Feb", "oct", "MAY", "Sept", "Sep"],
            SPACES,
            DAYS,
            ",,,.",
            SPACES,
            YEARS,
        ),
    ),
    "slug": (
        names.slugify,
        by_hand.slug_of,
        generate_random_texts([*"AbİΣß'’.-  \xa0\t", "Jr"], 4000, 9),
    ),
    "footer": (
        text.strip_vote_footer,
        make_footer_remover("[0-9]+"),
        generate_random_texts(FOOTER_FRAGMENTS, 6000, 8),
    ),
    "footer with commas": (
        lambda body: text.strip_vote_footer(body, text.VOTE_FOOTER_WITH_COMMAS),
        make_footer_remover("[0-9][0-9,]*"),
        generate_random_texts(FOOTER_FRAGMENTS, 6000, 8),
    ),
}


@pytest.mark.parametrize("name", FUNCTION_CASES)
def test_column_functions_match_python_reference(spark, name):
    column_fn, reference_fn, texts = FUNCTION_CASES[name]
    df = spark.createDataFrame([(value,) for value in texts], "value STRING")
    expected = [{"value": value, "result": reference_fn(value)} for value in texts]
    assert_same_rows(df.withColumn("result", column_fn(col("value"))), expected)


def test_sentiment_scores_handle_unicode_letters_and_whitespace(spark, make_tables):
    fragments = [*"İiΣσςßǅªⒶⓐÉé1🎬-!?«'    \xa0\n", "OK", "ok", " not ", " but ", "N'T"]
    lexicon = [
        (token, "word", 2)
        for token in ("ok", "σς", "i̇", "i̇i̇", "éé", "ⓐⓐ", "ok1", "ǆé", "okß", "okª")
    ]
    lexicon += [("not", "negator", None)]
    bodies = generate_random_texts(fragments, 8000, 12)
    reviews = [
        (seq, None, None, None, body, None, None) for seq, body in enumerate(bodies)
    ]
    result = sentiment.score_sentiment(
        spark, make_tables(reviews=reviews, lexicon=lexicon).folder
    )
    valence_sums = [
        full_valence_sum(body, lexicon, keeps_listed=False) for body in bodies
    ]
    expected = [
        {"seq": seq, "text_score": normalise_total(total)}
        for seq, total in enumerate(valence_sums)
    ]
    assert_same_rows(result.drop("title_score"), expected)


def test_csv_round_trip_preserves_values(spark, make_tables):
    columns = [
        generate_random_texts([*FIELD_FRAGMENTS, "\r"], 5000, seed=seed)
        for seed in range(5)
    ]
    tables = make_tables(
        reviews=[(seq, *values, None) for seq, values in enumerate(zip(*columns))]
    )
    expected = [
        {column: value or None for column, value in row.items()}
        for row in tables.rows("reviews")
    ]
    assert_same_rows(files.write_csv(spark, tables.folder), expected)


def test_reads_valid_records_from_truncated_csv_files(spark, make_tables):
    rng = random.Random(3)
    fields = generate_random_texts([*FIELD_FRAGMENTS, "\r"], 2000, 4)
    exports = []
    for file_index in range(600):
        buffer = io.StringIO()
        records = [
            rng.choices(fields, k=rng.choice([6, 6, 6, 6, 5, 7, 1, 0]))
            for _ in range(rng.randrange(6))
        ]
        for record in [layouts.REVIEWS.values(), *records]:
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(
                buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
            ).writerow(record)
        # Drop the CR of a truncated CRLF: Python treats it as a line terminator, but the export format does not.
        truncated = buffer.getvalue()[: buffer.tell() - rng.randrange(10)].removesuffix(
            "\r"
        )
        exports.append(
            (
                file_index,
                "reviews",
                str(file_index),
                0,
                rng.choice(["", "", "\N{BOM}"]) + truncated,
            )
        )
    tables = make_tables(csv_exports=exports)
    expected = by_hand.get_valid_records(tables, "reviews", {"", *text.NA_TOKENS})
    assert_same_rows(files.scan_csv(spark, tables.folder), expected)
    assert files.validate_csv_exports(spark, tables.folder).select(
        F.sum("n_sound")
    ).first()[0] == len(expected)
