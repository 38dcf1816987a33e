"""Tests for the sentiment scoring rules against manually calculated valence sums."""

import random

import pytest

from screenlens.plans.sentiment import score_casual_reviews, score_sentiment_full_rules
from screenlens.sentiment.full_rules import score_texts_with_full_rules, with_phrases
from screenlens.sentiment.labelling import label_polarity, label_reviews, score_texts
from screenlens.sentiment.lexicon import Lexicon
from screenlens.sources.tables import read_table, read_tables
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_tables import SPECIAL_WORDS, WORDS
from tests.support.word_by_word import full_valence_sum, normalise_total

# Expected valence sum for each text, where "good" is 2 and "bad" is -2.
STANDARD_CASES = {
    "good": 2,
    "(Good), I a": 2,
    "not good": 2 * -0.74,
    "didn't find it good": 2 * -0.74,
    "not one two three good": 2,
    "not never good": 2 * 0.74**2,
    "very good": 2.293,
    "barely bad": -2 + 0.293,
    "very much liked good": 2 + 0.293 * 0.9,
    "not very good": 2.293 * -0.74,
    "very not good": 2 * -0.74 - 0.293 * 0.95,
    "very bad good": -2.293 + 2 + 0.293 * 0.95,
    "GOOD film": 2.733,
    "GOOD FILM": 2,
    "GOOD 14": 2.733,
    "good but bad but good": 1 - 3 + 3,
    "good!": 2.292,
    "bad!!!!!!": -2 - 4 * 0.292,
    "good?": 2,
    "good? ??": 2.54,
    "good????": 2.96,
    "good bad!!": 0,
    "plain even!": 0,
    " ": 0,
    "": 0,
}

SPECIAL_CASES = {
    "it was :)": 2,
    "so sad :(": -1.9 - 0.293 * 0.95,
    "VERY good film": 2 + 0.293 + 0.733,
    "kind of good": 2 - 0.293,
    "sort of quite bad": -2 + 0.293,
    "never so good": 2.293 * 1.5,
    "it was this good": 2 * 1.25,
    "the least good": 2 * -0.74,
    "at least good": 2,
    "one bad ass film": 1.5,
}


@pytest.fixture
def lexicon_table(spark, built):
    return read_table(spark, built.folder, "lexicon")


def make_texts_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate([*texts, None])), "seq BIGINT, text STRING"
    )


def test_standard_rules(spark, lexicon_table):
    scored_df = score_texts(
        make_texts_df(spark, STANDARD_CASES), Lexicon(lexicon_table), {"score": "text"}
    )
    assert dict(scored_df.select("text", "score").collect()) == {None: None} | {
        text: normalise_total(total) for text, total in STANDARD_CASES.items()
    }


@pytest.mark.parametrize("max_inline_entries", [1000, 0])
def test_full_rules_score_standard_and_special_cases(
    spark, lexicon_table, max_inline_entries
):
    cases = STANDARD_CASES | SPECIAL_CASES
    lexicon = Lexicon(with_phrases(lexicon_table), max_inline_entries)
    scored_df = score_texts_with_full_rules(
        make_texts_df(spark, cases), lexicon, {"result": "text"}
    )
    results = dict(scored_df.select("text", "result").collect())
    assert results.pop(None) is None
    expected = {text: normalise_total(total) for text, total in cases.items()}
    assert {text: result.score for text, result in results.items()} == expected
    assert results["at least good"] == (normalise_total(2), 0.6, 0.4, 0.0)
    assert results["good bad!!"] == (0.0, 0.5, 0.0, 0.5)


@pytest.mark.parametrize("max_inline_entries", [1000, 0])
def test_emoticons_use_lexicon_valence(spark, max_inline_entries):
    emoticons = {
        ":'(": -2.2,
        "^_^": 1.5,
        "(:": 2.1,
        ">:(": -2.7,
        ":-))": 2.8,
        "-_-": -0.6,
        "🎬": 0.5,
    }
    lexicon_df = spark.createDataFrame(
        [(token, "word", emoticons[token]) for token in emoticons],
        ["token", "kind", "valence"],
    )
    cases = {
        f"it was {token} then": valence for token, valence in emoticons.items()
    } | {"unlisted o.O face": 0}
    scored_df = score_texts_with_full_rules(
        make_texts_df(spark, cases).dropna(),
        Lexicon(lexicon_df, max_inline_entries),
        {"result": "text"},
    )
    assert dict(scored_df.select("text", "result.score").collect()) == {
        text: normalise_total(total) for text, total in cases.items()
    }


def test_scoring_applies_stored_emoticons_idioms_and_hedges(spark, make_tables):
    phrases = [
        (":)", "emoticon", 1),
        ("slow burn", "idiom", 3),
        ("pretty much", "hedge", 0),
    ]
    cases = {
        "well :)": 1,
        "one slow burn": 3,
        "slow": -1,
        "pretty much slow": -1 + 0.293,
    }
    reviews = [
        (seq, None, None, None, text, None, None) for seq, text in enumerate(cases)
    ]
    tables = make_tables(
        casual_reviews=reviews, lexicon=[("slow", "word", -1)], lexicon_phrases=phrases
    )
    expected = [
        {"seq": seq, "text_score": normalise_total(total)}
        for seq, total in enumerate(cases.values())
    ]
    assert_same_rows(
        score_casual_reviews(spark, tables.folder).select("seq", "text_score"), expected
    )


def test_each_stored_phrase_contributes_its_valence_once(spark, sample):
    lexicon_df, phrases_df = read_tables(
        spark, sample.folder, "lexicon", "lexicon_phrases"
    )
    valences = {
        row["phrase"]: float(row["valence"]) for row in sample.rows("lexicon_phrases")
    }
    cases = {}
    for phrase, kind, valence in (
        (*row.values(),) for row in sample.rows("lexicon_phrases")
    ):
        if kind == "hedge":
            cases[f"{phrase} :)"] = valences[":)"] - 0.293
        else:
            cases |= dict.fromkeys(
                [phrase, f"zzz {phrase}.", f"{phrase} zzz"], float(valence)
            )
    scored_df = score_texts_with_full_rules(
        make_texts_df(spark, cases).dropna(),
        Lexicon(with_phrases(lexicon_df, phrases_df)),
        {"r": "text"},
    )
    assert dict(scored_df.select("text", "r.score").collect()) == {
        text: normalise_total(total) for text, total in cases.items()
    }


@pytest.mark.parametrize("max_inline_entries", [1000, 0])
def test_overlapping_phrases_and_emoticons_attached_to_words(spark, max_inline_entries):
    valences = {
        "fine": 1.0,
        "mess": -1.5,
        "fine mess": 2.5,
        "a fine mess": -3.0,
        "mess of a wonder": 0.25,
        ":d": 2.0,
    }
    lexicon_df = spark.createDataFrame(
        [(token, "word", valences[token]) for token in valences],
        ["token", "kind", "valence"],
    )
    cases = {
        "(A fine mess)": -3,
        "one fine mess": 2.5,
        "fine. Mess": -0.5,
        "fine mess of a wonder": 2.5,
        "mess of a wonder": 0.25,
        "mess of a": -1.5,
        "a fine mess a fine mess fine": -5,
        "fine:d": 3,
        "zzz:d.": 2,
        "a fine mess:d": -1,
    }
    scored_df = score_texts_with_full_rules(
        make_texts_df(spark, cases).dropna(),
        Lexicon(lexicon_df, max_inline_entries),
        {"result": "text"},
    )
    assert dict(scored_df.select("text", "result.score").collect()) == {
        text: normalise_total(total) for text, total in cases.items()
    }


def test_kind_of_hedge_is_not_scored_as_positive(spark):
    lexicon = Lexicon(
        spark.createDataFrame([("kind", "word", 2.0)], ["token", "kind", "valence"])
    )
    scored_df = score_texts_with_full_rules(
        make_texts_df(spark, ["kind words", "kind of long"]).dropna(),
        lexicon,
        {"result": "text"},
    )
    assert dict(scored_df.select("text", "result.score").collect()) == {
        "kind words": normalise_total(2),
        "kind of long": 0,
    }


def test_full_rules_match_reference_implementation(spark, built, make_tables):
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices(WORDS + SPECIAL_WORDS * 2, k=rng.randrange(12)))
        for _ in range(800)
    ]
    lexicon = [tuple(row.values()) for row in built.rows("lexicon")]
    reviews = [
        (seq, None, None, text.upper(), text, None, None)
        for seq, text in enumerate(texts)
    ]
    scores = {
        text: normalise_total(full_valence_sum(text, lexicon))
        for text in texts + [text.upper() for text in texts]
    }
    expected = [
        {"seq": seq, "title_score": scores[text.upper()], "text_score": scores[text]}
        for seq, text in enumerate(texts)
    ]
    scored_df = score_sentiment_full_rules(
        spark, make_tables(reviews=reviews, lexicon=lexicon).folder
    )
    assert_same_rows(scored_df.select("seq", "title_score", "text_score"), expected)


def test_long_text_is_scored_without_truncation(spark, lexicon_table):
    texts_df = make_texts_df(spark, ["GOOD BAD " * 100_000 + "NOT GOOD"]).dropna()
    assert score_texts(
        texts_df, Lexicon(lexicon_table), {"score": "text"}
    ).first().score == normalise_total(2 * -0.74)


def test_lexicon_too_large_to_inline_gives_same_labels(spark, built):
    reviews_df, lexicon_df = read_tables(spark, built.folder, "reviews", "lexicon")
    inline_rows = collect_rows(label_reviews(reviews_df, Lexicon(lexicon_df)))
    assert_same_rows(
        label_reviews(reviews_df, Lexicon(lexicon_df, max_inline_entries=3)),
        inline_rows,
    )


def test_positive_and_negative_thresholds_are_inclusive(spark):
    expected = {
        0.05: "positive",
        0.0499: "neutral",
        -0.0499: "neutral",
        -0.05: "negative",
        None: None,
    }
    scores_df = spark.createDataFrame([(score,) for score in expected], "score DOUBLE")
    assert (
        dict(scores_df.select("score", label_polarity("score")).collect()) == expected
    )
