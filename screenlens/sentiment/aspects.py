"""Aspect-based sentiment analysis of review sentences that mention a title's plot, acting, music and so on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, expr, lit, posexplode, split

from screenlens.functions.text import SPACE
from screenlens.sentiment.labelling import (
    POLARITY_THRESHOLD,
    clean_reviews,
    score_texts,
)
from screenlens.sentiment.lexicon import Lexicon
from screenlens.sentiment.tokens import tokenize_lowercase_sql

ASPECTS = ("plot", "acting", "script", "ending", "cast", "pacing", "music", "dialogue")


def aspect_sentiment(
    reviews: DataFrame, lexicon: Lexicon, aspects: Sequence[str] = ASPECTS
) -> DataFrame:
    """Count the reviews and sentences that mention each aspect per ``url``, and aggregate the sentence scores.

    Aspects must be lowercase tokens. Only sentences that mention an aspect are scored, each once and independently.
    """
    sentences = clean_reviews(reviews).select(
        "seq",
        "url",
        posexplode(split("review_text", f"(?<=[.!?]){SPACE}+")).alias(
            "place", "sentence"
        ),
    )
    matched_aspects = array_intersect(
        expr(tokenize_lowercase_sql("sentence")), lit(list(aspects))
    )
    mentions = sentences.withColumn("named", matched_aspects).filter("size(named) > 0")
    scored = score_texts(mentions, lexicon, {"score": "sentence"}, ["seq", "place"])
    return (
        scored.selectExpr("seq", "url", "explode(named) AS aspect", "score")
        .groupBy("url", "aspect")
        .agg(
            expr("count(DISTINCT seq) AS n_reviews"),
            expr("count(*) AS n_sentences"),
            expr(f"count_if(score >= {POLARITY_THRESHOLD}D) AS n_positive"),
            expr(f"count_if(score <= -{POLARITY_THRESHOLD}D) AS n_negative"),
            expr("avg(score) AS mean_score"),
        )
    )
