"""Clean, score and label reviews. All three steps run map-side, in the task that reads the review."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, contains, expr, greatest, lit, rlike, when

from screenlens.functions.text import (
    VOTE_FOOTER_WITH_COMMAS,
    expand_negations,
    strip_vote_footer,
)
from screenlens.operators.columns import drop_incomplete
from screenlens.sentiment.lexicon import Lexicon
from screenlens.sentiment.rules import score_sql
from screenlens.sentiment.tokens import tokenize_lowercase_sql
from screenlens.sources.csv_files import write_csv
from screenlens.sources.layouts import LABELLED_REVIEWS, REVIEWS
from screenlens.sources.workspace import checkpoint

POLARITIES = ("positive", "neutral", "negative")
POLARITY_THRESHOLD = 0.05

SCORED_TEXTS = {"title_score": "review_title", "text_score": "review_text"}


def score_texts(
    df: DataFrame,
    lexicon: Lexicon,
    output_cols: Mapping[str, str],
    id_cols: Sequence[str] = ("seq",),
) -> DataFrame:
    """Add a score in [-1, 1] per text column. ``output_cols`` maps each new column to the text column it scores."""
    all_text = f"concat_ws(' ', {', '.join(output_cols.values())})"
    expressions = [f"{score_sql(text)} AS {name}" for name, text in output_cols.items()]
    return lexicon.evaluate(df, id_cols, tokenize_lowercase_sql(all_text), expressions)


def label_polarity(score: str, threshold: float = POLARITY_THRESHOLD) -> Column:
    """Label a score ``positive`` if >= ``threshold``, ``negative`` if <= ``-threshold``, otherwise ``neutral``."""
    return expr(f"""CASE WHEN {score} >= {threshold}D THEN 'positive'
                 WHEN {score} <= -{threshold}D THEN 'negative'
                 WHEN {score} IS NOT NULL THEN 'neutral' END""")


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Drop incomplete reviews, then strip vote footers. A footer-only body is therefore kept, as a single space."""
    complete_reviews = drop_incomplete(reviews, list(REVIEWS))
    return complete_reviews.withColumns(
        {text: strip_vote_footer(text) for text in SCORED_TEXTS.values()}
    )


def label_reviews(
    reviews: DataFrame, lexicon: Lexicon, id_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Clean the reviews and add a score and polarity for both headline and body."""
    return with_polarities(
        score_texts(clean_reviews(reviews), lexicon, SCORED_TEXTS, id_cols)
    )


def with_polarities(scored: DataFrame) -> DataFrame:
    """Add polarity labels for ``title_score`` and ``text_score``."""
    return scored.withColumns(
        {
            "title_polarity": label_polarity("title_score"),
            "text_polarity": label_polarity("text_score"),
        }
    )


def export_labelled(labelled: DataFrame, folder: str) -> DataFrame:
    """Write ``labelled_reviews`` as CSV and return the rows without scores, checkpointed to avoid rescoring."""
    checkpointed = checkpoint(labelled.drop(*SCORED_TEXTS))
    write_csv(checkpointed, f"{folder}/labelled_reviews", LABELLED_REVIEWS)
    return checkpointed


def with_judgements(
    reviews: DataFrame, judgements: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``polarity`` and ``held_out`` from the human judgements, ignoring those without a valid polarity."""
    valid_judgements = judgements.filter(col("polarity").isin(*POLARITIES))
    return reviews.join(
        valid_judgements.withColumnRenamed("review_seq", "seq"), "seq", how
    )


def relabel_with_negations_expanded(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Label the reviews after expanding n't to "not", and flag those whose label changed.

    Only texts that contain a contraction are scored twice.
    """
    expanded = clean_reviews(reviews).select(
        "seq",
        *(expand_negations(text).alias(text) for text in SCORED_TEXTS.values()),
        *(
            when(contains(text, lit("n't")), col(text)).alias(f"old_{text}")
            for text in SCORED_TEXTS.values()
        ),
    )
    old_score_cols = {
        f"old_{score}": f"old_{text}" for score, text in SCORED_TEXTS.items()
    }
    change_flags = [
        label_polarity(score) != label_polarity(f"old_{score}")
        for score in SCORED_TEXTS
    ]
    return score_texts(expanded, lexicon, SCORED_TEXTS | old_score_cols).select(
        "seq",
        *SCORED_TEXTS.values(),
        label_polarity("title_score").alias("title_polarity"),
        label_polarity("text_score").alias("text_polarity"),
        greatest(*change_flags, lit(False)).alias("label_changed"),
    )


def footer_leak_audit(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Find bodies that still have a vote footer after cleaning, and score and label them with and without it."""
    leaked = clean_reviews(reviews).filter(
        rlike("review_text", lit(VOTE_FOOTER_WITH_COMMAS))
    )
    repaired = leaked.withColumn(
        "repaired", strip_vote_footer("review_text", VOTE_FOOTER_WITH_COMMAS)
    )
    return score_texts(
        repaired, lexicon, {"score_before": "review_text", "score_after": "repaired"}
    ).select(
        "seq",
        "url",
        "score_before",
        "score_after",
        label_polarity("score_before").alias("polarity_before"),
        label_polarity("score_after").alias("polarity_after"),
    )
