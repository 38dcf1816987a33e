"""Jobs that score and label the stored reviews, and report on the result."""

from pyspark.sql import DataFrame, SparkSession

from screenlens.operators.partitions import rebalance_scan
from screenlens.plans.inputs import read_lexicon, read_reviews
from screenlens.sentiment import (
    aspects,
    full_rules,
    labelling,
    reception,
    reports,
    words,
)
from screenlens.sentiment.lexicon import Lexicon
from screenlens.sources.tables import read_table, read_tables
from screenlens.sources.workspace import resolve_output_folder


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw review headline and body on a scale from -1 to 1."""
    scored = labelling.score_texts(
        read_reviews(spark, data_dir),
        read_lexicon(spark, data_dir),
        labelling.SCORED_TEXTS,
    )
    return scored.select("seq", "title_score", "text_score")


def score_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label reviews with the full rule set, including each body's positive, neutral and negative share."""
    return _score_with_full_rules(
        read_reviews(spark, data_dir),
        full_rules.with_phrases(read_table(spark, data_dir, "lexicon")),
    )


def score_casual_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score informal reviews with the full rule set and the stored emoticons, idioms and hedges."""
    reviews, lexicon, phrases = read_tables(
        spark, data_dir, "casual_reviews", "lexicon", "lexicon_phrases"
    )
    return _score_with_full_rules(
        rebalance_scan(reviews), full_rules.with_phrases(lexicon, phrases)
    )


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by title and aspect, such as plot, acting or music."""
    return aspects.aspect_sentiment(
        read_reviews(spark, data_dir), read_lexicon(spark, data_dir)
    )


def review_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Strip vote footers from complete reviews, label headlines and bodies, and write ``labelled_reviews`` as CSV."""
    return labelling.export_labelled(
        _labelled(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def expand_negations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel reviews after expanding contractions such as "didn't", and flag changed labels."""
    return labelling.relabel_with_negations_expanded(
        read_reviews(spark, data_dir), read_lexicon(spark, data_dir)
    )


def footer_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that still contain a vote footer after cleaning, and report its effect on their labels."""
    return labelling.footer_leak_audit(
        read_reviews(spark, data_dir), read_lexicon(spark, data_dir)
    )


def title_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review sentiment by title."""
    return reports.title_sentiment_summary(_labelled(spark, data_dir))


def headline_body_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a review's headline and body labels agree."""
    return reports.headline_body_agreement(_labelled(spark, data_dir))


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by title and month, with a trailing twelve-month mean."""
    return reports.monthly_sentiment_trend(_labelled(spark, data_dir))


def negative_review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in negative reviews for each title."""
    return reports.negative_review_bursts(_labelled(spark, data_dir))


def reviewer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's activity and sentiment bias relative to other reviewers of the same titles."""
    return reports.reviewer_summary(_labelled(spark, data_dir))


def bias_adjusted_title_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's score, adjusted for reviewer bias."""
    return reports.bias_adjusted_title_scores(_labelled(spark, data_dir))


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles per title to distinguish polarizing titles from neutral ones."""
    return reports.sentiment_quantiles(_labelled(spark, data_dir))


def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the lexicon's predictions against human-assigned labels."""
    annotated = labelling.with_judgements(
        read_reviews(spark, data_dir), read_table(spark, data_dir, "review_labels")
    )
    return reports.lexicon_accuracy(
        labelling.label_reviews(annotated, read_lexicon(spark, data_dir))
    )


def title_sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent positive and negative words in each title's reviews."""
    return words.title_sentiment_words(
        _load_clean_reviews(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )


def approx_lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words in review bodies that are missing from the lexicon."""
    return words.lexicon_gaps(
        _load_clean_reviews(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )


def learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn valences for out-of-vocabulary words from human-assigned labels, excluding the holdout set."""
    annotations, lexicon = read_tables(spark, data_dir, "review_labels", "lexicon")
    annotated = labelling.with_judgements(
        read_reviews(spark, data_dir), annotations.filter("NOT held_out")
    )
    return words.learned_lexicon(labelling.clean_reviews(annotated), lexicon)


def title_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each catalog work's scores and box office with its review sentiment."""
    return reception.title_scorecard(*_load_catalog_and_summary(spark, data_dir))


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate review sentiment with critic scores, audience scores and box office."""
    return reception.score_correlations(*_load_catalog_and_summary(spark, data_dir))


def person_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review sentiment across each person's credited titles."""
    return reception.person_sentiment(*_load_catalog_and_summary(spark, data_dir))


def _load_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelling.clean_reviews(read_reviews(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelling.label_reviews(
        read_reviews(spark, data_dir), read_lexicon(spark, data_dir)
    )


def _load_catalog_and_summary(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        *read_tables(spark, data_dir, "credits", "title_index"),
        title_sentiment_summary(spark, data_dir),
    ]


def _score_with_full_rules(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    text_cols = {"headline": "review_title", "body": "review_text"}
    scored = full_rules.score_texts_with_full_rules(
        reviews, Lexicon(lexicon), text_cols
    ).selectExpr(
        "seq",
        "headline.score AS title_score",
        "body.score AS text_score",
        *(
            f"body.{polarity} AS text_{polarity}_share"
            for polarity in labelling.POLARITIES
        ),
    )
    return labelling.with_polarities(scored)
