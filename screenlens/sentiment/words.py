"""Word-level reports on cleaned review bodies. Word counts are aggregated map-side before any shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, ln

from screenlens.operators.groups import top_per_group
from screenlens.operators.joins import skew_safe_join
from screenlens.sentiment.tokens import tokenize_lowercase_sql
from screenlens.sources.workspace import checkpoint

_WORDS = tokenize_lowercase_sql("review_text")


def title_sentiment_words(
    cleaned_reviews: DataFrame, lexicon: DataFrame, n: int = 5
) -> DataFrame:
    """Return each title's top ``n`` positive and top ``n`` negative words, ranked by how many reviews use them."""
    polarities = lexicon.filter("kind = 'word' AND valence != 0").selectExpr(
        "token", "if(valence > 0, 'positive', 'negative') AS side"
    )
    matches = skew_safe_join(
        cleaned_reviews.selectExpr(
            "url", f"explode(array_distinct({_WORDS})) AS token"
        ),
        polarities,
        ["token"],
    )
    counts = matches.groupBy("url", "side", "token").agg(expr("count(*) AS n_reviews"))
    top_words = top_per_group(counts, ["url", "side"], [desc("n_reviews"), "token"], n)
    return top_words.select("url", "side", "place", "token", "n_reviews")


def lexicon_gaps(
    cleaned_reviews: DataFrame, lexicon: DataFrame, inverse_min_share: int = 5000
) -> DataFrame:
    """Count the out-of-vocabulary (OOV) words that each make up at least ``1 / inverse_min_share`` of OOV tokens."""
    counts = (
        cleaned_reviews.selectExpr(f"explode({_WORDS}) AS token")
        .groupBy("token")
        .agg(expr("count(*) approx_count"))
    )
    oov_counts = checkpoint(counts.join(lexicon, "token", "left_anti"))
    total = oov_counts.select(F.sum("approx_count")).scalar()
    return oov_counts.filter(expr(f"approx_count * {inverse_min_share}") >= total)


def learned_lexicon(
    judged_reviews: DataFrame, lexicon: DataFrame, min_reviews: int = 10
) -> DataFrame:
    """Estimate out-of-vocabulary valences as the smoothed log ratio of word rates in positive and negative reviews.

    ``judged_reviews`` contains cleaned reviews with a human-labelled ``polarity``.
    """
    # Append a null sentinel token to every review, so the same pass also counts the reviews of each polarity.
    tokens = judged_reviews.filter("polarity IN ('positive', 'negative')").selectExpr(
        "polarity",
        f"explode(array_append(array_distinct({_WORDS}), string(NULL))) AS token",
    )
    counts = tokens.groupBy("token").agg(
        expr("count_if(polarity = 'positive') AS n_positive"),
        expr("count_if(polarity = 'negative') AS n_negative"),
    )
    counts = checkpoint(
        counts.filter(f"token IS NULL OR n_positive + n_negative >= {min_reviews}")
    )
    prior_odds = (
        counts.filter("token IS NULL")
        .selectExpr("(n_positive + 2) / (n_negative + 2)")
        .scalar()
    )
    oov_counts = counts.filter("token IS NOT NULL").join(lexicon, "token", "left_anti")
    return oov_counts.withColumn(
        "learned_valence", ln(expr("(n_positive + 1) / (n_negative + 1)") / prior_odds)
    )
