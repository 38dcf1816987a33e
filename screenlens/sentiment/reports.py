"""Reports on labelled reviews by title, time and author. A review's score is the score of its body.

To limit skew, every report aggregates before any join or window function, so even a title with a third of all
reviews is first reduced to one row, or one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, unix_date, zeroifnull

from screenlens.operators.joins import skew_safe_join
from screenlens.operators.solver import solve_two_sided
from screenlens.sentiment.labelling import POLARITIES
from screenlens.sources.workspace import checkpoint

# Scores have four decimal places. Summing them as scaled integers makes the means independent of row order.
SCORE_SCALE = 10_000
_SCALED_SCORE_SUM = f"sum(bigint(rint(text_score * {SCORE_SCALE})))"

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def polarity_counts() -> list[Column]:
    """Return aggregate expressions for the review count, in total and by body polarity."""
    by_polarity = [
        f"count_if(text_polarity = '{polarity}') AS n_{polarity}"
        for polarity in POLARITIES
    ]
    return [expr(count_expr) for count_expr in ("count(*) AS n_reviews", *by_polarity)]


def title_sentiment_summary(labelled: DataFrame) -> DataFrame:
    """Summarise each URL: first title seen, review counts by polarity, mean score, and first and last review date."""
    return labelled.groupBy("url").agg(
        expr("min_by(title, seq) AS title"),
        *polarity_counts(),
        expr(f"{_mean_score_sql(_SCALED_SCORE_SUM, 'count(*)')} AS mean_score"),
        expr("min(review_date) AS first_date"),
        expr("max(review_date) AS last_date"),
    )


def headline_body_agreement(labelled: DataFrame) -> DataFrame:
    """Count reviews for all nine headline/body label pairs, with each pair's share of its headline label."""
    label_cols = ["title_polarity", "text_polarity"]
    explode_labels = f"explode(array{POLARITIES})"
    all_pairs = labelled.sparkSession.sql(
        f"SELECT {explode_labels} AS title_polarity"
    ).selectExpr("*", explode_labels, "0L")
    padded_pairs = labelled.selectExpr(*label_cols, "1L AS n").union(all_pairs)
    pair_counts = padded_pairs.groupBy(*label_cols).agg(F.sum("n").alias("n_reviews"))
    headline_total = F.sum("n_reviews").over(Window.partitionBy("title_polarity"))
    return pair_counts.withColumn(
        "share_of_headline", try_divide("n_reviews", headline_total)
    )


def monthly_sentiment_trend(labelled: DataFrame, window_months: int = 12) -> DataFrame:
    """Compute review count and mean score per URL and month, and over a trailing window of calendar months."""
    monthly = labelled.groupBy(
        "url", expr("trunc(review_date, 'month') AS month_start")
    ).agg(expr("count(*) AS n_reviews"), expr(f"{_SCALED_SCORE_SUM} AS points"))
    month_index = expr("year(month_start) * 12 + month(month_start)")
    window = (
        Window.partitionBy("url")
        .orderBy(month_index)
        .rangeBetween(1 - window_months, 0)
    )
    return monthly.withColumns(
        {
            "trailing_reviews": F.sum("n_reviews").over(window),
            "trailing_points": F.sum("points").over(window),
        }
    ).selectExpr(
        "url",
        "month_start",
        "n_reviews",
        f"{_mean_score_sql('points', 'n_reviews')} AS mean_score",
        "trailing_reviews",
        f"{_mean_score_sql('trailing_points', 'trailing_reviews')} AS trailing_mean_score",
    )


def negative_review_bursts(
    labelled: DataFrame, min_authors: int = 5, lookback_days: int = 28, factor: int = 5
) -> DataFrame:
    """Find days when a title's negative authors are a majority and at least ``factor`` times the prior daily mean."""
    authors = labelled.groupBy("url", "review_date", "review_author").agg(
        expr("any(text_polarity = 'negative') AS is_negative")
    )
    daily = authors.groupBy("url", "review_date").agg(
        expr("count(*) AS n_authors"), expr("count_if(is_negative) AS n_negative")
    )
    lookback_window = (
        Window.partitionBy("url")
        .orderBy(unix_date("review_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        daily.filter("n_negative > 0")
        .withColumn(
            "prior_negative", zeroifnull(F.sum("n_negative").over(lookback_window))
        )
        .filter(f"n_negative >= {min_authors} AND 2 * n_negative > n_authors")
        .filter(f"{lookback_days} * n_negative >= {factor} * prior_negative")
    )


def reviewer_summary(labelled: DataFrame) -> DataFrame:
    """Summarise each author's activity. ``mean_gap`` is their mean score minus other authors' on the same titles."""
    author_titles = checkpoint(
        _aggregate_by_author_and_title(
            labelled, "min(review_date) AS first_date", "max(review_date) AS last_date"
        )
    )
    title_totals = author_titles.groupBy("url").agg(
        expr("sum(n) AS title_n"), expr("sum(points) AS title_points")
    )
    gap_expr = (
        "points - n * try_divide(title_points - points, title_n - n) AS gap_points"
    )
    return (
        skew_safe_join(author_titles, title_totals, ["url"])
        .selectExpr("*", gap_expr)
        .groupBy("review_author")
        .agg(
            expr("sum(n) AS n_reviews"),
            expr("count(*) AS n_titles"),
            expr(f"{_mean_score_sql('sum(points)', 'sum(n)')} AS mean_score"),
            expr(
                f"{_mean_score_sql('sum(gap_points)', 'sum(n) FILTER (WHERE gap_points IS NOT NULL)')} AS mean_gap"
            ),
            expr("min(first_date) AS first_date"),
            expr("max(last_date) AS last_date"),
        )
    )


def bias_adjusted_title_scores(
    labelled: DataFrame, penalty: float = 5.0, tolerance: float = 1e-5
) -> DataFrame:
    """Compute title ratings from 0 to 100, both raw and adjusted for author bias.

    A score is modelled as the global mean plus a title effect plus an author effect, fitted by least squares
    with a ridge ``penalty`` on both. The author effects are determined by the title effects, so they are eliminated,
    leaving one sparse system over the titles. Each title effect is within ``tolerance`` of its optimum.
    """
    author_titles = checkpoint(_aggregate_by_author_and_title(labelled))
    global_mean = author_titles.selectExpr(
        f"ifnull({_mean_score_sql('sum(points)', 'sum(n)')}, 0)"
    ).first()[0]
    author_titles = author_titles.selectExpr(
        "*", f"points / {SCORE_SCALE} - n * {global_mean!r}D AS excess"
    )
    authors = author_titles.groupBy("review_author").agg(
        expr(f"1 / (sum(n) + {penalty}D) AS shrinkage"),
        expr("sum(excess) AS author_excess"),
    )
    edges = checkpoint(skew_safe_join(author_titles, authors, ["review_author"]))
    titles = edges.groupBy(expr("url AS node")).agg(
        expr(f"sum(n) + {penalty}D AS diagonal"),
        expr(f"{penalty}D * (1 + sum(n * shrinkage)) AS row_sum"),
        expr("sum(excess - n * shrinkage * author_excess) AS target"),
        expr("sum(n) AS n_reviews"),
        expr(f"50 * (1 + {_mean_score_sql('sum(points)', 'sum(n)')}) AS raw_rating"),
    )
    effects = solve_two_sided(
        titles.selectExpr("* EXCEPT (row_sum)", f"row_sum * {tolerance}D AS allowed"),
        edges.selectExpr(
            "url AS node",
            "review_author AS hub",
            "n AS weight",
            "shrinkage AS hub_factor",
        ),
    )
    return effects.selectExpr(
        "node AS url",
        "n_reviews",
        "raw_rating",
        f"50 * (1 + {global_mean!r}D + solution) AS adjusted_rating",
    )


def sentiment_quantiles(labelled: DataFrame) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentiles of each title's scores using mergeable sketches."""
    quantiles = expr(
        f"percentile_approx(text_score, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY}) AS quantiles"
    )
    return (
        labelled.groupBy("url")
        .agg(expr("count(*) AS n_reviews"), quantiles)
        .selectExpr(
            "url",
            "n_reviews",
            "quantiles[0] AS p10",
            "quantiles[1] AS p50",
            "quantiles[2] AS p90",
        )
    )


def lexicon_accuracy(labelled: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 of the headline and body labels against the human labels in ``polarity``."""
    prediction_cols = {"headline": "title_polarity", "body": "text_polarity"}
    count_structs = [
        f"""struct('{source}' AS label_source, '{label}' AS polarity,
                   count_if(polarity = '{label}') AS n_actual,
                   count_if({prediction_col} = '{label}') AS n_predicted,
                   count_if(polarity = '{label}' AND {prediction_col} = '{label}') AS n_correct)"""
        for source, prediction_col in prediction_cols.items()
        for label in POLARITIES
    ]
    return labelled.selectExpr(f"inline(array({', '.join(count_structs)}))").selectExpr(
        "*",
        "try_divide(n_correct, n_predicted) AS precision_share",
        "try_divide(n_correct, n_actual) AS recall_share",
        "try_divide(2 * n_correct, n_predicted + n_actual) AS f1",
    )


def _aggregate_by_author_and_title(labelled: DataFrame, *extra_aggs: str) -> DataFrame:
    agg_exprs = ("count(*) AS n", f"{_SCALED_SCORE_SUM} AS points", *extra_aggs)
    return labelled.groupBy("review_author", "url").agg(*map(expr, agg_exprs))


def _mean_score_sql(scaled_sum: str, n_reviews: str) -> str:
    return f"{scaled_sum} / ({n_reviews} * {SCORE_SCALE})"
