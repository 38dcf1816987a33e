"""Reports joining review sentiment to the catalog: per work, per person, and against other success metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from screenlens.catalog.reports import DECADE_EXPR
from screenlens.catalog.works import (
    WORK_KEY,
    get_cast_members,
    number_works,
    build_typed_works,
)
from screenlens.collection.search import resolve_titles
from screenlens.operators.columns import fill_missing
from screenlens.operators.joins import skew_safe_join
from screenlens.sources.workspace import checkpoint

MEASURES = ["critic_pct", "audience_pct", "box_office_usd"]


def title_scorecard(
    credits: DataFrame, title_index: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return each catalog work's metrics, with its review count and mean score from the title ``summary``."""
    works = number_works(
        build_typed_works(credits), "title_year", *MEASURES, "lead_name"
    )
    enriched_works = _with_summary(
        resolve_titles(works, title_index, "left"), summary, "left"
    )
    return enriched_works.selectExpr(
        "row_index",
        "title",
        "title_year",
        *MEASURES,
        "title_url",
        "ifnull(n_reviews, 0) AS n_reviews",
        "mean_score",
    )


def score_correlations(
    credits: DataFrame, title_index: DataFrame, summary: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation between each measure and the mean review score, by decade and overall.

    The correlation is null for fewer than three works, or when either variable is constant.
    """
    works = checkpoint(
        build_typed_works(credits).select("title", "lead_name", "title_year", *MEASURES)
    )
    works = _with_summary(resolve_titles(works, title_index), summary)
    unpivoted = works.unpivot(
        ["title_year", "mean_score"], MEASURES, "measure", "value"
    ).filter("value IS NOT NULL")
    by_period = unpivoted.selectExpr(
        "*",
        f"explode(array_compact(array('all', concat({DECADE_EXPR}, 's')))) AS period",
    )
    is_defined = "count(*) >= 3 AND min(value) < max(value) AND min(mean_score) < max(mean_score)"
    pearson = "try_divide(covar_pop(value, mean_score), stddev_pop(value) * stddev_pop(mean_score))"
    return by_period.groupBy("measure", "period").agg(
        expr("count(*) AS n_works"),
        expr(f"if({is_defined}, {pearson}, NULL) AS correlation"),
    )


def person_sentiment(
    credits: DataFrame, title_index: DataFrame, summary: DataFrame
) -> DataFrame:
    """Aggregate sentiment over each person's reviewed titles, weighting titles equally in the mean.

    Review metrics are joined to works first, so the credits go through only one join and are deduplicated once,
    by URL and only for reviewed titles.
    """
    count_cols = ["n_reviews", "n_positive", "n_negative"]
    resolved_works = resolve_titles(
        checkpoint(build_typed_works(credits).select(*WORK_KEY, "lead_name")),
        title_index,
    )
    # The build side has one row per work, so it is not skewed, and a hash join avoids sorting a huge work's credits.
    works = _with_summary(resolved_works, summary).hint("shuffle_hash")
    reviewed_credits = skew_safe_join(fill_missing(credits), works, WORK_KEY)
    return (
        get_cast_members(reviewed_credits, ["title_url", *count_cols, "mean_score"])
        .groupBy("person")
        .agg(
            expr("count(*) AS n_titles"),
            *(expr(f"sum({name}) AS {name}") for name in count_cols),
            expr("avg(mean_score) AS mean_title_score"),
        )
    )


def _with_summary(df: DataFrame, summary: DataFrame, how: str = "inner") -> DataFrame:
    return skew_safe_join(
        df,
        summary.drop("title").withColumnRenamed("url", "title_url"),
        ["title_url"],
        how,
    )
