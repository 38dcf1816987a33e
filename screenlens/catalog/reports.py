"""Aggregate reports on works and their casts. Each work is counted once, regardless of cast size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from screenlens.catalog.works import (
    WORK_KEY,
    get_cast_members,
    number_works,
    build_typed_works,
)
from screenlens.collection.profiles import deduplicate_profiles
from screenlens.operators.groups import keep_first, median_by_group, top_per_group
from screenlens.operators.joins import skew_safe_join
from screenlens.sources.workspace import checkpoint

DECADE_EXPR = "title_year - title_year % 10"

CHART_METRICS = {
    "critics": "critic_pct",
    "audience": "audience_pct",
    "box_office": "box_office_usd",
    "disagreement": "abs(critic_pct - audience_pct)",
}


def summarize_careers(credits: DataFrame) -> DataFrame:
    """Summarize each person's work count, active years, mean scores, box office and top title by critic score."""
    titled_credits = credits.filter("title != ''")
    return (
        skew_safe_join(
            get_cast_members(titled_credits),
            build_typed_works(titled_credits),
            WORK_KEY,
        )
        .groupBy("person")
        .agg(
            expr("count(*) AS n_works"),
            expr("min(title_year) AS first_year"),
            expr("max(title_year) AS last_year"),
            expr("avg(critic_pct) AS mean_critic_pct"),
            expr("avg(audience_pct) AS mean_audience_pct"),
            expr("sum(box_office_usd) AS total_box_office_usd"),
            expr(
                "min_by(title, struct(-critic_pct, title)) FILTER (WHERE critic_pct IS NOT NULL) AS best_title"
            ),
        )
    )


def top_titles_by_year(credits: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` works per chart and year, breaking ties by the lowest catalog index."""
    works = number_works(
        build_typed_works(credits),
        "title_year",
        "critic_pct",
        "audience_pct",
        "box_office_usd",
    )
    metrics = [
        expr(f"bigint({metric}) AS {chart}") for chart, metric in CHART_METRICS.items()
    ]
    entries = works.filter("title != ''").unpivot(
        ["title_year", "row_index", "title"], metrics, "chart", "metric"
    )
    top_entries = top_per_group(
        entries.dropna(), ["chart", "title_year"], [desc("metric"), "row_index"], n
    )
    return top_entries.select(
        "chart", "title_year", "place", "row_index", "title", "metric"
    )


def box_office_rollup(credits: DataFrame) -> DataFrame:
    """Compute total and median box office and mean scores by year, by decade and overall."""
    works = checkpoint(
        build_typed_works(credits).select(
            "title_year", "critic_pct", "audience_pct", "box_office_usd"
        )
    )
    periods_expr = f"map('year', string(title_year), 'decade', concat({DECADE_EXPR}, 's'), 'all', 'all')"
    by_period = works.selectExpr(
        "*", f"explode({periods_expr}) AS (grain, period)"
    ).fillna({"period": "unknown"})
    totals = by_period.groupBy("grain", "period").agg(
        expr("count(*) AS n_works"),
        expr("count(box_office_usd) AS n_with_box_office"),
        expr("sum(box_office_usd) AS total_box_office_usd"),
        expr("avg(critic_pct) AS mean_critic_pct"),
        expr("avg(audience_pct) AS mean_audience_pct"),
    )
    medians = median_by_group(
        by_period, ["grain", "period"], "box_office_usd", "median_box_office_usd"
    )
    return totals.join(medians, ["grain", "period"], "left").selectExpr(
        "* EXCEPT (mean_critic_pct, mean_audience_pct)",
        "mean_critic_pct",
        "mean_audience_pct",
    )


def cast_age_by_origin(
    credits: DataFrame, profiles: DataFrame, max_age: int = 110
) -> DataFrame:
    """Compute credit counts, person counts and mean age at release by birth country and release decade.

    Credits identify people only by display name, so names with multiple birth dates are excluded as ambiguous.
    """
    birth_details = (
        deduplicate_profiles(profiles)
        .filter("birth_date IS NOT NULL")
        .selectExpr(
            "name AS person",
            "year(birth_date) AS birth_year",
            "ifnull(substring_index(birthplace, ', ', -1), 'unknown') AS country",
        )
    )
    people = keep_first(
        birth_details, ["person"], ["birth_year"], count_as="n_namesakes"
    ).filter("n_namesakes = 1")
    work_years = build_typed_works(credits).select(*WORK_KEY, "title_year")
    return (
        skew_safe_join(
            skew_safe_join(get_cast_members(credits), people, ["person"]),
            work_years,
            WORK_KEY,
        )
        .selectExpr(
            "country",
            f"{DECADE_EXPR} AS decade",
            "person",
            "title_year - birth_year AS age",
        )
        .filter(f"age BETWEEN 0 AND {max_age}")
        .groupBy("country", "decade")
        .agg(
            expr("count(*) AS n_credits"),
            expr("count(DISTINCT person) AS n_persons"),
            expr("avg(age) AS mean_age"),
        )
    )
