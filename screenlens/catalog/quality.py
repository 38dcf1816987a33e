"""Data quality checks for credits: malformed rows and titles that map to multiple works."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, when

from screenlens.catalog.works import WORK_KEY, filter_named_credits
from screenlens.functions.numbers import (
    is_percent,
    parse_dollars,
    parse_year,
    starts_with_year,
)


def check_credits(credits: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first check each credit fails, or null if it is valid.

    ``shifted`` marks rows where an empty cell shifted later values left, putting the name in the year column.
    """

    def is_invalid_score(column: str) -> Column:
        return expr(f"{column} != 'No Score Yet'") & ~is_percent(column)

    is_invalid_year = isnull("release_year") | ~starts_with_year("release_year")
    is_invalid_box_office = expr("box_office IS DISTINCT FROM '-'") & isnull(
        parse_dollars("box_office")
    )
    reason = (
        when(isnull("person") & is_invalid_year, "shifted")
        .when(expr("ifnull(person, '') = ''"), "no_person")
        .when(expr("ifnull(title, '') = ''"), "no_title")
        .when(
            is_invalid_score("critic_score") | is_invalid_score("audience_score"),
            "bad_score",
        )
        .when(is_invalid_box_office, "bad_box_office")
        .when(is_invalid_year, "bad_year")
    )
    return credits.withColumn("reason", reason)


def find_title_identity_conflicts(credits: DataFrame) -> DataFrame:
    """Find titles that map to multiple works.

    Overlapping casts and a single year suggest a score change; different casts and years suggest a remake.
    """
    named_credits = filter_named_credits(credits)
    work_years = named_credits.select(
        *WORK_KEY, parse_year("release_year").alias("year")
    ).distinct()
    work_counts = work_years.groupBy("title").agg(
        expr("count(DISTINCT critic_score, box_office) AS n_works"),
        expr("count(DISTINCT year) AS n_years"),
    )
    works_per_person = (
        named_credits.select(*WORK_KEY, "person")
        .distinct()
        .groupBy("title", "person")
        .count()
    )
    person_counts = works_per_person.groupBy("title").agg(
        expr("count(*) AS n_persons"), expr("count_if(count > 1) AS n_shared_persons")
    )
    conflicts = work_counts.filter("n_works > 1").join(person_counts, "title")
    return conflicts.select(
        "title", "n_works", "n_persons", "n_shared_persons", "n_years"
    )
