"""Use pattern matching to realign credits whose values were shifted left by an empty cell."""

from pyspark.sql import DataFrame

from screenlens.catalog.quality import check_credits
from screenlens.collection.credits import CREDIT_COLUMNS
from screenlens.operators.joins import skew_safe_join

_SCORE_PATTERN = r"r'\A(No Score Yet|[0-9]+%)\z'"


def repair_shifted(credits: DataFrame) -> DataFrame:
    """Realign the shifted credits and return them with a ``repaired`` flag. Unrepairable rows are left unchanged.

    The person, year and box office are parsed from the end of the row, and up to two scores from the start. One or
    two values must remain: the title and an optional role. A single score is treated as the critic score if a credit
    with a non-null person has the same title and critic score.
    """
    parsed = _infer_fields_by_pattern(
        check_credits(credits).filter("reason = 'shifted'")
    )
    critic_scores = credits.filter("person IS NOT NULL").selectExpr(
        "title AS found_title", "critic_score AS first_score", "true AS from_critics"
    )
    joined = skew_safe_join(
        parsed, critic_scores.distinct(), ["found_title", "first_score"], "left"
    )
    repair_exprs = {
        "critic_score": "if(n_scores = 2 OR from_critics, first_score, NULL)",
        "audience_score": "CASE WHEN n_scores = 2 THEN cells[1] WHEN from_critics IS NULL THEN first_score END",
        "title": "found_title",
        "role_name": "if(n_left = 2, cells[n_scores + 1], NULL)",
        "box_office": "amount",
        "release_year": "year",
        "person": "get(cells, last)",
    }
    column_exprs = [
        f"if(repaired, {repair_exprs[column]}, {column}) AS {column}"
        for column in CREDIT_COLUMNS
    ]
    return joined.selectExpr("seq", "repaired", *column_exprs)


def with_repairs(credits: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return all credits, replacing shifted rows with the output of ``repair_shifted``."""
    unshifted = check_credits(credits).filter("reason IS DISTINCT FROM 'shifted'")
    return unshifted.drop("reason").unionByName(repairs.drop("repaired"))


def _infer_fields_by_pattern(shifted: DataFrame) -> DataFrame:
    column_exprs = {
        "cells": f"array_compact(array({', '.join(CREDIT_COLUMNS)}))",
        "last": "size(cells) - 1",
        "year": "if(get(cells, last - 1) RLIKE '^[0-9]{4}', get(cells, last - 1), NULL)",
        "n_before_year": "last - nvl2(year, 1, 0)",
        "amount": r"if(get(cells, n_before_year - 1) RLIKE r'\A(-\z|\$)', get(cells, n_before_year - 1), NULL)",
        "n_leading": "n_before_year - nvl2(amount, 1, 0)",
        "first_score": f"if(n_leading > 0 AND get(cells, 0) RLIKE {_SCORE_PATTERN}, get(cells, 0), NULL)",
        "n_scores": f"nvl2(first_score, if(n_leading > 1 AND get(cells, 1) RLIKE {_SCORE_PATTERN}, 2, 1), 0)",
        "n_left": "n_leading - n_scores",
        "found_title": "get(cells, n_scores)",
        "repaired": "n_left IN (1, 2)",
    }
    return shifted.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
