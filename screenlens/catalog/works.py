"""Aggregate credits into works.

Credits have no work id, so a *work* is identified by a composite key of title, critic score and box office, with
nulls filled as ``''``. This distinguishes most remakes, but splits a work whose score changed between runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, struct

from screenlens.collection.credits import CREDIT_COLUMNS
from screenlens.functions.numbers import parse_dollars, parse_percent, parse_year
from screenlens.functions.text import first_item
from screenlens.operators.columns import count_non_null, fill_missing
from screenlens.operators.groups import (
    HOT_KEY_MIN_ROWS,
    concat_by_group,
    build_hot_key_predicate,
    keep_first,
)
from screenlens.operators.joins import skew_safe_join
from screenlens.operators.ordering import number_rows, sample_rows
from screenlens.sources.layouts import TITLES, data_columns

WORK_KEY = ["title", "critic_score", "box_office"]
CATALOG_COLUMNS = data_columns(TITLES)
SINGLE_VALUE_COLUMNS = ["critic_score", "audience_score", "box_office", "release_year"]


def deduplicate_credits(credits: DataFrame) -> DataFrame:
    """Keep the first credit per work and person, filling nulls with ``''``. Any additional roles are dropped."""
    return keep_first(fill_missing(credits), [*WORK_KEY, "person"], ["seq"])


def aggregate_casts(
    credits: DataFrame, for_sorting: bool = False, heavy_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Return one row per work, with ordered cast and role lists and the values of its first credit.

    Credits are deduplicated as in ``deduplicate_credits`` and shuffled once. Only hot keys, meaning works with about
    ``heavy_rows`` credits or more, use the more expensive block-wise aggregation.
    """
    filled = fill_missing(credits)
    list_columns = {"cast_list": "person", "role_list": "role_name"}
    first_value_columns = ["audience_score", "release_year"]
    is_hot_key = build_hot_key_predicate(filled, WORK_KEY, heavy_rows)
    return concat_by_group(
        filled,
        WORK_KEY,
        "seq",
        list_columns,
        first_value_columns,
        for_sorting=for_sorting,
        once_per="person",
        heavy=is_hot_key,
    )


def truncate_to_single_values(works: DataFrame) -> DataFrame:
    """Truncate values like ``2019, 2017`` to their first item. This modifies key columns, so it must run last."""
    return works.withColumns({name: first_item(name) for name in SINGLE_VALUE_COLUMNS})


def title_catalog(credits: DataFrame) -> DataFrame:
    """Build the catalog: one row per work with its cast and role lists, indexed from 0 in key order."""
    numbered_works = number_rows(
        aggregate_casts(credits, for_sorting=True).drop("seq"), WORK_KEY
    )
    return truncate_to_single_values(numbered_works).select(
        "row_index", *CATALOG_COLUMNS
    )


def sample_catalog(credits: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample ``n`` catalog rows using ``sample_rows``. Cast and role lists are built only for the sampled works."""
    filled = fill_missing(credits)
    sampled_works = sample_rows(
        number_works(filled.select(*WORK_KEY).distinct()), n, "row_index", seed
    )
    casts = aggregate_casts(
        skew_safe_join(filled, sampled_works, WORK_KEY, "left_semi")
    )
    return truncate_to_single_values(casts.join(sampled_works, WORK_KEY)).select(
        "row_index", *CATALOG_COLUMNS
    )


def build_catalog_by_key(credits: DataFrame) -> DataFrame:
    """Build the catalog without ``row_index``. If keys collide after truncation, keep only the first work."""
    works = aggregate_casts(credits).withColumn("uncut_key", struct(*WORK_KEY))
    return keep_first(truncate_to_single_values(works), WORK_KEY, ["uncut_key"]).select(
        *CATALOG_COLUMNS
    )


def cast_by_title(credits: DataFrame) -> DataFrame:
    """Build a cast list per title. A person is listed once for each of their works with that title."""
    filled = fill_missing(credits)
    casts = concat_by_group(
        filled,
        ["title"],
        "seq",
        {"cast_list": "person"},
        sums={"n_credits": "1"},
        once_per="struct(critic_score, box_office, person)",
        heavy=build_hot_key_predicate(filled, ["title"]),
    )
    return casts.select("title", "cast_list", "n_credits")


def build_typed_works(credits: DataFrame) -> DataFrame:
    """Return one row per work with its numeric fields parsed, without building cast or role lists.

    Each row keeps its untruncated key for joining with credits, and adds ``critic_pct``, ``audience_pct``,
    ``box_office_usd``, ``title_year``, ``cast_size`` and ``lead_name`` (the first entry in its cast list).
    """
    works = (
        fill_missing(credits)
        .groupBy(*WORK_KEY)
        .agg(
            *(
                expr(f"min_by({name}, seq) AS {name}")
                for name in ("audience_score", "release_year", "person")
            ),
            expr("count(DISTINCT nullif(person, '')) AS cast_size"),
        )
    )
    return works.select(
        *WORK_KEY,
        parse_percent(first_item("critic_score")).alias("critic_pct"),
        parse_percent(first_item("audience_score")).alias("audience_pct"),
        parse_dollars(first_item("box_office")).alias("box_office_usd"),
        parse_year("release_year").alias("title_year"),
        "cast_size",
        first_item("person").alias("lead_name"),
    )


def number_works(works: DataFrame, *columns: str) -> DataFrame:
    """Assign each work its catalog ``row_index``, keeping only the work key and the given columns."""
    return number_rows(works.select(*WORK_KEY, *columns), WORK_KEY)


def filter_named_credits(credits: DataFrame) -> DataFrame:
    """Return the credits that have both a person and a title, filling other nulls with ``''``."""
    return fill_missing(credits.filter("person != '' AND title != ''"))


def get_cast_members(
    credits: DataFrame, work_columns: Sequence[str] = WORK_KEY
) -> DataFrame:
    """Return one row per work and named person, including untitled works. ``work_columns`` identify the work."""
    return (
        fill_missing(credits.filter("person != ''"))
        .select(*work_columns, "person")
        .distinct()
    )


def counts_by_stage(credits: DataFrame) -> DataFrame:
    """Count non-null values per credit column at each stage: read, filled, deduplicated and grouped.

    No nulls remain after filling, so from that stage on every column's count equals the row count.
    """
    raw_counts = count_non_null(credits, CREDIT_COLUMNS).selectExpr(
        "'read' AS stage", "*"
    )
    counts_per_member = fill_missing(credits).groupBy(*WORK_KEY, "person").count()
    counts_per_work = counts_per_member.groupBy(*WORK_KEY).agg(
        expr("sum(count) AS n_credits"), expr("count(*) AS n_people")
    )
    row_counts = counts_per_work.selectExpr(
        "sum(n_credits) AS filled",
        "sum(n_people) AS deduplicated",
        "count(*) AS grouped",
    )
    stage_counts = row_counts.fillna(0).unpivot([], None, "stage", "n")
    return raw_counts.unionByName(
        stage_counts.withColumn("column_name", explode(lit(CREDIT_COLUMNS)))
    )
