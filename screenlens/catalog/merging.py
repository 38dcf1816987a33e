"""Entity resolution for works: merge duplicates from score changes, rereleases or title variants, but not remakes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lower,
    struct,
)

from screenlens.catalog.works import WORK_KEY, filter_named_credits
from screenlens.functions.numbers import parse_year
from screenlens.functions.text import first_item, trim_space
from screenlens.operators.groups import keep_first
from screenlens.operators.joins import skew_safe_join
from screenlens.operators.ordering import number_rows
from screenlens.operators.overlap import majority_components
from screenlens.sources.workspace import checkpoint

_MERGED_KEY_COLUMNS = {name: f"merged_{name}" for name in WORK_KEY}


def group_duplicate_works(credits: DataFrame) -> DataFrame:
    """Map each work that has a title and a cast to its duplicate group's canonical key and size.

    Works with the same title, ignoring case and surrounding whitespace, match if they share a year and box office,
    or more than half of the smaller cast. Groups are the connected components of these matches. The canonical work
    is the one with the largest cast, with ties broken by the lowest key.
    """
    named_credits = filter_named_credits(credits)
    cast = checkpoint(
        named_credits.groupBy(*WORK_KEY, "person").agg(
            collect_set(parse_year("release_year")).alias("years")
        )
    )
    cast_sizes = cast.groupBy(*WORK_KEY).agg(expr("count(*) AS set_size"))
    works = number_rows(
        cast_sizes.withColumn("name", lower(trim_space("title"))), WORK_KEY, "set_id"
    )
    members = checkpoint(skew_safe_join(cast, works, WORK_KEY))

    cast_items = members.select(
        "set_id", "set_size", struct("name", "person").alias("item")
    )
    roots = majority_components(
        cast_items, _link_same_release_works(members)
    ).withColumnRenamed("node", "set_id")

    def with_group_root(df: DataFrame) -> DataFrame:
        return skew_safe_join(df, roots, ["set_id"], "left").withColumn(
            "root", coalesce("root", "set_id")
        )

    grouped_works = with_group_root(works).select(
        *WORK_KEY, "set_id", "set_size", "root"
    )
    canonical_works = keep_first(
        grouped_works, ["root"], ["-set_size", "set_id"], count_as="n_works"
    ).withColumnsRenamed(_MERGED_KEY_COLUMNS)
    person_counts = (
        with_group_root(members)
        .groupBy("root")
        .agg(expr("count(DISTINCT person) AS n_persons"))
    )
    groups = canonical_works.join(person_counts, "root").select(
        "root", *_MERGED_KEY_COLUMNS.values(), "n_works", "n_persons"
    )
    return skew_safe_join(
        grouped_works.select(*WORK_KEY, "root"), groups, ["root"]
    ).drop("root")


def with_merged_works(credits: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the credits that have a person and a title, with each work key replaced by its canonical key."""
    mapped_credits = skew_safe_join(
        filter_named_credits(credits),
        groups.select(*WORK_KEY, *_MERGED_KEY_COLUMNS.values()),
        WORK_KEY,
    )
    return mapped_credits.select(
        *(
            col(_MERGED_KEY_COLUMNS.get(name, name)).alias(name)
            for name in credits.columns
        )
    )


def _link_same_release_works(members: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` from each work to the lowest id with the same normalized title, year and box office."""
    release_key = ["name", "takings", "year"]
    box_office = first_item("box_office").alias("takings")
    releases = members.select(
        "set_id", "name", box_office, explode("years").alias("year")
    )
    min_ids = releases.groupBy(*release_key).agg(expr("min(set_id) AS b"))
    return (
        skew_safe_join(releases.distinct(), min_ids, release_key)
        .selectExpr("set_id AS a", "b")
        .filter("a != b")
    )
