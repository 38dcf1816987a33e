"""Build the people work list from name listing pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when, zeroifnull

from screenlens.functions.names import fold_accents, slugify
from screenlens.functions.numbers import parse_range_end
from screenlens.operators.graph import traverse_chains
from screenlens.operators.groups import concat_by_group
from screenlens.operators.ordering import number_rows
from screenlens.pages.captures import Pages
from screenlens.pages.extraction import resolve_link_url, extract_raw_fields
from screenlens.pages.fields import rendered_text
from screenlens.session import limit_arrow_batch_size
from screenlens.sources.workspace import checkpoint

# Collection stops at the listing page that ends at this rank.
STOP_RANK = 250_000


def cap_listing(names: DataFrame, stop_rank: int = STOP_RANK) -> DataFrame:
    """Keep names from pages that end at or before ``stop_rank``. Pages without a parsable range are excluded."""
    return names.filter(col("range_end") <= stop_rank)


def build_people_directory(names: DataFrame, stop_rank: int = STOP_RANK) -> DataFrame:
    """Slugify the listed names and number them from 1 in listing order. Duplicates and slug collisions are kept."""
    slugs = cap_listing(names, stop_rank).select(
        "range_end", "url", "pos", slugify("name").alias("slug")
    )
    # Sorting samples its input first, so checkpoint to avoid parsing every page twice.
    with limit_arrow_batch_size(names.sparkSession):
        slugs = checkpoint(slugs)
    return number_rows(slugs, ["range_end", "url", "pos"], start=1).select(
        "row_index", "slug"
    )


def find_slug_collisions(names: DataFrame) -> DataFrame:
    """Find accent-folded slugs shared by different names, which would attribute credits to the wrong person."""
    slugs = (
        names.groupBy("name").count().withColumn("slug", fold_accents(slugify("name")))
    )
    names_by_slug = concat_by_group(
        slugs,
        ["slug"],
        "name",
        {"name_list": "name"},
        sums={"n_names": "1", "n_listed": "count"},
        separator=" | ",
    )
    return names_by_slug.filter("n_names > 1").select(
        "slug", "n_names", "n_listed", "name_list"
    )


def traverse_listing_chains(pages: Pages, stop_rank: int = STOP_RANK) -> DataFrame:
    """Follow pagination links to find each listing page's nearest start page and the number of hops from it."""
    listings = extract_raw_fields(pages, ["url"], ["range_text", "next"]).withColumn(
        "range_text", rendered_text("range_text")
    )
    page_links = listings.select(
        col("url").alias("node"),
        when(
            zeroifnull(parse_range_end("range_text")) < stop_rank,
            resolve_link_url("next"),
        ).alias("next"),
        expr("startswith(range_text, '1-') AS is_start"),
    )
    return traverse_chains(page_links).selectExpr(
        "node AS url", "start AS start_url", "hops"
    )
