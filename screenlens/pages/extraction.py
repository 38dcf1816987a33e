"""Extract structured rows from HTML pages. Each extractor takes pages with ``url``, ``page_kind`` and ``html``.

The ``key_columns`` argument, where present, lists the page columns to pass through to the output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    inline,
    lit,
    nullif,
    regexp_extract,
    transform,
    try_url_decode,
)

from screenlens.functions.dates import parse_birth_date
from screenlens.functions.numbers import parse_range_end, parse_review_count
from screenlens.functions.text import clean_field_text, trim_space
from screenlens.functions.urls import absolute_url
from screenlens.operators.columns import zip_by_position
from screenlens.operators.spans import in_turn
from screenlens.pages.captures import Pages, WantedPages
from screenlens.pages.fields import extract_fields, raw_text, rendered_text

PROFILE_FIELDS = ["picture", "name", "birthday_raw", "birthplace"]
LINK_KINDS = ["next", "person_hit", "title_hit", "reviews"]

_SECTIONS = ["film", "tv"]
_REVIEW_LIST_FIELDS = {
    "headlines": "review_title",
    "bodies": "review_text",
    "authors": "review_author",
    "dates": "date_text",
}


def extract_raw_fields(
    pages: Pages, key_columns: Sequence[str], field_names: Sequence[str]
) -> DataFrame:
    """Return the key columns and the raw values of the requested fields for each page."""
    if isinstance(pages, WantedPages):
        raw_fields = in_turn(
            [
                extract_raw_fields(
                    span, list(dict.fromkeys([*key_columns, "page_id"])), field_names
                )
                for span in pages.candidates
            ]
        )
        return raw_fields.join(pages.page_ids, "page_id", "left_semi").select(
            *key_columns, *field_names
        )
    return extract_fields(
        pages.select(*key_columns, "page_kind", "html"), field_names
    ).drop("page_kind")


def resolve_link_url(href_column: str) -> Column:
    """Resolve an extracted link to an absolute URL, or null if the link is missing or empty."""
    return absolute_url("url", nullif(href_column, lit("")))


def extract_listing_names(pages: Pages) -> DataFrame:
    """Return one row per name on a listing page, in page order, with the page's rank range."""
    return (
        extract_raw_fields(pages, ["url"], ["names", "range_text"])
        .withColumn("range_text", rendered_text("range_text"))
        .withColumn("range_end", parse_range_end("range_text"))
        .selectExpr(
            "url", "posexplode(names) AS (pos, name)", "range_text", "range_end"
        )
        .withColumn("name", rendered_text("name"))
    )


def extract_profiles(
    pages: Pages, key_columns: Sequence[str] = ("url",), with_filmography: bool = False
) -> DataFrame:
    """Return one row of cleaned fields per profile page. Missing fields are null.

    ``with_filmography`` adds a ``filmography`` array with the section, position and cleaned cells of each film and
    TV row.
    """
    raw_fields = extract_raw_fields(
        pages, key_columns, PROFILE_FIELDS + (_SECTIONS if with_filmography else [])
    )
    profiles = raw_fields.withColumns(
        {
            "name": trim_space(raw_text("name")),
            "birthday_raw": clean_field_text(raw_text("birthday_raw"), "Birthday: "),
            "birthplace": clean_field_text(raw_text("birthplace"), "Birthplace: "),
        }
    ).withColumn("birth_date", parse_birth_date("birthday_raw"))
    if not with_filmography:
        return profiles
    section_exprs = [
        f"transform(ifnull({section}, array()), (cells, pos) -> struct('{section}' AS section, pos, cells))"
        for section in _SECTIONS
    ]
    filmography = transform(
        expr(" || ".join(section_exprs)),
        lambda row: row.withField(
            "cells", transform(row.cells, lambda cell: clean_field_text(raw_text(cell)))
        ),
    )
    return profiles.withColumn("filmography", filmography).drop(*_SECTIONS)


def extract_filmography_rows(pages: Pages) -> DataFrame:
    """Explode each profile's film and TV tables into rows with the profile name and a ``cells`` array."""
    return extract_profiles(pages, with_filmography=True).select(
        "url", "name", inline("filmography")
    )


def extract_reviews(pages: Pages, key_columns: Sequence[str] = ("url",)) -> DataFrame:
    """Return one row per review, skipping pages without a title.

    Headlines, bodies, authors and dates are four page-level arrays zipped by position, so one missing element
    misaligns the later reviews; ``aligned`` is false on such pages.
    """
    raw_fields = extract_raw_fields(
        pages, key_columns, ["title", *_REVIEW_LIST_FIELDS]
    ).withColumnsRenamed(_REVIEW_LIST_FIELDS)
    pages_with_title = raw_fields.filter("title IS NOT NULL").withColumn(
        "title", rendered_text("title")
    )
    review_columns = list(_REVIEW_LIST_FIELDS.values())
    return zip_by_position(pages_with_title, review_columns).withColumns(
        {name: rendered_text(name) for name in review_columns}
    )


def extract_links(pages: Pages) -> DataFrame:
    """Return the links the crawler follows: one row per page and link kind, with the absolute target URL."""
    links = extract_raw_fields(pages, ["url"], LINK_KINDS).unpivot(
        "url", LINK_KINDS, "link_kind", "target_url"
    )
    return links.filter("target_url != ''").withColumn(
        "target_url", resolve_link_url("target_url")
    )


def extract_search_hits(pages: Pages) -> DataFrame:
    """Return title index rows: the searched title, the selected person, and each hit with its 1-based rank.

    The title is parsed from the page URL. Pages without one, such as the empty search form, produce no rows.
    """
    search_title = try_url_decode(regexp_extract("url", "[?&]title=([^&#]+)", 1))
    result_pages = pages.transform(
        lambda df: df.withColumn("title", search_title).filter("title != ''")
    )
    results = extract_raw_fields(
        result_pages, ["url", "title"], ["person", "title_hits"]
    )
    hits = results.selectExpr("*", "posexplode(title_hits) AS (pos, href)").filter(
        "href != ''"
    )
    return hits.select(
        "title",
        rendered_text("person").alias("person"),
        expr("pos + 1 AS hit_rank"),
        resolve_link_url("href").alias("title_url"),
    )


def review_page_coverage(pages: Pages) -> DataFrame:
    """Return each reviews page's loaded and advertised review counts, and whether more remain to be loaded."""
    return (
        extract_raw_fields(pages, ["url"], ["n_containers", "counter"])
        .withColumn("advertised", parse_review_count(raw_text("counter")))
        .selectExpr(
            "url",
            "ifnull(n_containers, 0) AS loaded",
            "advertised",
            "loaded < advertised AS has_more",
        )
    )
