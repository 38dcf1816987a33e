"""Field selectors for each page kind, and the transform that extracts them from a DataFrame of pages.

When a site changes its layout, only ``SITE_FIELDS`` needs updating.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, lit, regexp_replace
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from screenlens.functions.text import collapse_space
from screenlens.pages import markup

_LINE_BREAK = rf"\x{ord(markup.LINE_BREAK):02x}"

# Flush a batch after this much HTML, since the fields can take several times as much memory as Python objects.
_MAX_BATCH_CHARS = 1 << 19


class Field(NamedTuple):
    """A field definition for one page kind: an ElementTree path and a function that reads the matched elements."""

    page_kind: str
    path: str
    read: Callable[[list[Element]], object]
    data_type: pa.DataType


def text(page_kind: str, path: str) -> Field:
    """Define a field that extracts the text of the first match."""
    return Field(
        page_kind, path, lambda matches: markup.text_of(matches[0]), pa.string()
    )


def texts(page_kind: str, path: str) -> Field:
    """Define a field that extracts the text of every match."""
    return Field(
        page_kind,
        path,
        lambda matches: list(map(markup.text_of, matches)),
        pa.list_(pa.string()),
    )


def attribute(
    page_kind: str, path: str, name: str, default: str | None = None
) -> Field:
    """Define a field that extracts an attribute of the first match."""
    return Field(
        page_kind, path, lambda matches: matches[0].get(name, default), pa.string()
    )


def link(page_kind: str, path: str) -> Field:
    """Define a field that extracts the ``href`` of the first match, or ``''`` if it has none."""
    return attribute(page_kind, path, "href", default="")


def links(page_kind: str, path: str) -> Field:
    """Define a field that extracts the ``href`` of every match."""
    return Field(
        page_kind,
        path,
        lambda matches: [match.get("href", "") for match in matches],
        pa.list_(pa.string()),
    )


def table_cells(page_kind: str, path: str) -> Field:
    """Define a field that extracts each row's cell texts from the first ``tbody`` of the first matching table."""

    def read_cells(tables: list[Element]) -> list[list[str]]:
        body = tables[0].find("tbody")
        return (
            []
            if body is None
            else [
                list(map(markup.text_of, row.findall("td")))
                for row in body.findall("tr")
            ]
        )

    return Field(page_kind, path, read_cells, pa.list_(pa.list_(pa.string())))


# [@class='x'] matches the whole attribute value; [@class.x] matches any one of the element's classes.
_PERSON_HITS_XPATH = ".//a[@class='search_item']"
_TITLE_HITS_XPATH = ".//div[@class='lister-item-content']/h3/a"

SITE_FIELDS = {
    "names": texts("listing", ".//h3[@class='lister-item-header']/a"),
    "range_text": text("listing", ".//div[@class='desc']/span"),
    "next": link("listing", ".//div[@class='desc']/a[last()]"),
    "name": text("profile", ".//h1[@class.celebrity-bio__h1]"),
    "picture": attribute(
        "profile", ".//img[@class.celebrity-bio__hero-img]", "data-src"
    ),
    "birthday_raw": text("profile", ".//p[@data-qa='celebrity-bio-bday']"),
    "birthplace": text("profile", ".//p[@data-qa='celebrity-bio-birthplace']"),
    "film": table_cells("profile", ".//table[@data-qa='celebrity-filmography-movies']"),
    "tv": table_cells("profile", ".//table[@data-qa='celebrity-filmography-tv']"),
    "person_hit": link("search", _PERSON_HITS_XPATH),
    "person": text("search", _PERSON_HITS_XPATH),
    "title_hit": link("search", _TITLE_HITS_XPATH),
    "title_hits": links("search", _TITLE_HITS_XPATH),
    "reviews": link("title", ".//div[@class='sc-f4578077-5 cOGCSE']/ul/li[2]/a"),
    "title": text("reviews", ".//div[@class='parent']/h3/a"),
    "counter": text("reviews", ".//*[@class.header]//span"),
    "n_containers": Field(
        "reviews", ".//*[@id='main']//*[@class.review-container]", len, pa.int64()
    ),
    "headlines": texts("reviews", ".//a[@class='title']"),
    "bodies": texts("reviews", ".//div[@class='content']"),
    "authors": texts("reviews", ".//span[@class='display-name-link']/a"),
    "dates": texts("reviews", ".//span[@class='review-date']"),
}

# Pickle both modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_fields(
    pages: DataFrame,
    field_names: Sequence[str],
    fields: Mapping[str, Field] = SITE_FIELDS,
) -> DataFrame:
    """Replace ``html`` with one column per requested field, parsing each page once.

    A field is null if nothing matches or it belongs to a different ``page_kind``. Text is returned uncleaned: pass it
    to ``raw_text`` or ``rendered_text``. Predicates are not pushed down through this step, so filter the pages first.
    """
    selected_fields = {name: fields[name] for name in field_names}
    passthrough_columns = [column for column in pages.columns if column != "html"]

    def extract_page_fields(page_kind: str, html: str) -> list:
        root = markup.parse(html)
        matches = [
            field.page_kind == page_kind and markup.find(root, field.path)
            for field in selected_fields.values()
        ]
        return [
            field.read(elements) if elements else None
            for field, elements in zip(selected_fields.values(), matches)
        ]

    def build_output_batch(batch: pa.RecordBatch, rows: list[list]) -> pa.RecordBatch:
        output_batch = batch.select(passthrough_columns)
        for index, (name, field) in enumerate(selected_fields.items()):
            output_batch = output_batch.append_column(
                name, pa.array([row[index] for row in rows], field.data_type)
            )
        return output_batch

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, n_chars = [], 0
            for end, (kind, html) in enumerate(
                zip(batch["page_kind"], batch["html"]), 1
            ):
                rows.append(
                    extract_page_fields(kind.as_py(), html_text := html.as_py() or "")
                )
                n_chars += len(html_text)
                if n_chars >= _MAX_BATCH_CHARS or end == len(batch):
                    yield build_output_batch(batch[end - len(rows) : end], rows)
                    rows, n_chars = [], 0

    struct_fields = [
        StructField(name, from_arrow_type(field.data_type))
        for name, field in selected_fields.items()
    ]
    return pages.mapInArrow(
        process_batches,
        StructType(
            [pages.schema[column] for column in passthrough_columns] + struct_fields
        ),
    )


def raw_text(column: Column | str) -> Column:
    """Return an element's text as it appears in the source, with line break markers removed."""
    return regexp_replace(column, _LINE_BREAK, "")


def rendered_text(column: Column | str) -> Column:
    """Return an element's text as a browser renders it: whitespace collapsed, line breaks as newlines, trimmed."""
    return btrim(
        regexp_replace(collapse_space(column), f" ?{_LINE_BREAK} ?", "\n"), lit(" \n")
    )
