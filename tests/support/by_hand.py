"""Pure-Python reference implementations of the page and CSV jobs. Rows may include extra keys for downstream steps."""

import csv
import io
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime
from functools import cache
from operator import itemgetter

from screenlens.plans.collection_sql import PROFILE_WORKLIST_SQL, RESOLVE_TITLES_SQL
from screenlens.sources.layouts import BY_DATASET
from tests.support.dom import Node, parse_page
from tests.support.tables import Tables

PROFILE_COLUMNS = ("picture", "name", "birthday_raw", "birthplace")
CREDIT_COLUMNS = (
    "critic_score",
    "audience_score",
    "title",
    "role_name",
    "box_office",
    "release_year",
    "person",
)
REVIEW_COLUMNS = (
    "url",
    "title",
    "review_title",
    "review_text",
    "review_author",
    "review_date",
)

NAME_SELECTOR = "h3[class=lister-item-header] > a"
RANGE_SELECTOR = "div[class=desc] > span"
TITLE_SELECTOR = "div[class=parent] > h3 > a"
COUNTER_SELECTOR = ".header span"
AUTHOR_SELECTOR = "span[class=display-name-link] > a"
DATE_SELECTOR = "span[class=review-date]"
LINK_SELECTORS = {
    "next": ("listing", "div[class=desc] > a:last"),
    "person_hit": ("search", "a[class=search_item]"),
    "title_hit": ("search", "div[class=lister-item-content] > h3 > a"),
    "reviews": ("title", "div[class=sc-f4578077-5 cOGCSE] > ul > li:second > a"),
}


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@cache
def fetched(tables: Tables) -> list[dict]:
    """Return the HTTP 200 captures, oldest first, each with its parsed DOM under ``tree``."""
    pages = sorted(
        tables.rows("captured_pages"), key=itemgetter("fetched_at", "page_id")
    )
    return [
        page | {"tree": parse_page(page["html"])}
        for page in pages
        if page["status"] == 200
    ]


def get_latest_pages(tables: Tables, page_kind: str) -> list[dict]:
    return [
        page
        for page in {page["url"]: page for page in fetched(tables)}.values()
        if page["page_kind"] == page_kind
    ]


def parse_date(text: str | None, pattern: str, date_format: str) -> date | None:
    try:
        return (
            datetime.strptime(text, date_format).date()
            if re.fullmatch(pattern, text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def parse_count(text: str) -> int | None:
    return (
        int(text.replace(",", ""))
        if re.fullmatch("[0-9]{1,18}", text.replace(",", ""))
        else None
    )


def slug_of(name: str) -> str:
    normalized = name.lower().replace("'", "")
    match normalized.split():
        case [first, _, *_, last]:
            return f"{first}_{last}"
    return normalized.replace(" ", "_")


def fold_accents(text: str) -> str:
    transliterations = dict(zip("ßæœøłđðþ", "ss ae oe o l d d th".split()))
    bases = [(char, unicodedata.normalize("NFD", char)[0]) for char in text]
    return "".join(
        base if re.fullmatch("[A-Za-z]", base) else transliterations.get(char, char)
        for char, base in bases
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    costs[j] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (char_a != char_b),
                )
            )
    return costs[-1]


def listing_range(page: dict) -> dict:
    node = page["tree"].first(RANGE_SELECTOR)
    text = node and node.shown()
    return {
        "range_text": text,
        "range_end": parse_count([*(text or "").split(" ")[0].split("-"), ""][1]),
    }


def listing_names(tables: Tables) -> list[dict]:
    return [
        {"url": page["url"], "pos": pos, "name": node.shown()} | range_fields
        for page in get_latest_pages(tables, "listing")
        for range_fields in [listing_range(page)]
        for pos, node in enumerate(page["tree"].select(NAME_SELECTOR))
    ]


def capped_names(tables: Tables) -> list[dict]:
    return [
        row
        for row in listing_names(tables)
        if row["range_end"] is not None and row["range_end"] <= 250_000
    ]


def people_directory(tables: Tables) -> list[dict]:
    names = sorted(capped_names(tables), key=itemgetter("range_end", "url", "pos"))
    return [
        {"row_index": index, "slug": slug_of(row["name"])}
        for index, row in enumerate(names, 1)
    ]


def resolve_link(page: dict, link: Node | None) -> str:
    href = link.attributes.get("href", "") if link else ""
    is_root_relative = href.startswith("/") and not href.startswith("//")
    return "/".join(page["url"].split("/")[:3]) + href if is_root_relative else href


def links(tables: Tables, link_kind: str) -> dict[str, str]:
    page_kind, selector = LINK_SELECTORS[link_kind]
    targets = {
        page["url"]: resolve_link(page, page["tree"].first(selector))
        for page in get_latest_pages(tables, page_kind)
    }
    return {url: target for url, target in targets.items() if target}


def profile_of(page: dict) -> dict:
    def strip_label(node: Node | None, label: str) -> str | None:
        return node and re.sub(label, "", re.sub("\n", "", node.raw().strip())).strip()

    tree = page["tree"]
    picture = tree.first("img.celebrity-bio__hero-img")
    name = tree.first("h1.celebrity-bio__h1")
    birthday = strip_label(tree.first("p[data-qa=celebrity-bio-bday]"), "Birthday: ")
    return page | {
        "picture": picture and picture.attributes.get("data-src"),
        "name": name and name.raw().strip(),
        "birthday_raw": birthday,
        "birthplace": strip_label(
            tree.first("p[data-qa=celebrity-bio-birthplace]"), "Birthplace: "
        ),
        "birth_date": parse_date(
            " ".join((birthday or "").split()), r"\w{3} \d\d?, \d{4}", "%b %d, %Y"
        ),
    }


def is_complete(profile: dict) -> bool:
    return None not in itemgetter(*PROFILE_COLUMNS)(profile)


def extract_filmography(page: dict) -> list[dict]:
    rows, profile = [], profile_of(page)
    for section, qa_suffix in (("film", "movies"), ("tv", "tv")):
        table = page["tree"].first(f"table[data-qa=celebrity-filmography-{qa_suffix}]")
        body = table and table.first("tbody")
        for pos, row in enumerate(body.children("tr") if body else []):
            cells = [
                cell.raw().replace("\n", "").strip() for cell in row.children("td")
            ]
            rows.append(profile | {"section": section, "pos": pos, "cells": cells})
    return rows


def pad_to_six_cells(cells: list[str]) -> list[str]:
    return [*cells[:4], "-", cells[4]] if len(cells) == 5 else cells


def shifted_credit(row: dict) -> dict | None:
    values = [*filter(None, pad_to_six_cells(row["cells"])), row["name"]]
    return (
        row | dict.fromkeys(CREDIT_COLUMNS) | dict(zip(CREDIT_COLUMNS, values))
        if len(values) <= 7
        else None
    )


def run_profile_pipeline(
    tables: Tables, **overrides: list[tuple]
) -> tuple[list[dict], list[dict], list[dict]]:
    """Return the profiles, credits and rejected records for the profile worklist."""
    pages = {page["url"]: page for page in get_latest_pages(tables, "profile")}
    profiles, credits, rejects = [], [], []
    for person in sorted(
        tables.query(PROFILE_WORKLIST_SQL, **overrides).to_pylist(),
        key=itemgetter("seq"),
    ):
        person_keys = {"person_seq": person["seq"], "url": person["url"]}
        profile = (
            profile_of(pages[person["url"]])
            if person["url"] in pages
            else dict.fromkeys(PROFILE_COLUMNS)
        )
        missing_fields = [
            name
            for name in ("name", "picture", "birthday_raw", "birthplace")
            if profile[name] is None
        ]
        if missing_fields:
            reason = (
                f"no_{missing_fields[0].removesuffix('_raw')}"
                if person["outcome"] == "ok"
                else person["outcome"]
            )
            rejects.append(
                person_keys | {"section": "page", "pos": 0, "reason": reason}
            )
            continue
        profiles.append(profile | person_keys | {"row_index": len(profiles)})
        for row in extract_filmography(profile):
            if credit := shifted_credit(row):
                credits.append(credit | person_keys | {"row_index": len(credits)})
            else:
                rejects.append(row | person_keys | {"reason": "too_many_cells"})
    return profiles, credits, rejects


def parse_advertised_count(page: dict) -> int | None:
    counter = page["tree"].first(COUNTER_SELECTOR)
    return counter and parse_count([*counter.raw().split(), ""][0])


def extract_page_reviews(page: dict) -> list[dict]:
    title = page["tree"].first(TITLE_SELECTOR)
    field_nodes = [
        page["tree"].select(selector)
        for selector in (
            "a[class=title]",
            "div[class=content]",
            AUTHOR_SELECTOR,
            DATE_SELECTOR,
        )
    ]
    rows = [
        {
            "page_id": page["page_id"],
            "page_url": page["url"],
            "pos": pos,
            "title": title.shown(),
        }
        | dict(
            zip(
                ("review_title", "review_text", "review_author", "date_text"),
                map(Node.shown, nodes),
            )
        )
        | {"aligned": len(set(map(len, field_nodes))) == 1}
        for pos, nodes in enumerate(zip(*field_nodes) if title else [])
    ]
    return [
        row
        | {"review_date": parse_date(row["date_text"], r"\d\d? \w+ \d{4}", "%d %B %Y")}
        for row in rows
    ]


def extract_stored_reviews(page: dict) -> list[dict]:
    url = page["url"].replace("/reviews/?ref_=tt_ql_urv", "")
    return [
        row
        | {"url": url}
        | {
            name: row[name].replace("\n", " ")
            for name in ("review_title", "review_text")
        }
        for row in extract_page_reviews(page)[:250]
    ]


def run_review_pipeline(
    tables: Tables, **overrides: list[tuple]
) -> tuple[list[dict], list[tuple[str, str | None]]]:
    """Return the reviews and, for each title, its outcome and reviews page URL (None if not reached)."""
    sql = f"SELECT title_url FROM titles LEFT JOIN ({RESOLVE_TITLES_SQL}) USING (seq) ORDER BY seq"
    captured_urls = {page["url"] for page in fetched(tables)}
    review_links = links(tables, "reviews")
    reviews = {
        page["url"]: extract_stored_reviews(page)
        for page in get_latest_pages(tables, "reviews")
    }
    outcomes = []
    for url in tables.query(sql, **overrides)["title_url"].to_pylist():
        reviews_url = review_links.get(url)
        checks = {
            "unresolved": url is not None,
            "no_title_page": url in captured_urls,
            "no_reviews_link": reviews_url,
            "no_reviews_page": reviews_url in reviews,
            "no_reviews": reviews.get(reviews_url),
            "completed": False,
        }
        outcome = next(status for status, passed in checks.items() if not passed)
        outcomes.append((outcome, reviews_url if reviews_url in reviews else None))
    return [
        row for url in {url for _, url in outcomes if url} for row in reviews[url]
    ], outcomes


def upsert_rows(
    existing: dict, incoming: dict, value_columns: tuple[str, ...]
) -> list[dict]:
    def get_merge_action(key) -> str:
        if key not in existing or key not in incoming:
            return "kept" if key in existing else "inserted"
        return (
            "unchanged"
            if all(existing[key][name] == incoming[key][name] for name in value_columns)
            else "updated"
        )

    return [
        row | {"merge_action": get_merge_action(key)}
        for key, row in (existing | incoming).items()
    ]


def parse_csv_records(text: str) -> list[list[str]]:
    return list(
        filter(None, csv.reader(io.StringIO(text.removeprefix("\N{BOM}"), newline="")))
    )


def get_latest_files(tables: Tables) -> list[dict]:
    """Return the latest version of each file, sorted by path, with its ``records`` and expected ``header``."""
    oldest_first = sorted(
        tables.rows("csv_exports"), key=itemgetter("written_at", "file_id")
    )
    versions_by_path = group_by(oldest_first, itemgetter("file_path"))
    return [
        file
        | {
            "n_saves": len(older_versions) + 1,
            "records": parse_csv_records(file["csv_text"]),
            "header": list(BY_DATASET.get(file["dataset"], {}).values()),
        }
        for _, (*older_versions, file) in sorted(versions_by_path.items())
    ]


def get_valid_records(
    tables: Tables, dataset: str, null_values: Iterable[str] = ()
) -> list[dict]:
    rows = []
    for file in get_latest_files(tables):
        header = file["header"]
        if file["dataset"] == dataset and file["records"][:1] == [header]:
            valid_records = [
                record
                for record in file["records"]
                if len(record) == len(header) and record != header
            ]
            for pos, record in enumerate(valid_records):
                values = [None if field in null_values else field for field in record]
                rows.append(
                    {"file_path": file["file_path"], "pos": pos}
                    | dict(zip(BY_DATASET[dataset], values))
                )
    return rows


def to_table_rows(rows: list[dict], columns: tuple[str, ...]) -> list[tuple]:
    """Convert rows to input table tuples, prepending the row index as ``seq``."""
    return [(seq, *(row[column] for column in columns)) for seq, row in enumerate(rows)]
