"""Select the current capture for each URL and summarize its fetch history.

A URL's *current page* is its latest capture with status 200; a later failure does not replace it. It is selected by
aggregating only the narrow columns, so a URL fetched a million times shuffles one row per task. Markup is parsed in
the scan stage, after a Bloom filter on the requested ids, and only the extracted fields are joined. Ids that exceed
the capacity of one filter are processed one span (id range) at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from screenlens.operators.joins import skew_safe_join
from screenlens.operators.membership import KEYS_PER_WORD, MAX_FILTER_WORDS, possibly_in
from screenlens.operators.partitions import (
    estimate_size_bytes,
    rebalance_without_shuffle,
)
from screenlens.operators.spans import Spans
from screenlens.pages.history import aggregate_url_histories
from screenlens.pages.store import PageStore
from screenlens.sources.tables import write_table
from screenlens.sources.workspace import checkpoint, new_scratch_folder

OUTCOME_SQL = "CASE status WHEN 200 THEN 'ok' WHEN 404 THEN 'missing' ELSE 'failed' END"
CAPTURE_ORDER = ["fetched_at", "page_id"]

FILTER_WORDS_SETTING = "spark.screenlens.pageFilter.maxWords"

# Approximate cost of parsing a page, relative to shuffling it.
_PARSING_COST = 5

# Approximate cost of shuffling a page, relative to reading it.
_SHUFFLING_COST = 3

# Ids are counted only if the table is large enough to exceed the Bloom filter's capacity at this row size.
_MIN_BYTES_PER_CAPTURE = 16

_RECENCY_KEY = "struct(fetched_at, page_id)"


@dataclass(frozen=True)
class WantedPages:
    """Pages selected by id, with one DataFrame of ``candidates`` per id span.

    The candidates may include false positives, which extraction drops after parsing.
    """

    candidates: Sequence[DataFrame]
    page_ids: DataFrame

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "WantedPages":
        """Apply ``func`` to each candidate DataFrame to filter pages or add columns, like ``DataFrame.transform``."""
        return WantedPages([func(pages) for pages in self.candidates], self.page_ids)


Captures = DataFrame | PageStore
Pages = DataFrame | WantedPages


def get_successful_captures(captures: DataFrame, *kinds: str) -> DataFrame:
    """Return all successful captures of the given kinds, including older and duplicate ones, rebalanced for parsing."""
    successful = captures.filter("status = 200").filter(col("page_kind").isin(*kinds))
    return rebalance_without_shuffle(successful.drop("status"), "page_id")


def get_current_page_ids(captures: Captures) -> DataFrame:
    """Return the ``url``, ``page_id`` and ``page_kind`` of every current page."""
    if isinstance(captures, PageStore):
        return _select_current_pages(captures.addresses.rows)
    latest_exprs = [
        expr(f"max_by({name}, {_RECENCY_KEY}) AS {name}")
        for name in ("page_id", "page_kind")
    ]
    return captures.filter("status = 200").groupBy("url").agg(*latest_exprs)


def attach_current_ids(
    df: DataFrame,
    captures: Captures,
    url_col: str,
    id_col: str,
    kind: str | None = None,
) -> DataFrame:
    """Add the current page id for each URL in ``url_col`` as ``id_col``, optionally only for pages of one kind.

    A ``PageStore`` is queried for only those URLs. That reads ``df`` twice, so it is checkpointed first.
    """
    if isinstance(captures, PageStore):
        df = checkpoint(df)
        current_pages = _select_current_pages(
            captures.addresses.rows_for(df.select(col(url_col).alias("url")))
        )
    else:
        current_pages = get_current_page_ids(captures)
    matching_pages = (
        current_pages.filter(col("page_kind") == kind) if kind else current_pages
    )
    return skew_safe_join(
        df,
        matching_pages.select("url", "page_id").toDF(url_col, id_col),
        [url_col],
        "left",
    )


def get_pages_by_id(captures: Captures, page_ids: DataFrame, *kinds: str) -> Pages:
    """Return the successful captures of the given kinds whose ``page_id`` is in ``page_ids``.

    Each id must be null or identify a capture, and no capture may be listed twice. Regardless of the number of ids,
    no markup is shuffled if the captures come from a ``PageStore`` or from files roughly sorted by id. Other captures
    are shuffled only if the ids exceed the Bloom filter's capacity yet cover so few of the pages that parsing every
    candidate would take longer than joining first.
    """
    page_ids, spark, is_store = (
        page_ids.select("page_id"),
        page_ids.sparkSession,
        isinstance(captures, PageStore),
    )
    max_words = int(spark.conf.get(FILTER_WORDS_SETTING, str(MAX_FILTER_WORDS)))
    n_bytes = (
        captures.n_captures * _MIN_BYTES_PER_CAPTURE
        if is_store
        else estimate_size_bytes(captures)
    )

    def scan_pages(ids: DataFrame) -> DataFrame:
        return (
            captures.pages_near(ids, *kinds)
            if is_store
            else get_successful_captures(captures, *kinds)
        )

    def prefilter(ids: DataFrame) -> DataFrame:
        return possibly_in(scan_pages(ids), ids, ["page_id"], max_words)

    # A table has more bytes than rows, so for one this small, broadcasting the ids uses less memory than a full filter.
    if n_bytes <= max_words:
        return scan_pages(page_ids).join(broadcast(page_ids), "page_id")
    max_ids = max_words * KEYS_PER_WORD
    if (
        n_bytes > max_ids * _MIN_BYTES_PER_CAPTURE
        and (spans := Spans.holding(page_ids, "page_id", max_ids)).cuts
    ):
        if is_store or spans.readings_of(captures) <= _SHUFFLING_COST:
            sorted_ids = write_table(
                page_ids.dropna().orderBy("page_id"),
                new_scratch_folder(spark, "page-ids"),
            )
            return WantedPages(
                [
                    prefilter(sorted_ids.filter(span)).filter(span)
                    for span in spans.conditions()
                ],
                sorted_ids,
            )
        if _should_shuffle_before_parsing(prefilter(page_ids), page_ids):
            return prefilter(page_ids).join(page_ids, "page_id", "left_semi")
    return WantedPages([prefilter(page_ids)], page_ids)


def get_candidate_pages(captures: Captures, page_ids: DataFrame, *kinds: str) -> Pages:
    """Return each requested page once, plus any false positives, for callers that join on ``page_id`` anyway."""
    pages = get_pages_by_id(captures, page_ids.distinct(), *kinds)
    return (
        pages.candidates[0]
        if isinstance(pages, WantedPages) and len(pages.candidates) == 1
        else pages
    )


def get_current_pages(captures: Captures, *kinds: str) -> Pages:
    """Return the current pages of the given kinds."""
    return get_pages_by_id(
        captures,
        get_current_page_ids(captures).filter(col("page_kind").isin(*kinds)),
        *kinds,
    )


def route_by_status(captures: DataFrame) -> DataFrame:
    """Classify each capture as ``ok``, ``missing`` or ``failed``, and flag whether it is the current page."""
    current_flags = get_current_page_ids(captures).selectExpr(
        "page_id", "true AS is_current"
    )
    return captures.join(current_flags, "page_id", "left").selectExpr(
        "page_id",
        "url",
        "status",
        f"{OUTCOME_SQL} AS outcome",
        "is_current IS NOT NULL AS is_current",
    )


def fetch_history(captures: Captures) -> DataFrame:
    """Return one row per URL with its current page (if any), best outcome so far and a summary of fetch attempts."""
    return _flatten_histories(
        captures.addresses.rows
        if isinstance(captures, PageStore)
        else aggregate_url_histories(captures)
    )


def attach_pages(worklist: DataFrame, captures: Captures) -> DataFrame:
    """Add the fetch history for each ``url`` in the worklist. URLs with no attempts are marked ``uncaptured``.

    With a ``PageStore``, only the histories of the listed URLs are shuffled.
    """
    is_store = isinstance(captures, PageStore)
    history = (
        _flatten_histories(captures.addresses.rows_for(worklist))
        if is_store
        else fetch_history(captures)
    )
    return skew_safe_join(worklist, history, ["url"], "left").fillna(
        {"outcome": "uncaptured", "attempts": 0}
    )


def _select_current_pages(histories: DataFrame) -> DataFrame:
    return histories.filter("current IS NOT NULL").select(
        "url", "current.page_id", "current.page_kind"
    )


def _flatten_histories(histories: DataFrame) -> DataFrame:
    return histories.selectExpr(
        "url",
        "current.page_id",
        "CASE WHEN current IS NOT NULL THEN 'ok' WHEN was_missing THEN 'missing' ELSE 'failed' END AS outcome",
        "attempts",
        "last.fetched_at AS last_tried_at",
        "last.status AS last_status",
    )


def _should_shuffle_before_parsing(candidates: DataFrame, page_ids: DataFrame) -> bool:
    """Return whether parsing the false positives costs more than shuffling all candidates. Reads only the ids."""
    requested_ids = page_ids.selectExpr("page_id", "true AS is_wanted")
    flagged = candidates.select("page_id").join(requested_ids, "page_id", "left")
    return flagged.selectExpr(
        f"{_PARSING_COST} * count_if(is_wanted IS NULL) > count(*)"
    ).first()[0]
