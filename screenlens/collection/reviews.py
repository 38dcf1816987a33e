"""Extract user reviews for the title worklist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from screenlens.collection.search import (
    TitleIndex,
    resolve_titles,
    build_review_worklist,
)
from screenlens.functions.dates import parse_review_date
from screenlens.functions.text import flatten_newlines
from screenlens.functions.urls import canonical_title_url
from screenlens.operators.groups import (
    BLOCK_BITS,
    keep_first,
    running_total,
    top_per_group,
)
from screenlens.operators.joins import skew_safe_join
from screenlens.pages.captures import (
    Captures,
    Pages,
    attach_current_ids,
    get_candidate_pages,
    get_pages_by_id,
)
from screenlens.pages.extraction import (
    extract_reviews,
    resolve_link_url,
    extract_raw_fields,
)
from screenlens.session import limit_arrow_batch_size
from screenlens.sources import layouts
from screenlens.sources.csv_files import write_csv
from screenlens.sources.tables import write_report, write_table
from screenlens.sources.workspace import checkpoint

MAX_REVIEWS_PER_TITLE = 250

REVIEW_COLUMNS = list(layouts.REVIEWS)

# Columns that identify a review. The body is excluded because its vote counts change between fetches.
REVIEW_DEDUP_KEY = ["url", "review_author", "review_date", "review_title"]

# Failure reasons in pipeline order, each mapped to the column that is null when that step fails.
_FAILURE_REASON_COLUMNS = {
    "unresolved": "title_url",
    "no_title_page": "title_page_id",
    "no_reviews_link": "page_url",
    "no_reviews_page": "page_id",
    "no_reviews": "n_reviews",
}


def reviews_from_pages(
    pages: Pages, keys: Sequence[str], limit: int = MAX_REVIEWS_PER_TITLE
) -> DataFrame:
    """Extract and clean the first ``limit`` reviews of each page, with the page's key columns and ``pos``."""
    cleaned_columns = {
        "url": canonical_title_url("url"),
        "review_title": flatten_newlines("review_title"),
        "review_text": flatten_newlines("review_text"),
        "review_date": parse_review_date("date_text"),
    }
    reviews = extract_reviews(pages, [*keys, "url"]).filter(f"pos < {limit}")
    return reviews.withColumns(cleaned_columns).select(*keys, "pos", *REVIEW_COLUMNS)


class ReviewRun:
    """A single extraction pass over the title worklist, from search hit to title page to reviews page.

    Only pages reachable from the worklist are parsed, each once. A title that fails at any step is recorded
    in ``outcomes`` without failing the run. ``ids`` lists the columns that identify a row of ``titles``.
    """

    def __init__(
        self,
        titles: DataFrame,
        title_index: TitleIndex,
        captures: Captures,
        limit: int = MAX_REVIEWS_PER_TITLE,
        ids: Sequence[str] = ("seq",),
    ):
        self._ids = ids
        resolved = resolve_titles(
            build_review_worklist(titles, ids), title_index, "left"
        )
        with limit_arrow_batch_size(titles.sparkSession):
            self._visits = _resolve_reviews_pages(resolved, captures)
            pages = get_pages_by_id(
                captures, self._visits.select("page_id").distinct(), "reviews"
            )
            pages = pages.transform(lambda df: df.withColumn("page_url", col("url")))
            self.reviews = checkpoint(reviews_from_pages(pages, ["page_url"], limit))

    def outcomes(self) -> DataFrame:
        """Return each worklist row with its resolved URLs, its page's ``n_reviews`` and its ``outcome``."""
        review_counts = self.reviews.groupBy("page_url").agg(
            expr("count(*) AS n_reviews")
        )
        failure_reasons = [
            when(isnull(column), reason)
            for reason, column in _FAILURE_REASON_COLUMNS.items()
        ]
        visits = skew_safe_join(self._visits, review_counts, ["page_url"], "left")
        return visits.withColumn(
            "outcome", coalesce(*failure_reasons, lit("completed"))
        )

    def reviews_by_title(self) -> DataFrame:
        """Left-join the worklist to its reviews; a row without reviews appears once, with its ``outcome``."""
        visits = self.outcomes().select(*self._ids, "outcome", "title_url", "page_url")
        joined = skew_safe_join(visits, self.reviews, ["page_url"], "left")
        return joined.selectExpr(
            *self._ids, "ifnull(pos, 0) AS pos", "outcome", "title_url", *REVIEW_COLUMNS
        )

    def rejects(self) -> DataFrame:
        """Return the worklist rows that produced no reviews, with their outcome as the ``reason``."""
        failed = self.outcomes().filter("outcome != 'completed'")
        return failed.selectExpr(
            *self._ids, "title", "lead_name", "title_url", "outcome AS reason"
        )

    def totals(self) -> DataFrame:
        """Count titles, reviews pages and reviews per outcome, including zero counts; a shared page counts once."""
        pages = (
            self.outcomes()
            .groupBy("outcome", "page_id", "n_reviews")
            .agg(expr("count(*) AS n_titles"))
        )
        all_outcomes = pages.sparkSession.tvf.explode(
            lit([*_FAILURE_REASON_COLUMNS, "completed"])
        ).toDF("outcome")
        totals = (
            pages.unionByName(all_outcomes, allowMissingColumns=True)
            .groupBy("outcome")
            .agg(
                expr("sum(n_titles) AS n_titles"),
                expr("count(page_id) AS n_pages"),
                expr("sum(n_reviews) AS n_reviews"),
            )
        )
        return totals.fillna(0)

    def export(self, folder: str) -> DataFrame:
        """Write ``reviews`` as CSV, titles without reviews to ``rejects`` and a ``report``, and return the reviews."""
        write_csv(self.reviews, f"{folder}/reviews", layouts.REVIEWS)
        write_table(self.rejects(), f"{folder}/rejects")

        review_count = self.reviews.select(count("*")).scalar()
        report = self._visits.selectExpr("count(*) AS titles_read").withColumn(
            "reviews_produced", review_count
        )
        write_report(report, f"{folder}/report")
        return self.reviews


class ShardedReviewRun(ReviewRun):
    """A review run that treats each worklist file as a shard with its own output.

    Rows are keyed by ``file_path`` and ``pos``. All shards run in one pass, so a shared page is still parsed once.
    """

    def __init__(self, titles: DataFrame, title_index: TitleIndex, captures: Captures):
        super().__init__(titles, title_index, captures, ids=["file_path", "pos"])

    def progress(self) -> DataFrame:
        """Return each worklist row with its outcome, ``n_reviews`` and per-shard running total ``reviews_so_far``."""
        columns = ["file_path", "pos", "title", "lead_name", "title_url", "outcome"]
        counts = self.outcomes().selectExpr(
            *columns,
            "ifnull(n_reviews, 0) AS n_reviews",
            f"shiftright(pos, {BLOCK_BITS}) AS block",
        )
        return running_total(
            counts, ["file_path"], "block", ["pos"], "n_reviews", "reviews_so_far"
        ).drop("block")

    def export(self, folder: str) -> DataFrame:
        """Write ``reviews`` as one CSV folder per shard with reviews, plus ``rejects``, and return ``progress``.

        The ``report`` has one row per shard, with its folder name and totals.
        """
        sanitized_path = "regexp_replace(right(file_path, 80), '[^A-Za-z0-9_-]', '_')"
        shard = expr(
            f"concat({sanitized_path}, '-', left(sha2(file_path, 256), 16)) AS shard"
        )
        shard_reviews = skew_safe_join(
            self._visits.select(shard, "page_url"), self.reviews, ["page_url"]
        )
        write_csv(
            shard_reviews.hint("rebalance", "shard"),
            f"{folder}/reviews",
            layouts.REVIEWS,
            split_by=["shard"],
        )
        write_table(self.rejects(), f"{folder}/rejects")

        totals = [
            expr("count(*) AS titles_read"),
            expr("ifnull(sum(n_reviews), 0) AS reviews_produced"),
        ]
        write_report(
            self.outcomes().groupBy("file_path", shard).agg(*totals), f"{folder}/report"
        )
        return self.progress()


def cap_reviews(reviews: DataFrame, limit: int = MAX_REVIEWS_PER_TITLE) -> DataFrame:
    """Return the first ``limit`` stored reviews per URL, with ``pos``. Only IDs are ranked, without the text."""
    top_ids = top_per_group(reviews.select("url", "seq"), ["url"], ["seq"], limit)
    return top_ids.selectExpr("seq", "place - 1 AS pos").join(
        reviews.drop("pos"), "seq"
    )


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the first stored copy of each review, with the number of copies in ``n_copies``."""
    return keep_first(reviews, REVIEW_DEDUP_KEY, ["seq"], count_as="n_copies")


def _resolve_reviews_pages(resolved: DataFrame, captures: Captures) -> DataFrame:
    """Add each title's ``title_page_id``, and the ``page_url`` and ``page_id`` of the linked reviews page."""
    visits = checkpoint(
        attach_current_ids(resolved, captures, "title_url", "title_page_id")
    )
    title_pages = get_candidate_pages(
        captures, visits.selectExpr("title_page_id AS page_id"), "title"
    )
    links = extract_raw_fields(title_pages, ["page_id", "url"], ["reviews"]).select(
        "page_id", resolve_link_url("reviews")
    )
    targets = attach_current_ids(
        links.toDF("title_page_id", "page_url"),
        captures,
        "page_url",
        "page_id",
        "reviews",
    )
    return checkpoint(skew_safe_join(visits, targets, ["title_page_id"], "left"))
