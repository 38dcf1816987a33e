"""Resolve catalog titles to review-site URLs using the site's search hits for a title and person."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lower, regexp_replace

from screenlens.functions.text import first_item
from screenlens.operators.columns import fill_missing
from screenlens.operators.groups import keep_first
from screenlens.operators.joins import skew_safe_join, edit_distance_join
from screenlens.operators.ordering import number_rows
from screenlens.sources.bucketed import LayeredTable
from screenlens.sources.workspace import checkpoint

MAX_TITLE_EDITS = 2

_SEARCH_KEY = ["title", "lead_name"]
_BEST_HIT_ORDER = ["hit_rank IS NULL", "hit_rank", "title_url"]


@dataclass(frozen=True)
class SearchIndex:
    """The best hit for each search key, stored in a table bucketed by title and lead name.

    Hits are ranked and shuffled once, at write time. Lookups shuffle only the worklist to match the buckets.
    """

    table: LayeredTable

    @classmethod
    def write(
        cls,
        title_index: DataFrame,
        folder: str,
        previous_folder: str | None = None,
        n_buckets: int | None = None,
    ) -> None:
        """Write an index of these hits, merged with the index in ``previous_folder`` if given.

        Each best hit retains its rank, so lower-ranked hits can be discarded and a small incremental update needs
        only a small new layer. By default the bucket count is derived from the number of hits.
        """
        hits = _get_valid_hits(title_index).select(
            *_SEARCH_KEY, "hit_rank", "title_url"
        )
        previous_table = (
            cls.open(title_index.sparkSession, previous_folder).table
            if previous_folder
            else None
        )
        LayeredTable.write(
            hits, _SEARCH_KEY, _deduplicate_hits, folder, previous_table, n_buckets
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "SearchIndex":
        """Open the index that ``write`` saved in ``folder``."""
        return cls(LayeredTable.open(spark, folder, _deduplicate_hits))

    @property
    def best_hits(self) -> DataFrame:
        """All search keys, each with the ``title_url`` of its best hit."""
        return self.table.rows.drop("hit_rank")

    def hits_for(self, search_keys: DataFrame) -> DataFrame:
        """Look up the best hits for the given search keys."""
        return self.table.rows_for(search_keys).drop("hit_rank")


TitleIndex = DataFrame | SearchIndex


def build_review_worklist(
    titles: DataFrame, keep: Sequence[str] = ("seq",)
) -> DataFrame:
    """Build search keys from each title and the first name in its cast list, replacing nulls with ``''``."""
    return fill_missing(titles).select(
        *keep, "title", first_item("cast_list").alias("lead_name")
    )


def resolve_titles(
    worklist: DataFrame, title_index: TitleIndex, how: str = "inner"
) -> DataFrame:
    """Add the ``title_url`` of the best exact match on title and lead name; ``how='left'`` keeps unmatched rows.

    The index covers entire casts, so most of its rows are not needed. A ``SearchIndex`` is never shuffled. With a
    plain DataFrame of hits, Spark pushes the semi-join down to the scan if the worklist is small; otherwise hits are
    partially aggregated to the best per key before the shuffle.
    """
    if isinstance(title_index, SearchIndex):
        return skew_safe_join(
            worklist, title_index.hits_for(worklist), _SEARCH_KEY, how
        )
    search_keys = worklist.select(*_SEARCH_KEY).distinct()
    return skew_safe_join(
        worklist,
        _get_best_hits(title_index).join(search_keys, _SEARCH_KEY, "left_semi"),
        _SEARCH_KEY,
        how,
    )


def find_fuzzy_title_matches(
    worklist: DataFrame, title_index: DataFrame, max_edits: int = MAX_TITLE_EDITS
) -> DataFrame:
    """Match each unresolved title to the closest hit with the same lead, by edit distance of normalized titles."""
    unmatched = (
        resolve_titles(worklist, title_index, "left")
        .filter("title_url IS NULL")
        .drop("title_url")
    )
    unmatched = checkpoint(
        unmatched.withColumn("plain", _normalize_title("title")).filter("plain != ''")
    )
    lead_hits = skew_safe_join(
        _get_valid_hits(title_index),
        unmatched.select("lead_name").distinct(),
        ["lead_name"],
        "left_semi",
    )
    candidates = lead_hits.withColumnRenamed("title", "matched_title").withColumn(
        "form", _normalize_title("matched_title")
    )
    candidates = keep_first(
        candidates, ["lead_name", "form"], [*_BEST_HIT_ORDER, "matched_title"]
    )
    search_keys = unmatched.select("lead_name", "plain").distinct()
    matches = edit_distance_join(
        search_keys, candidates, ["lead_name"], "plain", "form", max_edits
    )
    best_matches = keep_first(
        matches,
        ["lead_name", "plain"],
        ["edit_count", *_BEST_HIT_ORDER, "matched_title"],
    )
    return skew_safe_join(unmatched, best_matches, ["lead_name", "plain"]).select(
        *worklist.columns, "matched_title", "title_url", "edit_count"
    )


def find_pending_titles(resolved: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count stored reviews per resolved URL, and queue the URLs that have none in worklist order."""
    review_counts = reviews.groupBy(expr("url AS title_url")).agg(
        expr("count(*) AS n_saved")
    )
    title_urls = resolved.groupBy("title_url").agg(
        expr("min(seq) AS first_seq"), expr("count(*) AS n_titles")
    )
    progress = title_urls.join(review_counts, "title_url", "left").fillna(
        {"n_saved": 0}
    )
    return number_rows(progress, ["n_saved", "first_seq"]).selectExpr(
        "* EXCEPT (row_index)", "if(n_saved = 0, row_index, NULL) AS queue_pos"
    )


def _get_valid_hits(title_index: DataFrame) -> DataFrame:
    return title_index.dropna(subset=["person", "title_url"]).withColumnRenamed(
        "person", "lead_name"
    )


def _get_best_hits(title_index: DataFrame) -> DataFrame:
    return _deduplicate_hits(_get_valid_hits(title_index)).select(
        *_SEARCH_KEY, "title_url"
    )


def _deduplicate_hits(hits: DataFrame) -> DataFrame:
    return keep_first(hits, _SEARCH_KEY, _BEST_HIT_ORDER)


def _normalize_title(title: str) -> Column:
    return regexp_replace(lower(title), r"[^\p{L}0-9]+", "")
