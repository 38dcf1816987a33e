"""Streaming jobs that extract reviews and credits from captured pages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline
from pyspark.sql.streaming import DataStreamWriter

from screenlens.collection.credits import credits_from_cells
from screenlens.collection.reviews import reviews_from_pages
from screenlens.functions.dates import utc_date
from screenlens.pages.captures import (
    CAPTURE_ORDER,
    get_current_pages,
    get_successful_captures,
)
from screenlens.pages.extraction import PROFILE_FIELDS, extract_profiles
from screenlens.sources import layouts
from screenlens.sources.csv_files import write_csv
from screenlens.sources.stored_tables import AppendOnlyTable, KeyedTable
from screenlens.sources.tables import SCHEMAS
from screenlens.sources.workspace import Scratch, publish
from screenlens.streaming.figures import BatchMetrics
from screenlens.streaming.job import RunningStream, StreamJob

_PAGE_COLUMNS = ["page_id", "url", "status", "html", "page_kind", "fetched_at"]


class ReviewIngestion(StreamJob):
    """Appends the reviews from each incoming reviews page to a table. The file sink writes each batch exactly once.

    Page and review counts are collected as observed metrics, avoiding a second pass, and exposed through ``totals``.
    """

    table = "captured_pages"
    columns = _PAGE_COLUMNS
    wanted = "status = 200 AND page_kind = 'reviews'"

    _SCHEMA = (
        "page_id BIGINT, pos INT, url STRING, title STRING, review_title STRING, review_text STRING, "
        "review_author STRING, review_date DATE"
    )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        metrics = self._figures()
        pages = metrics.counted(
            get_successful_captures(stream_df, "reviews"), "pages_read"
        )
        reviews = metrics.counted(
            reviews_from_pages(pages, ["page_id"]), "reviews_produced"
        )
        writer = reviews.writeStream.queryName(metrics.query_name)
        return writer.format("parquet").option("path", f"{self.folder}/reviews")

    def start(
        self,
        source_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
        file_names: str = "*",
    ) -> RunningStream:
        self.spark.streams.addListener(listener := self._figures())
        try:
            return RunningStream(
                super().start(source_dir, every, files_per_batch, file_names).queries,
                listener.wait_for_end,
            )
        except Exception:
            self.spark.streams.removeListener(listener)
            raise

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/reviews")

    def totals(self) -> DataFrame:
        """Return page and review counts per committed batch, with running totals. Safe to call during a run."""
        return (
            self._figures()
            .read(self._count_again)
            .select(
                "*",
                _so_far("pages_read", "batch_no", "pages"),
                _so_far("reviews_produced", "batch_no", "reviews"),
            )
        )

    def _figures(self) -> BatchMetrics:
        metric_names = ["pages_read", "reviews_produced"]
        return BatchMetrics(
            self.spark, f"{self.folder}/totals", f"{self.folder}/progress", metric_names
        )

    def _count_again(self, files: list[str]) -> dict[str, int]:
        pages = get_successful_captures(
            self.spark.read.schema(SCHEMAS[self.table]).parquet(*files), "reviews"
        )
        return {
            "pages_read": pages.count(),
            "reviews_produced": reviews_from_pages(pages, ["page_id"]).count(),
        }


class ReviewExport(StreamJob):
    """Appends each batch's reviews to the ``reviews`` CSV dataset and tracks totals by fetch date.

    Each batch is published atomically to its own folder, so other tools can read the dataset at any time. Totals are
    written afterwards. Both steps are idempotent, so a replayed batch writes only what is still missing.
    """

    table = "captured_pages"
    columns = _PAGE_COLUMNS
    wanted = "page_kind = 'reviews'"

    _COUNTS = ["n_pages", "n_ok", "n_completed", "n_reviews"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_schema = ", ".join(f"{name} BIGINT" for name in self._COUNTS)
        self._totals = AppendOnlyTable(
            spark,
            f"{folder}/totals",
            f"batch_no BIGINT, fetch_date DATE, {counts_schema}",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.withColumn(
            "fetch_date", utc_date("fetched_at")
        ).writeStream.foreachBatch(self._store)

    def batch_totals(self) -> DataFrame:
        """Return the counts per completed batch and fetch date. Safe to call during a run."""
        return self._totals.read()

    def result(self) -> DataFrame:
        return self._by_day(self.batch_totals()).select(
            "*",
            _so_far("n_pages", "fetch_date", "pages"),
            _so_far("n_reviews", "fetch_date", "reviews"),
        )

    def _store(self, captures: DataFrame, batch_no: int) -> None:
        with Scratch(captures.sparkSession) as scratch:
            reviews = scratch.save(
                reviews_from_pages(
                    get_successful_captures(captures, "reviews"), ["fetch_date"]
                )
            )
            write_csv(reviews, f"{self.folder}/unfinished", layouts.REVIEWS)
            publish(
                self.spark,
                f"{self.folder}/unfinished",
                f"{self.folder}/reviews/batch={batch_no:012d}",
            )

            page_counts = captures.selectExpr(
                "fetch_date", "1", "int(status <=> 200)", "0", "0"
            )
            review_counts = reviews.selectExpr(
                "fetch_date", "0", "0", "int(pos = 0)", "1"
            )
            daily_totals = self._by_day(
                page_counts.union(review_counts).toDF("fetch_date", *self._COUNTS)
            )
            self._totals.write(
                daily_totals.selectExpr(f"{batch_no}L AS batch_no", "*"), batch_no
            )

    def _by_day(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy("fetch_date").agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )


class ProfileCredits(StreamJob):
    """Maintains the credits from the latest capture of each profile.

    Each URL's filmography is stored as a single row, so a newer capture replaces it atomically, even if the new one is
    empty. A late-arriving older capture never takes precedence.
    """

    table = "captured_pages"
    columns = _PAGE_COLUMNS
    wanted = "status = 200 AND page_kind = 'profile'"

    _SCHEMA = (
        "url STRING, fetched_at TIMESTAMP, page_id BIGINT, name STRING, "
        "filmography ARRAY<STRUCT<section: STRING, pos: INT, cells: ARRAY<STRING>>>"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._profiles = KeyedTable(
            spark, f"{folder}/filmographies", self._SCHEMA, ["url"], CAPTURE_ORDER
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        filmography_rows = self._profiles.read().select(
            "url", inline("filmography"), "page_id", "name"
        )
        return credits_from_cells(filmography_rows)

    def _store(self, captures: DataFrame, batch_no: int) -> None:
        profiles = extract_profiles(
            get_current_pages(captures, "profile"),
            ["url", *CAPTURE_ORDER],
            with_filmography=True,
        )
        is_complete = " AND ".join(f"{field} IS NOT NULL" for field in PROFILE_FIELDS)
        self._profiles.write(
            profiles.withColumn(
                "filmography", expr(f"if({is_complete}, filmography, NULL)")
            ),
            batch_no,
        )


def _so_far(count: str, order_column: str, name: str) -> Column:
    """Return a running total. An unpartitioned window is fine here, as there is only one row per batch or day."""
    return F.sum(count).over(Window.orderBy(order_column)).alias(f"{name}_so_far")
