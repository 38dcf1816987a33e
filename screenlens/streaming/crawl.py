"""Streaming jobs that monitor the crawl using fetch metadata only, without reading page HTML."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    lag,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from screenlens.functions.dates import MICROS_PER_MINUTE, floor_to_interval
from screenlens.functions.urls import host_of
from screenlens.operators.joins import skew_safe_join
from screenlens.pages.captures import CAPTURE_ORDER, OUTCOME_SQL
from screenlens.sources.stored_tables import KeyedTable
from screenlens.sources.workspace import checkpoint, exists
from screenlens.streaming.job import StreamJob, build_upsert_writer

# The collector's backoff when a site blocks it, and the maximum lag between fetching a title and its reviews.
PAUSE_MINUTES = 10
MAX_LAG_MINUTES = 10

_MAX_LAG_MICROS = MAX_LAG_MINUTES * MICROS_PER_MINUTE
_MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

# Small Parquet pages let predicate pushdown skip unneeded time slots within a day partition.
_ROWS_PER_PAGE = 1000


class CrawlHealth(StreamJob):
    """Counts successes, 404s and failures per host and UTC hour. The state is one row per host and hour."""

    table = "captured_pages"
    columns = ["page_id", "url", "status", "fetched_at"]
    n_state_partitions = 8

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "host STRING, hour_start TIMESTAMP, n_ok BIGINT, n_missing BIGINT, n_failed BIGINT"
        self._hours = KeyedTable(
            spark, f"{folder}/hours", schema, ["host", "hour_start"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        counts = [
            expr(f"count_if({OUTCOME_SQL} = '{outcome}') AS n_{outcome}")
            for outcome in ("ok", "missing", "failed")
        ]
        by_host_hour = stream_df.groupBy(
            host_of("url").alias("host"),
            floor_to_interval("fetched_at", 60).alias("hour_start"),
        )
        return build_upsert_writer(self._hours, by_host_hour.agg(*counts))

    def result(self) -> DataFrame:
        return self._hours.read().selectExpr(
            "*", "n_failed / (n_ok + n_missing + n_failed) AS failure_share"
        )


class BlockEpisodes(StreamJob):
    """Sessionizes each host's failures into episodes. A gap longer than ``PAUSE_MINUTES`` starts a new episode.

    Failures are pre-aggregated into tumbling windows (slots) of that length, so no such gap can fall within a slot.
    Episodes are built by merging slots, so a late failure only updates its own slot, and no single task has to
    process all of a host's failures.
    """

    table = "captured_pages"
    columns = ["page_id", "url", "status", "fetched_at"]
    wanted = f"{OUTCOME_SQL} = 'failed'"
    n_state_partitions = 8

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "host STRING, slot TIMESTAMP, started_at TIMESTAMP, ended_at TIMESTAMP, "
            "n_failures BIGINT, n_rate_limited BIGINT"
        )
        self._slots = KeyedTable(spark, f"{folder}/slots", schema, ["host", "slot"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        slot = floor_to_interval("fetched_at", PAUSE_MINUTES)
        slot_stats = stream_df.groupBy(
            host_of("url").alias("host"), slot.alias("slot")
        ).agg(
            expr("min(fetched_at) AS started_at"),
            expr("max(fetched_at) AS ended_at"),
            expr("count(*) AS n_failures"),
            expr("count_if(status = 429) AS n_rate_limited"),
        )
        return build_upsert_writer(self._slots, slot_stats)

    def result(self) -> DataFrame:
        host_window = Window.partitionBy("host").orderBy("slot")
        gap_micros = unix_micros("started_at") - unix_micros(
            lag("ended_at").over(host_window)
        )
        return (
            self._slots.read()
            .withColumn("after_gap", gap_micros > PAUSE_MINUTES * MICROS_PER_MINUTE)
            .withColumn("episode", count_if("after_gap").over(host_window))
            .groupBy("host", "episode")
            .agg(
                expr("min(started_at) AS started_at"),
                expr("max(ended_at) AS ended_at"),
                expr("sum(n_failures) AS n_failures"),
                expr("sum(n_rate_limited) AS n_rate_limited"),
            )
            .drop("episode")
        )


class ReviewFetchLag(StreamJob):
    """Matches each title capture with the next capture of its reviews page, regardless of arrival order.

    Both kinds of fetch are stored, partitioned by day and sorted by time slot. Each batch reads only the relevant day
    partitions, pushes its slot filter down to the scan, and recomputes matches only for the affected URLs.
    """

    table = "captured_pages"
    columns = ["page_id", "url", "status", "page_kind", "fetched_at"]
    wanted = "status = 200 AND page_kind IN ('title', 'reviews')"

    _FETCH = "page_id BIGINT, url STRING, fetched_at TIMESTAMP"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{self._FETCH}, reviews_page_id BIGINT, lag_micros BIGINT"
        self._lags = KeyedTable(spark, f"{folder}/lags", schema, ["page_id"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        fetches = stream_df.selectExpr(
            *CAPTURE_ORDER,
            "page_kind = 'title' AS is_title",
            "if(is_title, url, substring_index(url, '/reviews', 1)) AS url",
        )
        return fetches.withColumn("slot", _fetch_slot()).writeStream.foreachBatch(
            self._store
        )

    def result(self) -> DataFrame:
        return self._lags.read()

    def fetches_in(self, slots: set[int]) -> DataFrame:
        """Read the stored fetches in ``slots`` (start times in epoch microseconds). At least one must have data."""
        base_path = f"{self.folder}/fetches"
        partition_paths = [
            f"{base_path}/day={day}"
            for day in {slot // _MICROS_PER_DAY for slot in slots}
        ]
        reader = self.spark.read.schema(
            f"{self._FETCH}, is_title BOOLEAN, slot BIGINT"
        ).option("basePath", base_path)
        fetches = reader.parquet(
            *(path for path in partition_paths if exists(self.spark, path))
        ).drop("day", "batch")
        return fetches.filter(f"slot IN ({', '.join(f'{slot}L' for slot in slots)})")

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        fetches = checkpoint(batch_df)
        affected_keys = fetches.select("url", _explode_affected_slots()).distinct()
        lookup_keys = affected_keys.selectExpr(
            "url", f"explode(array(slot, slot + {_MAX_LAG_MICROS})) AS slot"
        )
        # Safe to collect: the number of distinct slots is bounded by the time range, not the row count.
        if not (slots := set(lookup_keys.select(collect_set("slot")).first()[0])):
            return
        self._add_fetches(fetches, batch_no)
        candidates = checkpoint(
            skew_safe_join(
                self.fetches_in(slots), lookup_keys, ["url", "slot"], "left_semi"
            )
        )
        lags = match_review_fetches(candidates.drop("slot")).withColumn(
            "slot", _fetch_slot()
        )
        self._lags.write(
            skew_safe_join(lags, affected_keys, ["url", "slot"], "left_semi"), batch_no
        )

    def _add_fetches(self, fetches: DataFrame, batch_no: int) -> None:
        """Write fetches partitioned by day and batch, so a replayed batch overwrites only its own partitions."""
        output_df = fetches.selectExpr(
            "*",
            f"(slot - pmod(slot, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY} AS day",
            f"{batch_no} AS batch",
        )
        writer = (
            output_df.hint("rebalance", "day")
            .sortWithinPartitions("day", "batch", "slot")
            .write
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            "parquet.page.row.count.limit": _ROWS_PER_PAGE,
        }
        writer.options(**options).parquet(
            f"{self.folder}/fetches", "overwrite", partitionBy=["day", "batch"]
        )


def match_review_fetches(fetches: DataFrame) -> DataFrame:
    """Match each title fetch with the earliest reviews fetch of the same ``url`` within the maximum lag, if any.

    This is an as-of join, implemented as a running minimum over the distinct timestamps of each URL and time slot.
    Reviews fetches are replicated into the previous slot so that they can match title fetches across the boundary.
    """
    distinct_fetches = fetches.groupBy("url", "fetched_at", "is_title").agg(
        expr("min(page_id) AS page_id")
    )
    slotted_fetches = distinct_fetches.select("*", _explode_affected_slots())
    latest_first_window = Window.partitionBy("url", "slot").orderBy(
        desc("fetched_at"), "is_title"
    )
    earliest_review_fetch = expr("min(if(is_title, NULL, struct(fetched_at, page_id)))")
    lag_sql = "unix_micros(next.fetched_at) - unix_micros(fetched_at)"
    matches = (
        slotted_fetches.withColumn(
            "next",
            earliest_review_fetch.over(
                latest_first_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(f"is_title AND {lag_sql} <= {_MAX_LAG_MICROS}")
        .selectExpr(
            "url",
            "fetched_at",
            "next.page_id AS reviews_page_id",
            f"{lag_sql} AS lag_micros",
        )
    )
    return skew_safe_join(
        fetches.filter("is_title").drop("is_title"),
        matches,
        ["url", "fetched_at"],
        "left",
    )


def _fetch_slot() -> Column:
    return unix_micros(floor_to_interval("fetched_at", MAX_LAG_MINUTES))


def _explode_affected_slots() -> Column:
    """Explode a fetch into one row per affected ``slot``: its own and, for a reviews fetch, the previous one."""
    slot = _fetch_slot()
    return explode(
        when(col("is_title"), array(slot)).otherwise(
            array(slot, slot - _MAX_LAG_MICROS)
        )
    ).alias("slot")
