"""Capture storage optimised for work lists, which look up a few pages in a very large table."""

import posixpath
from dataclasses import dataclass
from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, shiftright

from screenlens.pages.history import merge_histories, to_single_attempt_histories
from screenlens.sources.bucketed import LayeredTable
from screenlens.sources.workspace import qualified_path, read_json, write_json

MAX_ID_RANGES = 1 << 14

# Compaction ratio: each part of a store has more than this many times as many pages as the next.
_PART_RATIO = 2

_PAGE_COLUMNS = ["page_id", "url", "html", "fetched_at", "page_kind"]
_PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING, fetched_at TIMESTAMP, page_kind STRING, id_range BIGINT"


@dataclass(frozen=True)
class PageStore:
    """Fetch histories bucketed by URL (``addresses``), and successfully fetched pages stored in a few ``parts``.

    The histories alone determine which pages a work list needs, so only files that may contain them are scanned.
    """

    addresses: LayeredTable
    parts: list["RangedPages"]
    n_captures: int

    @classmethod
    def write(
        cls,
        captures: DataFrame,
        folder: str,
        base_folder: str | None = None,
        max_ranges: int = MAX_ID_RANGES,
    ) -> None:
        """Write the captures to ``folder``, extending the store in ``base_folder`` if given.

        The base store is not modified. Its large parts are referenced rather than copied, and its small parts are
        compacted with the new pages. Both the part count and the write amplification therefore grow logarithmically.
        """
        spark = captures.sparkSession
        base_store = cls.open(spark, base_folder) if base_folder else None
        n_captures, n_pages = captures.selectExpr(
            "count(*)", "count_if(status = 200)"
        ).first()
        pages = captures.filter("status = 200").select(*_PAGE_COLUMNS)
        reused_parts = list(base_store.parts) if base_store else []
        while reused_parts and reused_parts[-1].n_pages <= _PART_RATIO * n_pages:
            small_part = reused_parts.pop()
            pages = pages.union(small_part.pages.select(*_PAGE_COLUMNS))
            n_pages = n_pages + small_part.n_pages
        RangedPages.write(pages, folder, max_ranges)

        n_captures += base_store.n_captures if base_store else 0
        base_histories = base_store.addresses if base_store else None
        LayeredTable.write(
            to_single_attempt_histories(captures),
            ["url"],
            merge_histories,
            f"{folder}/addresses",
            base_histories,
        )
        reused_paths = [
            posixpath.relpath(part.folder, qualified_path(spark, folder))
            for part in reused_parts
        ]
        write_json(
            spark,
            f"{folder}/layout.json",
            {"builds_on": reused_paths, "n_captures": n_captures},
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PageStore":
        """Open a store saved to ``folder`` by ``write``."""
        layout = read_json(spark, f"{folder}/layout.json")
        part_folders = [
            *(f"{folder}/{relative_path}" for relative_path in layout["builds_on"]),
            folder,
        ]
        parts = [
            RangedPages.open(spark, qualified_path(spark, part_folder))
            for part_folder in part_folders
        ]
        return cls(
            LayeredTable.open(spark, f"{folder}/addresses", merge_histories),
            parts,
            layout["n_captures"],
        )

    @property
    def pages(self) -> DataFrame:
        """All successful captures, across all parts."""
        return reduce(
            DataFrame.union, (part.pages.select(*_PAGE_COLUMNS) for part in self.parts)
        )

    def pages_near(self, page_ids: DataFrame, *page_kinds: str) -> DataFrame:
        """Return pages of the given kinds in the id ranges covering ``page_ids``. Other partitions are pruned."""
        return reduce(
            DataFrame.union, (part.near(page_ids, *page_kinds) for part in self.parts)
        )


@dataclass(frozen=True)
class RangedPages:
    """Pages partitioned by kind and id range, where the range is ``page_id >> range_bits``."""

    folder: str
    pages: DataFrame
    n_pages: int
    range_bits: int
    first_id: int
    last_id: int

    @classmethod
    def write(cls, pages: DataFrame, folder: str, max_ranges: int) -> None:
        """Write the pages as partitioned Parquet. Range count and size both grow as the square root of the row count."""
        min_id, max_id, n_pages = (
            pages.selectExpr("min(page_id)", "max(page_id)", "count(*)")
            .fillna(0)
            .first()
        )
        n_ranges = max(min(isqrt(n_pages) // 2, max_ranges), 2)
        range_bits = ((max_id - min_id) // n_ranges).bit_length()
        pages_with_range = pages.withColumn(
            "id_range", shiftright("page_id", range_bits)
        )
        # Rebalance so that a small partition is written as one file and a skewed one is split across tasks.
        writer = pages_with_range.hint(
            "rebalance", "page_kind", "id_range"
        ).write.partitionBy("page_kind", "id_range")
        writer.parquet(f"{folder}/pages", mode="overwrite")
        metadata = {
            "n_pages": n_pages,
            "range_bits": range_bits,
            "first_id": min_id,
            "last_id": max_id,
        }
        write_json(pages.sparkSession, f"{folder}/ranges.json", metadata)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "RangedPages":
        """Open the pages saved to ``folder`` by ``write``."""
        pages = spark.read.schema(_PAGE_SCHEMA).parquet(f"{folder}/pages")
        return cls(folder, pages, **read_json(spark, f"{folder}/ranges.json"))

    def near(self, page_ids: DataFrame, *page_kinds: str) -> DataFrame:
        """Return pages of the given kinds in the id ranges covering ``page_ids``.

        Dynamic partition pruning pushes the joined ranges into the scan at runtime. Spark applies it only when the
        build side has its own filter; the filter here also bounds the broadcast size by the number of ranges.
        """
        ids_in_bounds = page_ids.filter(
            col("page_id").between(self.first_id, self.last_id)
        )
        id_ranges = ids_in_bounds.select(
            shiftright("page_id", self.range_bits).alias("id_range")
        ).distinct()
        filtered_pages = self.pages.filter(col("page_kind").isin(*page_kinds))
        return filtered_pages.join(
            broadcast(id_ranges), "id_range", "left_semi"
        ).select(*_PAGE_COLUMNS)
