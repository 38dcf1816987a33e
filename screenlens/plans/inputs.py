"""Input readers shared across job modules."""

from pyspark.sql import DataFrame, SparkSession

from screenlens.collection.search import SearchIndex, TitleIndex
from screenlens.operators.partitions import rebalance_scan
from screenlens.pages.captures import Captures, Pages, get_current_pages
from screenlens.pages.store import PageStore
from screenlens.sentiment.lexicon import Lexicon
from screenlens.sources.prepared import (
    PREPARED_DIR_SETTING,
    get_or_create_prepared_copy,
)
from screenlens.sources.tables import read_table


def read_captures(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None
) -> Captures:
    """Read the captured pages, using a ``PageStore`` if ``prepared_dir`` is passed or set in the Spark config."""
    if prepared_root := prepared_dir or spark.conf.get(PREPARED_DIR_SETTING, None):
        return PageStore.open(
            spark,
            get_or_create_prepared_copy(
                spark, data_dir, "captured_pages", prepared_root, PageStore.write
            ),
        )
    return read_table(spark, data_dir, "captured_pages")


def read_title_index(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None
) -> TitleIndex:
    """Read the search hits, using a bucketed index if ``prepared_dir`` is passed or set in the Spark config."""
    if prepared_root := prepared_dir or spark.conf.get(PREPARED_DIR_SETTING, None):
        return SearchIndex.open(
            spark,
            get_or_create_prepared_copy(
                spark, data_dir, "title_index", prepared_root, SearchIndex.write
            ),
        )
    return read_table(spark, data_dir, "title_index")


def read_current_pages(spark: SparkSession, data_dir: str, *kinds: str) -> Pages:
    """Read the latest successful capture of each URL for the given page kinds."""
    return get_current_pages(read_table(spark, data_dir, "captured_pages"), *kinds)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored reviews, rebalancing partitions for text processing."""
    return rebalance_scan(read_table(spark, data_dir, "reviews"))


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the stored lexicon for sentiment scoring."""
    return Lexicon(read_table(spark, data_dir, "lexicon"))
