"""Jobs that start a stream in a new directory and backfill it from the source table.

Rerunning a job with the same ``output_dir`` resumes the stream and processes only the data added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from screenlens.plans.inputs import read_lexicon
from screenlens.sources.workspace import resolve_output_folder
from screenlens.streaming.catalog import CreditDeduplicator, TitleCatalog
from screenlens.streaming.crawl import BlockEpisodes, CrawlHealth, ReviewFetchLag
from screenlens.streaming.pages import ProfileCredits, ReviewExport, ReviewIngestion
from screenlens.streaming.sentiment import ReviewSentiment, WeeklySentiment


def ingest_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract reviews from captures as they arrive, preserving progress across restarts."""
    return ReviewIngestion(spark, resolve_output_folder(spark, output_dir)).backfill(
        data_dir
    )


def ingest_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``ingest_incremental`` and return per-batch and cumulative counts of pages read and reviews produced."""
    ingestion = ReviewIngestion(spark, resolve_output_folder(spark, output_dir))
    ingestion.backfill(data_dir)
    return ingestion.totals()


def stream_review_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ``reviews`` CSV dataset and the daily page and review totals as captures arrive."""
    return ReviewExport(spark, resolve_output_folder(spark, output_dir)).backfill(
        data_dir
    )


def stream_profile_credits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each profile's credits as newer captures arrive."""
    return ProfileCredits(spark, resolve_output_folder(spark, output_dir)).backfill(
        data_dir
    )


def stream_first_credits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming credits, keeping the first per person and work even if they arrive out of order."""
    return CreditDeduplicator(spark, resolve_output_folder(spark, output_dir)).backfill(
        data_dir
    )


def stream_title_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the title catalog as credits arrive."""
    return TitleCatalog(spark, resolve_output_folder(spark, output_dir)).backfill(
        data_dir
    )


def stream_review_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and label reviews as they arrive."""
    return ReviewSentiment(
        spark, resolve_output_folder(spark, output_dir), read_lexicon(spark, data_dir)
    ).backfill(data_dir)


def stream_title_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain weekly sentiment counts per title, deduplicating reviews that were collected more than once."""
    return WeeklySentiment(
        spark, resolve_output_folder(spark, output_dir), read_lexicon(spark, data_dir)
    ).backfill(data_dir)


def stream_crawl_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly success, not-found and failure counts per host."""
    return CrawlHealth(spark, resolve_output_folder(spark, output_dir)).backfill(
        data_dir
    )


def stream_block_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize failed fetches into episodes during which a host blocked requests or was down."""
    return BlockEpisodes(spark, resolve_output_folder(spark, output_dir)).backfill(
        data_dir
    )


def stream_review_fetch_lag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join each title page fetch to its reviews page fetch; unmatched rows have nulls."""
    return ReviewFetchLag(spark, resolve_output_folder(spark, output_dir)).backfill(
        data_dir
    )
