"""Extraction and site monitoring jobs that read only the captured pages."""

from pyspark.sql import DataFrame, SparkSession

from screenlens.collection import credits, monitoring, people
from screenlens.pages import captures, extraction
from screenlens.plans.inputs import read_current_pages
from screenlens.sources.tables import read_table, write_table
from screenlens.sources.workspace import checkpoint, resolve_output_folder


def route_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify captures as ok, missing or failed by HTTP status, and flag the latest successful one per URL."""
    return captures.route_by_status(read_table(spark, data_dir, "captured_pages"))


def extract_listing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract names from the listing pages in page order, with each page's rank range."""
    return extraction.extract_listing_names(
        read_current_pages(spark, data_dir, "listing")
    )


def extract_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the picture, name, birthday and birthplace from each profile page."""
    return extraction.extract_profiles(read_current_pages(spark, data_dir, "profile"))


def extract_filmography_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rows of each profile's film and TV tables, joining cells with newlines."""
    rows = extraction.extract_filmography_rows(
        read_current_pages(spark, data_dir, "profile")
    )
    return rows.selectExpr(
        "url",
        "section",
        "pos",
        "name",
        "size(cells) AS n_cells",
        r"array_join(cells, '\n') AS cells",
    )


def shape_credit_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map filmography rows to the credits schema, keeping values aligned with their columns.

    Rows with the wrong number of cells go to ``rejects``.
    """
    rows = checkpoint(
        extraction.extract_filmography_rows(
            read_current_pages(spark, data_dir, "profile")
        )
    )
    credit_rows, rejects = credits.shape_credit_rows(rows)
    write_table(rejects, f"{resolve_output_folder(spark, output_dir)}/rejects")
    return credit_rows


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw reviews from the review pages, flagging pages with misaligned field lists."""
    reviews = extraction.extract_reviews(read_current_pages(spark, data_dir, "reviews"))
    return reviews.selectExpr("url AS page_url", "pos", "* EXCEPT (url, pos)")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links to crawl: next listing page, first person hit, first title hit and reviews."""
    return extraction.extract_links(
        read_current_pages(spark, data_dir, "listing", "search", "title")
    )


def extract_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ranked hits from the captured search pages as title index rows."""
    return extraction.extract_search_hits(read_current_pages(spark, data_dir, "search"))


def review_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of reviews found on each review page with the total that the page reports."""
    return extraction.review_page_coverage(
        read_current_pages(spark, data_dir, "reviews")
    )


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct listed names that map to the same profile URL."""
    return people.find_slug_collisions(extract_listing_names(spark, data_dir))


def listing_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which listing pages are reachable from a first page via next-page links, and in how many hops."""
    return people.traverse_listing_chains(
        read_current_pages(spark, data_dir, "listing")
    )


def layout_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily share of pages missing a required field; a spike indicates a site layout change."""
    return monitoring.layout_drift_report(read_table(spark, data_dir, "captured_pages"))


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's version history with validity intervals (SCD Type 2)."""
    return monitoring.profile_change_history(
        read_table(spark, data_dir, "captured_pages")
    )
