"""Individual pipeline steps, each run as a standalone job over a full table.

Most return a step's input alongside its output, which is the quickest way to debug an unexpected value in a
final table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from screenlens.catalog.works import (
    CATALOG_COLUMNS,
    SINGLE_VALUE_COLUMNS,
    WORK_KEY,
    deduplicate_credits,
    aggregate_casts,
)
from screenlens.collection import people
from screenlens.functions import dates, names, numbers, text, urls
from screenlens.operators import columns, groups, ordering
from screenlens.pages import captures
from screenlens.pages.extraction import extract_raw_fields
from screenlens.pages.fields import raw_text, rendered_text
from screenlens.plans.inputs import read_current_pages, read_reviews
from screenlens.plans.pages import extract_listing_names, extract_reviews
from screenlens.plans.sentiment import score_sentiment
from screenlens.sentiment.labelling import with_polarities
from screenlens.sources import layouts
from screenlens.sources.tables import read_table, read_tables

_REVIEW_TEXTS = ["review_title", "review_text"]


def cap_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names from listing pages up to the cutoff rank."""
    return people.cap_listing(extract_listing_names(spark, data_dir))


def slugify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a slug from each stored profile's name."""
    return read_table(spark, data_dir, "person_profiles").select(
        "seq", "name", names.slugify("name").alias("slug")
    )


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add consecutive 1-based row numbers to the people worklist, ordered by ``seq``."""
    return ordering.number_rows(read_table(spark, data_dir, "people"), ["seq"], start=1)


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate each person's slug to ASCII."""
    return read_table(spark, data_dir, "people").withColumn(
        "folded_slug", names.fold_accents("slug")
    )


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each person's profile URL with its fetch history: current page, outcome and attempt count."""
    people_df, captures_df = read_tables(spark, data_dir, "people", "captured_pages")
    return captures.attach_pages(
        people_df.select("seq", urls.profile_url("slug").alias("url")), captures_df
    )


def clean_field_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leftover labels, newlines and surrounding whitespace from stored birthdays and birthplaces."""
    return read_table(spark, data_dir, "person_profiles").select(
        "seq",
        text.clean_field_text("birthday_raw", "Birthday: ").alias("birthday_raw"),
        text.clean_field_text("birthplace", "Birthplace: ").alias("birthplace"),
    )


def parse_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored birthday as a date, returning null if parsing fails."""
    profiles = read_table(spark, data_dir, "person_profiles")
    return profiles.select(
        "seq",
        "birthday_raw",
        dates.parse_stored_birth_date("birthday_raw").alias("birth_date"),
    )


def rename_and_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename credit columns to their CSV headers, replacing spaces with underscores, and drop ``seq``."""
    headers = {
        column: header.replace(" ", "_") for column, header in layouts.CREDITS.items()
    }
    return columns.rename_and_drop(
        read_table(spark, data_dir, "credits"), headers, drop=["seq"]
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all nulls in the credits table with ``''``."""
    return columns.fill_missing(read_table(spark, data_dir, "credits"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate credits, keeping the first per person and work."""
    return deduplicate_credits(read_table(spark, data_dir, "credits"))


def concat_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's concatenated cast and role lists, before first-value extraction and row numbering."""
    return aggregate_casts(read_table(spark, data_dir, "credits")).selectExpr(
        "seq AS first_seq", *CATALOG_COLUMNS
    )


def first_token_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's key with the first value of its score, box office and year columns."""
    first_value_cols = {f"first_{name}": name for name in SINGLE_VALUE_COLUMNS}
    return groups.first_item_by_group(
        fill_missing(spark, data_dir), WORK_KEY, "seq", first_value_cols
    )


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored catalog by title, critic score and box office, in code point order."""
    return ordering.sort_by_keys(
        columns.fill_missing(read_table(spark, data_dir, "titles")), [*WORK_KEY, "seq"]
    )


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the authors and dates on each reviews page by position."""
    raw_fields = extract_raw_fields(
        read_current_pages(spark, data_dir, "reviews"), ["url"], ["authors", "dates"]
    )
    return columns.zip_by_position(raw_fields, ["authors", "dates"]).select(
        "url",
        "pos",
        rendered_text("authors").alias("review_author"),
        rendered_text("dates").alias("date_text"),
        "aligned",
    )


def parse_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing page's last rank and each reviews page's advertised review count as numbers."""
    raw_fields = extract_raw_fields(
        read_current_pages(spark, data_dir, "listing", "reviews"),
        ["url"],
        ["range_text", "counter"],
    )
    return raw_fields.select(
        "url",
        numbers.parse_range_end(rendered_text("range_text")).alias("range_end"),
        numbers.parse_review_count(raw_text("counter")).alias("advertised"),
    )


def parse_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each extracted review's date, returning null if parsing fails."""
    reviews = extract_reviews(spark, data_dir)
    return reviews.select(
        "page_url",
        "pos",
        "date_text",
        dates.parse_review_date("date_text").alias("review_date"),
    )


def canonical_title_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the canonical title URL for each captured reviews page."""
    captures_df = read_table(spark, data_dir, "captured_pages").filter(
        col("page_kind") == "reviews"
    )
    return captures_df.select(
        "page_id", "url", urls.canonical_title_url("url").alias("title_url")
    )


def flatten_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace newlines with spaces in stored headlines and bodies."""
    flattened_cols = [text.flatten_newlines(name).alias(name) for name in _REVIEW_TEXTS]
    return read_table(spark, data_dir, "reviews").select("seq", *flattened_cols)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews that have no missing values."""
    return columns.drop_incomplete(
        read_table(spark, data_dir, "reviews"), list(layouts.REVIEWS)
    )


def strip_vote_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip vote footers from stored headlines and bodies."""
    stripped_cols = [text.strip_vote_footer(name).alias(name) for name in _REVIEW_TEXTS]
    return read_reviews(spark, data_dir).select("seq", *stripped_cols)


def label_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment scores and polarity labels for stored headlines and bodies."""
    return with_polarities(score_sentiment(spark, data_dir))
