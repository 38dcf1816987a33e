"""Detect page layout drift and profile changes across repeated captures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    expr,
    lag,
    lead,
    spark_partition_id,
    struct,
)

from screenlens.functions.dates import utc_date
from screenlens.operators.joins import skew_safe_join
from screenlens.pages.captures import CAPTURE_ORDER, get_successful_captures
from screenlens.pages.extraction import PROFILE_FIELDS, extract_profiles
from screenlens.pages.fields import extract_fields
from screenlens.sources.workspace import checkpoint

# Fields that each page kind must have to be usable for collection.
REQUIRED_FIELDS = {
    "listing": ["names", "range_text"],
    "profile": PROFILE_FIELDS,
    "title": ["reviews"],
    "reviews": ["title", "counter"],
}


def layout_drift_report(captures: DataFrame) -> DataFrame:
    """Count successful captures that are missing a required field, by page kind and UTC date."""
    pages = get_successful_captures(captures, *REQUIRED_FIELDS).select(
        "page_kind", "fetched_at", "html"
    )
    extracted = extract_fields(
        pages, [field for fields in REQUIRED_FIELDS.values() for field in fields]
    )
    has_missing_field = " OR ".join(
        f"(page_kind = '{kind}' AND {field} IS NULL)"
        for kind, fields in REQUIRED_FIELDS.items()
        for field in fields
    )
    return (
        extracted.groupBy("page_kind", utc_date("fetched_at").alias("fetch_date"))
        .agg(
            expr("count(*) AS n_pages"),
            expr(f"count_if({has_missing_field}) AS n_broken"),
        )
        .selectExpr("*", "n_broken / n_pages AS broken_share")
    )


def profile_change_history(captures: DataFrame) -> DataFrame:
    """Build an SCD Type 2 profile history, with one version per run of consecutive complete captures with equal fields.

    Captures are range-partitioned into blocks of similar size. Runs are detected within each block, and the per-URL
    window only processes block summaries. This avoids skew even if one profile accounts for most of the captures.
    """
    profiles = extract_profiles(
        get_successful_captures(captures, "profile"), ["url", *CAPTURE_ORDER]
    )
    complete_profiles = profiles.dropna(subset=PROFILE_FIELDS)
    snapshots = checkpoint(
        complete_profiles.select(
            "url", *CAPTURE_ORDER, struct(*PROFILE_FIELDS).alias("profile")
        )
    )
    partitioned = snapshots.repartitionByRange("url", *CAPTURE_ORDER).withColumn(
        "block", spark_partition_id()
    )
    runs = checkpoint(_find_runs_within_blocks(partitioned))
    return (
        skew_safe_join(runs, _summarize_blocks(runs), ["url", "block"])
        .groupBy("url", expr("int(versions_before + run_no) AS version_no"), "profile")
        .agg(
            expr("min(valid_from) AS valid_from"),
            expr("max_by(coalesce(valid_to, next_block_from), block) AS valid_to"),
            expr("sum(n_captures) AS n_captures"),
        )
        .select(
            "url", "version_no", "profile.*", "valid_from", "valid_to", "n_captures"
        )
    )


def _find_runs_within_blocks(snapshots: DataFrame) -> DataFrame:
    block_window = Window.partitionBy("url", "block")
    capture_window = block_window.orderBy(*CAPTURE_ORDER)
    return (
        snapshots.withColumn(
            "changed", ~equal_null("profile", lag("profile").over(capture_window))
        )
        .withColumn("run_no", count_if("changed").over(capture_window))
        .groupBy("url", "block", "run_no", "profile")
        .agg(expr("min(fetched_at) AS valid_from"), expr("count(*) AS n_captures"))
        .withColumn("valid_to", lead("valid_from").over(block_window.orderBy("run_no")))
    )


def _summarize_blocks(runs: DataFrame) -> DataFrame:
    """For each URL and block, return the number of versions before its first run and the next block's start time."""
    blocks = runs.groupBy("url", "block").agg(
        expr("count(*) AS n_runs"),
        expr("min(valid_from) AS block_from"),
        expr("min_by(profile, run_no) AS opening"),
        expr("max_by(profile, run_no) AS closing"),
    )
    url_window = Window.partitionBy("url").orderBy("block")
    continues_previous_run = equal_null(
        "opening", lag("closing").over(url_window)
    ).cast("int")
    return blocks.withColumn("n_new", col("n_runs") - continues_previous_run).select(
        "url",
        "block",
        (F.sum("n_new").over(url_window) - col("n_runs")).alias("versions_before"),
        lead("block_from").over(url_window).alias("next_block_from"),
    )
