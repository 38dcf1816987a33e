"""Jobs that upsert a new batch into a stored table and report the merge action for each row.

The target table is stored under ``output_dir``. The first run initializes it from the input tables; later runs
merge into it.
"""

from pyspark.sql import DataFrame, SparkSession

from screenlens.catalog.works import WORK_KEY, build_catalog_by_key
from screenlens.collection.reviews import ReviewRun
from screenlens.operators.columns import fill_missing
from screenlens.operators.groups import keep_first, keep_last
from screenlens.pages.captures import CAPTURE_ORDER
from screenlens.pages.extraction import PROFILE_FIELDS, extract_profiles
from screenlens.plans.inputs import read_current_pages
from screenlens.sources.stored_tables import load_and_upsert
from screenlens.sources.tables import read_table, read_tables, write_table
from screenlens.sources.workspace import resolve_output_folder


def upsert_title_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a rebuilt catalog into the stored ``titles``.

    The critic score is part of the merge key, so a changed score inserts a new work.
    """
    titles, credits = read_tables(spark, data_dir, "titles", "credits")
    stored = keep_last(fill_missing(titles), WORK_KEY, ["seq"]).drop("seq")
    incoming = build_catalog_by_key(credits)
    return load_and_upsert(
        f"{resolve_output_folder(spark, output_dir)}/titles", stored, incoming, WORK_KEY
    )


def upsert_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly captured profiles into the stored ``profiles``.

    The merge key is the display name, because credits reference people by name.
    """
    saved_profiles = read_table(spark, data_dir, "person_profiles").filter("name != ''")
    stored = keep_last(saved_profiles, ["name"], ["seq"]).select(
        "name", "picture", "birthday_raw", "birthplace"
    )
    captured_profiles = extract_profiles(
        read_current_pages(spark, data_dir, "profile"), CAPTURE_ORDER
    )
    incoming = keep_last(
        captured_profiles.dropna(subset=PROFILE_FIELDS).filter("name != ''"),
        ["name"],
        CAPTURE_ORDER,
    )
    return load_and_upsert(
        f"{resolve_output_folder(spark, output_dir)}/profiles",
        stored,
        incoming,
        ["name"],
    )


def upsert_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert collected reviews into the stored ``reviews``, keyed by title URL and author.

    Rows with a null or empty key column go to ``quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir)
    merge_key = ["url", "review_author"]
    saved_reviews = read_table(spark, data_dir, "reviews")
    collected_reviews = ReviewRun(
        *read_tables(spark, data_dir, "titles", "title_index", "captured_pages")
    ).reviews
    has_key = "ifnull(url != '' AND review_author != '', false)"
    all_reviews = saved_reviews.unionByName(collected_reviews, allowMissingColumns=True)
    write_table(
        all_reviews.filter(f"NOT {has_key}").selectExpr("*", "'no_key' AS reason"),
        f"{folder}/quarantine",
    )
    stored = keep_last(saved_reviews.filter(has_key), merge_key, ["seq"]).drop("seq")
    incoming = keep_first(
        collected_reviews.filter(has_key), merge_key, ["page_url", "pos"]
    )
    return load_and_upsert(f"{folder}/reviews", stored, incoming, merge_key)
