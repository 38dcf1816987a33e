"""Jobs that collect people, profiles, credits and reviews, and report on collection runs."""

from pyspark.sql import DataFrame, SparkSession

from screenlens.collection import activity, people, profiles, reviews, search
from screenlens.operators.ordering import split_evenly
from screenlens.plans.inputs import read_captures, read_title_index
from screenlens.plans.pages import extract_listing_names, extract_search_hits
from screenlens.sources import layouts
from screenlens.sources.csv_files import write_csv
from screenlens.sources.tables import read_table, write_table
from screenlens.sources.workspace import resolve_output_folder

N_WORKLIST_SHARDS = 16


def people_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return indexed slugs for the people listed up to the rank cutoff. Writes ``people`` as CSV."""
    directory = people.build_people_directory(extract_listing_names(spark, data_dir))
    write_csv(
        directory, f"{resolve_output_folder(spark, output_dir)}/people", layouts.PEOPLE
    )
    return directory


def profile_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed person's profile URL, current page ID and fetch outcome."""
    return profiles.build_profile_worklist(
        read_table(spark, data_dir, "people"), read_captures(spark, data_dir)
    )


def profile_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the listed people's profiles. Writes ``profiles`` as CSV and rejected people to ``rejects``."""
    folder = resolve_output_folder(spark, output_dir)
    run = _build_profile_run(spark, data_dir, folder, with_credits=False)
    write_table(run.rejected_people(), f"{folder}/rejects")
    return run.export_profiles(f"{folder}/profiles")


def profiles_and_credits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the listed people's credits. Writes ``credits`` and ``profiles`` as CSV, plus ``rejects``."""
    folder = resolve_output_folder(spark, output_dir)
    return _build_profile_run(spark, data_dir, folder).export(folder)


def split_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return rejected people and filmography rows with reasons. Writes ``profiles``, ``credits`` and ``rejects``."""
    folder = resolve_output_folder(spark, output_dir)
    run = _build_profile_run(spark, data_dir, folder)
    write_table(run.profiles(), f"{folder}/profiles")
    write_table(run.credits(), f"{folder}/credits")
    return write_table(run.rejects(), f"{folder}/rejects")


def resume_profile_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the profile URLs that still need fetching, in worklist order. Writes them to ``remaining``."""
    pending = profiles.find_pending_profiles(
        read_table(spark, data_dir, "people"), read_captures(spark, data_dir)
    )
    return write_table(pending, f"{resolve_output_folder(spark, output_dir)}/remaining")


def distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the profiles saved across runs to one record per person."""
    return profiles.deduplicate_profiles(read_table(spark, data_dir, "person_profiles"))


def review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review site search terms (title and first cast member) for each catalog row."""
    return search.build_review_worklist(read_table(spark, data_dir, "titles"))


def split_title_worklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the catalog evenly into ordered shards for separate runs. Writes each as a CSV folder under ``shards``."""
    shards = split_evenly(
        read_table(spark, data_dir, "titles"), ["seq"], N_WORKLIST_SHARDS
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/shards"
    write_csv(
        shards.withColumnRenamed("pos", layouts.INDEX),
        folder,
        layouts.TITLES,
        split_by=["shard"],
    )
    return search.build_review_worklist(shards, keep=["seq", "shard", "pos"])


def resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve catalog titles to review site URLs by exact match on title and first cast member."""
    return search.resolve_titles(
        review_worklist(spark, data_dir), read_title_index(spark, data_dir)
    )


def fuzzy_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match catalog titles to review site pages that spell them slightly differently."""
    return search.find_fuzzy_title_matches(
        review_worklist(spark, data_dir), read_table(spark, data_dir, "title_index")
    )


def review_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return up to 250 reviews per catalog title. Writes ``reviews`` as CSV, plus ``rejects`` and ``report``."""
    folder = resolve_output_folder(spark, output_dir)
    return _build_review_run(spark, data_dir, folder).export(folder)


def reviews_from_search_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each catalog title's reviews, resolving titles from the captured search pages.

    Writes the same outputs as ``review_dataset``.
    """
    folder = resolve_output_folder(spark, output_dir)
    titles = read_table(spark, data_dir, "titles", folder)
    captures = read_captures(spark, data_dir)
    run = reviews.ReviewRun(titles, extract_search_hits(spark, data_dir), captures)
    run.export(folder)
    return run.reviews_by_title()


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles that dropped out at each step of a review run, and the reviews collected."""
    return _build_review_run(spark, data_dir).totals()


def resume_review_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the saved review count for each resolved title. Writes titles with no reviews to ``remaining``."""
    progress = search.find_pending_titles(
        resolve_titles(spark, data_dir), read_table(spark, data_dir, "reviews")
    )
    write_table(
        progress.filter("n_saved = 0"),
        f"{resolve_output_folder(spark, output_dir)}/remaining",
    )
    return progress


def cap_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 250 stored reviews for each title."""
    return reviews.cap_reviews(read_table(spark, data_dir, "reviews"))


def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored reviews."""
    return reviews.deduplicate_reviews(read_table(spark, data_dir, "reviews"))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author and title counts per month, per year and overall."""
    return activity.estimate_distinct_reviewers(read_table(spark, data_dir, "reviews"))


def _build_profile_run(
    spark: SparkSession, data_dir: str, folder: str, with_credits: bool = True
) -> profiles.ProfileRun:
    listed_people = read_table(spark, data_dir, "people", folder)
    return profiles.ProfileRun(
        listed_people, read_captures(spark, data_dir), with_credits=with_credits
    )


def _build_review_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> reviews.ReviewRun:
    titles = read_table(spark, data_dir, "titles", folder)
    return reviews.ReviewRun(
        titles, read_title_index(spark, data_dir), read_captures(spark, data_dir)
    )
