"""CSV import and export jobs. Imports read the current files in the export archive."""

from pyspark.sql import DataFrame, SparkSession

from screenlens.catalog.works import title_catalog
from screenlens.collection.profiles import ProfileRun
from screenlens.collection.reviews import ShardedReviewRun
from screenlens.functions.text import first_item
from screenlens.functions.urls import profile_url
from screenlens.operators import ordering
from screenlens.operators.columns import fill_missing
from screenlens.operators.partitions import rebalance_scan
from screenlens.plans.inputs import read_captures, read_lexicon, read_title_index
from screenlens.sentiment.labelling import export_labelled, label_reviews
from screenlens.sources import archive, csv_files, layouts
from screenlens.sources.tables import read_table, write_table
from screenlens.sources.workspace import checkpoint, resolve_output_folder


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records from the archived review files, treating empty fields and NA tokens as null."""
    return csv_files.select_valid_rows(
        _scan_records(spark, data_dir, "reviews"), layouts.REVIEWS
    )


def scan_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the title, cast and first cast member from the archived catalog shards as raw text."""
    titles = csv_files.select_raw_columns(
        _scan_records(spark, data_dir, "titles"), layouts.TITLES, ["Title", "Cast"]
    )
    return titles.withColumn("lead_name", first_item("cast_list"))


def scan_people_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read slugs from the archived people files as raw text and add their profile URLs."""
    people = csv_files.select_raw_columns(
        _scan_records(spark, data_dir, "people"), layouts.PEOPLE, ["actors"]
    )
    return people.withColumn("url", profile_url("slug"))


def validate_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived file against its dataset's CSV layout."""
    return archive.validate_exports(read_table(spark, data_dir, "csv_exports"))


def write_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all stored ``reviews`` as CSV and return the rows read back from the files."""
    folder = f"{resolve_output_folder(spark, output_dir)}/reviews"
    csv_files.write_csv(
        rebalance_scan(read_table(spark, data_dir, "reviews")), folder, layouts.REVIEWS
    )
    return csv_files.read_written_csv(
        spark, folder, layouts.REVIEWS, {"review_date": "DATE"}
    )


def write_csv_indexed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all stored ``profiles`` as CSV with a row index and return the rows read back from the files."""
    folder = f"{resolve_output_folder(spark, output_dir)}/profiles"
    csv_files.write_csv_indexed(
        read_table(spark, data_dir, "person_profiles"),
        folder,
        layouts.PROFILES,
        ["seq"],
    )
    return csv_files.read_written_csv(spark, folder, layouts.PROFILES)


def union_ordered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the stored profiles and archived profile shards, in that order, and reindex. Writes ``profiles`` as CSV."""
    stored = read_table(spark, data_dir, "person_profiles").selectExpr(
        "'person_profiles' AS origin", "*"
    )
    shards = csv_files.select_valid_rows(
        _scan_records(spark, data_dir, "profiles"), layouts.PROFILES
    )
    parts = [stored, shards.withColumnsRenamed({"file_path": "origin", "pos": "seq"})]
    combined = ordering.union_ordered(parts, ["origin", "seq"]).drop("seq")
    csv_files.write_csv(
        combined,
        f"{resolve_output_folder(spark, output_dir)}/profiles",
        layouts.PROFILES,
    )
    return combined


def profiles_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return profiles with ISO birth dates for everyone in the archived people files.

    Writes ``profiles`` and ``credits`` as CSV, invalid records to ``quarantine``, and rejected people and rows to
    ``rejects``. The ``person_seq`` column in ``rejects`` references ``seq`` in ``worklist``.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw_people = csv_files.select_raw_columns(
        _scan_and_quarantine(spark, data_dir, "people", folder),
        layouts.PEOPLE,
        ["actors"],
    )
    people = write_table(
        ordering.number_rows(raw_people, ["file_path", "pos"], "seq"),
        f"{folder}/worklist",
    )
    run = ProfileRun(people, read_captures(spark, data_dir))
    run.export(folder, layouts.DATED_PROFILES)
    profiles = run.numbered_profiles.join(run.credit_counts(), "person_seq")
    return profiles.join(
        people.withColumnRenamed("seq", "person_seq"), "person_seq"
    ).selectExpr(
        "row_index",
        "file_path",
        "pos",
        "picture",
        "name",
        "string(birth_date) AS birthday",
        "birthplace",
        "n_credits",
    )


def reviews_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the review collection result for each row of the archived worklist shards, with running totals.

    The shards are read as raw text. Writes each shard's ``reviews`` as CSV, invalid files and records to
    ``quarantine``, titles without reviews to ``rejects``, and per-shard totals to ``report``.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw_titles = csv_files.select_raw_columns(
        _scan_and_quarantine(spark, data_dir, "titles", folder),
        layouts.TITLES,
        ["Title", "Cast"],
    )
    return ShardedReviewRun(
        raw_titles, read_title_index(spark, data_dir), read_captures(spark, data_dir)
    ).export(folder)


def title_catalog_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the title catalog from the archived credit files.

    Writes ``titles`` as CSV and returns the rows read back. Invalid records go to ``quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir)
    credits = csv_files.with_file_order_seq(
        _load_valid_rows(spark, data_dir, "credits", folder)
    )
    csv_files.write_csv(title_catalog(credits), f"{folder}/titles", layouts.TITLES)
    return fill_missing(
        csv_files.read_written_csv(spark, f"{folder}/titles", layouts.TITLES)
    )


def review_sentiment_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and label the archived reviews. Writes ``labelled_reviews`` as CSV, plus ``quarantine``."""
    folder = resolve_output_folder(spark, output_dir)
    reviews = rebalance_scan(_load_valid_rows(spark, data_dir, "reviews", folder))
    return export_labelled(
        label_reviews(reviews, read_lexicon(spark, data_dir), ["file_path", "pos"]),
        folder,
    )


def _scan_records(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return archive.scan_dataset(read_table(spark, data_dir, "csv_exports"), dataset)


def _load_valid_rows(
    spark: SparkSession, data_dir: str, dataset: str, folder: str
) -> DataFrame:
    """Write a dataset's invalid records to ``quarantine`` under ``folder`` and return the valid rows."""
    return csv_files.select_valid_rows(
        _scan_and_quarantine(spark, data_dir, dataset, folder),
        layouts.BY_DATASET[dataset],
    )


def _scan_and_quarantine(
    spark: SparkSession, data_dir: str, dataset: str, folder: str
) -> DataFrame:
    """Write a dataset's invalid records to ``quarantine`` under ``folder`` and return all records, valid or not."""
    records = checkpoint(_scan_records(spark, data_dir, dataset))
    write_table(csv_files.select_invalid_records(records), f"{folder}/quarantine")
    return records
