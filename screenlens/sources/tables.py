"""Input tables and their declared schemas. ``seq`` always holds a table's saved row order."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from screenlens.functions.dates import parse_iso_date, parse_review_date
from screenlens.functions.text import is_present
from screenlens.operators.ordering import number_rows
from screenlens.sentiment.word_list import read_word_list
from screenlens.sources import layouts
from screenlens.sources.csv_files import (
    select_raw_columns,
    scan_records,
    select_valid_rows,
    select_invalid_records,
)
from screenlens.sources.workspace import checkpoint, exists, resolve_output_folder

SCHEMAS = {
    "captured_pages": (
        "page_id BIGINT, url STRING, status INT, html STRING, page_kind STRING, fetched_at TIMESTAMP"
    ),
    "csv_exports": "file_id BIGINT, dataset STRING, file_path STRING, written_at TIMESTAMP, csv_text STRING",
    "people": "seq BIGINT, slug STRING",
    "person_profiles": "seq BIGINT, picture STRING, name STRING, birthday_raw STRING, birthplace STRING",
    "credits": (
        "seq BIGINT, critic_score STRING, audience_score STRING, title STRING, role_name STRING, "
        "box_office STRING, release_year STRING, person STRING"
    ),
    "titles": (
        "seq BIGINT, title STRING, cast_list STRING, critic_score STRING, audience_score STRING, "
        "role_list STRING, box_office STRING, release_year STRING"
    ),
    "title_index": "title STRING, person STRING, hit_rank INT, title_url STRING",
    "reviews": (
        "seq BIGINT, url STRING, title STRING, review_title STRING, review_text STRING, "
        "review_author STRING, review_date DATE"
    ),
    "review_labels": "review_seq BIGINT, polarity STRING, held_out BOOLEAN",
    "lexicon": "token STRING, kind STRING, valence DECIMAL(4,2)",
    "lexicon_phrases": "phrase STRING, kind STRING, valence DECIMAL(4,2)",
}
SCHEMAS["casual_reviews"] = SCHEMAS["reviews"]

# Tables that can be supplied as CSV, mapped to the layouts that the jobs write.
CSV_LAYOUTS = {
    "people": layouts.PEOPLE,
    "person_profiles": layouts.PROFILES,
    "credits": layouts.CREDITS,
    "titles": layouts.TITLES,
    "reviews": layouts.REVIEWS,
    "casual_reviews": layouts.REVIEWS,
}

# Work lists are read without NA conversion: "None" is a valid title and "nan" is a valid slug.
_WORK_LISTS = {"people", "titles"}


def read_table(
    spark: SparkSession, data_dir: str, name: str, output_dir: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder.

    If it is missing, fall back to the valid records of ``<name>.csv``, numbered in file order, or to the word list
    ``lexicon.txt`` for the lexicon. Rejected records, and records whose unparseable date is set to null, are written
    to ``quarantine/<name>`` under ``output_dir`` or a new output folder, and a warning is logged with the path.
    """
    stem = f"{data_dir}/{name}"
    if (
        name in CSV_LAYOUTS
        and exists(spark, f"{stem}.csv")
        and not exists(spark, f"{stem}.parquet")
    ):
        return _read_csv(spark, f"{stem}.csv", name, output_dir)
    if (
        name == "lexicon"
        and exists(spark, f"{stem}.txt")
        and not exists(spark, f"{stem}.parquet")
    ):
        return read_word_list(spark, f"{stem}.txt")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{stem}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, folder: str, **options: str) -> DataFrame:
    """Overwrite ``folder`` with ``df`` as Parquet and return the saved table."""
    df.write.mode("overwrite").options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_report(metrics_df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with a run's summary metrics as JSON Lines."""
    metrics_df.write.mode("overwrite").json(folder, ignoreNullFields=False)


def _read_csv(
    spark: SparkSession, location: str, name: str, output_dir: str | None
) -> DataFrame:
    layout = CSV_LAYOUTS[name]
    columns = layouts.data_columns(layout)
    records = checkpoint(scan_records(spark, location, layout))
    invalid_df = select_invalid_records(records)
    if name in _WORK_LISTS:
        valid_df = select_raw_columns(
            records, layout, [layout[column] for column in columns]
        )
    else:
        valid_df = select_valid_rows(records, layout)
    if "review_date" in layout:
        parsed_date = coalesce(
            parse_iso_date("review_date"), parse_review_date("review_date")
        )
        bad_date_df = records.filter("verdict = 'sound'").filter(
            is_present(col("review_date")) & isnull(parsed_date)
        )
        invalid_df = invalid_df.unionByName(
            bad_date_df.withColumn("verdict", lit("bad_date")).drop("pos")
        )
        valid_df = valid_df.withColumn("review_date", parsed_date)
    has_invalid_records = not invalid_df.isEmpty()
    if has_invalid_records or output_dir:
        write_table(
            invalid_df,
            quarantine_dir := f"{resolve_output_folder(spark, output_dir)}/quarantine/{name}",
        )
    if has_invalid_records:
        logging.getLogger(__name__).warning(
            "Some records of %s cannot be read; see %s", location, quarantine_dir
        )
    return number_rows(valid_df, ["file_path", "pos"], "seq").select(
        col("seq").cast("long"), *columns
    )
