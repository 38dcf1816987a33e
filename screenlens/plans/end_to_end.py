"""Resumable five-stage pipeline from listing pages to people, credits, catalog, reviews and sentiment labels."""

from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from screenlens.catalog.works import title_catalog
from screenlens.collection.profiles import ProfileRun
from screenlens.collection.reviews import ReviewRun
from screenlens.operators.partitions import rebalance_scan
from screenlens.plans.collection import people_directory
from screenlens.plans.inputs import read_lexicon
from screenlens.sentiment.labelling import export_labelled, label_reviews
from screenlens.sources import layouts
from screenlens.sources.csv_files import write_csv
from screenlens.sources.tables import read_tables, write_table
from screenlens.sources.workspace import (
    finished_subfolders,
    mark_finished,
    resolve_output_folder,
)


def listing_to_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from captured pages to labelled reviews.

    Each stage writes its CSV files and rejects to its own folder under ``output_dir``, and the next stage's input
    to ``tables``. Rerunning with the same folder resumes from the first incomplete stage.
    """
    folder = resolve_output_folder(spark, output_dir)
    captures, title_index = read_tables(
        spark, data_dir, "captured_pages", "title_index"
    )

    def list_people(_: None, stage_dir: str) -> DataFrame:
        return people_directory(spark, data_dir, stage_dir)

    def collect_credits(people: DataFrame, stage_dir: str) -> DataFrame:
        return ProfileRun(people, captures).export(stage_dir)

    def build_catalog(credits: DataFrame, stage_dir: str) -> DataFrame:
        catalog = title_catalog(credits)
        write_csv(catalog, f"{stage_dir}/titles", layouts.TITLES)
        return catalog

    def collect_reviews(titles: DataFrame, stage_dir: str) -> DataFrame:
        return ReviewRun(titles, title_index, captures).export(stage_dir)

    def label_sentiment(reviews: DataFrame, stage_dir: str) -> DataFrame:
        labelled = label_reviews(
            rebalance_scan(reviews), read_lexicon(spark, data_dir), ["page_url", "pos"]
        )
        return export_labelled(labelled, stage_dir)

    stages = {
        "1_people": list_people,
        "2_credits": collect_credits,
        "3_catalog": build_catalog,
        "4_reviews": collect_reviews,
        "5_sentiment": label_sentiment,
    }
    return _resume_stages(spark, folder, stages)


def _resume_stages(
    spark: SparkSession, folder: str, stages: dict[str, Callable[..., DataFrame]]
) -> DataFrame:
    """Resume from the first incomplete stage and return the final stage's output table."""
    finished = finished_subfolders(spark, f"{folder}/tables")
    skipped_stages = list(takewhile(finished.__contains__, stages))
    table = (
        spark.read.parquet(f"{folder}/tables/{skipped_stages[-1]}")
        if skipped_stages
        else None
    )
    for stage_name in list(stages)[len(skipped_stages) :]:
        result = stages[stage_name](table, f"{folder}/{stage_name}")
        table = write_table(
            result.withColumnRenamed("row_index", "seq"),
            f"{folder}/tables/{stage_name}",
        )
        mark_finished(spark, f"{folder}/tables/{stage_name}")
    return table
