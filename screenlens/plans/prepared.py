"""Jobs that build the page store and search index, and run collection against them.

These materialized copies are stored under ``spark.screenlens.prepared.dir``, where other collection jobs also read
them, or in ``prepared`` under ``output_dir`` if that is unset. Updates are incremental: only new files are ingested.
"""

from pyspark.sql import DataFrame, SparkSession

from screenlens.collection import search
from screenlens.collection.profiles import ProfileRun
from screenlens.collection.reviews import ReviewRun
from screenlens.pages.captures import fetch_history
from screenlens.plans.inputs import read_captures, read_title_index
from screenlens.sources.prepared import PREPARED_DIR_SETTING
from screenlens.sources.tables import read_table
from screenlens.sources.workspace import resolve_output_folder


def store_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition captures by page kind and ID range, and return each stored page with its HTML size and MD5 hash."""
    store = read_captures(
        spark, data_dir, _prepared_dir(spark, resolve_output_folder(spark, output_dir))
    )
    return store.pages.selectExpr(
        "page_id",
        "url",
        "page_kind",
        "bigint(octet_length(html)) AS n_bytes",
        "md5(html) AS html_md5",
    )


def index_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the page store's bucketed table of each URL's current page, outcome and attempt count."""
    return fetch_history(
        read_captures(
            spark,
            data_dir,
            _prepared_dir(spark, resolve_output_folder(spark, output_dir)),
        )
    )


def index_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the bucketed table of each search's top-ranked hit."""
    return read_title_index(
        spark, data_dir, _prepared_dir(spark, resolve_output_folder(spark, output_dir))
    ).best_hits


def resolve_titles_indexed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the same result as ``resolve_titles``, using the search index to avoid shuffling that side of the join."""
    index = read_title_index(
        spark, data_dir, _prepared_dir(spark, resolve_output_folder(spark, output_dir))
    )
    return search.resolve_titles(
        search.build_review_worklist(read_table(spark, data_dir, "titles")), index
    )


def credits_from_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the same output as ``profiles_and_credits``, reading only the required page store files."""
    folder = resolve_output_folder(spark, output_dir)
    store = read_captures(spark, data_dir, _prepared_dir(spark, folder))
    return ProfileRun(read_table(spark, data_dir, "people"), store).export(folder)


def reviews_from_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the same output as ``review_dataset``, using the search index and required page store files."""
    folder = resolve_output_folder(spark, output_dir)
    index, store = (
        read(spark, data_dir, _prepared_dir(spark, folder))
        for read in (read_title_index, read_captures)
    )
    return ReviewRun(read_table(spark, data_dir, "titles"), index, store).export(folder)


def _prepared_dir(spark: SparkSession, folder: str) -> str:
    return spark.conf.get(PREPARED_DIR_SETTING, f"{folder}/prepared")
