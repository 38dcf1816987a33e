"""Lookup-optimized copies of input tables, built once and reused by later runs."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit, md5

from screenlens.sources.tables import read_table, write_table
from screenlens.sources.workspace import finished_subfolders, is_finished, mark_finished

PREPARED_DIR_SETTING = "spark.screenlens.prepared.dir"

# Metadata fields that identify a version of a file.
_FILE = ["file_path", "file_size", "file_modification_time"]

# Takes a DataFrame, the output folder, and the folder of the base copy to extend, if any.
WriteCopy = Callable[[DataFrame, str, str | None], None]


def get_or_create_prepared_copy(
    spark: SparkSession,
    data_dir: str,
    name: str,
    prepared_dir: str,
    write_copy: WriteCopy,
) -> str:
    """Return the folder of a Parquet table's up-to-date prepared copy, creating it with ``write_copy`` if needed.

    The folder name is a hash of the source files' paths, sizes and modification times, so a changed table gets a
    new copy without affecting runs that still read an older one. If all source files of an older copy are unchanged,
    the new copy is built incrementally from it and only the added files are read. An uncommitted copy is never used
    as a base.
    """
    root = f"{prepared_dir}/{name}"
    source_files = _files_of(
        spark.read.load(
            f"{data_dir}/{name}.parquet", "binaryFile", recursiveFileLookup=True
        )
    )
    version = source_files.selectExpr(
        f"lower(hex(ifnull(bit_xor(xxhash64({', '.join(_FILE)})), 0)))"
    ).first()[0]
    if is_finished(spark, folder := f"{root}/{version}"):
        return folder

    logging.getLogger(__name__).info("Preparing %s", folder)
    df = read_table(spark, data_dir, name)
    base_files = source_files.limit(0)
    if base_folder := _find_largest_reusable_copy(source_files, root):
        base_files = spark.read.parquet(f"{base_folder}/files").select(*_FILE)
        df = _filter_to_files(df, source_files.subtract(base_files))
    write_copy(df, folder, base_folder)
    # Record the files actually read, so that a file that arrived after the listing is not ingested twice.
    write_table(
        _files_of(df).distinct().union(base_files).withColumn("version", lit(version)),
        f"{folder}/files",
    )
    mark_finished(spark, folder)
    return folder


def _find_largest_reusable_copy(source_files: DataFrame, root: str) -> str | None:
    """Find the committed copy that covers the most bytes among those built only from ``source_files``."""
    spark = source_files.sparkSession
    if not (versions := finished_subfolders(spark, root)):
        return None
    manifests = spark.read.parquet(*(f"{root}/{version}/files" for version in versions))
    joined = manifests.join(
        source_files.withColumn("is_listed", lit(True)), _FILE, "left"
    )
    copy_stats = joined.groupBy("version").agg(
        expr("count(is_listed) = count(*) AS is_within"),
        expr("sum(file_size) AS n_bytes"),
    )
    largest = copy_stats.filter("is_within").orderBy(desc("n_bytes"), "version").first()
    return f"{root}/{largest.version}" if largest else None


def _files_of(df: DataFrame) -> DataFrame:
    return df.select(*(f"_metadata.{field}" for field in _FILE))


def _filter_to_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Filter a scan to ``files``. Spark prunes its file listing with the predicate, so no other file is opened."""
    digests = [f"'{digest}'" for (digest,) in files.select(md5("file_path")).collect()]
    return df.filter(
        f"md5(_metadata.file_path) IN ({', '.join(digests)})" if digests else "false"
    )
