"""The export archive: a table with one row per saved version of a CSV file, including its full text."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from screenlens.operators.groups import keep_last
from screenlens.operators.partitions import rebalance_scan
from screenlens.sources.csv_files import header_fields, parse_records, scan_records
from screenlens.sources.layouts import BY_DATASET
from screenlens.sources.workspace import checkpoint, new_scratch_folder, make_folder


def get_latest_files(exports: DataFrame, dataset: str | None = None) -> DataFrame:
    """Return the latest version of each path, with ``n_saves``. Versions are selected without reading file contents."""
    versions = exports.select("file_path", "written_at", "file_id")
    latest = keep_last(
        versions, ["file_path"], ["written_at", "file_id"], count_as="n_saves"
    )
    filtered_exports = exports.filter(col("dataset") == dataset) if dataset else exports
    return rebalance_scan(filtered_exports).join(
        latest.select("file_id", "n_saves"), "file_id"
    )


def restore_files(files: DataFrame, folder_uri: str) -> DataFrame:
    """Write each archived file under ``folder_uri`` and return the rows with ``file_name`` replacing ``csv_text``.

    Tasks write the files directly, because Spark's text writer appends a newline and needs a directory for each
    file. Each file is written to a temporary path and renamed when complete, so task retries are idempotent.
    """
    make_folder(files.sparkSession, folder_uri)
    arrow_uri = re.sub(r"^s3[an]:", "s3:", quote(folder_uri, safe=":/@"))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(arrow_uri)
        partition_dir = f"{root}/{TaskContext.get().partitionId()}"
        for batch in batches:
            filesystem.create_dir(partition_dir)
            for name, text in zip(batch["file_name"], batch["csv_text"]):
                temp_path = f"{partition_dir}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                filesystem.move(temp_path, f"{partition_dir}/{name}")
            yield batch.drop_columns("csv_text")

    named_files = files.selectExpr("*", "concat(file_id, '.csv') AS file_name")
    return checkpoint(
        named_files.mapInArrow(write_files, named_files.drop("csv_text").schema)
    )


def scan_dataset(exports: DataFrame, dataset: str) -> DataFrame:
    """Restore a dataset's latest files to the shared folder and scan them with ``scan_records``.

    ``file_path`` is the archived path. A file with no records yields one row, with the verdict ``empty_file``.
    """
    spark = exports.sparkSession
    folder = new_scratch_folder(spark, dataset)
    restored = restore_files(
        get_latest_files(exports, dataset).select("file_id", "file_path", "csv_text"),
        folder,
    )
    records = scan_records(spark, folder, BY_DATASET[dataset], "file_name")
    return (
        records.withColumnRenamed("file_path", "file_name")
        .join(restored.select("file_name", "file_path"), "file_name", "right")
        .drop("file_name")
        # An archived file is a single value under 2 GB, so its record positions fit in a 32-bit integer.
        .withColumns(
            {col_name: col(col_name).cast("int") for col_name in ("record_no", "pos")}
        )
        .fillna({"verdict": "empty_file"})
    )


def validate_exports(exports: DataFrame) -> DataFrame:
    """Check that each latest file starts with its dataset's header, and count its valid and malformed records.

    Contents are validated in place, using the same rules as a scan, so no files need to be restored first.
    """
    headers = [
        when(col("dataset") == dataset, header_fields(layout))
        for dataset, layout in BY_DATASET.items()
    ]

    def count_records(shape: str) -> str:
        return f"if(header_ok, size(filter(shapes, (shape, i) -> i > 0 AND shape = '{shape}')), 0L)"

    return (
        get_latest_files(exports)
        .withColumn("shapes", parse_records("csv_text", coalesce(*headers))["shape"])
        .selectExpr(
            "file_path",
            "dataset",
            "n_saves",
            "get(shapes, 0) <=> 'header' AS header_ok",
            "greatest(size(shapes) - 1, 0L) AS n_records",
            f"{count_records('sound')} AS n_sound",
            f"{count_records('short')} AS n_short",
            f"{count_records('wide')} AS n_wide",
            f"{count_records('header')} AS n_header_repeats",
        )
    )
