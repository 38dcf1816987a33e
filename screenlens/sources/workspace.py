"""Shared storage for intermediate results, so that they survive executor loss."""

import io
import json
import logging
import re
import tempfile
import uuid
import zipfile
from contextlib import closing
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

_FINISHED_MARKER = "_FINISHED"
_LIBRARY_ARCHIVE = "screenlens-library.zip"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        if not current_dir.startswith(f"{qualified_path(spark, configured_dir)}/"):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not _is_local_master(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="screenlens-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, or else a new output folder that is not subject to expiry.

    New folders are placed under ``spark.screenlens.output.dir``, which defaults to the warehouse directory on a
    cluster and to the temporary directory in local mode.
    """
    folder = (
        str(output_dir)
        if output_dir
        else f"{_output_root(spark)}/screenlens-output-{uuid.uuid4().hex}"
    )
    logging.getLogger(__name__).info("Writing to %s", folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder to avoid recomputing a result that is read several times."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, so that tasks can import it even if it is not installed there."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles
    ):
        return
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    location = f"{get_shared_folder(spark)}/{_LIBRARY_ARCHIVE}"
    _write_bytes(spark, location, buffer.getvalue())
    spark.sparkContext.addPyFile(location)


class Scratch:
    """Context manager for a temporary folder that holds an iterative job's intermediate tables until exit.

    Materialized tables work better than checkpoints in loops. Spark knows their actual size, so it broadcasts a small
    frontier automatically, whereas a checkpoint inherits a size estimate that every join inflates. Checkpoint
    the final result before leaving the ``with`` block.

    Set ``max_files`` to avoid many small files when tables are far smaller than the session's largest shuffle.
    """

    def __init__(self, spark: SparkSession, max_files: int | None = None):
        self.max_files = max_files
        self._spark = spark
        self._folder = new_scratch_folder(spark, "scratch")
        self._n_tables = 0

    def __enter__(self) -> "Scratch":
        make_folder(self._spark, self._folder)
        return self

    def __exit__(self, *exc_info) -> None:
        filesystem, path = _hadoop_path(self._spark, self._folder)
        filesystem.delete(path, True)

    def new_folder(self) -> str:
        """Return an unused table path that is cleaned up with the scratch folder."""
        self._n_tables += 1
        return f"{self._folder}/{self._n_tables}"

    def save(self, df: DataFrame, **options: str) -> DataFrame:
        """Write ``df`` as Parquet with the given writer options, and read it back to truncate its lineage."""
        folder = self.new_folder()
        (df.coalesce(self.max_files) if self.max_files else df).write.options(
            **options
        ).parquet(folder)
        return self._spark.read.schema(df.schema).parquet(folder)

    def save_measured(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Like ``save``, but also return the named aggregate metrics, observed during the write."""
        observation = Observation()
        saved_df = self.save(
            df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return saved_df, observation.get

    def save_counted(
        self, df: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, int]:
        """Like ``save``, but also return the number of rows that match a SQL condition."""
        saved_df, metrics = self.save_measured(df, n_rows=count_if(expr(condition)))
        return saved_df, metrics["n_rows"]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents on any Hadoop-compatible file system."""
    filesystem, path = _hadoop_path(spark, folder)
    filesystem.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = _hadoop_path(spark, location)
    return filesystem.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a folder."""
    filesystem, path = _hadoop_path(spark, location)
    return filesystem.isDirectory(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the file and subfolder names in ``folder``, or an empty list if it does not exist."""
    filesystem, path = _hadoop_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in filesystem.listStatus(path)]
        if filesystem.exists(path)
        else []
    )


def publish(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Publish staged output atomically by renaming it to ``target_path``. An existing target is left unchanged."""
    filesystem, source = _hadoop_path(spark, staging_path)
    target = _hadoop_path(spark, target_path)[1]
    filesystem.mkdirs(target.getParent())
    if not (filesystem.exists(target) or filesystem.rename(source, target)):
        raise OSError(f"Could not move {staging_path} to {target_path}.")


def qualified_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    filesystem, path = _hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's URI as Spark resolves it, for libraries with a different default file system."""
    filesystem, path = _hadoop_path(spark, folder)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write the folder's commit marker. Call this only after all other writes have completed."""
    filesystem, marker = _hadoop_path(spark, f"{folder}/{_FINISHED_MARKER}")
    filesystem.create(marker).close()


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a commit marker."""
    return exists(spark, f"{folder}/{_FINISHED_MARKER}")


def finished_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that have a commit marker."""
    filesystem, marker_glob = _hadoop_path(spark, f"{folder}/*/{_FINISHED_MARKER}")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in filesystem.globStatus(marker_glob) or []
    )


def write_json(spark: SparkSession, location: str, data: dict) -> None:
    """Write a small dict as a single JSON line, without starting a Spark job."""
    _write_bytes(spark, location, f"{json.dumps(data)}\n".encode())


def read_json(spark: SparkSession, location: str) -> dict:
    """Read a dict written by ``write_json``."""
    filesystem, path = _hadoop_path(spark, location)
    with closing(filesystem.open(path)) as file:
        return json.loads(file.readAllBytes())


def _write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    filesystem, path = _hadoop_path(spark, location)
    with closing(filesystem.create(path)) as file:
        file.write(content)


def _output_root(spark: SparkSession) -> str:
    default = (
        tempfile.gettempdir()
        if _is_local_master(spark)
        else spark.conf.get("spark.sql.warehouse.dir")
    )
    return spark.conf.get("spark.screenlens.output.dir", default)


def _is_local_master(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
