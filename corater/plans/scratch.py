"""Materialization of intermediate results as Parquet in the shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of long plans, and gives the
optimizer accurate size statistics, so Spark broadcasts it only when it is known to be small.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from corater.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARQUET_DICTIONARY_SETTING = "parquet.enable.dictionary"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_application_folders: dict[tuple[str, str], str] = {}
# Maps each session to its number of active writes and its original cleanup setting.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str | None]] = {}
_shuffle_cleanup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="corater-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the current scope, or else the application, ends."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Write ``table`` to scratch storage and return a DataFrame that reads it back."""
    return _write_and_reload(table, scratch_path(table.sparkSession, "step"))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = scratch_path(spark, "step")
    with scratch_scope(spark):
        return _write_and_reload(build(), path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory for the ``with`` block and delete it on exit.

    Jobs and micro-batches run in a scope, so a long-running application does not accumulate
    intermediate tables. DataFrames that read those tables must not be used outside the block.
    """
    folder = _new_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to delete a write's shuffle files as soon as it finishes.

    Otherwise they remain until the driver runs garbage collection. The setting is restored after
    the last active write, because a DataFrame that is collected twice reuses its shuffle files.
    """
    with _shuffle_cleanup_lock:
        n_writes, original_value = _shuffle_cleanup_state.get(
            spark, (0, spark.conf.get(SHUFFLE_CLEANUP_SETTING, None))
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        _shuffle_cleanup_state[spark] = n_writes + 1, original_value
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            n_writes, original_value = _shuffle_cleanup_state.pop(spark)
            if n_writes > 1:
                _shuffle_cleanup_state[spark] = n_writes - 1, original_value
            elif original_value is None:
                spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
            elif original_value != "true":
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


def _write_and_reload(table: DataFrame, path: str) -> DataFrame:
    spark = table.sparkSession
    # Dictionary encoding is slow for ids and makes file size a poor estimate of the memory that a
    # broadcast needs. Keep it only for string columns, which have low cardinality.
    dictionary_options = {
        f"{PARQUET_DICTIONARY_SETTING}#{name}": True
        for name, dtype in table.dtypes
        if dtype == "string"
    }
    # Plain-encoded numbers are mostly zero bytes, which Zstandard compresses far better than Snappy.
    is_numeric = all(isinstance(field.dataType, NumericType) for field in table.schema)
    codec_options = {"compression": "zstd"} if is_numeric else {}
    with shuffle_cleanup(spark):
        table.write.option(PARQUET_DICTIONARY_SETTING, False).options(
            **dictionary_options, **codec_options
        ).parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    key = (spark.sparkContext.applicationId, shared_folder(spark))
    if key not in _application_folders:
        folder = _new_folder(spark)
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
        _application_folders[key] = folder
    return _application_folders[key]


def _new_folder(spark: SparkSession) -> str:
    folder = f"{shared_folder(spark)}/corater-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder
