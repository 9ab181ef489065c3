"""Intermediate results, written to the shared folder named by ``spark.checkpoint.dir``.

A written table survives the loss of any executor, is computed once however often it is read,
and tells the planner its true size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfline.storage import files

_scoped_temp_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to local disk only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfline-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder, for use when the caller gives no output path."""
    return files.join(
        get_checkpoint_folder(spark), "shelfline", f"{prefix}-{uuid.uuid4().hex}"
    )


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path and register it for deletion by the enclosing ``cleaned_up`` block, if any."""
    folder = new_folder(spark, prefix)
    temp_folders = _scoped_temp_folders.get()
    if temp_folders is not None:
        temp_folders.append(folder)
    return folder


def materialize(df: DataFrame, folder: str | None = None, **options: str) -> DataFrame:
    """Write ``df`` to Parquet and return a DataFrame that reads it back. ``options`` are passed to the writer."""
    spark = df.sparkSession
    folder = folder or temporary_folder(spark, "rows")
    df.write.options(**files.NO_SUCCESS_MARKER_OPTIONS, **options).parquet(folder)
    return spark.read.schema(df.schema).parquet(files.escape_glob(folder))


@contextmanager
def cleaned_up(spark: SparkSession) -> Iterator[None]:
    """Delete the block's temporary folders on exit. DataFrames backed by them must not be used afterwards."""
    temp_folders: list[str] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            filesystem, path = files.resolve_hadoop_path(spark, folder)
            filesystem.delete(path, True)
