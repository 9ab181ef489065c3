"""Small-file and metadata I/O through the Hadoop FileSystem API, so any URI that Spark reads is supported."""

import re
import uuid
from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from itertools import product
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

# Writer options for output whose completion is tracked without a _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
# Parquet options for rows of about 1 MB. Readers load a whole row group into memory, so row groups are kept small.
# Check their size after every row: by default, one small row can delay the next check by thousands of large rows.
# Disable statistics for long text columns, as the writer buffers each row group's min/max until the file is closed.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.column.statistics.enabled#body": "false",
    "parquet.column.statistics.enabled#text": "false",
}

# Maps Hadoop S3A config keys to PyArrow S3FileSystem options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def exists(spark: SparkSession, uri: str) -> bool:
    filesystem, path = resolve_hadoop_path(spark, uri)
    return filesystem.exists(path)


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI, including the scheme, so it resolves the same way on every node."""
    filesystem, path = resolve_hadoop_path(spark, uri)
    return filesystem.makeQualified(path).toString()


def size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, path = resolve_hadoop_path(spark, uri)
    return filesystem.getContentSummary(path).getLength()


def is_folder(spark: SparkSession, uri: str) -> bool:
    filesystem, path = resolve_hadoop_path(spark, uri)
    return filesystem.isDirectory(path)


def list_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    filesystem, path = resolve_hadoop_path(spark, join(escape_glob(folder), pattern))
    depth = pattern.count("/") + 1
    matches = [
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    ]
    return sorted("/".join(name.split("/")[-depth:]) for name in matches)


def find_last_matching(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last name in ``folder`` that matches a glob pattern, without fetching the others from the JVM."""
    filesystem, path = resolve_hadoop_path(spark, join(escape_glob(folder), pattern))
    matches = filesystem.globStatus(path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def escape_glob(uri: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return "".join("\\" + char if char in "\\*?[]{}" else char for char in uri)


def read_head(spark: SparkSession, uri: str, n_bytes: int) -> bytes:
    """Read the first ``n_bytes`` of a file, after decompressing it as Spark's text reader would."""
    filesystem, path = resolve_hadoop_path(spark, uri)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        filesystem.getConf()
    ).getCodec(path)
    stream = filesystem.open(path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def read_text(spark: SparkSession, uri: str) -> str:
    filesystem, path = resolve_hadoop_path(spark, uri)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, uri: str, text: str) -> None:
    """Atomically create a text file. Raises ``FileExistsError`` if it already exists."""
    folder, _, _ = uri.rpartition("/")
    filesystem, temp_path = resolve_hadoop_path(
        spark, join(folder, f".draft-{uuid.uuid4().hex}")
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    _, path = resolve_hadoop_path(spark, uri)
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        filesystem.delete(temp_path, False)
        raise FileExistsError(uri)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, creating parent folders as needed. The target must not exist."""
    (filesystem, src_path), (_, dst_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    filesystem.mkdirs(dst_path.getParent())
    if filesystem.exists(dst_path) or not filesystem.rename(src_path, dst_path):
        raise OSError(f"Could not move {source} to {target}")


def move_all(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Apply the moves in order, rolling back the completed ones if any move fails."""
    with ExitStack() as rollback:
        for source, target in moves:
            move(spark, source, target)
            rollback.callback(move, spark, target, source)
        rollback.pop_all()


def can_concatenate(spark: SparkSession, uri: str) -> bool:
    filesystem, path = resolve_hadoop_path(spark, uri)
    return filesystem.hasPathCapability(path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, uri: str, parts: Sequence[str]) -> None:
    """Append ``parts`` to a file in the same folder using the file system's native concat, which removes them."""
    filesystem, path = resolve_hadoop_path(spark, uri)
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    sources = spark.sparkContext._gateway.new_array(path_class, len(parts))
    for index, part in enumerate(parts):
        sources[index] = path_class(part)
    filesystem.concat(path, sources)


def get_filesystem_root(spark: SparkSession, uri: str) -> str:
    """Return the qualified root URI of the file system that contains ``uri``."""
    filesystem, _ = resolve_hadoop_path(spark, uri)
    return filesystem.makeQualified(resolve_hadoop_path(spark, "/")[1]).toString()


def normalize_s3_scheme(spark: SparkSession, uri: str) -> str:
    """Rewrite ``s3://`` to ``s3a://``, unless the cluster configures its own ``fs.s3.impl``."""
    needs_s3a = uri.startswith("s3://") and not spark._jsc.hadoopConfiguration().get(
        "fs.s3.impl"
    )
    return "s3a" + uri.removeprefix("s3") if needs_s3a else uri


def arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a qualified URI, since Python tasks cannot use Hadoop's API."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(/.*)", uri
    ).groups("")
    if scheme in ("s3", "s3a") and (options := s3_options(authority)):
        return fs.S3FileSystem(**options), authority + path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def s3_options(bucket: str) -> dict[str, str]:
    """In a task, map a bucket's ``spark.hadoop.fs.s3a`` settings to PyArrow options so both share credentials."""
    task_context, options = TaskContext.get(), {}
    for scope, (hadoop_key, arrow_key) in product(
        ["", f"bucket.{bucket}."], _S3_OPTIONS.items()
    ):
        if value := task_context and task_context.getLocalProperty(
            f"spark.hadoop.fs.s3a.{scope}{hadoop_key}"
        ):
            options[arrow_key] = value
    return options


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
