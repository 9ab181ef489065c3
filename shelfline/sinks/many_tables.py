"""Write any number of Parquet tables with different string columns in a single Spark job.

Spark's writer supports only one schema per job. Instead, each task writes its tables' files to a staging
folder and returns a manifest row per file. Once the manifest is persisted, a second job moves the files into
the tables. File names are unique per task attempt, so output from failed tasks is never published.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shelfline.storage import files

# Rows are buffered until they fill a row group of about this size.
_ROW_GROUP_BYTES = 32 << 20

Batches = Iterator[pa.RecordBatch]


def stage_tables(loads_df: DataFrame, staging: str) -> DataFrame:
    """Stage each load's ``rows`` (arrays of cells in ``columns`` order) for its target ``table``.

    Return a manifest with the ``table`` and ``file`` of each staged file. A load never spans files, so it
    is published atomically. ``table`` must be a valid folder name.
    """
    partitioned_df = (
        loads_df.select("table", "columns", "rows")
        .hint("rebalance", "table")
        .sortWithinPartitions("table")
    )
    write_partition = partial(
        _write_files, files.qualify_uri(loads_df.sparkSession, staging)
    )
    return partitioned_df.mapInArrow(write_partition, "table string, file string")


def publish_tables(manifest_df: DataFrame, staging: str, folder: str) -> None:
    """Move any remaining staged files to ``<folder>/<table>``. Idempotent, so safe to retry after an interruption."""
    spark = manifest_df.sparkSession
    move_files = partial(
        _move_files, files.qualify_uri(spark, staging), files.qualify_uri(spark, folder)
    )
    manifest_df.mapInArrow(move_files, manifest_df.schema).write.format("noop").mode(
        "append"
    ).save()


def read_table_stats(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Return ``table``, ``n_columns`` and ``n_rows`` for each published file, using its Parquet footer."""
    read_stats = partial(
        _read_file_stats, files.qualify_uri(manifest_df.sparkSession, folder)
    )
    return manifest_df.mapInArrow(
        read_stats, "table string, n_columns bigint, n_rows bigint"
    )


def _write_files(staging: str, batches: Batches) -> Batches:
    filesystem, path = files.arrow_filesystem(staging)
    filesystem.create_dir(path)
    loads = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for table, table_loads in groupby(loads, key=lambda load: load["table"][0].as_py()):
        file_name = f"part-{uuid.uuid4().hex}.parquet"
        row_groups = iter_row_groups(map(_to_record_batch, table_loads))
        first_row_group = next(row_groups)
        with pq.ParquetWriter(
            f"{path}/{file_name}", first_row_group.schema, filesystem
        ) as writer:
            writer.write_table(first_row_group)
            for row_group in row_groups:
                writer.write_table(row_group)
        yield pa.record_batch({"table": [table], "file": [file_name]})


def _to_record_batch(load: pa.RecordBatch) -> pa.RecordBatch:
    names = load["columns"][0].as_py()
    cells = load["rows"].flatten().flatten()
    return pa.record_batch(
        [cells.take(np.arange(i, len(cells), len(names))) for i in range(len(names))],
        names,
    )


def iter_row_groups(batches: Batches) -> Iterator[pa.Table]:
    """Buffer record batches and yield tables sized for a Parquet row group."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _move_files(staging: str, folder: str, batches: Batches) -> Batches:
    (filesystem, source), (_, target) = files.arrow_filesystem(
        staging
    ), files.arrow_filesystem(folder)
    for batch in batches:
        for entry in batch.to_pylist():
            if filesystem.get_file_info(f"{source}/{entry['file']}").is_file:
                filesystem.create_dir(f"{target}/{entry['table']}")
                filesystem.move(
                    f"{source}/{entry['file']}",
                    f"{target}/{entry['table']}/{entry['file']}",
                )
        yield batch


def _read_file_stats(folder: str, batches: Batches) -> Batches:
    filesystem, path = files.arrow_filesystem(folder)
    for batch in filter(len, batches):
        paths = [
            f"{path}/{entry['table']}/{entry['file']}" for entry in batch.to_pylist()
        ]
        footers = [pq.read_metadata(file, filesystem=filesystem) for file in paths]
        stats = {
            "n_columns": [footer.num_columns for footer in footers],
            "n_rows": [footer.num_rows for footer in footers],
        }
        yield pa.record_batch({"table": batch["table"], **stats})
