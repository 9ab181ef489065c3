"""Reading of uploaded sheet files as raw bytes, so that invalid UTF-8 is always detected.

The file URIs come from a DataFrame, such as a bucket inventory. Spark's built-in file scan would list
them all on one machine and skip empty files, so each task opens its files directly.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, try_validate_utf8

from shelfline.functions.text import find_invalid_utf8_offset
from shelfline.operators.frames import repartition_small_scan
from shelfline.storage import files

# A task emits a batch as soon as its buffered file contents reach this size.
_BATCH_BYTES = 8 << 20


def read_sheet_files(listing: DataFrame) -> DataFrame:
    """Add the ``n_bytes``, ``first_bad_byte`` and ``content`` of the file at each absolute ``uri``.

    Encodings are not detected and invalid bytes are not replaced: a file that is not UTF-8 has
    ``first_bad_byte`` set and null ``content``. All three columns are null for a missing file.
    """
    raw_bytes = col("_bytes")
    schema = listing.withColumn("_bytes", lit(None).cast("binary")).schema
    file_columns = {
        "n_bytes": octet_length(raw_bytes).cast("bigint"),
        "first_bad_byte": find_invalid_utf8_offset(raw_bytes),
        "content": try_validate_utf8(raw_bytes.cast("string")),
    }
    return (
        repartition_small_scan(listing, "uri")
        .mapInArrow(_read_files, schema)
        .withColumns(file_columns)
        .drop("_bytes")
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, uri in enumerate(batch["uri"].to_pylist(), 1):
            contents.append(_read_bytes_or_none(uri))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "_bytes", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _read_bytes_or_none(uri: str | None) -> bytes | None:
    """Read a file, or return None if it is missing. Other errors may be transient, so they propagate for a task retry."""
    if uri is None:
        return None
    filesystem, path = files.arrow_filesystem(uri)
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        return None
