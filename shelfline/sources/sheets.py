"""Uploaded sheets: many small CSV files with arbitrary schemas, each stored in one row's ``content``.

Each sheet is parsed and validated within its own row. Accepting or rejecting an entire sheet
therefore requires no shuffle, and works the same in batch and streaming.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_intersect,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    get,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from shelfline.functions.cells import clean_cell, is_type_mismatch, parse_as
from shelfline.functions.columns import drop_first, let, string_array_literal
from shelfline.functions.csv_text import (
    ends_inside_quotes,
    split_cells,
    split_records,
    strip_bom,
)
from shelfline.functions.headers import normalize_name_array
from shelfline.functions.instants import INGESTION_TIMESTAMP_COLUMN
from shelfline.operators.frames import compute_once
from shelfline.storage.scratch import materialize

# Column names and types of a stock sheet.
STOCK_COLUMNS = {
    "sku": "string",
    "item_name": "string",
    "warehouse": "string",
    "unit_price": "double",
    "quantity": "bigint",
    "in_stock": "boolean",
    "counted_on": "string",
    "notes": "string",
}

_WORKING_COLUMNS = ("header", "rows", "n_rows", "places", "bad_rows")


def parse_sheets(uploads: DataFrame) -> DataFrame:
    """Add ``header``, ``rows`` and ``fault``. Cells are unquoted but otherwise unchanged.

    ``fault`` is null for a readable sheet, otherwise ``no_header``, ``open_quote`` or ``long_row``.
    """
    records = col("_records")
    parsed = compute_once(uploads, _records=split_records(strip_bom(col("content"))))
    parsed = compute_once(
        parsed,
        header=split_cells(get(records, 0)),
        rows=transform(drop_first(records), split_cells),
        _is_open=ends_inside_quotes(try_element_at(records, lit(-1))),
    )
    parse_error = (
        when(col("header").isNull(), "no_header")
        .when(col("_is_open"), "open_quote")
        .when(exists("rows", _has_extra_cells), "long_row")
    )
    return compute_once(parsed, fault=parse_error).drop("_records", "_is_open")


def get_readable_sheets(uploads: DataFrame) -> DataFrame:
    return parse_sheets(uploads).filter(col("fault").isNull())


def validate_sheets(
    uploads: DataFrame, column_types: Mapping[str, str] = STOCK_COLUMNS
) -> DataFrame:
    """Parse sheets and validate them against a target schema, given as column names and cell types.

    Adds ``reason``, which is null for an accepted sheet, and ``bad_rows``, the offending row numbers
    for ``long_row`` and ``bad_value``. A sheet may include its own ``ingestion_timestamp`` column.
    """
    names = col("_names")
    expected_names = string_array_literal(column_types)
    sheets = compute_once(
        parse_sheets(uploads), _names=normalize_name_array(col("header"))
    )
    sheets = compute_once(
        sheets,
        places=transform(
            expected_names, lambda name: array_position(names, name).cast("int") - 1
        ),
        _is_known=size(
            array_intersect(
                names, array_append(expected_names, INGESTION_TIMESTAMP_COLUMN)
            )
        )
        == size(names),
    )

    def has_bad_value(cells: Column) -> Column:
        checks = [
            let(
                _get_clean_cell(cells, index),
                lambda text: is_type_mismatch(text, cell_type),
            )
            for index, cell_type in enumerate(column_types.values())
            if cell_type != "string"
        ]
        return reduce(or_, checks, lit(False))

    bad_rows = when(
        col("fault") == "long_row", _bad_row_numbers(_has_extra_cells)
    ).when(col("fault").isNull() & col("_is_known"), _bad_row_numbers(has_bad_value))
    reason = coalesce(
        "fault",
        when(~col("_is_known"), "bad_header").when(size("bad_rows") > 0, "bad_value"),
    )
    return (
        compute_once(sheets, bad_rows=bad_rows)
        .withColumn("reason", reason)
        .drop("fault", "_names", "_is_known")
    )


def validate_and_materialize_sheets(
    uploads: DataFrame, column_types: Mapping[str, str] = STOCK_COLUMNS
) -> DataFrame:
    """Materialize ``validate_sheets`` with ``n_rows`` added, for jobs that need both accepted and rejected sheets.

    ``rows`` is retained only for accepted sheets, and ``content`` only for rejected ones.
    """
    is_accepted = col("reason").isNull()
    output_columns = {
        "n_rows": array_size("rows"),
        "rows": when(is_accepted, col("rows")),
        "content": when(~is_accepted, col("content")),
    }
    return materialize(
        validate_sheets(uploads, column_types).withColumns(output_columns)
    )


def get_accepted_rows(
    validated: DataFrame,
    keep: Sequence[str] = (),
    column_types: Mapping[str, str] = STOCK_COLUMNS,
) -> DataFrame:
    """Return the cleaned, typed rows of accepted sheets, with the ``keep`` columns and ``row_no`` first."""
    accepted = validated.filter(col("reason").isNull())
    rows = accepted.select(
        *keep, "places", posexplode("rows").alias("_index", "_cells")
    )
    cleaned = rows.select(
        *keep,
        (col("_index") + 1).cast("bigint").alias("row_no"),
        *[
            _get_clean_cell(col("_cells"), index).alias(name)
            for index, name in enumerate(column_types)
        ],
    )
    return cleaned.withColumns(
        {
            name: parse_as(col(name), cell_type)
            for name, cell_type in column_types.items()
        }
    )


def get_rejected_sheets(validated: DataFrame) -> DataFrame:
    """Return the rejected uploads unchanged, with ``reason``, ``first_bad_row`` and ``n_bad_rows``."""
    error_details = {
        "first_bad_row": get("bad_rows", 0).cast("bigint"),
        "n_bad_rows": array_size("bad_rows").cast("bigint"),
    }
    return (
        validated.filter(col("reason").isNotNull())
        .withColumns(error_details)
        .drop(*_WORKING_COLUMNS)
    )


def explode_sheet_cells(
    sheets: DataFrame, keep: Sequence[str] = ("object_id",)
) -> DataFrame:
    """Return one row per data row and header column, with the raw ``cell``. Short rows are padded with nulls."""
    rows = sheets.select(*keep, "header", posexplode("rows").alias("_index", "_cells"))
    cells = rows.select(
        *keep,
        "_index",
        posexplode(arrays_zip("header", "_cells")).alias("_place", "_pair"),
    )
    return cells.select(
        *keep,
        (col("_index") + 1).cast("bigint").alias("row_no"),
        col("_place").cast("bigint").alias("column_no"),
        col("_pair.header").alias("header"),
        col("_pair._cells").alias("cell"),
    )


def cast_stock_rows(
    raw_rows: DataFrame, column_types: Mapping[str, str] = STOCK_COLUMNS
) -> DataFrame:
    """Clean and cast a sheet that is already split into string columns. Invalid values become null."""
    cleaned = raw_rows.withColumns(
        {name: clean_cell(col(name)) for name in column_types}
    )
    return cleaned.withColumns(
        {
            name: parse_as(col(name), cell_type)
            for name, cell_type in column_types.items()
        }
    )


def _has_extra_cells(cells: Column) -> Column:
    return size(cells) > size("header")


def _get_clean_cell(cells: Column, target_index: int) -> Column:
    return clean_cell(get(cells, col("places")[target_index]))


def _bad_row_numbers(is_bad: Callable[[Column], Column]) -> Column:
    return array_compact(
        transform("rows", lambda cells, index: when(is_bad(cells), index + 1))
    )
