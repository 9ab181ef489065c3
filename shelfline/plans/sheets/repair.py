"""Recover rows from sheets that the load rejects as malformed CSV.

Repairs are heuristic, so each row records which were applied, and no text is discarded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    forall,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    struct,
    transform,
    trim,
    when,
)

from shelfline.functions.cells import (
    clean_cell,
    is_type_mismatch,
    parse_as,
    nullify_missing,
)
from shelfline.functions.columns import (
    drop_first,
    is_one_of,
    let,
    join_matching_names,
    string_array_literal,
)
from shelfline.functions.csv_text import (
    ends_inside_quotes,
    has_valid_quoting,
    join_cells,
    split_cells,
    split_lines,
    split_records,
    strip_bom,
    split_raw_cells,
)
from shelfline.functions.headers import header_to_column_names, normalize_name_array
from shelfline.operators.frames import compute_once
from shelfline.sources.sheets import STOCK_COLUMNS, parse_sheets
from shelfline.sources.tables import read_uploads

# In order of preference, used to break ties during separator detection.
SEPARATORS = (",", ";", "\t", "|")

# Columns whose values may contain an unquoted separator.
FREE_TEXT_COLUMNS = ("item_name", "notes")

_TYPED_COLUMNS = {
    name: cell_type
    for name, cell_type in STOCK_COLUMNS.items()
    if cell_type != "string"
}


def malformed_csv_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repaired rows from sheets with a non-comma separator, an unclosed quote or a row with extra cells."""
    return repair_sheets(read_uploads(spark, data_dir))


def repair_sheets(objects: DataFrame) -> DataFrame:
    """Apply ``repair_rows`` to the malformed sheets. Requires no shuffle."""
    sheets = with_separator(parse_sheets(objects))
    malformed = sheets.filter(col("fault").isNotNull() | (col("separator") != ","))
    return repair_rows(
        malformed.withColumn("renames", lit(None).cast("map<bigint, string>"))
    )


def repair_rows(sheets: DataFrame) -> DataFrame:
    """Return one typed row per data row, using each sheet's ``separator`` and ``renames`` (keyed by column number).

    ``repairs`` lists the repairs applied, and is null for a row that needed none.
    ``rejected_for`` lists the columns that still have a type mismatch. ``left_over`` is a CSV record
    of those invalid values and any values not mapped to a column.
    """
    rows = _realign_rows(
        _split_rows(sheets.select("object_id", "content", "separator", "renames"))
    )
    cells = col("cells")
    cleaned = rows.withColumns(
        {name: clean_cell(_get_cell_by_name(cells, name)) for name in STOCK_COLUMNS}
    )
    cleaned = cleaned.withColumn(
        "unit_price", _normalize_decimal_separator(col("unit_price"))
    )
    type_mismatches = {
        name: is_type_mismatch(col(name), cell_type)
        for name, cell_type in _TYPED_COLUMNS.items()
    }
    unmapped_cells = F.filter(
        cells,
        lambda _, index: ~is_one_of(get("names", index), STOCK_COLUMNS).eqNullSafe(
            True
        ),
    )
    invalid_values = array(
        *[when(is_mismatch, col(name)) for name, is_mismatch in type_mismatches.items()]
    )
    rescued_values = F.filter(
        concat(invalid_values, unmapped_cells),
        lambda cell: nullify_missing(cell).isNotNull(),
    )
    repairs = concat_ws(
        ",",
        when(col("separator") != ",", "separator"),
        when(col("renames").isNotNull(), "mapped_header"),
        when(col("was_open"), "closed_quote"),
        "realignment",
        when(
            col("unit_price") != clean_cell(_get_cell_by_name(cells, "unit_price")),
            "decimal_comma",
        ),
    )
    return cleaned.select(
        "object_id",
        "row_no",
        nullif(repairs, lit("")).alias("repairs"),
        *[
            parse_as(col(name), cell_type).alias(name)
            for name, cell_type in STOCK_COLUMNS.items()
        ],
        join_matching_names(type_mismatches).alias("rejected_for"),
        let(
            rescued_values, lambda values: when(size(values) > 0, join_cells(values))
        ).alias("left_over"),
    )


def with_separator(sheets: DataFrame) -> DataFrame:
    """Filter to parsed sheets with a header and add the ``separator`` that yields the most stock columns in it."""
    first_line = regexp_extract(
        strip_bom(col("content")), r"\A[ \t\r\n]*+([^\r\n]*+)", 1
    )

    def score_separator(separator: Column, rank: Column) -> Column:
        names = normalize_name_array(
            split_cells(_swap_separator_and_comma(col("first_line"), separator))
        )
        n_known = size(array_intersect(names, string_array_literal(STOCK_COLUMNS)))
        return struct(n_known, size(names) > 1, -rank, separator.alias("separator"))

    sheets_with_header = compute_once(
        sheets.filter(col("header").isNotNull()), first_line=first_line
    )
    best_candidate = array_max(
        transform(string_array_literal(SEPARATORS), score_separator)
    )
    return compute_once(sheets_with_header, separator=best_candidate["separator"]).drop(
        "first_line"
    )


def _split_rows(sheets: DataFrame) -> DataFrame:
    """Split sheets into rows of ``cells``.

    An unclosed quote consumes the following lines, up to the next quote or the end of the file. A record is therefore
    split into lines if its quoting is invalid, or if its cell count differs from the header's while an inner line's matches.
    """
    separator = col("separator")

    def parse_record(record: Column) -> Column:
        return transform(
            split_cells(record), lambda cell: _swap_separator_and_comma(cell, separator)
        )

    def matches_header_width(record: Column) -> Column:
        return size(split_raw_cells(record)) == col("width")

    def split_if_malformed(record: Column) -> Column:
        lines = split_lines(record)
        inner_lines = drop_first(reverse(drop_first(lines)))
        has_embedded_row = ~matches_header_width(record) & exists(
            inner_lines, matches_header_width
        )
        return when(~has_valid_quoting(record) | has_embedded_row, lines).otherwise(
            array(record)
        )

    parsed = compute_once(
        sheets,
        records=split_records(
            _swap_separator_and_comma(strip_bom(col("content")), separator)
        ),
    )
    parsed = compute_once(parsed, width=size(split_cells(get("records", 0))))
    parsed = compute_once(
        parsed, lines=flatten(transform("records", split_if_malformed))
    )
    source_names = header_to_column_names(parse_record(get("lines", 0)))
    with_names = compute_once(
        parsed,
        names=transform(
            source_names, lambda name, index: coalesce(col("renames")[index], name)
        ),
    )
    data_rows = posexplode(drop_first(col("lines"))).alias("index", "record")
    return compute_once(
        with_names.select("object_id", "separator", "renames", "names", data_rows),
        row_no=(col("index") + 1).cast("bigint"),
        was_open=ends_inside_quotes(col("record")),
        cells=parse_record(col("record")),
    )


def _realign_rows(rows: DataFrame) -> DataFrame:
    """Realign rows that have extra cells, using the best-ranked candidate with no type mismatches.

    In order of preference: drop empty trailing cells, merge a split price or text that was split before
    a space, drop non-empty trailing cells, and finally merge text that was split anywhere.
    """
    cells, width = col("cells"), size("names")
    n_extra = size(cells) - width

    def build_candidate(
        rank: Column, realignment: Column | str, candidate_cells: Column
    ) -> Column:
        return struct(
            rank.alias("rank"),
            lit(realignment).alias("realignment"),
            candidate_cells.alias("cells"),
        )

    def build_merge_candidate(name: Column, index: Column) -> Column:
        fragments = F.slice(cells, index + 1, n_extra + 1)
        text = clean_cell(array_join(fragments, ","))
        is_price = (
            (name == "unit_price")
            & (col("separator") == ",")
            & (_normalize_decimal_separator(text) != text)
        )
        is_split_before_space = forall(
            drop_first(fragments), lambda fragment: fragment.startswith(" ")
        )
        rank = when(is_price, 1).when(
            name.isin(*FREE_TEXT_COLUMNS), when(is_split_before_space, 1).otherwise(3)
        )
        merged_cell = call_function("array_join", fragments, col("separator"))
        candidate_cells = concat(
            F.slice(cells, 1, index),
            array(merged_cell),
            F.slice(cells, index + n_extra + 2, width),
        )
        return build_candidate(rank, "joined_cells", candidate_cells)

    def is_valid_candidate(candidate: Column) -> Column:
        is_valid = candidate["rank"].isNotNull()
        for name, cell_type in _TYPED_COLUMNS.items():
            text = clean_cell(_get_cell_by_name(candidate["cells"], name))
            is_valid &= ~is_type_mismatch(
                _normalize_decimal_separator(text) if cell_type == "double" else text,
                cell_type,
            )
        return is_valid

    is_padding = forall(
        F.slice(cells, width + 1, n_extra), lambda cell: trim(cell) == ""
    )
    default_candidate = build_candidate(
        when(is_padding, 0).otherwise(2), "cut_surplus", cells
    )
    candidates = F.filter(
        array_append(transform("names", build_merge_candidate), default_candidate),
        is_valid_candidate,
    )
    with_best_candidate = compute_once(
        rows, best=when(n_extra > 0, coalesce(array_min(candidates), default_candidate))
    )
    return with_best_candidate.withColumns(
        {
            "cells": coalesce("best.cells", "cells"),
            "realignment": col("best.realignment"),
        }
    )


def _get_cell_by_name(cells: Column, name: str) -> Column:
    return get(cells, array_position("names", name).cast("int") - 1)


def _swap_separator_and_comma(text: Column, separator: Column) -> Column:
    """Swap commas and separators so the text parses as standard CSV. A second swap restores a cell's original text."""
    comma = lit(",")
    return call_function(
        "translate", text, concat(comma, separator), concat(separator, comma)
    )


def _normalize_decimal_separator(text: Column) -> Column:
    """Convert ``12,50`` to ``12.50``. A comma followed by three digits may be a thousands separator and is left unchanged."""
    return regexp_replace(text, r"\A([+-]?[0-9]+),([0-9]{1,2})\z", "$1.$2")
