"""Parse and serialize CSV text in a column using regular expressions.

A cell that starts with a quote extends to its closing quote, and any trailing text is appended to the cell.
All other quotes, and backslashes, are literal characters. The patterns use possessive
quantifiers, so matching takes linear time and constant stack space regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    when,
)

from shelfline.functions.columns import let

BOM = "\ufeff"

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"?|(?!"))[^,\r\n]*+'
_CLOSED_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\r\n]*+'
_WELL_FORMED_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!")[^,\r\n]*+)'
_RECORD = f"{_CELL}(?:,{_CELL})*+"
_NOT_BLANK = r"(?![ \t]*+(?:[\r\n]|\z))"


def strip_bom(text: Column) -> Column:
    return when(text.startswith(BOM), substr(text, lit(2))).otherwise(text)


def is_blank(line: Column) -> Column:
    return btrim(line, lit(" \t")) == ""


def split_lines(text: Column) -> Column:
    """Split text into non-blank lines, ignoring quoting."""
    return regexp_extract_all(text, lit(rf"{_NOT_BLANK}[^\r\n]++"), 0)


def split_records(text: Column) -> Column:
    """Split text into CSV records, skipping blank lines. An unclosed quote consumes the rest of the text."""
    return regexp_extract_all(text, lit(_NOT_BLANK + _RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record that ``split_records`` would produce, or null if there is none."""
    return regexp_substr(text, lit(_NOT_BLANK + _RECORD))


def split_records_with_blanks(text: Column) -> Column:
    """Split text on unquoted line breaks, keeping blank and empty records."""
    return regexp_extract_all(concat(lit("\n"), text), lit(rf"[\r\n]({_RECORD})"), 1)


def has_line_end(text: Column) -> Column:
    """Check whether the text contains an unquoted line break."""
    return text.rlike(rf"\A(?>{_RECORD})[\r\n]")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted cell."""
    return text.contains('"') & ~text.rlike(
        rf"\A{_CLOSED_CELL}(?:[,\r\n]{_CLOSED_CELL})*+\z"
    )


def has_valid_quoting(record: Column) -> Column:
    """Check that every quoted cell in a record is closed, with no text after its closing quote."""
    return record.rlike(rf"\A{_WELL_FORMED_CELL}(?:,{_WELL_FORMED_CELL})*+\z")


def split_cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""
    return when(
        record.contains('"'), transform(_extract_quoted_cells(record), unquote)
    ).otherwise(split(record, ","))


def split_raw_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes.

    Unlike ``split_cells``, this avoids lambdas, which prevent Spark code generation.
    """
    return when(record.contains('"'), _extract_quoted_cells(record)).otherwise(
        split(record, ",")
    )


def _extract_quoted_cells(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)


def unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)\z'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    return when(
        cell.startswith('"'), concat(unescaped, regexp_extract(cell, pattern, 2))
    ).otherwise(cell)


def join_cells(cells: Column) -> Column:
    """Serialize a string array as one CSV record. Nulls become empty cells.

    A record that would look like a blank line is quoted so that readers do not skip it.
    """
    record = array_join(transform(cells, _quote_if_needed), ",", "")
    return let(record, lambda text: when(is_blank(text), _quote(text)).otherwise(text))


def _quote_if_needed(cell: Column) -> Column:
    return when(cell.rlike(r'[",\r\n]'), _quote(cell)).otherwise(cell)


def _quote(cell: Column) -> Column:
    return concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
