"""Parse sheet cells and infer their types: missing, integer, number, boolean or string."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import when

from shelfline.functions.columns import is_one_of
from shelfline.functions.text import strip

# Tokens treated as missing values. Matched case-sensitively against the whole cell, before stripping.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts are too lenient for ingestion ("1d" casts to double, "yes" to boolean), so a
# stripped cell must match its type's pattern first.
_TYPE_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]++\z",
    "double": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    "boolean": r"\A(?i:true|false)\z",
}
CELL_TYPES = (*_TYPE_PATTERNS, "string")

# One bit flag per value type, so a bitwise OR aggregates the types present in a column.
_INTEGER = 1
_HUGE_INTEGER = 2
_DECIMAL = 4
_BOOLEAN = 8
_TEXT = 16


def nullify_missing(
    cell: Column, missing_tokens: Collection[str] = MISSING_TOKENS
) -> Column:
    """Replace missing-value tokens with null, leaving other cells unchanged."""
    return when(~is_one_of(cell, missing_tokens), cell)


def clean_cell(cell: Column) -> Column:
    """Return null for a missing-value token, otherwise the stripped text."""
    return strip(nullify_missing(cell))


def parse_as(text: Column, cell_type: str) -> Column:
    """Cast stripped text to one of ``CELL_TYPES``, returning null if it is invalid for that type."""
    if cell_type == "string":
        return text
    return when(text.rlike(_TYPE_PATTERNS[cell_type]), text.try_cast(cell_type))


def is_type_mismatch(text: Column, cell_type: str) -> Column:
    """Check whether stripped text is non-null but cannot be parsed as ``cell_type``."""
    return text.isNotNull() & parse_as(text, cell_type).isNull()


def value_type_flag(text: Column) -> Column:
    """Return the bit flag for the inferred type of stripped text, or null for null input."""
    integer_flag = when(text.try_cast("bigint").isNull(), _HUGE_INTEGER).otherwise(
        _INTEGER
    )
    return (
        when(text.rlike(_TYPE_PATTERNS["bigint"]), integer_flag)
        .when(text.rlike(_TYPE_PATTERNS["double"]), _DECIMAL)
        .when(text.rlike(_TYPE_PATTERNS["boolean"]), _BOOLEAN)
        .when(text.isNotNull(), _TEXT)
    )


def inferred_type(type_flags: Column) -> Column:
    """Infer a column's type from the ``bit_or`` of its cells' ``value_type_flag``.

    Nulls do not affect the type, and an all-null column is double. Integers that overflow
    64 bits stay strings, as they are usually codes that a double would corrupt.
    """

    def has_only(allowed_flags: int) -> Column:
        return type_flags.bitwiseOR(allowed_flags) == allowed_flags

    return (
        when(type_flags.isNull(), "double")
        .when(has_only(_INTEGER), "bigint")
        .when(has_only(_INTEGER | _HUGE_INTEGER), "string")
        .when(has_only(_INTEGER | _HUGE_INTEGER | _DECIMAL), "double")
        .when(has_only(_BOOLEAN), "boolean")
        .otherwise("string")
    )
