"""Whitespace stripping, lowercasing and word tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    decode,
    is_valid_utf8,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_extract_all,
    when,
)

# The 29 characters that Python's str.strip treats as whitespace. U+200B is not included.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Well-formed UTF-8 byte sequences, as defined by the Unicode standard.
_UTF8_SEQUENCES = (
    r"[\x00-\x7F]++",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` only removes U+0020 by default."""
    return btrim(text, lit(WHITESPACE))


def strip_to_null(text: Column) -> Column:
    """Strip text and convert empty strings to null. Used to normalize codes for comparison."""
    return nullif(strip(text), lit(""))


def normalize_barcode(barcode: Column) -> Column:
    """Return the stripped barcode, or null if it is empty or an all-zero placeholder."""
    return when(ltrim(strip(barcode), lit("0")) != "", strip(barcode))


def normalize_label(text: Column) -> Column:
    """Strip and lowercase a category or tag, preserving internal spaces and punctuation."""
    return lower(strip(text))


def extract_distinct_words(text: Column) -> Column:
    """Return the distinct alphanumeric tokens in the lowercased text."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0))


def find_invalid_utf8_offset(content: Column) -> Column:
    """Return the byte offset of the first invalid UTF-8 sequence, or null if the content is valid."""
    valid_prefix = regexp_extract(
        decode(content, "ISO-8859-1"), rf"\A(?:{'|'.join(_UTF8_SEQUENCES)})*+", 0
    )
    return when(
        ~is_valid_utf8(content.cast("string")), length(valid_prefix).cast("bigint")
    )
