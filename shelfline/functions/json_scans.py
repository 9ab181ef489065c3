"""Fallback scanners that use only brackets and quotes to split JSON that Spark's parser rejects.

The parser is limited to 1,000 nesting levels and keys of 50,000 characters. These scanners have no such
limits and still run in the JVM. They compute the depth at each delimiter without a running sum, as the
delimiter's position among the opening brackets minus its position among the closing brackets.

They are written as SQL lambdas, so each takes a single JVM call to build wherever a plan uses it.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    expr,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substr,
    when,
)

# Matches the content of a JSON string, excluding the enclosing quotes.
STRING_CONTENT = r'[^"\\]*(?:\\.[^"\\]*)*+'

# Conservative parser limits. They only select between the parser and the scanners, which return the same values.
_SAFE_BRACKETS = 900
_SAFE_BYTES = 40_000
_SAFE_KEY_CHARACTERS = 10_000
MAX_PARSE_DEPTH = 24

_STRING = f'"{STRING_CONTENT}"'
_NO_LONG_KEY = rf'{_STRING}(?!\s*+:)|"(?:[^"\\]|\\.){{0,{_SAFE_KEY_CHARACTERS}}}+"'
_VALID_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_SHALLOW = reduce(
    lambda inner, _: rf'(?:[^"\[\]{{}}]++|{_NO_LONG_KEY}|[\[{{]{inner}[\]}}])*+',
    range(MAX_PARSE_DEPTH),
    "",
)

_SEPARATORS_SQL = rf"""filter(
    transform(
        split(regexp_replace(inside, r'{_STRING}|[^",:%s]++', ''), ''),
        (sign, place) -> if(sign IN (',', ':'), place, -1)
    ),
    place -> place >= 0)"""

# Separators at depth 0 are flagged with a control character that cannot appear in valid JSON.
_SPLIT_ITEMS_SQL = rf"""inside -> array_remove(split(array_join(zip_with(
    regexp_extract_all(inside, r'(?:{_STRING}|[^",:]++)*+[,:]', 0),
    arrays_zip({_SEPARATORS_SQL % r"\[{"}, {_SEPARATORS_SQL % r"\]}"}),
    (piece, places) -> if(places['0'] = places['1'], piece || chr(1), piece)
), ''), r'[,:]\x01'), '')"""

_BRACKET_SEGMENTS_SQL = rf"""text -> transform(
    regexp_extract_all(text, r'\G(?:{_STRING}|[^"\[\]{{}}]++)*+[\[\]{{}}]', 0),
    (piece, place) -> named_struct('place', place, 'piece', piece))"""

# Each segment ends in a bracket, and its depth is measured before that bracket.
_PRUNE_NESTING_SQL = f"""pieces -> array_join(sort_array(concat(
    filter(
        filter(pieces, one -> right(one.piece, 1) IN ('[', '{{')),
        (one, rank) -> 2 * rank - one.place < {MAX_PARSE_DEPTH}
    ),
    transform(
        filter(pieces, one -> right(one.piece, 1) IN (']', '}}')),
        (one, rank) -> named_struct('place', one.place, 'piece', CASE sign(one.place - 2 * rank - {MAX_PARSE_DEPTH})
            WHEN -1 THEN one.piece WHEN 0 THEN right(one.piece, 1) ELSE '' END)
    )
)).piece, '')"""


def may_exceed_parser_limits(text: Column) -> Column:
    """Flag all text that exceeds the parser's limits, with some false positives. Only large inputs are scanned."""
    size = octet_length(text)
    n_brackets = size - octet_length(replace(replace(text, lit("[")), lit("{")))
    is_large = (size > _SAFE_BRACKETS) & (
        (size > _SAFE_BYTES) | (n_brackets > _SAFE_BRACKETS)
    )
    return is_large & ~text.rlike(rf"\A{_SHALLOW}\z")


def split_json_items(text: Column) -> Column:
    """Split strict JSON into array elements or alternating object keys and values, each as minified raw JSON."""
    compact = regexp_replace(text, rf"({_STRING})|\s++", "$1")
    return _apply_sql_lambda(
        _SPLIT_ITEMS_SQL, regexp_replace(substr(compact, lit(2)), r"[\]}]\z", ",")
    )


def clear_long_keys(text: Column) -> Column:
    """Replace oversized keys in any text with empty strings, without changing whether it is strict JSON."""
    return regexp_replace(
        text,
        rf'\G([^"]*+)(?:({_NO_LONG_KEY})|("){_VALID_STRING_CONTENT}("))',
        "$1$2$3$4",
    )


def prune_to_parser_limits(text: Column) -> Column:
    """Prune strict JSON to fit the parser's limits, so that values near the root can be read.

    If the text may exceed the limits, oversized keys are emptied, as are arrays and objects at ``MAX_PARSE_DEPTH``.
    """
    pruned = _apply_sql_lambda(
        _PRUNE_NESTING_SQL,
        _apply_sql_lambda(_BRACKET_SEGMENTS_SQL, clear_long_keys(text)),
    )
    return when(may_exceed_parser_limits(text), pruned).otherwise(text)


def _apply_sql_lambda(lambda_sql: str, value: Column) -> Column:
    """Apply a SQL lambda to ``value``, evaluating ``value`` only once, as ``let`` does."""
    return call_function(
        "aggregate", array(), value, expr("(same, nothing) -> same"), expr(lambda_sql)
    )
