"""Strict JSON parsing and typed accessors for ``variant`` values.

Reading a field as a variant preserves its JSON type, so the string "12" is never treated as a number.

There is no limit on nesting depth or on the length of documents, keys, strings and numbers. Input that
exceeds the limits of Spark's parser falls back to ``json_scans``.
"""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    map_entries,
    octet_length,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from shelfline.functions.columns import let
from shelfline.functions.json_scans import (
    may_exceed_parser_limits,
    split_json_items,
    prune_to_parser_limits,
    clear_long_keys,
)

# A variant is limited to 128 MiB and can be several times larger than its source text.
MAX_VARIANT_TEXT_BYTES = 16 << 20

JSON_WHITESPACE = " \t\r\n"
MEMBERS_SCHEMA = "map<string, string>"

# Randomly generated so that it cannot collide with input data.
_END_SENTINEL = uuid.uuid4().hex
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

# A callback that returns the document parsed with the given schema.
AsType = Callable[[str], Column]


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make variant parsing also keep the last value of a duplicate key instead of rejecting the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def object_schema(keys: Iterable[str]) -> str:
    """Build a struct schema with one variant field per key. A field is null only when its key is missing."""
    return "struct<" + ", ".join(f"`{key}`: variant" for key in keys) + ">"


def from_strict_json(text: Column, schema: StructType | str) -> Column:
    """Call ``from_json`` with strict syntax and no length limits. Content after the first value is still ignored."""
    return from_json(text, schema, _STRICT_OPTIONS)


def parse_strict(text: Column, schema: str) -> Column:
    """Parse the document with ``schema``, returning null unless the entire text is strict JSON."""
    return read_strict(text, lambda as_type: as_type(schema))


def read_strict(
    text: Column,
    extract: Callable[[AsType], Column],
    validate: Callable[[Column], Column] | None = None,
) -> Column:
    """Apply ``extract``, which can request the document as any type. Return null unless the text is strict JSON.

    Values that do not match their schema are null. Documents that do not fit in a variant use the streaming
    parser, which builds only the variants in the schema. That parser keeps an array or struct even if a duplicate
    key follows with a different type, so its result is only used if the document passes ``validate``, when given.
    Use the variants only for typed values near the root, as they may be built from ``prune_to_parser_limits`` output.
    """

    def parse_streaming(document: Column) -> Column:
        wrapped = concat(lit('{"value":'), document, lit("}"))
        value = extract(
            lambda schema: from_strict_json(wrapped, f"value {schema}")["value"]
        )
        return when(validate(document), value) if validate else value

    def extract_with_fallback(wrapper: Column) -> Column:
        is_complete = try_variant_get(wrapper, "$[1]", "string") == _END_SENTINEL
        variant_result = when(
            is_complete,
            extract(lambda schema: try_variant_get(wrapper, "$[0]", schema)),
        )
        return variant_result.when(
            is_json(text), let(prune_to_parser_limits(text), parse_streaming)
        )

    return let(
        when(
            octet_length(text) <= MAX_VARIANT_TEXT_BYTES,
            try_parse_json(_wrap_with_sentinel(text)),
        ),
        extract_with_fallback,
    )


def is_json(text: Column) -> Column:
    """Check whether the entire text is strict JSON, regardless of its size."""
    is_parsed = get(
        from_strict_json(_wrap_with_sentinel(text), "array<string>"), 1
    ).eqNullSafe(_END_SENTINEL)
    return is_parsed | let(clear_long_keys(text), _is_valid_when_skipped)


def extract_members(text: Column) -> Column:
    """Return each ``key`` and ``value`` of a strict JSON object in source order, decoded as in ``text_of``."""

    def pair_items(items: Column) -> Column:
        keys = F.filter(items, lambda _, i: i % 2 == 0)
        return transform(
            keys,
            lambda key, i: struct(key.alias("key"), items[2 * i + 1].alias("value")),
        )

    scanned = let(transform(split_json_items(text), text_of), pair_items)
    return when(may_exceed_parser_limits(text), scanned).otherwise(
        map_entries(from_strict_json(text, MEMBERS_SCHEMA))
    )


def text_of(item: Column) -> Column:
    """Decode an item from ``split_json_items``: strings are unescaped, nulls become null and the rest stays JSON."""
    parsed = from_strict_json(concat(lit("["), item, lit("]")), "array<string>")
    return coalesce(parsed, array(item))[0]


def array_length(text: Column) -> Column:
    """Return the length of a JSON array, scanning it only if it exceeds the limits of Spark's faster built-in."""
    return coalesce(json_array_length(text), array_size(split_json_items(text)))


def _is_valid_when_skipped(text: Column) -> Column:
    """Validate text as a skipped field, which the parser checks at any depth.

    Only a single JSON value is valid both after a key and inside an array.
    """

    def parses_between(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit(f'{{"skipped":{prefix}'),
            text,
            lit(f'{suffix},"{_END_SENTINEL}":true}}'),
        )
        parsed = from_json(
            wrapped,
            f"`{_END_SENTINEL}` boolean",
            {**_STRICT_OPTIONS, "maxNestingDepth": str(2**31 - 1)},
        )
        return parsed[_END_SENTINEL].eqNullSafe(True)

    return parses_between("", "") & parses_between("[", "]")


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap text in an array ending in a sentinel to detect trailing content, which Spark's parsers would ignore."""
    return concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))


def json_field(value: Column, key: str) -> Column:
    """Return an object's field, or null if the key is missing or the value is not an object."""
    return try_variant_get(value, f"$.{key}", "variant")


def json_text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return a number as a bigint if it has no fraction or exponent and fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def json_number(value: Column) -> Column:
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.cast("double"))
