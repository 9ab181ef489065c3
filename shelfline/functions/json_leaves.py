"""Flatten JSON objects of any schema and depth into their leaves, using a single JVM expression.

Spark parses an object as a string map in source order, with nested values re-serialized as JSON. This is
lossy in two ways: strings become indistinguishable from other types, and numbers are reformatted. So strings and
numbers are first encoded as strings with a type marker: ``"a"`` as ``"'a"`` and ``1.50`` as ``"1.50'"``. A value's
first or last character then identifies its type. Nested objects are expanded level by level within their row,
which takes time proportional to their size times their depth.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    decode,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from shelfline.functions.columns import is_one_of, let
from shelfline.functions.json_scans import STRING_CONTENT
from shelfline.functions.json_values import extract_members


def extract_leaves(record: Column) -> Column:
    """Flatten a JSON object into an array of ``path``, ``kind`` and ``text`` structs. Input must be strict JSON.

    Top-level values come first, followed by those of nested objects, depth first. Arrays are not flattened.
    For duplicate paths, the last value is kept. ``text`` holds the decoded value for strings, the original
    literal for numbers, compact JSON for booleans and arrays, and null for nulls.
    """
    return extract_member_leaves(extract_members(add_type_markers(record)))


def add_type_markers(text: Column) -> Column:
    """Prefix each string and key in strict JSON with a marker, and encode each number as a string ending in one."""
    return regexp_replace(
        text, rf'"({STRING_CONTENT})"|([-0-9][-+.eE0-9]*+)', '"$2\'$1"'
    )


def remove_type_markers(text: Column) -> Column:
    """Reverse ``add_type_markers``."""
    return regexp_replace(
        text, rf"""(")'({STRING_CONTENT}")|(?:"([^']++)'")""", "$1$2$3"
    )


def marked_key(key: str) -> str:
    return f"'{key}"


def kind_of(value: Column) -> Column:
    """Return the JSON type of a value read as a string from ``add_type_markers`` output."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith("'"), "string")
        .when(value.endswith("'"), "number")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("boolean")
    )


def extract_member_leaves(
    members: Column, with_text: bool = True, skip_text_paths: Collection[str] = ()
) -> Column:
    """Extract leaves like ``extract_leaves``, from the ``extract_members`` output of type-marked JSON.

    Omitting the text of all leaves, or of those in ``skip_text_paths``, avoids the cost of decoding it.
    Until ``build_leaf`` converts it, each member has a ``key`` (its marked path) and a marked ``value``.
    """

    def merge_leaves(top_level: Column, nested: Column) -> Column:
        top_leaves = F.filter(top_level, lambda _, i: nested[i].isNull())
        # Paths can only collide when a key contains a dot. Source order then determines which value is kept.
        source_ordered = flatten(
            zip_with(
                top_level,
                nested,
                lambda member, leaves: coalesce(leaves, array(member)),
            )
        )
        deduplicated = _keep_last_per_key(concat(top_leaves, source_ordered))
        return let(
            concat(top_leaves, flatten(array_compact(nested))),
            lambda leaves: _if_keys_unique(leaves, deduplicated),
        )

    def flatten_members(top_level: Column) -> Column:
        nested = transform(
            top_level,
            lambda member: when(_is_object(member), _extract_nested_leaves(member)),
        )
        return let(nested, lambda nested_leaves: merge_leaves(top_level, nested_leaves))

    def build_leaf(member: Column) -> Column:
        path = substr(member["key"], lit(2))
        value = member["value"]
        text = _decode_leaf_text(value) if with_text else lit(None).cast("string")
        if skip_text_paths:
            text = when(
                ~is_one_of(member["key"], map(marked_key, skip_text_paths)), text
            )
        return struct(
            path.alias("path"), kind_of(value).alias("kind"), text.alias("text")
        )

    return transform(let(_deduplicate_members(members), flatten_members), build_leaf)


def _deduplicate_members(members: Column) -> Column:
    return let(
        members, lambda entries: _if_keys_unique(entries, _keep_last_per_key(entries))
    )


def _extract_nested_leaves(member: Column) -> Column:
    """Return the leaves of an object-valued member, in source order."""

    def expand_member(parent: Column) -> Column:
        def prefix_key(child: Column) -> Column:
            return child.withField(
                "key", concat(parent["key"], lit("."), substr(child["key"], lit(2)))
            )

        children = transform(
            _deduplicate_members(extract_members(parent["value"])), prefix_key
        )
        return when(_is_object(parent), children).otherwise(array(parent))

    levels = array_repeat(lit(0), _nesting_depth(member["value"]))
    return aggregate(
        levels,
        array(member),
        lambda members, _: flatten(transform(members, expand_member)),
    )


def _nesting_depth(text: Column) -> Column:
    """Return the maximum object nesting depth of a JSON object."""

    def update_depth(acc: Column, brace: Column) -> Column:
        depth = acc[0] + when(brace == "{", 1).otherwise(-1)
        return array(depth, greatest(depth, acc[1]))

    braces = split(regexp_replace(text, f'"{STRING_CONTENT}"|[^{{}}"]++', ""), "")
    return when(
        text.contains(":{"), aggregate(braces, lit([0, 0]), update_depth)[1]
    ).otherwise(1)


def _is_object(member: Column) -> Column:
    return member["value"].startswith("{")


def _if_keys_unique(members: Column, fallback: Column) -> Column:
    return when(
        size(array_distinct(members["key"])) == size(members), members
    ).otherwise(fallback)


def _keep_last_per_key(members: Column) -> Column:
    """Deduplicate members by key, keeping each key's first position and last value."""

    def add_sort_key(member: Column, position: Column) -> Column:
        return struct(
            member["key"].alias("key"), position.alias("place"), member.alias("member")
        )

    def merge_duplicates(by_key: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            return F.filter(
                by_key,
                lambda entry, i: ~entry["key"].eqNullSafe(
                    get(by_key, i + offset)["key"]
                ),
            )

        return sort_array(
            arrays_zip(
                find_boundaries(-1)["place"].alias("place"),
                find_boundaries(1)["member"].alias("member"),
            )
        )["member"]

    return let(sort_array(transform(members, add_sort_key)), merge_duplicates)


def _decode_leaf_text(value: Column) -> Column:
    return (
        when(value.startswith("'"), substr(value, lit(2)))
        .when(
            value.startswith("["), _unescape_surrogate_pairs(remove_type_markers(value))
        )
        .otherwise(substring_index(value, "'", 1))
    )


def _unescape_surrogate_pairs(text: Column) -> Column:
    """Decode the escaped surrogate pairs that Spark writes for characters above U+FFFF."""

    def decode_token(token: Column) -> Column:
        character = decode(unhex(replace(token, lit(r"\u"))), "UTF-16BE")
        return when(token.startswith(r"\uD"), character).otherwise(token)

    def unescape(escaped: Column) -> Column:
        tokens = regexp_extract_all(
            escaped, lit(r"\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]++"), 0
        )
        return when(
            escaped.contains(r"\uD"), array_join(transform(tokens, decode_token), "")
        ).otherwise(escaped)

    return let(text, unescape)
