"""Validation and parsing of landed API responses in the JVM.

A response is valid if its status is below 400 and its body is strict JSON: an array of objects,
or an envelope, which is an object with such an array under ``products``. Those objects are its
records. A run is a single fetch of one feed, which may span many pages.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    forall,
    get,
    lit,
    ltrim,
    map_contains_key,
    map_entries,
    posexplode,
    raise_error,
    size,
    struct,
    transform,
    when,
)

from shelfline.functions.columns import let
from shelfline.functions.json_leaves import (
    kind_of,
    extract_member_leaves,
    add_type_markers,
    marked_key,
)
from shelfline.functions.json_scans import (
    may_exceed_parser_limits,
    split_json_items,
    prune_to_parser_limits,
)
from shelfline.functions.json_values import (
    JSON_WHITESPACE,
    MEMBERS_SCHEMA,
    AsType,
    allow_duplicate_keys,
    from_strict_json,
    json_field,
    json_integer,
    json_number,
    json_text,
    extract_members,
    object_schema,
    read_strict,
    text_of,
)
from shelfline.operators.frames import compute_once

RUN_KEY = ["feed_id", "started_at"]
PAGE_ORDER = ["page_no", "response_id"]
RECORD_ORDER = [*PAGE_ORDER, "record_no"]

ENVELOPE_KEY = "products"
FIRST_ERROR_STATUS = 400

# A run produces a catalog only if each of these keys appears in at least one of its records.
REQUIRED_KEYS = ("price", "category", "rating")


def parse_responses(responses: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Add ``is_good``, ``shape``, ``records``, ``n_records`` and the envelope's ``total``.

    Each record contains only the given keys, as variants.
    Invalid responses have the shape ``error`` and null records.
    """
    allow_duplicate_keys(responses.sparkSession)
    payload, is_valid, derived_columns = _response_columns(tuple(keys))
    parsed = compute_once(compute_once(responses, _payload=payload), is_good=is_valid)
    return parsed.withColumns(derived_columns).drop("_payload")


@cache
def record_texts() -> Column:
    """Return the JSON text of each record in a parsed response, preserving key order; null if invalid."""

    def nullify_on_overflow(texts: Column) -> Column:
        # Spark serializes a number that overflows a double as the string "Infinity".
        return when(~exists(texts, lambda text: text.contains('Infinity"')), texts)

    parsed = let(
        from_strict_json(_envelope(), f"{ENVELOPE_KEY} array<string>")[ENVELOPE_KEY],
        nullify_on_overflow,
    )
    return coalesce(
        when(~may_exceed_parser_limits(col("body")), parsed), _raw_records()
    )


@cache
def record_leaves(with_text: bool = True, except_for: tuple[str, ...] = ()) -> Column:
    """Apply ``extract_member_leaves`` to each record in a parsed response; null if the response is invalid."""
    return transform(
        _marked_members(),
        lambda members: extract_member_leaves(members, with_text, except_for),
    )


def shape_error(body: Column) -> Column:
    """Describe why strict JSON is not a valid response: the ``cause``, and the offending JSON type as ``found_type``."""
    key = marked_key(ENVELOPE_KEY)

    def build_error(cause: str, found_type: Column) -> Column:
        return struct(lit(cause).alias("cause"), found_type.alias("found_type"))

    def diagnose_records(records: Column) -> Column:
        non_object_types = array_remove(
            transform(from_strict_json(records, "array<string>"), kind_of), "object"
        )
        not_array_error = when(
            kind_of(records) != "array",
            build_error("products_not_array", kind_of(records)),
        )
        return not_array_error.otherwise(
            build_error("record_not_object", get(non_object_types, 0))
        )

    def diagnose_document(document: Column) -> Column:
        is_envelope = (kind_of(document) == "object") & map_contains_key(
            from_strict_json(document, MEMBERS_SCHEMA), key
        )
        records = when(
            is_envelope, from_strict_json(document, f"`{key}` string")[key]
        ).otherwise(document)
        has_records = is_envelope | (kind_of(document) == "array")
        return when(has_records, let(records, diagnose_records)).otherwise(
            build_error("wrong_shape", kind_of(document))
        )

    return let(
        let(add_type_markers(prune_to_parser_limits(body)), text_of), diagnose_document
    )


def unwrap_records(
    responses: DataFrame, keep: Sequence[str] = ("response_id",), strict: bool = False
) -> DataFrame:
    """Return one row per record, with a zero-based ``record_no`` and its JSON text in ``record``.

    Invalid responses are skipped, or fail the job if ``strict`` is set.
    """
    texts = record_texts()
    if strict:
        error_message = concat_ws(
            " ", lit("Not a list of records:"), "url", col("http_status").cast("string")
        )
        texts = coalesce(texts, raise_error(error_message))
    records = parse_responses(responses).select(
        *keep, posexplode(texts).alias("record_no", "record")
    )
    return records.withColumn("record_no", col("record_no").cast("bigint"))


def parse_products(responses: DataFrame) -> DataFrame:
    """Parse responses like ``parse_responses``, with the typed catalog fields in ``products``.

    Missing and wrongly typed values are null. Which rate applies depends on the entire run,
    so each product has both ``flat_rate`` and ``nested_rate``. Also adds ``has_flat_rate``
    and a ``has_<key>`` flag per required key, which is true if any record contains that key.
    """
    products, flags = _product_columns()
    parsed = parse_responses(responses, ("id", "title", "stock", *REQUIRED_KEYS))
    return compute_once(parsed, products=products).withColumns(flags).drop("records")


def resolve_rating_rate(product: Column, has_flat_rate: Column) -> Column:
    """Return the flat rate if any record in the run has a numeric ``rating``, otherwise the nested rate."""
    return when(has_flat_rate, product["flat_rate"]).otherwise(product["nested_rate"])


def has_required_fields(product: Column, has_flat_rate: Column) -> Column:
    return (
        product["price"].isNotNull()
        & product["category"].isNotNull()
        & resolve_rating_rate(product, has_flat_rate).isNotNull()
    )


def product_columns(product: Column, has_flat_rate: Column) -> list[Column]:
    """Map one element of ``products`` to the normalized catalog columns."""
    return [
        *[
            product[name].alias(name)
            for name in ("product_id", "title", "price", "category")
        ],
        resolve_rating_rate(product, has_flat_rate).alias("rating_rate"),
        product["rating_count"].alias("rating_count"),
    ]


def explode_products(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode parsed pages into one normalized row per record, using each page's ``has_flat_rate``."""
    records = pages.select(
        *keep, "has_flat_rate", posexplode("products").alias("record_no", "product")
    )
    return records.select(
        *keep,
        col("record_no").cast("bigint").alias("record_no"),
        *product_columns(col("product"), col("has_flat_rate")),
    )


@cache
def _response_columns(
    keys: tuple[str, ...],
) -> tuple[Column, Column, dict[str, Column]]:
    """Build the expressions for ``parse_responses``. Cached because building them takes many JVM calls."""
    records_schema = f"array<{object_schema(keys)}>"
    body = col("body")

    def parse_envelope(as_type: AsType) -> Column:
        wrapped = struct(
            as_type(records_schema).alias(ENVELOPE_KEY),
            lit(None).cast("variant").alias("total"),
        )
        return when(_is_array(body), wrapped).otherwise(
            as_type(f"struct<{ENVELOPE_KEY}: {records_schema}, total: variant>")
        )

    envelope = read_strict(
        body,
        parse_envelope,
        lambda document: _is_array(document) | _has_valid_records_array(document),
    )
    payload = when(col("http_status") < FIRST_ERROR_STATUS, envelope)
    records = col("_payload")[ENVELOPE_KEY]
    is_valid = col("is_good")
    derived_columns = {
        "shape": when(~is_valid, "error")
        .when(_is_array(body), "array")
        .otherwise("envelope"),
        "records": when(is_valid, records),
        "n_records": when(is_valid, size(records)).otherwise(0).cast("bigint"),
        "total": when(is_valid, json_integer(col("_payload")["total"])),
    }
    return (
        payload,
        records.isNotNull() & forall(records, lambda record: record.isNotNull()),
        derived_columns,
    )


@cache
def _product_columns() -> tuple[Column, dict[str, Column]]:
    def parse_product(record: Column) -> Column:
        return struct(
            json_integer(record["id"]).alias("product_id"),
            json_text(record["title"]).alias("title"),
            json_number(record["price"]).alias("price"),
            json_text(record["category"]).alias("category"),
            json_number(record["rating"]).alias("flat_rate"),
            json_number(json_field(record["rating"], "rate")).alias("nested_rate"),
            coalesce(
                json_integer(record["stock"]),
                json_integer(json_field(record["rating"], "count")),
            ).alias("rating_count"),
        )

    def any_not_null(array_column: str, field: str) -> Column:
        return coalesce(
            exists(array_column, lambda item: item[field].isNotNull()), lit(False)
        )

    flags = {f"has_{key}": any_not_null("records", key) for key in REQUIRED_KEYS}
    return transform("records", parse_product), {
        **flags,
        "has_flat_rate": any_not_null("products", "flat_rate"),
    }


def _envelope() -> Column:
    """Return the body of a valid response, wrapping a top-level array in an envelope."""
    wrapped = concat(lit(f'{{"{ENVELOPE_KEY}":'), "body", lit("}"))
    return when(col("shape") == "array", wrapped).when(
        col("shape") == "envelope", col("body")
    )


@cache
def _raw_records() -> Column:
    def get_last_records_array(items: Column) -> Column:
        arrays = F.filter(
            items,
            lambda _, index: (index % 2 == 1)
            & (text_of(get(items, index - 1)) == ENVELOPE_KEY),
        )
        return element_at(arrays, -1)

    return split_json_items(let(split_json_items(_envelope()), get_last_records_array))


@cache
def _marked_members() -> Column:
    key = marked_key(ENVELOPE_KEY)
    bulk_parsed = from_strict_json(
        add_type_markers(_envelope()), f"`{key}` array<{MEMBERS_SCHEMA}>"
    )[key]
    parsed_per_record = transform(
        _raw_records(), lambda record: extract_members(add_type_markers(record))
    )
    return when(may_exceed_parser_limits(col("body")), parsed_per_record).otherwise(
        transform(bulk_parsed, map_entries)
    )


def _has_valid_records_array(envelope: Column) -> Column:
    """Check whether the last occurrence of the envelope's ``products`` key holds an array of objects."""
    key = marked_key(ENVELOPE_KEY)
    records_json = from_strict_json(add_type_markers(envelope), f"`{key}` string")[key]
    return forall(
        from_strict_json(records_json, "array<string>"),
        lambda record: kind_of(record) == "object",
    )


def _is_array(body: Column) -> Column:
    return ltrim(body, lit(JSON_WHITESPACE)).startswith("[")
