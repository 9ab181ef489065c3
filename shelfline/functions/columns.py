"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    concat_ws,
    from_json,
    greatest,
    isnan,
    lit,
    nullif,
    size,
    when,
)


def exact_column(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal. Avoids ``lit``, which makes several JVM calls per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def is_one_of(text: Column, values: Iterable[str]) -> Column:
    """Test membership like ``isin``, using a constant number of JVM calls to build the expression."""
    return array_contains(string_array_literal(values), text)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it.

    Aggregating an empty array passes the initial value through, whereas ``transform`` would copy the whole result.
    """
    return aggregate(array(), value, lambda acc, _: acc, body)


def drop_first(items: Column) -> Column:
    """Return the array without its first element."""
    return F.slice(items, 2, greatest(size(items), lit(0)))


def nan_to_null(number: Column) -> Column:
    return when(~isnan(number), number)


def is_finite(number: Column) -> Column:
    """Return false for NaN (which Spark sorts above infinity) and both infinities, and null for null input."""
    return F.abs(number) < float("inf")


def join_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or null if none is true."""
    joined_names = concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
    return nullif(joined_names, lit(""))
