"""Schema-agnostic cleaning transforms. Every row-level step is a projection or a filter and needs no shuffle."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    isnan,
    lit,
    regexp_replace,
    row_number,
    sequence,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from shelfline.functions.columns import exact_column
from shelfline.functions.headers import deduplicate_names, normalize_name
from shelfline.functions.instants import INGESTION_TIMESTAMP_COLUMN, format_timestamp
from shelfline.functions.text import strip
from shelfline.operators.frames import set_column


def normalize_names(df: DataFrame) -> DataFrame:
    """Normalize column names to unique, lowercase names of letters, digits and underscores."""
    return df.toDF(*deduplicate_names([normalize_name(name) for name in df.columns]))


def deduplicate_column_names(df: DataFrame, order_by: str) -> DataFrame:
    """Distributed ``deduplicate_names`` over ``column_name``, ordered by ``order_by``, for inputs too large to collect."""
    name, base = col("column_name"), col("base")
    ranked = df.withColumn(
        "repeat", row_number().over(Window.partitionBy(name).orderBy(order_by)) - 1
    )
    # A name needs at most one candidate suffix per name that matches it, either exactly or with a numeric suffix.
    base_names = df.select(
        explode(array(name, regexp_replace(name, r"_[0-9]+\z", ""))).alias("base")
    )
    suffixes = (
        base_names.groupBy(base)
        .count()
        .select(base, explode(sequence(lit(1), "count")).alias("suffix"))
    )
    unused_names = suffixes.withColumn(
        "column_name", concat_ws("_", base, "suffix")
    ).join(df, "column_name", "anti")
    suffix_rank = row_number().over(Window.partitionBy(base).orderBy("suffix"))
    replacements = unused_names.select(
        base.alias("column_name"), suffix_rank.alias("repeat"), name.alias("free_name")
    )
    joined = ranked.join(replacements, ["column_name", "repeat"], "left")
    return joined.withColumn("column_name", coalesce("free_name", name)).select(
        df.columns
    )


def strip_strings(df: DataFrame, null_text: str | None = None) -> DataFrame:
    """Strip whitespace from every string column. Nulls are preserved, or replaced with ``null_text`` if given."""

    def strip_column(field: StructField) -> Column:
        value = exact_column(field.name)
        if not isinstance(field.dataType, StringType):
            return value
        return (
            strip(value)
            if null_text is None
            else coalesce(strip(value), lit(null_text))
        )

    return df.select(*[strip_column(field).alias(field.name) for field in df.schema])


def stamp(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Set ``ingestion_timestamp`` on all rows to ``at``, which defaults to the current time.

    The timestamp is a literal, so it stays the same across actions and task retries.
    """
    return set_column(df, INGESTION_TIMESTAMP_COLUMN, lit(format_timestamp(at)))


def drop_columns_if_present(
    df: DataFrame, names: Collection[str], include_nested: bool = False
) -> DataFrame:
    """Drop columns by exact name. With ``include_nested``, also drop their flattened ``name.*`` columns."""
    prefixes = tuple(f"{name}." for name in names) if include_nested else ()
    remaining_columns = [
        name
        for name in df.columns
        if name not in names and not name.startswith(prefixes)
    ]
    return df.select(*[exact_column(name) for name in remaining_columns])


def has_value(df: DataFrame, name: str) -> Column:
    """Check that a column is neither null nor NaN. Empty strings, zero and negative numbers count as values."""
    value = exact_column(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return value.isNotNull() & ~isnan(value)
    return value.isNotNull()


def has_values(df: DataFrame, names: Collection[str]) -> Column:
    """Check that a row has a value in each of the given columns, ignoring columns that are not in the schema."""
    condition = lit(True)
    for name in names:
        if name in df.columns:
            condition &= has_value(df, name)
    return condition


def drop_incomplete_rows(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Keep the rows that pass ``has_values``. The null checks are pushed down to the file scan."""
    return df.filter(has_values(df, names))


def clean_table(
    df: DataFrame,
    at: datetime | None = None,
    null_text: str | None = None,
    passthrough_empty: bool = True,
) -> DataFrame:
    """Normalize column names, strip strings and add the ingestion timestamp. No rows are dropped or merged.

    A DataFrame with no rows or no columns is returned unchanged, unless ``passthrough_empty`` is False.
    The emptiness check reads one row.
    """
    if passthrough_empty and (not df.columns or df.isEmpty()):
        return df
    return (
        df.transform(normalize_names)
        .transform(strip_strings, null_text)
        .transform(stamp, at)
    )
