"""Shared DataFrame helpers for schema handling and query plan tuning."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, raise_error, struct, when
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from shelfline.functions.columns import exact_column

T = TypeVar("T")


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once per row.

    Catalyst inlines an aliased expression into the filters and lambdas that use it, which would
    parse a document repeatedly. A single-row generator acts as an optimisation barrier.
    """
    computed = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(computed)))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores, for rows that take far longer to parse than to read.

    A scan that already has enough partitions is returned unchanged, so large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism / 2
        else df
    )


def set_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Replace the named column in place, or append it if missing. Unlike ``withColumn``,
    name matching is case-sensitive."""
    columns = [
        value.alias(name) if col_name == name else exact_column(col_name)
        for col_name in df.columns
    ]
    return (
        df.select(*columns)
        if name in df.columns
        else df.select(*columns, value.alias(name))
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to ``schema`` by name. Missing columns become null and unknown ones raise ``ValueError``.

    A value that does not fit the target type fails the job instead of being truncated or set to null.
    """
    source_fields = {field.name: field for field in df.schema}
    unknown_columns = [name for name in source_fields if name not in schema.names]
    if unknown_columns:
        raise ValueError(f"The table has no column named {', '.join(unknown_columns)}")
    return df.select(
        *[
            _cast_or_raise(source_fields.get(field.name), field).alias(field.name)
            for field in schema
        ]
    )


def _cast_or_raise(source: StructField | None, target: StructField) -> Column:
    if source is None:
        return lit(None).cast(target.dataType)
    value = exact_column(source.name)
    if source.dataType.simpleString() == target.dataType.simpleString():
        return value
    cast_value = value.try_cast(target.dataType)
    is_valid_cast = value.isNull() | cast_value.isNotNull()
    if isinstance(source.dataType, FractionalType) and isinstance(
        target.dataType, IntegralType
    ):
        is_valid_cast = cast_value.eqNullSafe(value)
    error_message = (
        f"A value in column {target.name} is not a {target.dataType.simpleString()}"
    )
    return when(is_valid_cast, cast_value).otherwise(raise_error(error_message))


def merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Return ``schema`` extended with the fields that appear only in ``other``."""
    existing_names = set(schema.names)
    return StructType(
        [*schema, *[field for field in other if field.name not in existing_names]]
    )


def write_with_metrics(
    df: DataFrame, write_fn: Callable[[DataFrame], T], **metrics: Column
) -> tuple[T, dict[str, int]]:
    """Run ``write_fn(df)`` and sum each of ``metrics`` in the same pass. The ``rows`` metric is the row count.

    ``write_fn`` must not shuffle: retried tasks are counted exactly once only in a job's final stage.
    """
    observation = Observation()
    sum_exprs = [F.sum(value).alias(name) for name, value in metrics.items()]
    result = write_fn(df.observe(observation, count(lit(1)).alias("rows"), *sum_exprs))
    observed = observation.get
    return result, {name: observed[name] or 0 for name in ("rows", *metrics)}


def write_with_counts(
    df: DataFrame, write_fn: Callable[[DataFrame], T], **conditions: Column
) -> tuple[T, dict[str, int]]:
    """Run ``write_fn(df)``, counting total ``rows`` and the rows matching each condition in the same pass."""
    return write_with_metrics(
        df,
        write_fn,
        **{name: condition.cast("int") for name, condition in conditions.items()},
    )
