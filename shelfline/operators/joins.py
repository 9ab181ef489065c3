"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from shelfline.functions.columns import exact_column
from shelfline.operators.frames import write_with_metrics
from shelfline.storage.scratch import materialize

_SLOT_BYTES = 8
_BITMAP_WORDS = 1 << 20

_SALT, _SALTS, _ROWS = "_salt", "_salts", "_rows"


def join_dimension(
    facts: DataFrame, dimension: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    return Dimension(dimension, join_keys).join_to(facts, how)


class Dimension:
    """A materialised dimension table with few rows per key, whose size determines the join strategy.

    It is broadcast only if its uncompressed size is within the session's broadcast threshold.
    Otherwise hot keys are salted across several tasks. Adaptive query execution does not help
    here: it skips skew join optimisation when one side is the output of an aggregation.
    """

    def __init__(self, rows: DataFrame, join_keys: Sequence[str]):
        self.keys = list(join_keys)
        self.rows, metrics = write_with_metrics(
            rows, materialize, bytes=_estimate_bytes(struct("*"), rows.schema)
        )
        self.n_rows = metrics["rows"]
        broadcast_threshold = (
            rows.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        self.is_small = metrics["bytes"] <= broadcast_threshold

    def join_to(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        if self.is_small:
            return facts.join(broadcast(self.rows), self.keys, how)
        return salted_join(facts, self.rows, self.keys, how)


def salted_join(
    facts: DataFrame, dimension: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the facts of each hot key and replicates its dimension rows per salt.

    The salt hashes a fact's integer columns, which usually include an id, and its partition id,
    which separates exact duplicates. Unlike a random salt, it is deterministic across retries.
    """
    hot_keys = broadcast(_find_hot_keys(facts, join_keys))
    n_salts = coalesce(_SALTS, lit(1))
    integer_columns = [
        exact_column(field.name)
        for field in facts.schema
        if isinstance(field.dataType, IntegralType)
    ]
    salt = pmod(F.hash(spark_partition_id(), *integer_columns), n_salts)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            hot_keys, struct(*join_keys).eqNullSafe(col("_hot_key")), "left"
        ).drop("_hot_key")

    salted_facts = with_salt_count(facts).withColumn(_SALT, salt).drop(_SALTS)
    replicated_dim = (
        with_salt_count(dimension)
        .withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
        .drop(_SALTS)
    )
    return salted_facts.join(replicated_dim, [*join_keys, _SALT], how).drop(_SALT)


def prefilter_by_bitmap(
    facts: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Drop nearly all facts whose join key is not in ``lookup_df``, without shuffling the facts.

    Broadcasts a bitmap of key hashes whose size is bounded regardless of the number of keys.
    False positives are possible, so an exact join must follow.
    """
    bit_index = pmod(xxhash64(*join_keys), lit(_BITMAP_WORDS * 64))
    word_index = shiftright(bit_index, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return facts.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        "semi",
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as a fixed-width slot plus any variable-length data."""
    if isinstance(data_type, StructType):
        data_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(0),
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        data_bytes = _estimate_bytes(map_entries(value), ArrayType(entry_type))
    elif isinstance(data_type, ArrayType):
        data_bytes = aggregate(
            value,
            lit(0),
            lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        data_bytes = octet_length(value)
    else:
        return lit(_SLOT_BYTES)
    return coalesce(data_bytes, lit(0)) + _SLOT_BYTES


def _find_hot_keys(facts: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the keys with more rows than half an average partition, and the salt count for each.

    The number of hot keys is always less than twice the number of shuffle partitions.
    """
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = materialize(facts.groupBy(*join_keys).agg(count(lit(1)).alias(_ROWS)))
    total_rows = key_counts.agg(F.sum(_ROWS)).first()[0] or 1
    n_salts = ceil(col(_ROWS) / total_rows * 2 * n_partitions).cast("int")
    return key_counts.select(
        struct(*join_keys).alias("_hot_key"), n_salts.alias(_SALTS)
    ).filter(col(_SALTS) > 1)
