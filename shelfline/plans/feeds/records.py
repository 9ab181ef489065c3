"""Load all feed records into one typed table, for queries that the curated catalogs cannot answer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    split,
    transform,
)

from shelfline.functions.columns import exact_column, string_array_literal
from shelfline.functions.headers import normal_name_of
from shelfline.functions.instants import INGESTION_TIMESTAMP_COLUMN
from shelfline.functions.text import strip
from shelfline.operators.cleaning import stamp, deduplicate_column_names
from shelfline.operators.joins import join_dimension
from shelfline.operators.nested import field_columns, leaf_fields
from shelfline.plans.runs import DEFAULT_INGESTION_TIME
from shelfline.sinks.column_families import WideTable
from shelfline.sources.responses import (
    PAGE_ORDER,
    RECORD_ORDER,
    RUN_KEY,
    parse_responses,
    record_leaves,
)
from shelfline.sources.tables import read_responses
from shelfline.storage.scratch import cleaned_up, materialize
from shelfline.storage.store import Store

RECORDS = WideTable("records", ["response_id", "record_no"])

# Metadata columns that precede the field columns in every record.
_RESERVED_COLUMNS = [*RUN_KEY, *RECORD_ORDER, INGESTION_TIMESTAMP_COLUMN]


def load_records(
    responses: DataFrame, store: Store, ingestion_time: datetime | None = None
) -> None:
    """Overwrite ``RECORDS`` with all records from valid responses: flattened, typed, cleaned and timestamped.

    Every field gets a column, with no limit on their number. ``fields`` maps each column to its path and value type.
    """
    with cleaned_up(store.spark), store.transaction() as transaction:
        exploded_records = posexplode(record_leaves()).alias("record_no", "leaves")
        records = parse_responses(responses).select(
            *RUN_KEY, *PAGE_ORDER, exploded_records
        )
        records = materialize(
            records.withColumn("record_no", col("record_no").cast("bigint"))
        )
        transaction.replace(
            "fields",
            _with_clean_names(field_columns(records, [*RUN_KEY, *RECORD_ORDER])),
        )
        cells = {
            "fields": leaf_fields(col("leaves")),
            "values": transform("leaves.text", strip),
        }
        RECORDS.drop(transaction)
        RECORDS.append(
            transaction,
            stamp(records.withColumns(cells).drop("leaves"), ingestion_time),
            transaction.read("fields"),
        )


def build_records_report(store: Store) -> DataFrame:
    """Build a report in the ``build_column_report`` format that covers all of the table's column families."""
    snapshot = store.snapshot()
    reserved_report = build_column_report(
        snapshot.read(RECORDS.name).select(*_RESERVED_COLUMNS)
    )
    fields = RECORDS.columns(snapshot).join(
        snapshot.read("fields").drop("column_type"), "column_name"
    )
    return reserved_report.union(
        fields.withColumn("position", col("position") + len(_RESERVED_COLUMNS)).select(
            reserved_report.columns
        )
    )


def read_stored_values(store: Store) -> DataFrame:
    """Return the table's ``cells``, each with its field ``path`` in the source record."""
    snapshot = store.snapshot()
    paths = snapshot.read("fields").select(
        "column_name", split("field", ":", 2)[1].alias("path")
    )
    return join_dimension(RECORDS.cells(snapshot), paths, ["column_name"])


def build_column_report(df: DataFrame) -> DataFrame:
    """Report each column's 1-based position, type and non-null count. Empty input yields no rows."""
    counts = array(*[count(exact_column(name)) for name in df.columns])
    totals = df.agg(counts.alias("counts"), count(lit(1)).alias("n_rows")).filter(
        col("n_rows") > 0
    )
    return totals.select(posexplode("counts").alias("place", "n_values")).select(
        (col("place") + 1).cast("bigint").alias("position"),
        get(string_array_literal(df.columns), "place").alias("column_name"),
        get(
            string_array_literal(column_type for _, column_type in df.dtypes), "place"
        ).alias("column_type"),
        "n_values",
    )


def feed_records_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ingestion_time: datetime = DEFAULT_INGESTION_TIME,
) -> DataFrame:
    """Load all feed records into one table with a typed column per field, and return its column report."""
    store = Store.at(spark, output, "feed-records")
    load_records(read_responses(spark, data_dir), store, ingestion_time)
    return build_records_report(store)


def _with_clean_names(columns: DataFrame) -> DataFrame:
    """Normalize and deduplicate column names. Reserved names take priority because their null ``place`` sorts first."""
    reserved_names = (
        columns.sparkSession.range(1, numPartitions=1)
        .select(explode(string_array_literal(_RESERVED_COLUMNS)))
        .toDF("column_name")
    )
    normalized_name = coalesce(
        nullif(normal_name_of(col("column_name")), lit("")), lit("_")
    )
    all_columns = materialize(
        columns.withColumn("column_name", normalized_name).unionByName(
            reserved_names, allowMissingColumns=True
        )
    )
    return (
        deduplicate_column_names(all_columns, "place")
        .filter(col("field").isNotNull())
        .drop("place")
    )
