"""Incrementally maintained catalog tables that handle late-arriving and duplicate records."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from shelfline.functions.instants import ntz_literal
from shelfline.operators.curation import complete_products
from shelfline.operators.days import DateIndex, collect_distinct_dates, partition_by_day
from shelfline.operators.joins import join_dimension
from shelfline.operators.snapshots import (
    PRODUCT_KEY,
    RECENCY_ORDER,
    repartition_by_product,
    with_night,
)
from shelfline.plans.catalog.changes import build_nightly_catalogs
from shelfline.sources.tables import read_flat_products
from shelfline.storage.keyed import KeyedTable, by_product
from shelfline.storage.scratch import cleaned_up, materialize
from shelfline.storage.store import Store, Transaction

MEASURES = ("price", "rating_rate", "rating_count", "price_tier", "rating_label")
CATALOG_VALUES = (
    "title",
    "price",
    "category",
    "rating_rate",
    "rating_count",
    "price_tier",
    "rating_label",
)

# Records that landed before this form the initial load of the date-partitioned store; the rest refresh it.
DEFAULT_CUTOFF = datetime(2025, 3, 10)

# Each task writes one file per night. Beyond a month of nights, reducing the file count is worth an extra shuffle.
_MAX_NIGHTS_PER_TASK = 31


def _merge_products(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("last_seen", "record_id", *CATALOG_VALUES)).alias("newest")
    merged = rows.groupBy(*PRODUCT_KEY).agg(
        latest, F.min("first_seen").alias("first_seen")
    )
    return merged.select("*", "newest.*").select(rows.columns)


# The latest record is kept regardless of its batch, so merges are order-independent and idempotent.
CATALOG = KeyedTable("catalog", by_product, _merge_products)


def merge_arrivals(
    records: DataFrame, store: Store, max_batches: int | None = None
) -> int:
    """Upsert records into the catalog with one commit per landing date, and return the number of batches merged.

    A date is skipped if it was already merged and has no new records. The input is read once for all dates.
    """
    date_index = DateIndex(records, "landed_at", "record_id")
    snapshot = store.snapshot()
    batches = date_index.unfinished(snapshot.progress, days_per_batch=1)[:max_batches]
    if not batches and CATALOG.name not in snapshot.tables:
        batches = [()]
    valid_records = complete_products(records.filter(col("product_id").isNotNull()))
    seen_columns = [
        col("fetched_at").alias(name) for name in ("first_seen", "last_seen")
    ]
    pending = valid_records.filter(
        date_index.on([day for days in batches for day in days])
    )
    with cleaned_up(store.spark):
        read_batch = partition_by_day(
            pending.select(
                *PRODUCT_KEY, *CATALOG_VALUES, *seen_columns, "record_id", "landed_at"
            ),
            "landed_at",
        )
        for days in batches:
            with store.transaction() as transaction:
                CATALOG.merge(transaction, read_batch(days))
                transaction.progress.update(date_index.progress(days))
    return len(batches)


def read_catalog(store: Store) -> DataFrame:
    return CATALOG.read(store.snapshot()).drop("record_id")


def catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert daily batches to maintain one row per product. Older records never overwrite newer ones."""
    store = Store.at(spark, output, "catalog")
    merge_arrivals(read_flat_products(spark, data_dir), store)
    return read_catalog(store)


def rebuild_nights(
    records: DataFrame, store: Store, new_records: DataFrame | None = None
) -> list[date]:
    """Rebuild the ``catalogs`` partitions affected by ``new_records`` (all by default), and return their nights.

    Partitions are recomputed from ``records``, which must include ``new_records``. The stored rows are
    not sufficient because they do not show when a product's latest record was incomplete.
    """
    date_index = DateIndex(records, "fetched_at", "record_id")
    nights = (
        list(date_index.n_rows)
        if new_records is None
        else collect_distinct_dates(new_records, "fetched_at")
    )
    # Deduplication leaves the rows evenly distributed and sorted by night, ready to be written.
    catalogs = build_nightly_catalogs(
        records.filter(date_index.on(nights)), night_first=True
    )
    rows = catalogs.select(*PRODUCT_KEY, "night", *RECENCY_ORDER, *CATALOG_VALUES)
    with store.transaction() as transaction:
        transaction.replace_partitions(
            "catalogs",
            rows,
            "night",
            nights,
            rebalance=len(nights) > _MAX_NIGHTS_PER_TASK,
        )
    return nights


def late_night_rebuild(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load nightly partitions from records landed before ``cutoff``, refresh with the rest, and compare row counts."""
    records = read_flat_products(spark, data_dir)
    store = Store.at(spark, output, "dated-catalogs")
    is_new_record = col("landed_at") >= ntz_literal(cutoff)
    pull_key = ["feed_id", "night"]

    def count_stored_rows(alias: str) -> DataFrame:
        return store.read("catalogs").groupBy(*pull_key).agg(count(lit(1)).alias(alias))

    rebuild_nights(records.filter(~is_new_record), store)
    counts_before = materialize(count_stored_rows("rows_before"))
    rebuilt_nights = rebuild_nights(records, store, records.filter(is_new_record))
    return (
        with_night(records)
        .groupBy(*pull_key)
        .agg(count_distinct(when(is_new_record, col("record_id"))).alias("n_arrivals"))
        .join(counts_before, pull_key, "left")
        .join(count_stored_rows("rows_after"), pull_key, "left")
        .na.fill(0)
        .select(*pull_key, "rows_before", "rows_after", "n_arrivals")
        .withColumn("night_rewritten", col("night").isin(rebuilt_nights))
    )


def load_star_schema(records: DataFrame, store: Store) -> None:
    """Load complete nights of records into ``dim_product``, ``dim_category`` and ``fact_listing`` in one commit.

    Existing products and categories keep their surrogate keys. The fact partitions for these nights are overwritten.
    """
    with cleaned_up(store.spark), store.transaction() as transaction:
        nights = collect_distinct_dates(records, "fetched_at")
        catalogs = build_nightly_catalogs(repartition_by_product(records)).select(
            *PRODUCT_KEY, "night", *CATALOG_VALUES
        )
        listings = materialize(_with_product_keys(transaction, catalogs))
        product_updates = listings.filter("is_newest").select(
            *PRODUCT_KEY, col("night").alias("last_night"), "title", "product_key"
        )
        _upsert_dimension(
            transaction, "product", PRODUCT_KEY, product_updates, newer_by="last_night"
        )
        _upsert_dimension(
            transaction,
            "category",
            ["category"],
            listings.select("category").distinct(),
        )
        # Listings with a null feed_id do not identify a product. The remaining rows may be heavily skewed by category.
        facts = join_dimension(
            listings.filter(col("feed_id").isNotNull()),
            transaction.read("dim_category"),
            ["category"],
        )
        facts = facts.select("night", "product_key", "category_key", *MEASURES)
        transaction.replace_partitions("fact_listing", facts, "night", nights)


def _with_product_keys(transaction: Transaction, listings: DataFrame) -> DataFrame:
    """Add each product's existing or newly generated ``product_key``, and flag its latest listing as ``is_newest``.

    A product has at most one listing per night. Input already partitioned by product is not reshuffled.
    """
    product_window = Window.partitionBy(*PRODUCT_KEY)
    keyed = (
        listings.withColumn(
            "is_newest", lead("night").over(product_window.orderBy("night")).isNull()
        )
        .withColumn(
            "product_key",
            when(col("is_newest"), _generate_surrogate_key(transaction, "product")),
        )
        .withColumn("product_key", F.max("product_key").over(product_window))
    )
    if "dim_product" not in transaction.tables:
        return keyed
    existing_keys = transaction.read("dim_product").select(
        *PRODUCT_KEY, col("product_key").alias("known_key")
    )
    keyed = keyed.join(existing_keys, PRODUCT_KEY, "left")
    return keyed.withColumn("product_key", coalesce("known_key", "product_key")).drop(
        "known_key"
    )


def _generate_surrogate_key(transaction: Transaction, entity: str) -> Column:
    """Generate a key per row above the current maximum. Keys have gaps because each task numbers its own rows."""
    table_name, max_key = f"dim_{entity}", 0
    if table_name in transaction.tables:
        max_key = (
            transaction.read(table_name).agg(F.max(f"{entity}_key")).first()[0] or 0
        )
    return monotonically_increasing_id() + max_key + 1


def _upsert_dimension(
    transaction: Transaction,
    entity: str,
    natural_key: list[str],
    updates: DataFrame,
    newer_by: str | None = None,
) -> None:
    """Upsert dimension rows, preserving existing keys. New rows use their key from ``updates`` or a generated one."""
    table_name = f"dim_{entity}"
    surrogate_key = f"{entity}_key"
    new_key = (
        col(surrogate_key)
        if surrogate_key in updates.columns
        else _generate_surrogate_key(transaction, entity)
    )
    if table_name not in transaction.tables:
        transaction.replace(table_name, updates.withColumn(surrogate_key, new_key))
        return
    existing = transaction.read(table_name)
    attributes = [
        column
        for column in updates.columns
        if column not in (*natural_key, surrogate_key)
    ]
    joined = existing.select(
        *natural_key, struct(surrogate_key, *attributes).alias("old")
    ).join(
        updates.withColumn("new", struct(*natural_key, *attributes)),
        natural_key,
        "full",
    )
    old, new = col("old"), col("new")
    use_new_values = (
        old.isNull() | (new[newer_by] >= old[newer_by]) if newer_by else old.isNull()
    )
    merged = joined.select(
        *natural_key,
        *[
            when(use_new_values, new[column]).otherwise(old[column]).alias(column)
            for column in attributes
        ],
        coalesce(old[surrogate_key], new_key).alias(surrogate_key),
    )
    transaction.replace(table_name, merged)


def read_star_schema(store: Store) -> DataFrame:
    """Return the fact table joined to its dimensions."""
    snapshot = store.snapshot()
    facts = join_dimension(
        snapshot.read("fact_listing"), snapshot.read("dim_category"), ["category_key"]
    )
    return facts.join(snapshot.read("dim_product"), "product_key").select(
        *PRODUCT_KEY,
        "night",
        "product_key",
        "category_key",
        "title",
        "category",
        *MEASURES,
    )


def catalog_star_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the nightly catalogs into a star schema for BI tools, and return the facts joined to their dimensions."""
    store = Store.at(spark, output, "star")
    load_star_schema(read_flat_products(spark, data_dir), store)
    return read_star_schema(store)
