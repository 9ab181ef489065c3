"""Streaming jobs that incrementally maintain tables, handling late-arriving and duplicate records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    datediff,
    lit,
    make_dt_interval,
    struct,
    when,
)

from shelfline.functions.columns import is_finite
from shelfline.functions.instants import truncate_to_hour
from shelfline.operators.curation import is_complete, label_products
from shelfline.operators.days import collect_distinct_dates
from shelfline.operators.frames import repartition_small_scan
from shelfline.operators.joins import join_dimension
from shelfline.operators.ordered import with_running_sum, with_previous_row
from shelfline.operators.snapshots import (
    PRODUCT_KEY,
    RECENCY_ORDER,
    current_products,
    get_latest_per_key,
    with_night,
)
from shelfline.sources.responses import RUN_KEY, parse_responses
from shelfline.sources.tables import as_products
from shelfline.storage.keyed import KeyedTable, bucket_by_day, by_product
from shelfline.storage.scratch import materialize
from shelfline.storage.store import Snapshot, Store, Transaction
from shelfline.streaming.runner import (
    TriggerConfig,
    consume_stream,
    read_landing_stream,
)

LATE_AFTER_HOURS = 6

# Initial lookahead in days when searching for a late record's successor, and its growth factor per iteration.
_FIRST_REACH, _REACH_FACTOR = 2, 4


def _sum_metrics(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_records", "n_incomplete", "n_late")]
    return rows.groupBy("feed_id", "hour_start").agg(
        *sums, F.max("last_landed_at").alias("last_landed_at")
    )


def _upsert_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, preferring the row flagged ``is_update`` over the stored one."""
    return get_latest_per_key(rows, keys, ["is_update"]).drop("is_update")


def _merge_alerts(rows: DataFrame) -> DataFrame:
    return (
        _upsert_rows(rows, ["record_id"])
        .filter("is_withdrawn IS NOT TRUE")
        .drop("is_withdrawn")
    )


# Deleted products are kept as tombstones in a side table, so an older record cannot reinsert them.
LIVE_CATALOG = KeyedTable(
    "catalog", by_product, current_products, is_deleted=lambda rows: ~is_complete(rows)
)
LATEST_PRICES = KeyedTable("newest_prices", by_product, current_products)
ALERTS = KeyedTable("alerts", bucket_by_day("fetched_at"), _merge_alerts)
METRICS = KeyedTable("metrics", bucket_by_day("hour_start"), _sum_metrics)
RUNS = KeyedTable(
    "runs", bucket_by_day("started_at"), lambda rows: _upsert_rows(rows, RUN_KEY)
)


def stream_current_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a catalog of each product's latest record, removing the product if that record is incomplete."""
    records = as_products(
        read_landing_stream(spark, data_dir, "legacy_products", pace), "nested"
    )
    value_columns = ["title", "price", "category", "rating_rate", "rating_count"]
    changes = label_products(
        records.select(*PRODUCT_KEY, *RECENCY_ORDER, *value_columns)
    )
    store = Store.at(spark, output, "live-catalog")
    consume_stream(
        changes,
        store,
        lambda batch, transaction: LIVE_CATALOG.merge(transaction, batch),
        pace,
    )
    return LIVE_CATALOG.read(store.snapshot()).drop("record_id")


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    min_drop: float = 0.25,
) -> DataFrame:
    """Raise an alert when a product's price falls by more than ``min_drop`` between consecutive records.

    The ``steps`` table pairs each record with its predecessor. A batch affects only the pairs that
    include one of its new records, so only those are computed and stored.
    """
    price = col("price")
    is_new = col("is_new")
    previous = col("previous")

    def process_batch(batch: DataFrame, transaction: Transaction) -> None:
        records = batch.withColumn("is_new", lit(True))
        if "steps" in transaction.tables:
            records = records.unionByName(
                _neighbours(batch, transaction).withColumn("is_new", lit(False))
            )
        records = records.groupBy(*batch.columns).agg(bool_and(is_new).alias("is_new"))
        changed = with_previous_row(
            records, PRODUCT_KEY, RECENCY_ORDER, ["price", "is_new"]
        ).filter(is_new | previous["is_new"])
        transaction.append("steps", with_night(changed), "night")
        steps = transaction.written("steps")
        LATEST_PRICES.merge(transaction, steps.select(*batch.columns))

        should_alert = price < previous["price"] * (1 - min_drop)
        # An existing record with a new predecessor may have an earlier alert that must now be retracted.
        alerts = steps.filter(should_alert | ~is_new).select(
            *batch.columns,
            previous["record_id"].alias("previous_record_id"),
            previous["price"].alias("previous_price"),
            (1 - price / previous["price"]).alias("drop_share"),
            (~should_alert).alias("is_withdrawn"),
            lit(True).alias("is_update"),
        )
        ALERTS.merge(transaction, alerts)

    records = as_products(
        read_landing_stream(spark, data_dir, "product_records", pace), "flat"
    )
    valid_records = records.filter(
        col("product_id").isNotNull() & is_finite(price) & (price > 0)
    )
    store = Store.at(spark, output, "price-alerts")
    consume_stream(
        valid_records.select("record_id", *PRODUCT_KEY, "fetched_at", "price"),
        store,
        process_batch,
        pace,
    )
    return ALERTS.read(store.snapshot())


def _neighbours(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return a superset of the stored records that immediately precede or follow a record in the batch.

    An in-order record follows its product's latest record and needs no history lookup. A late record
    falls between the two records of the step that ends at its successor. The search for that step starts
    at the late record's date partition and widens exponentially, so the amount of data scanned depends
    on the gap around the record rather than on how late it is.
    """
    recency = struct(*RECENCY_ORDER)

    def get_max_recency(records: DataFrame, keys: list[str], alias: str) -> DataFrame:
        return records.groupBy(*keys).agg(F.max(recency).alias(alias))

    candidates = materialize(
        _filter_to_batch_products(
            LATEST_PRICES.read(snapshot, LATEST_PRICES.buckets_of(snapshot, batch)),
            batch,
        )
    )
    late_records = join_dimension(
        batch, get_max_recency(candidates, PRODUCT_KEY, "newest"), PRODUCT_KEY
    ).filter(recency < col("newest"))
    # Track only the last late record per product and date: once it has a successor, so do the earlier ones.
    pending, lookahead_days = (
        materialize(
            get_max_recency(with_night(late_records), [*PRODUCT_KEY, "night"], "late")
        ),
        _FIRST_REACH,
    )
    while pending_dates := collect_distinct_dates(pending, "night"):
        partition_dates = map(date.fromisoformat, snapshot.partitions("steps"))
        scan_dates = [
            night
            for night in partition_dates
            if any(0 <= (night - day).days < lookahead_days for day in pending_dates)
        ]
        steps = materialize(
            _filter_to_batch_products(snapshot.read("steps", scan_dates), pending)
        )
        predecessors = steps.filter(col("previous").isNotNull()).select(
            *PRODUCT_KEY, "previous.*"
        )
        candidates = candidates.unionByName(steps.select(*batch.columns)).unionByName(
            predecessors.select(*batch.columns)
        )

        step_ends = get_max_recency(steps, [*PRODUCT_KEY, "night"], "end").select(
            struct(*PRODUCT_KEY).alias("product"), "end"
        )
        is_successor = (col("end") >= col("late")) & (
            datediff("end.fetched_at", "night") < lookahead_days
        )
        pending = materialize(
            pending.join(
                step_ends,
                (struct(*PRODUCT_KEY) == col("product")) & is_successor,
                "anti",
            )
        )
        lookahead_days *= _REACH_FACTOR
    return candidates


def _filter_to_batch_products(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return join_dimension(
        stored, batch.select(*PRODUCT_KEY).distinct(), PRODUCT_KEY, "semi"
    )


def stream_ingest_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count total, incomplete and late-arriving records per feed and hour, deduplicating redeliveries.

    A redelivered record has the same ``night`` as the original, so each batch is deduplicated only
    against the IDs stored in its own date partitions.
    """

    def process_batch(batch: DataFrame, transaction: Transaction) -> None:
        new_records = with_night(batch).distinct()
        if "seen" in transaction.tables:
            new_records = new_records.join(
                transaction.read("seen", collect_distinct_dates(batch, "fetched_at")),
                "record_id",
                "anti",
            )
        new_records = materialize(new_records)
        transaction.append("seen", new_records.select("record_id", "night"), "night")
        is_late = col("landed_at") > col("fetched_at") + make_dt_interval(
            lit(0), lit(LATE_AFTER_HOURS)
        )
        METRICS.merge(
            transaction,
            new_records.select(
                "feed_id",
                truncate_to_hour(col("fetched_at")).alias("hour_start"),
                lit(1).cast("bigint").alias("n_records"),
                col("is_incomplete").cast("bigint").alias("n_incomplete"),
                is_late.cast("bigint").alias("n_late"),
                col("landed_at").alias("last_landed_at"),
            ),
        )

    records = as_products(
        read_landing_stream(spark, data_dir, "product_records", pace), "flat"
    )
    is_incomplete = (~is_complete(records)).alias("is_incomplete")
    facts = records.select(
        "record_id", "feed_id", "fetched_at", "landed_at", is_incomplete
    )
    store = Store.at(spark, output, "ingest-metrics")
    consume_stream(facts, store, process_batch, pace)
    return METRICS.read(store.snapshot())


def compute_run_completion(pages: DataFrame) -> DataFrame:
    """Compute each run's status and completion time from the summaries of all its pages."""
    totals = pages.groupBy(*RUN_KEY).agg(F.max("total").alias("stated_total"))
    progress = with_running_sum(
        pages, RUN_KEY, ["fetched_at", "response_id"], col("n_records"), "n_so_far"
    )
    n_records = col("n_records")
    stated_total = col("stated_total")
    runs = (
        join_dimension(progress, totals, RUN_KEY)
        .groupBy(*RUN_KEY, "stated_total")
        .agg(
            F.sum(n_records).alias("n_records"),
            bool_and("is_good").alias("is_good"),
            F.min(when(col("n_so_far") >= stated_total, col("fetched_at"))).alias(
                "reached_at"
            ),
        )
    )
    status = (
        when(~col("is_good"), "failed")
        .when(stated_total.isNull(), "unknown")
        .when(n_records == 0, "empty")
        .when(n_records >= stated_total, "complete")
        .otherwise("short")
    )
    completed_at = when(status == "complete", col("reached_at"))
    return runs.select(
        *RUN_KEY,
        n_records,
        stated_total,
        status.alias("status"),
        completed_at.alias("completed_at"),
    )


def stream_run_completion(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Group incoming pages by run and track when each run is complete and ready to publish.

    Each response body is parsed once. Only the runs affected by a batch are re-evaluated, using the
    page summaries stored in their date partitions.
    """

    def process_batch(responses: DataFrame, transaction: Transaction) -> None:
        parsed = parse_responses(
            repartition_small_scan(responses, "response_id")
        ).withColumn("night", col("started_at").cast("date"))
        summaries = parsed.select(
            *RUN_KEY,
            "response_id",
            "fetched_at",
            "is_good",
            "n_records",
            "total",
            "night",
        )
        is_first_batch = "pages" not in transaction.tables
        transaction.append("pages", summaries, "night")
        pages = transaction.written("pages")
        if not is_first_batch:
            stored = transaction.read(
                "pages", collect_distinct_dates(pages, "started_at")
            )
            pages = join_dimension(
                stored, pages.select(*RUN_KEY).distinct(), RUN_KEY, "semi"
            )
        RUNS.merge(
            transaction,
            materialize(compute_run_completion(pages)).withColumn(
                "is_update", lit(True)
            ),
        )

    store = Store.at(spark, output, "run-completion")
    consume_stream(
        read_landing_stream(spark, data_dir, "api_responses", pace),
        store,
        process_batch,
        pace,
    )
    return RUNS.read(store.snapshot())
