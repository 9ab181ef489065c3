"""Backfill the catalog history, partitioned by night, from recorded runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if

from shelfline.operators.curation import complete_products
from shelfline.operators.days import DateIndex
from shelfline.operators.joins import join_dimension
from shelfline.plans.runs import log
from shelfline.sources.responses import RUN_KEY, explode_products, parse_products
from shelfline.sources.tables import read_responses
from shelfline.storage.scratch import cleaned_up, materialize
from shelfline.storage.store import Store, Transaction


def backfill(
    responses: DataFrame,
    store: Store,
    nights_per_commit: int = 7,
    max_commits: int | None = None,
) -> int:
    """Write pending nights to ``history`` and their failed runs to ``failed_runs``.

    Each run belongs to one night and each commit covers whole nights, so an interruption never exposes
    a partial run. A night is complete when its committed response count matches its current count;
    nights with late-arriving pages are reprocessed. Returns the number of commits made.
    """
    date_index = DateIndex(responses, "started_at", "response_id")
    snapshot = store.snapshot()
    batches = date_index.unfinished(snapshot.progress, nights_per_commit)[:max_commits]
    if not batches and "history" not in snapshot.tables:
        batches = [()]
    for nights in batches:
        with cleaned_up(store.spark), store.transaction() as transaction:
            _backfill_nights(
                responses.filter(date_index.on(nights)), nights, transaction
            )
            transaction.progress.update(date_index.progress(nights))
    return len(batches)


def _backfill_nights(
    responses: DataFrame, nights: Sequence[date], transaction: Transaction
) -> None:
    pages = materialize(
        parse_products(responses).select(
            "response_id", *RUN_KEY, "is_good", "has_flat_rate", "products"
        )
    )
    night = col("started_at").cast("date")
    runs = pages.groupBy(*RUN_KEY).agg(
        count_if(~col("is_good")).alias("n_bad"),
        bool_or("has_flat_rate").alias("has_flat_rate"),
    )
    valid_run_pages = join_dimension(
        pages.drop("has_flat_rate"), runs.filter(col("n_bad") == 0), RUN_KEY
    )
    products = complete_products(
        explode_products(valid_run_pages, ["response_id", *RUN_KEY])
    )
    transaction.replace_partitions(
        "history", products.withColumn("night", night), "night", nights
    )

    failed_runs = runs.filter(col("n_bad") > 0).select(
        *RUN_KEY, "n_bad", night.alias("night")
    )
    transaction.replace_partitions("failed_runs", failed_runs, "night", nights)
    n_failed = transaction.written("failed_runs").count()
    if n_failed:
        log.warning(
            "%d runs have bad responses; they are listed in %s",
            n_failed,
            transaction.root,
        )


def catalog_backfill_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill all recorded runs, stopping after the first commit and then resuming."""
    responses = read_responses(spark, data_dir)
    store = Store.at(spark, output, "backfill")
    backfill(responses, store, max_commits=1)
    backfill(responses, store)
    value_columns = [
        "product_id",
        "price",
        "category",
        "rating_rate",
        "price_tier",
        "rating_label",
    ]
    return store.read("history").select(
        "response_id", "record_no", *RUN_KEY, "night", *value_columns
    )
