"""Tests that interrupted, restarted, repeated and incremental runs produce the same result as one clean run."""

import json
import random
import shutil
from contextlib import contextmanager
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, dayofmonth, lit

from shelfline import streaming
from shelfline.plans import catalog, stock
from shelfline.plans.catalog.sql import STAR_FACTS
from shelfline.plans.catalog.stores import (
    load_star_schema,
    merge_arrivals,
    read_catalog,
    read_star_schema,
    rebuild_nights,
)
from shelfline.plans.feeds.backfill import backfill
from shelfline.plans.sheets.by_config import load_by_config
from shelfline.plans.sheets.evolving import ROWS, load_with_schema_evolution
from shelfline.sources.tables import read_flat_products, read_responses, read_table
from shelfline.storage import files
from shelfline.storage.store import Store
from tests.support.tables import (
    assert_same_rows,
    get_file_mtimes,
    read_raw_parquet_rows,
    collect_tuples,
)

STREAM_SOURCES = {
    streaming.stream_csv_load: "csv_objects",
    streaming.stream_catalog_curation: "api_responses",
    streaming.stream_run_completion: "api_responses",
    streaming.stream_current_catalog: "legacy_products",
    streaming.stream_price_alerts: "product_records",
    streaming.stream_ingest_metrics: "product_records",
    streaming.stream_stock_enrichment: "stock_rows",
}
KEYED_TABLES = {
    streaming.stream_run_completion: "runs",
    streaming.stream_current_catalog: "catalog",
    streaming.stream_price_alerts: "alerts",
    streaming.stream_ingest_metrics: "metrics",
}
UPLOAD_SCHEMA = "object_id bigint, bucket string, object_key string, uploaded_at timestamp_ntz, content string"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@contextmanager
def crash(version, after_commit=False):
    """Inject a failure just before or after committing `version`, and assert that the block raises it."""
    original_create_text = files.create_text

    def create_or_crash(spark, uri, text):
        should_crash = uri.endswith(f"{version:010d}.json")
        if after_commit or not should_crash:
            original_create_text(spark, uri, text)
        if should_crash:
            raise OSError("planned crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(files, "create_text", create_or_crash)
        yield


def assert_stored_rows(root, table, expected):
    """Assert that reading the table's Parquet files directly returns exactly the expected rows."""
    assert_same_rows(
        [
            {name: row[name] for name in expected[0]}
            for row in read_raw_parquet_rows(root, table)
        ],
        expected,
    )


def write_input_files(tables, table_name, batches, input_dir):
    """Write one Parquet file to the table's directory for each batch of row indices."""
    (input_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
    for row_indices in batches:
        pq.write_table(
            tables.arrow(table_name).take(row_indices),
            input_dir / f"{table_name}.parquet" / f"from-{row_indices[0]}.parquet",
        )


def test_stream_on_empty_directory_returns_empty_table(spark, tmp_path):
    (tmp_path / "legacy_products.parquet").mkdir()
    assert streaming.stream_current_catalog(spark, str(tmp_path)).isEmpty()


def test_backfill_without_failed_runs_reports_none(spark, tables, store):
    backfill(
        read_responses(spark, tables.path).withColumns(
            {"http_status": lit(200), "body": lit("[]")}
        ),
        store,
    )
    assert store.read("failed_runs").isEmpty()


def test_merge_arrivals_does_not_rescan_source_per_day(spark, store):
    n_read = spark.sparkContext.accumulator(0)
    n_days = 4

    def count_read(row):
        n_read.add(1)
        return row

    # Record IDs do not follow landing order, so ID ranges cannot be used to locate a day's records.
    days = [datetime(2025, 3, 1 + n % n_days) for n in range(40)]
    rows = [
        (n, 1, n % 5, day, day, f"title {n}", 5.0, "a", 4.0, 1)
        for n, day in enumerate(days)
    ]
    schema = """record_id long, feed_id long, product_id long, fetched_at timestamp_ntz, landed_at timestamp_ntz,
        title string, price double, category string, rating_rate double, rating_count long"""
    records_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2).map(count_read), schema
    )
    assert merge_arrivals(records_df, store) == store.snapshot().version == n_days
    assert n_read.value <= 2 * len(rows)
    latest_titles = [(n % 5, f"title {n}") for n in (23, 27, 31, 35, 39)]
    assert sorted(
        collect_tuples(read_catalog(store).select("product_id", "title"))
    ) == sorted(latest_titles)


def test_rebuild_rewrites_only_affected_night_partitions(
    spark, tables, store, tmp_path
):
    records_df = read_flat_products(spark, tables.path)
    is_late = (dayofmonth("fetched_at") == 4) & (col("record_id") % 2 == 0)
    rebuild_nights(records_df.filter(~is_late), store)
    mtimes_before = get_file_mtimes(tmp_path / "store/catalogs")
    assert rebuild_nights(records_df, store, records_df.filter(is_late)) == [
        date(2025, 3, 4)
    ]
    changed_files = (
        get_file_mtimes(tmp_path / "store/catalogs").items() ^ mtimes_before.items()
    )
    assert {path.parent.parent.name for path, _ in changed_files} == {
        "night=2025-03-04"
    }
    assert (
        spark.read.parquet(str(tmp_path / "store/catalogs")).count()
        == store.read("catalogs").count()
    )


def test_child_table_export_overwrites_previous_export(spark, tables, tmp_path):
    for _ in range(2):
        children_df = catalog.catalog_child_tables(spark, tables.path, str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path / "tags")).count()
        == children_df.filter("field = 'tags'").count()
        > 0
    )


def test_star_schema_reload_preserves_surrogate_keys_without_duplicates(
    spark, tables, store
):
    records_df = read_flat_products(spark, tables.path)
    dimension_keys = {
        "product_key": ["feed_id", "product_id"],
        "category_key": ["category"],
    }

    def get_key_mappings():
        return [
            set(
                collect_tuples(
                    read_star_schema(store)
                    .select(surrogate_key, *natural_key)
                    .distinct()
                )
            )
            for surrogate_key, natural_key in dimension_keys.items()
        ]

    load_star_schema(records_df.filter(dayofmonth("fetched_at") >= 12), store)
    initial_mappings = get_key_mappings()
    facts_df = catalog.catalog_star_load(spark, tables.path, store.root)
    assert_same_rows(facts_df.drop(*dimension_keys), tables.sql(STAR_FACTS))
    assert len(read_raw_parquet_rows(store.root, "fact_listing")) == facts_df.count()
    assert (
        len(read_raw_parquet_rows(store.root, "dim_product"))
        == facts_df.select("product_key").distinct().count()
    )
    for initial_pairs, pairs in zip(initial_mappings, get_key_mappings()):
        assert initial_pairs < pairs
        assert (
            len({key for key, *_ in pairs} - {None})
            == len({pair[1:] for pair in pairs})
            == len(pairs)
        )


def test_each_target_is_a_parquet_table_with_its_own_schema(spark, store, tmp_path):
    # The credentials are fake.
    base_config = {
        "INPUT_BUCKET_NAME": "b",
        "DB_HOST": "db.invalid",
        "DB_USER": "u",
        "DB_PASSWORD": "p",
        "DB_NAME": "shop",
    }
    contents = {
        "first": "Sku,Qty\n a ,1\n",
        "fewer": "QTY\nNA\n2\n",
        "other": "Note\nx\n",
    }
    objects = [
        (n, "b", key, datetime(2025, 3, 1), content)
        for n, (key, content) in enumerate(contents.items())
    ]
    loads = [
        ("first", "stock"),
        ("fewer", "stock"),
        ("other", "stock"),
        ("other", "notes"),
    ]
    bodies = [
        json.dumps({**base_config, "INPUT_KEY_NAME": key, "DB_TABLE": table})
        for key, table in loads
    ]
    configs_df = spark.createDataFrame(
        list(enumerate(bodies)), "config_id bigint, body string"
    )
    load_by_config(
        configs_df,
        spark.createDataFrame(objects, UPLOAD_SCHEMA),
        store,
        datetime(2025, 4, 1),
    )
    audit_columns = {"ingestion_timestamp": "2025-04-01T00:00:00+00:00"}
    stock_rows = [
        {"sku": sku, "qty": qty, **audit_columns}
        for sku, qty in (("a", "1"), (None, None), (None, "2"))
    ]
    assert_same_rows(
        read_raw_parquet_rows(store.root, "tables/table=stock@shop"), stock_rows
    )
    assert read_raw_parquet_rows(store.root, "tables/table=notes@shop") == [
        {"note": "x", **audit_columns}
    ]


def test_schema_evolution_adds_columns_from_later_sheets(spark, store):
    for object_id, content in [
        (0, "A,b\n 1 ,NA\n"),
        (1, "New,a\nx,2\n"),
        (1, "New,a\nx,2\n"),
    ]:
        load_with_schema_evolution(
            spark.createDataFrame(
                [(object_id, "b", "k", datetime(2025, 3, 1), content)], UPLOAD_SCHEMA
            ),
            store,
        )
    actual_df = store.read("rows").drop(*ROWS.key, "ingestion_timestamp").orderBy("a")
    assert (actual_df.columns, collect_tuples(actual_df)) == (
        ["a", "b", "new"],
        [("1", None, None), ("2", None, "x")],
    )
