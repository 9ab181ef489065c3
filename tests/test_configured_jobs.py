"""End-to-end tests for the config-driven jobs, using file-based feeds and synthetic data."""

import io
import csv
import json
import urllib.error
import urllib.request
from datetime import datetime

import pytest
from pyspark.sql.functions import col
from shelfline.operators.joins import prefilter_by_bitmap
from shelfline.plans import catalog, feeds
from shelfline.plans.sheets.load import run_sheet_load
from shelfline.sources.responses import RUN_KEY
from shelfline.storage import files
from shelfline.storage.store import Store
from tests.support import plain_feeds, plain_sheets
from tests.support.tables import (
    get_query_plan,
    read_csv_text,
    collect_rows,
    collect_tuples,
)

AT = datetime(2025, 5, 6, 7, 8, 9, 120_000)
STAMP = "2025-05-06T07:08:09.120000+00:00"
SAMPLE_PRODUCT = {
    "id": 8,
    "title": "Kettle",
    "price": 35.0,
    "category": " Kitchen",
    "rating": {"rate": 3.5, "count": 12},
}


def make_load_config(tmp_path, content, target_config):
    (tmp_path / "in").mkdir(exist_ok=True)
    (tmp_path / "in" / "a.csv").write_text(content)
    return {
        "STORAGE_ROOT": str(tmp_path),
        "INPUT_BUCKET_NAME": "in",
        "INPUT_KEY_NAME": "a.csv",
        **target_config,
    }


def test_sheet_load_reports_counts_and_quarantines_rejected_uploads(
    spark, tables, tmp_path
):
    output_paths = {
        "TARGET_PATH": str(tmp_path / "tables"),
        "QUARANTINE_PATH": str(tmp_path / "refused"),
    }
    report = run_sheet_load(
        spark,
        {"INPUT_OBJECTS_PATH": f"{tables.path}/csv_objects.parquet", **output_paths},
    )
    rejected_ids = {
        row["object_id"] for row in plain_sheets.csv_object_quarantine(tables)
    }
    assert (report.rows_out, report.refused) == (
        len(plain_sheets.csv_load_job(tables)),
        len(rejected_ids),
    )
    quarantine_df = (
        Store(spark, output_paths["QUARANTINE_PATH"])
        .read("quarantine")
        .select("object_id", "content")
    )
    content_by_id = {
        row["object_id"]: row["content"] for row in tables.rows("csv_objects")
    }
    assert dict(collect_tuples(quarantine_df)) == {
        object_id: content_by_id[object_id] for object_id in rejected_ids
    }


def test_catalog_export_passes_through_product_id_and_rating_count(
    spark, tables, tmp_path
):
    record = {
        "product_id": 7,
        "title": "a",
        "price": 5,
        "category": "X",
        "rating": 4.5,
        "rating_count": 33,
    }
    response = {
        **tables.rows("api_responses")[0],
        "feed_id": 1,
        "http_status": 200,
        "body": json.dumps([record]),
    }
    feeds.catalog_export_job(
        spark,
        tables.replaced({"api_responses": [response]}, tmp_path).path,
        str(tmp_path),
    )
    _, row = read_csv_text(
        tmp_path / "catalogs/feed_id=1/products/processed/catalog.csv"
    )
    assert row[:-3] == ["7", "a", "5.0", "x", "4.5", "33"]


def test_bitmap_prefilter_drops_unpublished_runs_with_broadcast_join(
    spark, as_if_large
):
    runs_df = spark.range(20_000).select(
        (col("id") % 100).alias("feed_id"), col("id").alias("started_at")
    )
    filtered_df = prefilter_by_bitmap(
        runs_df, runs_df.filter("started_at < 100"), RUN_KEY
    )
    assert "BroadcastHashJoin" in get_query_plan(
        filtered_df
    ) and "SortMergeJoin" not in get_query_plan(filtered_df)
    assert sorted(collect_tuples(filtered_df)) == [(n, n) for n in range(100)]


def test_catalog_export_writes_one_ordered_csv_per_feed_with_its_own_header(
    spark, tables, tmp_path
):
    feeds.catalog_export_job(spark, tables.path, str(tmp_path))
    runs = plain_feeds.get_published_runs(tables)
    assert (
        len(list(tmp_path.glob("catalogs/*")))
        == len(runs)
        == spark.read.parquet(str(tmp_path / "report")).count()
    )
    for run in runs:
        header, *rows = read_csv_text(
            tmp_path / f"catalogs/feed_id={run.feed_id}/products/processed/catalog.csv"
        )
        source_paths, valid_records = plain_feeds.get_column_source_paths(
            run
        ), plain_feeds.curate_valid_records(run.records, run.records)
        assert header[: len(source_paths)] == list(source_paths) and len(rows) == len(
            valid_records
        )
        for row, (record_no, product) in zip(rows, valid_records):
            cells, flattened = dict(
                zip(header, row, strict=True)
            ), plain_feeds.flatten_record(run.records[record_no])
            string_fields = {
                name: flattened[path]
                for name, path in source_paths.items()
                if isinstance(flattened.get(path), str)
            }
            assert (float(cells["price"]), cells["category"]) == (
                product["price"],
                product["category"],
            )
            assert all(
                cells[name] == text
                for name, text in string_fields.items()
                if name not in product
            )


def test_nested_feed_export_writes_single_ordered_csv(spark, tables, tmp_path):
    products_df = catalog.nested_feed_export_job(
        spark, tables.path, str(tmp_path), prefix="bi/", file_name="old.csv"
    )
    header, *rows = read_csv_text(tmp_path / "bi/old.csv")
    assert header == products_df.columns[1:]
    expected = [
        (str(row["record_id"]), row["description"] or "")
        for row in collect_rows(products_df.orderBy("position"))
    ]
    assert [(row[0], row[header.index("description")]) for row in rows] == expected
