"""Tests for wide tables stored in column families. Synthetic names simulate sources that use data values as keys."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, concat, explode, lit

from shelfline.functions.headers import deduplicate_names
from shelfline.operators.cleaning import deduplicate_column_names
from shelfline.plans import feeds
from shelfline.plans.feeds.records import RECORDS, read_stored_values
from shelfline.plans.sheets.evolving import (
    ROWS,
    describe_evolved_schema,
    load_with_schema_evolution,
)
from shelfline.sinks import column_families
from shelfline.storage.store import Store
from tests.support.tables import collect_rows, collect_tuples

UPLOAD_SCHEMA = "object_id bigint, bucket string, object_key string, uploaded_at timestamp_ntz, content string"
N_EXTRA_COLUMNS = 10_050


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store [1]"))


def read_column_stats(
    store: Store, table_name: str
) -> tuple[dict[str, str], Counter, int]:
    """Return column types, non-null counts per column and the total cell count, read directly from Parquet."""
    paths = [
        path
        for folder in (table_name, f"{table_name}_families")
        for path in Path(store.root, folder).rglob("*.parquet")
    ]
    parts = [pq.ParquetFile(path).read() for path in paths]
    columns = [(field, part[field.name]) for part in parts for field in part.schema]
    non_null_counts = Counter()
    for field, values in columns:
        non_null_counts[field.name] += len(values) - values.null_count
    return (
        {field.name: str(field.type) for field, _ in columns},
        non_null_counts,
        sum(len(values) for _, values in columns),
    )


def test_wide_sheet_stores_every_header_as_a_column(spark, store):
    extra_fields = {f"junk{n}": str(n) for n in range(N_EXTRA_COLUMNS)}
    contents = [
        "Sku,Qty\n" + "a,1\n" * 500,
        f"{','.join(extra_fields)},sku\n{','.join(extra_fields.values())},b\n",
        "Qty,New\n3, x \n",
    ]
    uploads = [
        (n, "b", "k", datetime(2025, 3, 1), content)
        for n, content in enumerate(contents)
    ]
    load_with_schema_evolution(spark.createDataFrame(uploads[:2], UPLOAD_SCHEMA), store)
    load_with_schema_evolution(spark.createDataFrame(uploads[2:], UPLOAD_SCHEMA), store)

    _, non_null_counts, n_cells = read_column_stats(store, "rows")
    report = dict(
        collect_tuples(describe_evolved_schema(store).select("column_name", "n_values"))
    )
    assert report == {"sku": 501, "qty": 501, "new": 1} | dict.fromkeys(extra_fields, 1)
    assert report == {
        name: non_null_counts[name]
        for name in non_null_counts.keys() - {*ROWS.key, "ingestion_timestamp"}
    }
    assert n_cells < 502 * len(report) / 30

    rows_df = ROWS.read(store.snapshot(), ["new", "sku", "junk0", "junk9999"]).drop(
        *ROWS.key
    )
    expected = {
        (None, "a", None, None): 500,
        (None, "b", "0", "9999"): 1,
        ("x", None, None, None): 1,
    }
    assert Counter(collect_tuples(rows_df)) == expected
    assert (
        len(
            {
                Path(file).parent.name
                for file in rows_df.inputFiles()
                if "_families" in file
            }
        )
        == 1
    )


def test_feed_stores_every_dynamic_key_as_a_typed_column(
    spark, tables, store, tmp_path
):
    values = [7, 2.5, True, "é", [1]]
    expected_types = ["int64", "double", "bool", "string", "string"]
    extra_fields = {f"day {n}": values[n % 5] for n in range(N_EXTRA_COLUMNS)}
    body = json.dumps(
        [
            {"id": 1},
            {"id": 2},
            {"id": 3, "sold": extra_fields},
            {"sold": {"day 9000": "many"}, "Record No": 5},
        ]
    )
    response = {**tables.rows("api_responses")[0], "http_status": 200, "body": body}
    input_tables = tables.replaced({"api_responses": [response]}, tmp_path / "landed")
    report = collect_rows(feeds.feed_records_load(spark, input_tables.path, store.root))

    column_types, non_null_counts, _ = read_column_stats(store, "records")
    assert all(
        column_types[f"sold_day_{n}"] == expected_types[n % 5]
        for n in range(N_EXTRA_COLUMNS)
    )
    expected_counts = {**non_null_counts, **dict.fromkeys(RECORDS.key, 4)}
    assert {row["column_name"]: row["n_values"] for row in report} == expected_counts
    assert sorted(row["position"] for row in report) == list(
        range(1, len(column_types) + 1)
    )
    column_names = [
        "id",
        "sold_day_9000",
        "sold_day_9000_string",
        "sold_day_301",
        "record_no_1",
    ]
    rows = sorted(
        collect_tuples(RECORDS.read(store.snapshot(), column_names).drop("response_id"))
    )
    assert rows[2:] == [(2, 3, 7, None, 2.5, None), (3, None, None, "many", None, 5)]

    value_columns = [
        f"{column_type}_value"
        for column_type in ("bigint", "double", "boolean", "string")
    ]
    cells = collect_tuples(
        read_stored_values(store).select("record_no", "path", *value_columns)
    )
    actual_values = Counter(
        (*cell[:2], repr(value))
        for cell in cells
        for value in cell[2:]
        if value is not None
    )
    expected_sold = [
        (2, f"sold.{key}", repr("[1]" if value == [1] else value))
        for key, value in extra_fields.items()
    ]
    expected_other = [
        (0, "id", "1"),
        (1, "id", "2"),
        (2, "id", "3"),
        (3, "sold.day 9000", "'many'"),
        (3, "Record No", "5"),
    ]
    assert actual_values == Counter(expected_sold + expected_other) and len(
        cells
    ) == len(actual_values)


def test_family_width_does_not_affect_schema_or_values(
    spark, tables, store, monkeypatch, as_if_large
):
    def load_and_collect():
        report = sorted(
            collect_tuples(feeds.feed_records_load(spark, tables.path, store.root))
        )
        records_df = RECORDS.read(
            store.snapshot(),
            [name for _, name, *_ in report if name not in RECORDS.key],
        )
        return (
            report,
            records_df.dtypes,
            collect_tuples(records_df.orderBy(*RECORDS.key)),
        )

    with monkeypatch.context() as patch:
        patch.setattr(column_families, "FAMILY_WIDTH", 16)
        multi_family_result = load_and_collect()
    assert len(list(Path(store.root, "records_families").glob("*/family=*"))) > 1
    assert load_and_collect() == multi_family_result
    assert not list(Path(store.root, "records_families").rglob("*.parquet"))


def test_large_sparse_table_stores_only_dense_columns_in_first_family(spark, store):
    table = column_families.WideTable("sales", ["id"])

    def append_batch(first_id: int, n_rows: int, n_skus: int) -> None:
        fields = array(lit("shop"), concat(lit("sku"), col("id") % n_skus))
        values = array(lit("7"), col("id").cast("string"))
        rows_df = spark.range(first_id, first_id + n_rows).withColumns(
            {"fields": fields, "values": values}
        )
        field_names_df = rows_df.select(explode("fields").alias("field")).distinct()
        columns_df = field_names_df.withColumns(
            {"column_name": col("field"), "column_type": lit("bigint")}
        )
        with store.transaction() as transaction:
            table.append(transaction, rows_df, columns_df)

    append_batch(0, 6_000, 600)
    append_batch(6_000, 1_000, 1_000)
    assert store.read("sales").columns == ["id", "shop"]
    family_widths = Counter(
        family
        for (family,) in collect_tuples(
            table.columns(store.snapshot()).select("family")
        )
    )
    assert family_widths == {0: 1, 1: 256, 2: 256, 3: 256, 4: 232}
    expected_sku_cells = [
        (n, f"sku{n % (600 if n < 6_000 else 1_000)}", n) for n in range(7_000)
    ]
    cells = collect_tuples(
        table.cells(store.snapshot()).select("id", "column_name", "bigint_value")
    )
    assert Counter(cells) == Counter(
        expected_sku_cells + [(n, "shop", 7) for n in range(7_000)]
    )


def test_deduplicate_column_names_matches_header_deduplication(spark):
    names = ["a", "a", "a_1", "a", "a_3", "b", "a_1", "a_01", "_", "_", "a"]
    columns_df = spark.createDataFrame(
        list(enumerate(names)), "place int, column_name string"
    )
    result_df = deduplicate_column_names(columns_df, "place").select(
        "place", "column_name"
    )
    assert sorted(collect_tuples(result_df)) == list(
        enumerate(deduplicate_names(names))
    )
