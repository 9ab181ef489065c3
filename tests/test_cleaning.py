"""Tests for column name normalization, whitespace trimming, ingestion timestamps and filters."""

import sys
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfline.functions.headers import (
    header_to_column_names,
    deduplicate_names,
    normalize_name,
    parse_header_names,
)
from shelfline.functions.instants import format_timestamp_column, format_timestamp
from shelfline.functions.text import WHITESPACE
from shelfline.operators.cleaning import (
    clean_table,
    drop_columns_if_present,
    normalize_names,
    drop_incomplete_rows,
    stamp,
    strip_strings,
)
from tests.support import awkward, plain_sheets
from tests.support.tables import get_query_plan, collect_tuples

FIXED_TIMESTAMP = datetime(2025, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
HEADERS = st.lists(
    st.sampled_from(
        ["", " ", "a", "A", "a.1", "a_1", "a 1", "a_1_1", "Unnamed: 1", "é!"]
    ),
    max_size=9,
)


@pytest.mark.parametrize(
    ("raw", "name"),
    [
        (" Item \t Name ", "item_name"),
        ("Price ($)", "price____"),
        ("a - b", "a___b"),
        ("Prénom", "prénom"),
        ("2024 Total", "2024_total"),
        ("Unnamed: 2", "unnamed__2"),
    ],
)
def test_normalize_name(raw, name):
    assert normalize_name(raw) == name


@given(HEADERS)
def test_deduplicated_names_are_unique_and_preserve_first_occurrence(header):
    normalized_names = [normalize_name(name) for name in parse_header_names(header)]
    unique_names = deduplicate_names(normalized_names)
    assert len(set(unique_names)) == len(header)
    assert all(
        unique_names[normalized_names.index(name)] == name for name in normalized_names
    )
    assert unique_names == plain_sheets.column_names(header)


def test_header_to_column_names_matches_python_implementation(spark):
    headers = [
        header
        for content in awkward.CSV_CONTENTS
        if (header := plain_sheets.parse_csv(content).header)
    ]
    df = spark.createDataFrame(
        [(header,) for header in headers], "header array<string>"
    )
    expected = [
        deduplicate_names([normalize_name(name) for name in parse_header_names(header)])
        for header in headers
    ]
    assert [
        names
        for (names,) in collect_tuples(df.select(header_to_column_names(col("header"))))
    ] == expected


def test_normalize_names_preserves_values_on_name_collision(spark):
    df = normalize_names(spark.createDataFrame([(1, 2, 3)], ["A b", "a-b", "a.`b"]))
    assert (df.columns, collect_tuples(df)) == (["a_b", "a_b_1", "a__b"], [(1, 2, 3)])


def test_whitespace_matches_python_isspace():
    assert WHITESPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_strip_strings_matches_python_strip(spark):
    texts = [f"{char}{char}x{char}y{char}" for char in WHITESPACE + "\u200b\x00é"] + [
        "",
        WHITESPACE,
    ]
    df = spark.createDataFrame([(text, 7) for text in texts], "text string, number int")
    assert collect_tuples(strip_strings(df)) == [(text.strip(), 7) for text in texts]


def test_null_strings_are_preserved_unless_null_text_is_set(spark):
    df = spark.createDataFrame([(None, None)], "text string, number int")
    assert collect_tuples(clean_table(df, FIXED_TIMESTAMP)) == [
        (None, None, format_timestamp(FIXED_TIMESTAMP))
    ]
    assert collect_tuples(clean_table(df, FIXED_TIMESTAMP, null_text="nan")) == [
        ("nan", None, format_timestamp(FIXED_TIMESTAMP))
    ]


def test_timestamps_are_formatted_as_utc_with_optional_microseconds(spark):
    assert format_timestamp(FIXED_TIMESTAMP) == "2025-05-06T07:08:09+00:00"
    assert format_timestamp(
        FIXED_TIMESTAMP.astimezone(timezone(timedelta(hours=2)))
    ) == format_timestamp(FIXED_TIMESTAMP)
    timestamps = [
        awkward.DST_GAP_TIMESTAMP + timedelta(microseconds=n) for n in (0, 1, 250_000)
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "time timestamp_ntz")
    assert collect_tuples(df.select(format_timestamp_column(col("time")))) == [
        (format_timestamp(ts),) for ts in timestamps
    ]


def test_default_ingestion_timestamp_is_constant_across_rows_and_actions(spark):
    df = stamp(spark.range(8, numPartitions=4)).select("ingestion_timestamp")
    assert len({*collect_tuples(df), *collect_tuples(df)}) == 1


def test_clean_table_overwrites_timestamp_in_place_and_is_idempotent(spark):
    cleaned_df = clean_table(
        spark.createDataFrame(
            [("old", " x "), ("old", " x ")], ["Ingestion Timestamp", " Note"]
        ),
        FIXED_TIMESTAMP,
    )
    assert cleaned_df.columns == ["ingestion_timestamp", "note"]
    assert (
        collect_tuples(cleaned_df)
        == collect_tuples(clean_table(cleaned_df, FIXED_TIMESTAMP))
        == [(format_timestamp(FIXED_TIMESTAMP), "x")] * 2
    )


def test_clean_table_passes_through_empty_dataframe_by_default(spark):
    empty_df = spark.createDataFrame([], "`Raw Name` string")
    assert clean_table(empty_df) is empty_df
    assert clean_table(empty_df, passthrough_empty=False).columns == [
        "raw_name",
        "ingestion_timestamp",
    ]


def test_columns_are_dropped_by_exact_name(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["SKU", "meta", "meta.code", "metal"])
    assert drop_columns_if_present(df, ["sku", "meta", "absent"]).columns == [
        "SKU",
        "meta.code",
        "metal",
    ]
    assert drop_columns_if_present(df, ["meta"], include_nested=True).columns == [
        "SKU",
        "metal",
    ]


def test_only_null_and_nan_count_as_missing(spark):
    rows = [(0.0, ""), (-1.0, " "), (None, "a"), (awkward.NAN, "a"), (1.0, None)]
    df = spark.createDataFrame(rows, "`unit.price` double, label string")
    assert (
        collect_tuples(drop_incomplete_rows(df, ["unit.price", "label", "absent"]))
        == rows[:2]
    )


def test_clean_table_plan_has_no_shuffle_or_python_udf(spark, tables):
    plan = get_query_plan(
        clean_table(spark.read.parquet(f"{tables.path}/stock_rows.parquet"))
    )
    assert "Exchange" not in plan and "Python" not in plan
