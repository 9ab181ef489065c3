"""Tests for JSON flattening, schema harmonization and derived labels."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, repeat

from shelfline.functions import json_values
from shelfline.functions.labels import price_tier, rating_label
from shelfline.operators.curation import curate_products, harmonize_products
from shelfline.plans import feeds
from shelfline.sources.responses import (
    RECORD_ORDER,
    RUN_KEY,
    parse_products,
    parse_responses,
    unwrap_records,
)
from shelfline.sources.tables import read_responses
from shelfline.storage.store import Store
from tests.support import plain_feeds
from tests.support.awkward import NAN
from tests.support.tables import collect_rows, collect_tuples

NESTED_SCHEMA = "id bigint, rating struct<rate: double, count: bigint>, price double, category string, image string"


def labels(spark, label_func, values):
    df = spark.createDataFrame([(value,) for value in values], "value double")
    return [label for (label,) in collect_tuples(df.select(label_func(col("value"))))]


def records(spark, *objects):
    return spark.createDataFrame(
        list(enumerate(map(json.dumps, objects))), "n int, record string"
    )


def make_responses_df(spark, *bodies):
    rows = [
        (response_id, "https://feed.invalid/", 200, body)
        for response_id, body in enumerate(bodies)
    ]
    return spark.createDataFrame(
        rows, "response_id bigint, url string, http_status int, body string"
    )


def test_mid_range_price_tier_bounds_are_inclusive(spark):
    expected = {
        -1.0: "budget",
        19.999: "budget",
        20.0: "mid-range",
        100.0: "mid-range",
        100.001: "premium",
    }
    assert labels(spark, price_tier, [*expected, None, NAN]) == [
        *expected.values(),
        None,
        None,
    ]


def test_rating_label_lower_bounds_are_inclusive(spark):
    expected = {
        0.0: "low",
        2.999: "low",
        3.0: "medium",
        3.999: "medium",
        4.0: "high",
        9.0: "high",
    }
    assert labels(spark, rating_label, [*expected, None, NAN]) == [
        *expected.values(),
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        (["id", "rating", "stock"], ["product_id", "rating_rate", "rating_count"]),
        (["rating.count", "rating.rate"], ["rating_count", "rating_rate"]),
        (
            ["rating.rate", "rating.count", "rating"],
            ["rating.rate", "rating.count", "rating_rate"],
        ),
        (
            ["rating.rate", "rating.count", "stock"],
            ["rating_rate", "rating_count", "rating_count_1"],
        ),
        (["ID", "Stock", "rating.count"], ["ID", "Stock", "rating.count"]),
    ],
)
def test_harmonize_products_renames_columns_and_preserves_order(spark, given, expected):
    assert (
        harmonize_products(spark.createDataFrame([(0,) * len(given)], given)).columns
        == expected
    )


def test_curate_products_raises_on_missing_required_columns(spark):
    with pytest.raises(ValueError, match="category, rating_rate"):
        curate_products(spark.createDataFrame([(1.0,)], ["price"]))


def test_feed_records_load_preserves_all_values(spark, tables, tmp_path):
    column_stats = collect_rows(
        feeds.feed_records_load(spark, tables.path, str(tmp_path))
    )
    expected = [
        plain_feeds.flatten_record(record)
        for run in plain_feeds.build_runs(tables)
        for record in run.records
    ]
    n_values = sum(
        value is not None for record in expected for value in record.values()
    )
    n_metadata_columns = len([*RUN_KEY, *RECORD_ORDER, "ingestion_timestamp"])
    assert sum(
        column["n_values"] for column in column_stats
    ) == n_values + n_metadata_columns * len(expected)
    types = {column["column_name"]: column["column_type"] for column in column_stats}
    assert (types["rating_count"], types["rating_rate"], types["price"]) == (
        "bigint",
        "double",
        "double",
    )
    assert types["price_string"] == "string"

    records_df = (
        Store(spark, str(tmp_path)).read("records").orderBy(*RUN_KEY, *RECORD_ORDER)
    )
    assert [
        column["column_name"]
        for column in sorted(column_stats, key=lambda c: c["position"])
    ] == records_df.columns
    assert collect_tuples(records_df.select("rating_rate")) == [
        (record.get("rating.rate"),) for record in expected
    ]


def test_unwrap_records_handles_array_and_envelope_responses(spark):
    records_df = unwrap_records(
        make_responses_df(
            spark, '[{"b": 1, "a": 2}, {}]', '{"products": [{"c": null}]}', "[]", "7"
        )
    )
    assert collect_tuples(records_df) == [
        (0, 0, '{"b":1,"a":2}'),
        (0, 1, "{}"),
        (1, 0, '{"c":null}'),
    ]


def test_streaming_parser_matches_variant_parser(spark, tables, monkeypatch):
    def collect_parsed_rows():
        return collect_tuples(
            parse_products(read_responses(spark, tables.path))
            .drop("body")
            .orderBy("response_id")
        )

    variant_rows = collect_parsed_rows()
    monkeypatch.setattr(json_values, "MAX_VARIANT_TEXT_BYTES", -1)
    assert collect_parsed_rows() == variant_rows


def test_body_exceeding_variant_size_limit_is_fully_parsed(spark):
    record = json.dumps({"id": 7, "description": "x" * 4_000})
    body = concat(
        lit('{"products": ['), repeat(lit(f"{record},"), col("n")), lit('{"id": 8}]}')
    )
    single_row_df = spark.range(40_000, 40_001, numPartitions=1).toDF("n")
    large_response_df = single_row_df.select(
        lit(200).alias("http_status"), body.alias("body")
    )
    parsed_df = parse_responses(large_response_df).select(
        json_values.is_json(col("body")), "shape", "n_records"
    )
    assert collect_tuples(parsed_df) == [(True, "envelope", 40_001)]
    assert unwrap_records(large_response_df, keep=[]).count() == 40_001


@pytest.mark.parametrize("body", ['{"items": []}', '{"products": null}', "7", "[{"])
def test_unwrap_records_raises_on_invalid_body_in_strict_mode(spark, body):
    with pytest.raises(PySparkException, match="Not a list of records"):
        unwrap_records(make_responses_df(spark, body), strict=True).collect()
