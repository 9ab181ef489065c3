"""Validate strict JSON parsing, flattening and block-wise reads against Python's parser, using synthetic JSON."""

import itertools
import json
import random
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from shelfline.functions import json_scans, json_values
from shelfline.functions.json_leaves import extract_leaves
from shelfline.sources import responses as response_source
from shelfline.sources.responses import parse_responses, record_leaves, record_texts
from shelfline.storage import files
from shelfline.storage.scratch import materialize
from tests.support import documents, plain_feeds
from tests.support.awkward import RESPONSE_BODIES
from tests.support.tables import collect_tuples

EDGE_CASE_BODIES = [
    '[{"id": 1}],"end of frame"',
    '[{"id": 1}],"end of frame"]',
    '[{"id": 1}],"total":2',
    '{"products": [{}], "products": "[{}]"}',
    '{"products": [{}], "products": [5]}',
    '{"products": [,{}]}',
    '{"products": [{},,{}]}',
    '{,"products": [{}]}',
    '{"products": [{}],}',
    '{"products": [{}, {}}]',
    '{"products": {"a": {}, "b": {}}}',
    '{"products": [{}], "more": {"a": 1, 2}}',
    '{"ids": [1, 2, 3], "products": [{}, {"n": 1e999, "t": "Infinity"}], "more": {"a": 1, "products": 2}}',
]

# These exceed the nesting depth and key length limits of Spark's parser.
DEEP = "[" * 1_200 + "]" * 1_200
LONG_KEY = json.dumps("k\n" * 30_000)


@pytest.fixture
def tune(monkeypatch) -> Iterator:
    """Yield a setter for patching module constants, clearing cached expressions before and after the test."""

    def clear_caches() -> None:
        for function in vars(response_source).values():
            if hasattr(function, "cache_clear"):
                function.cache_clear()

    clear_caches()
    yield monkeypatch.setattr
    clear_caches()


@pytest.fixture(scope="module")
def bodies() -> list[str | None]:
    rng = random.Random(0)
    return [
        *RESPONSE_BODIES,
        *EDGE_CASE_BODIES,
        *[documents.random_response_body(rng) for _ in range(1500)],
    ]


def make_responses_df(spark, bodies):
    table = pa.table({"n": range(len(bodies)), "body": pa.array(bodies, pa.string())})
    return (
        spark.createDataFrame(table).repartition(4).withColumn("http_status", lit(200))
    )


def make_blocks_df(spark, blocks_per_document: list[list[bytes]]):
    rows = [
        (n, block_no, content)
        for n, blocks in enumerate(blocks_per_document)
        for block_no, content in enumerate(blocks)
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["n", "block_no", "content"])
    ).repartition(4)


def is_strict_json(body: str | None) -> bool:
    try:
        plain_feeds.decode(body)
    except ValueError:
        return False
    return True


def test_extract_leaves_preserves_order_type_and_literal_text(spark):
    rng = random.Random(1)
    records = [
        *[documents.random_record(rng, 5) for _ in range(3000)],
        '{"k":' * 400 + "1.10" + "}" * 400,
    ]
    actual = dict(
        collect_tuples(
            make_responses_df(spark, records).select("n", extract_leaves(col("body")))
        )
    )
    for n, record in enumerate(records):
        assert actual[n] == documents.reference_leaves(record), record


def test_record_with_many_dynamic_keys_is_fully_flattened(spark):
    daily_entries = ", ".join(
        f'"day {n % 40_000}": {{"units": {n}}}' for n in range(40_001)
    )
    record = f'{{"sold": {{{daily_entries}}}, "id": 1}}'
    assert collect_tuples(
        make_responses_df(spark, [record]).select(extract_leaves(col("body")))
    ) == [(documents.reference_leaves(record),)]


def test_fallback_scanner_matches_parser(spark, bodies, tune):
    parser_leaves = dict(
        collect_tuples(
            parse_responses(make_responses_df(spark, bodies)).select(
                "n", record_leaves()
            )
        )
    )
    tune(json_scans, "_SAFE_BRACKETS", -1)
    tune(json_scans, "_SHALLOW", r"\s*+[^\[{][\s\S]*")
    tune(json_values, "MAX_VARIANT_TEXT_BYTES", -1)
    parsed_df = parse_responses(make_responses_df(spark, bodies))
    for n, texts, leaves in collect_tuples(
        parsed_df.select("n", record_texts(), record_leaves())
    ):
        expected = documents.parse_response_records(bodies[n])
        assert json.dumps(texts and [json.loads(text) for text in texts]) == json.dumps(
            expected
        ), bodies[n]
        assert leaves == parser_leaves[n], bodies[n]


def test_row_group_size_is_bounded_when_large_rows_follow_small_row(spark, tmp_path):
    rng = random.Random(0)
    rows = [("{}",), *[(rng.randbytes(1 << 19).hex(),) for _ in range(24)]]
    materialize(
        spark.createDataFrame(rows, "text string").coalesce(1),
        str(tmp_path / "parts"),
        **files.LARGE_ROW_OPTIONS,
    )
    (footer,) = map(pq.read_metadata, tmp_path.glob("parts/*.parquet"))
    assert footer.num_rows == len(rows)
    assert (
        max(footer.row_group(n).total_byte_size for n in range(footer.num_row_groups))
        < 8 << 20
    )
