import hashlib
import random
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from shelfline.llm import exact_dedup
from shelfline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from shelfline.llm.sql import EXACT_DUPLICATE_GROUPS
from tests.llm.corpus import DOCUMENT_SCHEMA, to_multiset
from tests.support.tables import get_query_plan, collect_rows, collect_tuples


@pytest.fixture(scope="module")
def copied(rows) -> list[dict]:
    """Return rows with near-duplicates and a hot key (a third of the table) whose top-ranked row is duplicated."""
    hot_key_rows = [
        {"doc_id": doc_id, "text": "hot"}
        for doc_id in (None, *range(5000, 5100), 5099, 5099)
    ]
    duplicates = [
        {"doc_id": 6000 + n, "text": row["text"]} for n, row in enumerate(rows[:20])
    ]
    near_duplicates = [
        {"doc_id": 7000 + n, "text": text}
        for n, text in enumerate(["Hot", "hot ", "é", "e\u0301"])
    ]
    return (
        rows
        + hot_key_rows
        + duplicates
        + near_duplicates
        + [{"doc_id": None, "text": "only without ids"}] * 2
    )


@pytest.mark.parametrize("counters", [1, 4, None])
def test_groups_match_reference_sql_for_any_heavy_hitter_count(
    as_table, copied, as_if_large, counters
):
    with duckdb.connect() as connection:
        connection.register("documents", pa.Table.from_pylist(copied, DOCUMENT_SCHEMA))
        expected = connection.sql(EXACT_DUPLICATE_GROUPS).fetchall()
    assert Counter(
        collect_tuples(find_exact_duplicates(as_table(copied), counters))
    ) == Counter(expected)


def test_groups_match_direct_text_comparison(as_table, copied):
    ids_by_text = defaultdict(list)
    expected = Counter()
    for row in sorted(
        copied, key=lambda row: (row["doc_id"] is not None, row["doc_id"]), reverse=True
    ):
        ids_by_text[row["text"] or ""].append(row["doc_id"])
    for text, ids in ids_by_text.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    assert Counter(collect_tuples(find_exact_duplicates(as_table(copied)))) == expected


@pytest.mark.parametrize("counters", [1, None])
def test_deduplication_keeps_one_complete_row_per_text(as_table, copied, counters):
    expected_by_text = {
        row["text"] or "": row
        for row in sorted(copied, key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    }
    docs = as_table(copied)
    deduped_df = drop_exact_duplicates(docs, counters)
    assert deduped_df.dtypes == docs.dtypes
    assert to_multiset(collect_rows(deduped_df)) == to_multiset(
        expected_by_text.values()
    )


def test_misra_gries_respects_size_and_error_bounds(as_table):
    rng = random.Random(0)
    keys = [int(rng.paretovariate(0.6)) for _ in range(5000)]
    keys_df = as_table(
        [{"key": key} for key in keys], pa.schema({"key": pa.int64()}), n_files=7
    )
    summary = dict(collect_tuples(misra_gries(keys_df, 15)))
    exact_counts = Counter(keys)
    max_error = len(keys) / 16
    assert len(summary) <= 15
    assert all(
        count - max_error <= summary.get(key, 0) <= count
        for key, count in exact_counts.items()
    )


def test_misra_gries_shuffles_only_sketches(as_table, as_if_large):
    keys_df = as_table(
        [{"key": n} for n in range(100)], pa.schema({"key": pa.int64()}), n_files=3
    )
    plan = misra_gries(keys_df, 15)._jdf.queryExecution().executedPlan().toString()
    assert "partial_approx_top_k_accumulate" in plan.rpartition("Exchange")[2]


def test_query_plans_contain_no_python_udfs(docs, stored_plans):
    plans = stored_plans(exact_dedup)
    plans.extend(
        [
            get_query_plan(find_exact_duplicates(docs)),
            get_query_plan(drop_exact_duplicates(docs)),
        ]
    )
    assert "sha2" in plans[0] and not any(
        node in plan for plan in plans for node in ("Python", "Arrow", "Pandas")
    )


def test_empty_table_returns_no_rows(no_docs):
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )
