"""Test benchmark decontamination. All benchmark items and their edited copies are synthetic."""

import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, strategies

from shelfline.llm import item_index
from shelfline.llm.cgk import closest_passage
from shelfline.llm.decontamination import drop_contaminated, find_contamination
from shelfline.llm.item_index import ItemIndex, tokenize_words
from tests.llm.corpus import to_multiset, generate_text, word
from tests.support.tables import get_query_plan, collect_rows

BENCHMARK_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "text": pa.string(),
        "bytes": pa.string(),
        "end": pa.string(),
    }
)
SYMBOLS = strategies.integers(1, 4)


def reference_edit_distance(pattern: list, text: list, anywhere: bool = True) -> int:
    """Return the edit distance to the closest substring, or to the full text if `anywhere` is false."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = tokenize_words(text)
    for i in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[i : i + 1] = rng.choice([[], [word(rng)], [word(rng), words[i]]])
    return " ".join(words)


def search(items: list[str], texts: list[str]) -> list[list[dict]]:
    return (
        ItemIndex(list(enumerate(items)), 0.2, 0.99).search(pa.array(texts)).to_pylist()
    )


@given(
    strategies.lists(SYMBOLS, min_size=1, max_size=80),
    strategies.lists(SYMBOLS, max_size=80),
)
def test_closest_passage_matches_reference_edit_distance(pattern, text):
    edits, start, end = closest_passage(pattern, text)
    assert (
        edits
        == reference_edit_distance(pattern, text)
        == reference_edit_distance(pattern, text[start:end], anywhere=False)
    )


def test_search_has_high_recall_and_no_false_positives():
    rng = random.Random(0)
    items = [
        generate_text(rng, length) for length in (5, 7, 10, 15, 20, 26, 35, 50, 62, 90)
    ]
    edit_percents = [10, 40] + [20] * 14
    edited_items = [
        apply_random_edits(rng, item, len(tokenize_words(item)) * percent // 100)
        for item in items
        for percent in edit_percents
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(20))} {passage} {generate_text(rng, rng.randrange(20))}"
        for passage in edited_items
    ]
    distances = {
        (row, item_id): reference_edit_distance(
            tokenize_words(item), tokenize_words(text)
        )
        for row, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= len(tokenize_words(items[pair[1]])) // 5
    }
    actual = {
        (row, m["item_id"]): m["edits"]
        for row, matches in enumerate(search(items, texts))
        for m in matches
    }
    assert actual.items() <= expected.items()
    assert len(expected) >= 150 and len(actual) >= 0.98 * len(expected)


@pytest.mark.parametrize("percent", [10, 20])
def test_finds_items_with_missing_prefix_at_document_start(percent):
    rng = random.Random(4)
    items = [
        generate_text(rng, length)
        for length in (5, 10, 15, 26, 40, 50, 62, 90)
        for _ in range(50)
    ]
    item_words = [tokenize_words(item) for item in items]
    suffixes = [words[len(words) * percent // 100 :] for words in item_words]
    texts = [
        f"{' '.join(suffix)} {generate_text(rng, n % 2 * 20)}"
        for n, suffix in enumerate(suffixes)
    ]
    actual = {
        (row, m["item_id"]): m["edits"]
        for row, matches in enumerate(search(items, texts))
        for m in matches
    }
    assert all(
        edits == reference_edit_distance(item_words[item], tokenize_words(texts[row]))
        for (row, item), edits in actual.items()
    )
    assert sum((n, n) in actual for n in range(len(items))) >= 0.99 * len(items)


def test_finds_unedited_items_of_any_length_with_correct_offsets():
    rng = random.Random(1)
    items = [generate_text(rng, length) for length in (*range(1, 70), 300, 2000)]
    texts = [
        item if n % 2 else f"{'filler ' * n}\"{item.upper()}\",tail"
        for n, item in enumerate(items)
    ]
    for n, matches in enumerate(search(items, texts)):
        start = 0 if n % 2 else n
        assert {
            "item_id": n,
            "start": start,
            "end": start + len(tokenize_words(items[n])),
            "edits": 0,
        } in matches


def test_short_items_use_exact_matching():
    rng = random.Random(5)
    items = [
        " ".join(rng.choices("abcd", k=length))
        for length in (1, 2, 3, 4)
        for _ in range(8)
    ]
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(12))) for _ in range(300)]
    for text, matches in zip(texts, search(items, texts)):
        expected = {
            (n, text.index(item) // 2, 0)
            for n, item in enumerate(items)
            if item in text
        }
        assert sorted(
            (m["item_id"], m["start"], m["edits"]) for m in matches
        ) == sorted(expected)


def test_finds_items_with_shared_prefix_without_verifying_every_item(monkeypatch):
    rng, verify_calls = random.Random(6), []
    prefix = generate_text(rng, 11)
    items = [
        f"{prefix} {generate_text(rng, rng.randrange(15, 50))}" for _ in range(3_000)
    ]
    passages = [
        apply_random_edits(rng, item, len(tokenize_words(item)) // 5)
        for item in items[:150]
    ] + [prefix] * 50
    texts = [
        f"{generate_text(rng, 100)} {passage} {generate_text(rng, 100)}"
        for passage in passages
    ]
    monkeypatch.setattr(
        item_index,
        "closest_passage",
        lambda *args: verify_calls.append(1) or closest_passage(*args),
    )
    actual = {
        (row, m["item_id"]): m["edits"]
        for row, matches in enumerate(search(items, texts))
        for m in matches
    }
    assert all(
        edits
        == reference_edit_distance(tokenize_words(items[n]), tokenize_words(texts[row]))
        for (row, n), edits in actual.items()
    )
    assert sum((n, n) in actual for n in range(150)) >= 147 and len(
        verify_calls
    ) < 3 * len(texts)


def test_finds_long_item_with_missing_prefix_within_memory_limit():
    item = generate_text(random.Random(7), 10_000)
    tracemalloc.start()
    try:
        [[match]] = search(
            [item], [" ".join(["other"] * 2_000 + tokenize_words(item)[2_000:])]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (match["end"], match["edits"]) == (10_000, 2_000) and peak_bytes < 100 << 20


def test_matches_do_not_cross_document_boundaries():
    words = generate_text(random.Random(2), 40).split()
    assert search([" ".join(words)], [" ".join(words[:20]), " ".join(words[20:])]) == [
        [],
        [],
    ]


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_drops_only_contaminated_rows(as_table, rows, block_bytes):
    rng = random.Random(3)
    items = [
        (1, generate_text(rng, 30)),
        (2, generate_text(rng, 45)),
        (None, generate_text(rng, 20)),
        (3, "天地玄黄宇宙洪荒日月盈昃"),
    ]
    too_short_items = [(4, None), (5, ""), (6, "the of")]
    all_items = [*items, items[0], (7, items[1][1]), *too_short_items]
    benchmark_df = as_table(
        [{"item_id": item_id, "text": text} for item_id, text in all_items],
        BENCHMARK_SCHEMA,
    )
    leaked_item_ids = {
        (101, f"{generate_text(rng, 20_000)} {items[0][1]}"): {1},
        (None, f"{items[1][1]} {generate_text(rng, 50)} " * 40 + items[2][1]): {
            2,
            7,
            None,
        },
        (600, f"引{items[3][1]}用"): {3},
    }
    docs = as_table(
        rows + [{"doc_id": doc_id, "text": text} for doc_id, text in leaked_item_ids]
    )

    actual = collect_rows(
        find_contamination(docs, benchmark_df, min_words=3, block_bytes=block_bytes)
    )
    expected = [(row["doc_id"], 0, frozenset()) for row in rows]
    expected += [
        (doc_id, len(ids), frozenset(ids))
        for (doc_id, _), ids in leaked_item_ids.items()
    ]
    assert Counter(
        (
            row["doc_id"],
            len(row["matches"]),
            frozenset(match["item_id"] for match in row["matches"]),
        )
        for row in actual
    ) == Counter(expected)
    clean_df = drop_contaminated(
        docs, benchmark_df, min_words=3, block_bytes=block_bytes
    )
    assert to_multiset(collect_rows(clean_df)) == to_multiset(
        rows
    ) and "hashpartitioning" not in get_query_plan(clean_df)


def test_handles_empty_tables(as_table, docs, rows, no_docs):
    assert to_multiset(
        collect_rows(drop_contaminated(docs, as_table([], BENCHMARK_SCHEMA)))
    ) == to_multiset(rows)
    assert find_contamination(
        no_docs, as_table([{"item_id": 1, "text": "a b c d e f"}], BENCHMARK_SCHEMA)
    ).isEmpty()
