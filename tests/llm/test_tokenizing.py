"""Compare per-word encoding and token counts with the tokenizer library's output on full texts."""

import json
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from shelfline.llm import tasks, words
from shelfline.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from shelfline.llm.tokenizer import (
    Encoder,
    parse_tokenizer,
    read_definition,
    select_splitter,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    BYTES,
    WORDS,
    library,
    reference_token_ids,
    generate_text,
)
from tests.support.tables import get_query_plan, collect_tuples

FRAGMENTS = [
    *" \n\t.,!*/'sAJéÉß1\u00a0\u2003\u0085\u3000\u0301\u030cΣ日🙂",
    "'ll",
    "<|endoftext|>",
    " the",
    "  ",
]
TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=2)
).map("".join)


@pytest.fixture(scope="module", params=[WORDS, BYTES], ids=["word ends", "bytes"])
def path(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def encoder(spark, path) -> Encoder:
    return Encoder(read_definition(spark, path))


@pytest.fixture(scope="module")
def counter(spark, path) -> TokenCounter:
    return TokenCounter(
        read_definition(spark, path), find_single_token_strings(library(path))
    )


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode(pa.array(texts, pa.string())).as_lists().to_pylist()


@settings(max_examples=300, deadline=None)
@given(texts=strategies.lists(TEXT_STRATEGY))
def test_ids_and_counts_match_reference_tokenizer(path, encoder, counter, texts):
    expected = [reference_token_ids(path, text) for text in texts]
    assert encode_texts(encoder, texts) == expected
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == [
        len(ids) for ids in expected
    ]


def test_word_cache_eviction_does_not_change_ids(spark, path, monkeypatch):
    monkeypatch.setattr(words, "CACHED_WORDS", 50)
    encoder = Encoder(read_definition(spark, path))
    rng = random.Random(0)
    for texts in ([generate_text(rng, 200), "x" * 100] for _ in range(4)):
        assert encode_texts(encoder, texts) == [
            reference_token_ids(path, text) for text in texts
        ]


def test_unknown_pre_tokenizer_falls_back_to_full_text_encoding(spark):
    config = json.loads(read_definition(spark, BYTES))
    assert select_splitter(json.dumps(config)) is words.split_words
    config["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(config)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        parse_tokenizer(definition).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert encode_texts(Encoder(definition), texts) == expected


def test_vocabulary_entry_is_single_token_only_if_reachable_by_merges(spark):
    config = json.loads(read_definition(spark, BYTES)) | {"added_tokens": []}
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    config["model"] |= {
        "vocab": vocabulary,
        "merges": [["a", "b"], ["b", "c"], ["a", "bc"]],
    }
    single_tokens = find_single_token_strings(parse_tokenizer(json.dumps(config)))
    assert single_tokens == {"a", "b", "c", "ab", "bc"}
    assert TokenCounter(json.dumps(config), single_tokens).count(
        pa.array(["abc", "bc"])
    ).to_pylist() == [2, 1]


def test_split_batch_covers_all_rows_within_size_limits(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 1000)
    monkeypatch.setattr(tasks, "SLICE_ROWS", 20)
    texts = pa.array(["x" * size for size in [0] * 50 + [5000] + [90] * 100])
    parts = list(tasks.split_batch(texts))
    assert [n for part in parts for n in range(part.start, part.stop)] == list(
        range(len(texts))
    )
    assert all(
        len(texts[part]) <= 20 and sum(map(len, texts[part].to_pylist()[1:])) <= 1000
        for part in parts
    )


def test_count_tokens_covers_all_rows_without_shuffle(docs, rows, path):
    counts = count_tokens(docs, path)
    expected = [
        (
            row["doc_id"],
            len((row["text"] or "").encode()),
            len(reference_token_ids(path, row["text"])),
        )
        for row in rows
    ]
    assert Counter(collect_tuples(counts)) == Counter(expected)
    assert "Exchange" not in get_query_plan(counts)


def test_count_tokens_handles_empty_input(no_docs):
    assert count_tokens(no_docs, BYTES).isEmpty()
