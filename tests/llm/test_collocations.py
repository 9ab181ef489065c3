"""Test the FM-index and collocation mining against brute-force counts. All text is synthetic."""

import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import collocations, jobs
from shelfline.llm.collocations import (
    PhraseCounts,
    count_phrases,
    score_collocations,
    top_collocations,
)
from shelfline.llm.fm_index import SEPARATOR_ID, FmIndex
from shelfline.llm.sql import TOP_COLLOCATIONS
from tests.llm.corpus import DOCUMENT_SCHEMA
from tests.support.tables import Tables, assert_same_rows, collect_tuples

DOCUMENT_SCHEMA_WITH_LANG = DOCUMENT_SCHEMA.append(
    pa.field("lang", pa.string())
).append(pa.field("phrase", pa.string()))
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCORED_COLUMNS = (
    "lang",
    "phrase",
    "count",
    "n_words",
    "score",
    "cut",
    "left_count",
    "right_count",
)


@pytest.fixture(scope="module")
def multilingual(rows) -> list[dict]:
    fixed_texts = [
        "the New York stock exchange fell",
        "in NEW york; new\tyork city",
        "ÉTÉ été sec",
        "la " * 300,
        "x\x0by",
    ]
    all_rows = [
        *rows,
        *[
            {"doc_id": 5, "text": text, "phrase": "other"}
            for text in fixed_texts
            for _ in range(12)
        ],
    ]
    return [
        row | {"lang": ["en", "en", None, "und", "fr"][n % 5]}
        for n, row in enumerate(all_rows)
    ]


def reference_contexts(rows: list[dict], max_words: int) -> dict[tuple, list[tuple]]:
    """Return the previous and next word of each phrase occurrence, keyed by language and phrase."""
    contexts = defaultdict(list)
    for row in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (row["text"] or "").translate(ASCII_LOWERCASE_TABLE)
        ):
            words = [None, *re.findall(r"[^ \t]+", segment), None]
            for size in range(1, max_words + 1):
                for i in range(1, len(words) - size):
                    contexts[row["lang"] or "und", *words[i : i + size]].append(
                        (words[i - 1], words[i + size])
                    )
    return contexts


def only(words: tuple, otherwise: object = None) -> object:
    return words[0] if len(set(words)) == 1 else otherwise


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 7))
def test_fm_index_returns_all_phrases_with_counts_and_extensions(word_ids, depth):
    ids = [*word_ids, SEPARATOR_ID]
    index = FmIndex(np.array(ids, np.int32), depth)
    phrases, ngrams = index.empty_phrase(), [()]
    for size in range(1, depth + 1):
        contexts = defaultdict(list)
        for i in range(len(ids) - size):
            if SEPARATOR_ID not in ids[i : i + size]:
                contexts[*ids[i : i + size]].append((ids[i - 1], ids[i + size]))
        expected = [
            (
                key,
                len(occurrences),
                *[only(side, SEPARATOR_ID) for side in zip(*occurrences)],
            )
            for key, occurrences in contexts.items()
        ]
        phrases = index.extend_left(phrases)
        ngrams = [
            (word, *ngrams[suffix_index])
            for word, suffix_index in zip(phrases.word, phrases.rest)
        ]
        actual = zip(
            ngrams,
            phrases.size,
            index.only_word_before(phrases),
            index.only_word_after(phrases),
        )
        assert list(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("min_count", "max_words", "shard_bytes"),
    [(1, 2, 1 << 20), (3, 5, 1), (400, 6, 1 << 20)],
)
def test_counts_are_exact_for_any_shard_size(
    as_table, multilingual, min_count, max_words, shard_bytes
):
    counts = count_phrases(
        as_table(multilingual, DOCUMENT_SCHEMA_WITH_LANG, 5),
        min_count,
        max_words,
        shard_bytes,
    )
    contexts = reference_contexts(multilingual, max_words)
    expected = [
        (" ".join(words), lang, len(occurrences), *map(only, zip(*occurrences)))
        for (lang, *words), occurrences in contexts.items()
        if len(occurrences) >= min_count
    ]
    assert expected and Counter(collect_tuples(counts.phrases)) == Counter(expected)
    n_words = Counter(
        key[0]
        for key, occurrences in contexts.items()
        if len(key) == 2
        for _ in occurrences
    )
    assert dict(collect_tuples(counts.totals)) == n_words


def test_hash_collisions_do_not_affect_phrase_counts(
    as_table, multilingual, monkeypatch
):
    docs = as_table(multilingual[-80:], DOCUMENT_SCHEMA_WITH_LANG)
    expected = Counter(collect_tuples(count_phrases(docs, 4).phrases))
    monkeypatch.setattr(collocations, "_CELLS_PER_MIN_COUNT", 0)
    assert Counter(collect_tuples(count_phrases(docs, 4).phrases)) == expected


def test_scores_and_ranks_match_brute_force(as_table, multilingual, as_if_large):
    counts = {
        key: len(occurrences)
        for key, occurrences in reference_contexts(multilingual, 5).items()
    }
    totals = Counter(
        key[0] for key in counts if len(key) == 2 for _ in range(counts[key])
    )
    candidates = {
        key: f" {' '.join(key[1:])} "
        for key in counts
        if len(key) > 2 and counts[key] >= 4
    }
    expected = []
    for (lang, *words), text in candidates.items():
        count, n_words = counts[lang, *words], totals[lang]
        if not any(
            key[0] == lang and text in other != text and counts[key] >= count
            for key, other in candidates.items()
        ):
            splits = [
                (k, counts[lang, *words[:k]], counts[lang, *words[k:]])
                for k in range(1, len(words))
            ]
            expected.append(
                (
                    lang,
                    text[1:-1],
                    count,
                    n_words,
                    *min(
                        (1000 * count * n_words // (split[1] * split[2]), *split)
                        for split in splits
                    ),
                )
            )
    scored_df = score_collocations(
        count_phrases(as_table(multilingual, DOCUMENT_SCHEMA_WITH_LANG), min_count=4)
    )
    assert sorted(collect_tuples(scored_df.select(*SCORED_COLUMNS))) == sorted(expected)
    phrases = {phrase for lang, phrase, *_ in expected if lang == "en"}
    assert {
        "new york",
        "new york stock exchange fell",
        "la la",
    } <= phrases and "york stock" not in phrases

    sorted_rows = sorted(expected, key=lambda row: (-row[4], -row[2], row[1].encode()))
    top_phrases = {
        lang: [row[1] for row in sorted_rows if row[0] == lang][:7] for lang in totals
    }
    expected_ranks = [
        (lang, rank, phrase)
        for lang in top_phrases
        for rank, phrase in enumerate(top_phrases[lang], 1)
    ]
    assert sorted(
        collect_tuples(top_collocations(scored_df, 7).select("lang", "rank", "phrase"))
    ) == sorted(expected_ranks)


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 10**12 - 1
    left_count = 10**13
    right_count = 10**13
    n_words = 10**15
    rows = [
        (phrase, "en", count, None, None)
        for phrase, count in [
            ("a b", phrase_count),
            ("a", left_count),
            ("b", right_count),
        ]
    ]
    schema = "phrase string, lang string, count long, always_before string, always_after string"
    totals_df = spark.createDataFrame([("en", n_words)], "lang string, n_words long")
    scored_df = score_collocations(
        PhraseCounts(spark.createDataFrame(rows, schema), totals_df, 5)
    )
    assert (
        collect_tuples(scored_df.select("score"))
        == [(1000 * phrase_count * n_words // (left_count * right_count),)]
        == [(9999,)]
    )


@pytest.mark.parametrize("texts", [[], [None, "", " .,\n"]])
def test_corpus_without_words_returns_no_phrases(as_table, texts):
    counts = count_phrases(
        as_table([{"text": text} for text in texts], DOCUMENT_SCHEMA_WITH_LANG),
        min_count=1,
    )
    assert (
        top_collocations(score_collocations(counts), 10).isEmpty()
        and counts.totals.isEmpty()
    )


def test_job_matches_reference_sql(spark, sample_dir):
    corpus = Tables(sample_dir, ["documents"])
    expected = corpus.sql(TOP_COLLOCATIONS)
    assert expected
    assert_same_rows(jobs.phrase_collocations(spark, corpus.path), expected)
