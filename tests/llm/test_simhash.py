import itertools
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfline.llm import simhash
from shelfline.llm.bit_slices import find_hamming_pairs
from shelfline.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    find_near_duplicates,
)
from tests.llm.corpus import to_multiset, generate_text
from tests.support.tables import get_query_plan, collect_rows, collect_tuples


def reference_fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def cluster_by_brute_force(fingerprints, radius: int) -> dict[int, frozenset]:
    edges = (
        pair
        for pair in itertools.combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= radius
    )
    return find_connected_components(fingerprints, edges)


def generate_clustered_fingerprints(
    rng: random.Random, n: int, bits=range(64)
) -> list[int]:
    """Generate distinct fingerprints by flipping a few bits of previously generated ones."""
    fingerprints = [to_signed_int64(rng.getrandbits(64)) for _ in range(3)]
    while len(set(fingerprints)) < n:
        fingerprints.append(
            to_signed_int64(
                rng.choice(fingerprints)
                ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 4)))
            )
        )
    return list(dict.fromkeys(fingerprints))


@pytest.fixture(scope="module")
def drifting(rows) -> list[dict]:
    """Return the base rows plus a near-duplicate chain with dissimilar endpoints and many exact duplicates."""
    rng = random.Random(3)
    words = generate_text(rng, 1500).split()
    chain = []
    for n in range(60):
        words[rng.randrange(len(words))] = "edited"
        chain.append({"doc_id": 9000 - n, "text": " ".join(words)})
    return (
        rows
        + chain
        + [
            {"doc_id": doc_id, "text": "Many\tCopies of this"}
            for doc_id in (None, *range(300, 400))
        ]
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_find_hamming_pairs_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(random.Random(radius), 400)
    bucket_sizes = [1, 63, 1, 2, 64, 200, 69]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    expected = [
        (i, j)
        for i in range(400)
        for j in range(i + 1, bucket_ends[i])
        if hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]
    assert (
        sorted(zip(*find_hamming_pairs(np.array(fingerprints), bucket_ends, radius)))
        == expected
    )


@pytest.mark.parametrize("max_bucket", [64, 4096])
def test_splitting_oversized_buckets_preserves_connected_components(
    as_table, settings, max_bucket
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    fingerprints = generate_clustered_fingerprints(
        random.Random(0), 700, bits=range(0, 64, 2)
    )
    df = as_table(
        [{"fingerprint": value} for value in fingerprints],
        pa.schema({"fingerprint": pa.int64()}),
    )
    edges = collect_tuples(build_similarity_edges(df, 2, max_bucket))
    assert find_connected_components(fingerprints, edges) == cluster_by_brute_force(
        fingerprints, 2
    )


def test_clusters_and_deduplicated_rows_match_brute_force(
    as_table, drifting, as_if_large
):
    fingerprints = [reference_fingerprint(row["text"]) for row in drifting]
    clusters = cluster_by_brute_force(fingerprints, 2)
    canonical_rows = {}
    assert (
        max(
            hamming_distance(a, b)
            for members in clusters.values()
            for a in members
            for b in members
        )
        > 4
    )
    for value, row in sorted(
        zip(fingerprints, drifting),
        key=lambda pair: (pair[1]["doc_id"] is None, pair[1]["doc_id"]),
    ):
        canonical_rows.setdefault(clusters[value], row)

    docs = as_table(drifting)
    expected = [
        (row["doc_id"], value, canonical_rows[clusters[value]]["doc_id"])
        for value, row in zip(fingerprints, drifting)
    ]
    assert Counter(collect_tuples(find_near_duplicates(docs))) == Counter(expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and to_multiset(
        collect_rows(deduped_df)
    ) == to_multiset(canonical_rows.values())


def test_dropping_few_duplicates_does_not_shuffle_text(as_table, rows):
    deduped_df = drop_near_duplicates(
        as_table([*rows[:20], rows[0] | {"doc_id": 9_999}])
    )
    assert to_multiset(collect_rows(deduped_df)) == to_multiset(
        rows[:20]
    ) and "hashpartitioning" not in get_query_plan(deduped_df)


@pytest.mark.parametrize("stretch_bytes", [1, 50])
def test_fingerprint_is_independent_of_chunk_size(rows, monkeypatch, stretch_bytes):
    monkeypatch.setattr(simhash, "_STRETCH_BYTES", stretch_bytes)
    for row in rows:
        assert simhash._compute_fingerprint(
            (row["text"] or "").encode(), 3
        ) == reference_fingerprint(row["text"])


def test_empty_input_returns_empty_output(no_docs):
    assert (
        find_near_duplicates(no_docs).isEmpty()
        and drop_near_duplicates(no_docs).isEmpty()
    )
