"""Near-duplicate detection with SimHash (Charikar, STOC 2002), finding every match within a Hamming radius.

If the bits are split into ``radius + 1`` bands, two fingerprints within the radius match on at least one band.
Fingerprints are therefore bucketed by each band and compared only within buckets. Oversized buckets are
split recursively on their remaining bits, which bounds the work per task without missing any match.
"""

import functools
import itertools
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    from_json,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from shelfline.llm.bit_slices import find_hamming_pairs, find_component_roots
from shelfline.llm.rows import nest_row, doc_id, unnest_row, text_or_empty
from shelfline.llm.tasks import map_text_batches
from shelfline.operators.components import connected_components
from shelfline.operators.joins import Dimension, join_dimension
from shelfline.storage.scratch import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
MAX_BUCKET_SIZE = 4096

_SEED = 42
_STRETCH_BYTES = 1 << 18
_WORD_END = re.compile(rb"\s|\Z")
_BUCKET_COLUMNS = ["mask", "key"]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id``.

    The component id is the smallest ``doc_id`` reachable through fingerprints that differ in at most ``radius``
    bits; it is null only if every id in the cluster is null. Texts without words have fingerprint 0 and are
    matched like any other. Duplicate rows each get a result, and sharing an id does not connect two rows.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprinted, radius).select(
        "fingerprint", col("leader.doc_id").alias("component_id")
    )
    clustered = join_dimension(
        fingerprinted.drop("identity"), clusters, ["fingerprint"]
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster: the one with the smallest id, with all its columns.

    Only the keys of duplicates are joined back. When there are few, they are broadcast and no text is shuffled.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    row_counts = fingerprinted.groupBy("fingerprint", "identity").count()
    clustered = join_dimension(
        row_counts,
        _cluster_fingerprints(fingerprinted, radius).select("fingerprint", "leader"),
        ["fingerprint"],
    )
    is_leader = col("identity") == col("leader")
    duplicate_keys = clustered.filter(~is_leader | (col("count") > 1)).select(
        _identity_to_key(col("identity")), is_leader.alias("leads")
    )
    duplicates = Dimension(duplicate_keys, ["key"])
    join_key = _identity_to_key(_row_identity())
    unique_leaders = unnest_row(duplicates.join_to(nest_row(docs, join_key), "anti"))
    if duplicates.rows.filter("leads").isEmpty():
        return unique_leaders
    # Use the other columns to break ties between rows with the same id and text, so retries are deterministic.
    tiebreaker = xxhash64(to_json(struct("*").dropFields("text")))
    tied_leaders = duplicates.join_to(
        nest_row(docs, join_key, tiebreaker.alias("tie"))
    ).filter("leads")
    ranked = tied_leaders.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("tie"))
    )
    return unique_leaders.union(unnest_row(ranked.filter(col("rank") == 1)))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle forms one shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py(), shingle_words)
                for text in texts.cast(pa.binary())
            ],
            pa.int64(),
        )

    return map_text_batches(text, fingerprint_batch, "long")


def build_similarity_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Build edges (``a``, ``b``) over distinct fingerprints, with the same connectivity as all pairs within ``radius``.

    Each bucket emits a spanning forest of its pairs, which avoids a quadratic number of edges in dense clusters.
    """
    if not 0 <= radius < max_bucket_size.bit_length():
        raise ValueError(
            "A bucket must be allowed 2 ** radius fingerprints, and the radius must not be negative"
        )
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks = [0]
    bucketed_dfs = []
    while masks:
        keyed = _explode_by_submask(pending, masks, radius)
        oversized = Dimension(
            keyed.groupBy(_BUCKET_COLUMNS)
            .count()
            .filter(col("count") > max_bucket_size)
            .drop("count"),
            _BUCKET_COLUMNS,
        )
        if not oversized.n_rows:
            bucketed_dfs.append(keyed)
            break
        bucketed_dfs.append(oversized.join_to(keyed, "anti"))
        pending = materialize(oversized.join_to(keyed, "semi"))
        # Safe to collect: the number of masks is bounded by the radius and split depth, not the row count.
        masks = [mask for (mask,) in oversized.rows.select("mask").distinct().collect()]
    buckets = (
        functools.reduce(DataFrame.unionByName, bucketed_dfs)
        .repartition(*_BUCKET_COLUMNS)
        .sortWithinPartitions(*_BUCKET_COLUMNS)
    )
    return buckets.mapInArrow(
        lambda batches: _iter_spanning_forests(batches, radius), "a long, b long"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2, bitorder="little"),
        "little",
        signed=True,
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles for one chunk of text at a time, to bound memory use on long texts."""
    words, start, is_short = [], 0, True
    while start < len(text):
        end = _WORD_END.search(text, start + _STRETCH_BYTES).end()
        words += text[start:end].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*[words[offset:] for offset in range(shingle_words)])
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
        start = end
    if is_short and words:
        yield [b" ".join(words)]


def _row_identity() -> Column:
    """Build a struct that identifies a row by id and text hash, since ids may repeat. Sorts by id, nulls last."""
    fields = (
        doc_id().isNull().alias("lacks_id"),
        doc_id(),
        xxhash64(text_or_empty()).alias("text"),
    )
    return struct(*fields).alias("identity")


def _identity_to_key(identity: Column) -> Column:
    return concat_ws(":", identity["doc_id"], identity["text"]).alias("key")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash = fingerprint(text_or_empty(), shingle_words)
    return materialize(
        docs.select(doc_id(), _row_identity(), simhash.alias("fingerprint"))
    )


def _cluster_fingerprints(rows: DataFrame, radius: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum row identity (``first``) and its cluster's (``leader``)."""
    nodes = materialize(
        rows.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = connected_components(
        materialize(build_similarity_edges(nodes, radius))
    ).withColumnRenamed("node", "fingerprint")
    labelled = materialize(nodes.join(components, "fingerprint", "left"))
    connected = labelled.filter(col("component").isNotNull())
    with_leaders = join_dimension(
        connected,
        connected.groupBy("component").agg(F.min("first").alias("leader")),
        ["component"],
    )
    singletons = labelled.filter(col("component").isNull()).withColumn(
        "leader", col("first")
    )
    return with_leaders.unionByName(singletons).drop("component")


def _explode_by_submask(
    fingerprints: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Explode each fingerprint into one row per band of the bits not yet covered by its mask."""
    refined_masks = {mask: _refine_mask(mask, radius) for mask in masks}
    mask_lookup = from_json(lit(json.dumps(refined_masks)), "map<string, array<long>>")
    keyed = fingerprints.select(
        "fingerprint", explode(mask_lookup[col("mask").cast("string")]).alias("mask")
    )
    keyed = keyed.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
    has_duplicate_masks = len({*itertools.chain(*refined_masks.values())}) < len(
        masks
    ) * (radius + 1)
    return keyed.distinct() if has_duplicate_masks else keyed


def _refine_mask(mask: int, radius: int) -> list[int]:
    free_bits = [bit for bit in range(64) if not mask >> bit & 1]
    refined_masks = [
        mask | sum(1 << bit for bit in free_bits[band :: radius + 1])
        for band in range(radius + 1)
    ]
    return [(value + (1 << 63)) % (1 << 64) - (1 << 63) for value in refined_masks]


def _iter_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forests from rows sorted by bucket. Buffer each batch's last bucket, as it may span batches."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in (*_BUCKET_COLUMNS, "fingerprint")],
            ]
        )
        last_bucket_start = _bucket_starts(rows).max(initial=0)
        buffered = rows[:, last_bucket_start:]
        yield _build_spanning_forest(rows[:, :last_bucket_start], radius)
    yield _build_spanning_forest(buffered, radius)


def _bucket_starts(rows: np.ndarray) -> np.ndarray:
    """Return the start index of every bucket except the first."""
    return np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1


def _build_spanning_forest(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    fingerprints = rows[2]
    ends = np.append(_bucket_starts(rows), len(fingerprints))
    roots = find_component_roots(
        len(fingerprints),
        *find_hamming_pairs(
            fingerprints, np.repeat(ends, np.diff(ends, prepend=0)), radius
        )
    )
    non_root_idx = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"a": fingerprints[non_root_idx], "b": fingerprints[roots[non_root_idx]]}
    )
