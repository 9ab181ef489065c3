"""Detection of benchmark contamination in training documents, including lightly edited items.

Texts are compared as word sequences, ignoring case and punctuation. The benchmark is broadcast in blocks.
Each task finds candidate matches for its documents using CGK walks and sampled keys, then verifies them by
exact edit distance. See ``item_index`` for details.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from shelfline.llm.item_index import ItemIndex
from shelfline.llm.rows import nest_row, doc_id, unnest_row, text_or_empty
from shelfline.llm.tasks import WorkerSingleton, map_text_batches, to_valid_utf8
from shelfline.operators.joins import join_dimension
from shelfline.operators.ordered import with_running_sum
from shelfline.storage.scratch import materialize

MAX_EDIT_RATIO = 0.2
RECALL = 0.99
# The benchmark is broadcast in blocks of this size, with one pass over the documents per block.
BLOCK_BYTES = 4 << 20

_MATCHES_SCHEMA = "array<struct<item_id: long, start: long, end: long, edits: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = MAX_EDIT_RATIO,
    recall: float = RECALL,
    min_words: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``, with ``item_id``, ``start``, ``end`` and ``edits`` per item found.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item matches a passage if their word-level edit
    distance is at most ``max_edit_ratio`` times the item's length. The best passage is reported, with offsets in
    words. Exact matches are always found, as is at least a ``recall`` fraction of those at the maximum distance.
    There are no false positives. Items may have any length, but those under five words must match exactly.
    Set ``min_words`` to ignore such short items. Items without words match nothing, and duplicate
    items count once. Null and empty documents have no matches.
    """
    annotated = _with_matches(
        docs.select(doc_id(), "text"),
        benchmark,
        max_edit_ratio,
        recall,
        min_words,
        block_bytes,
    )
    return annotated.select("row.doc_id", sort_array("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = MAX_EDIT_RATIO,
    recall: float = RECALL,
    min_words: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no matches, preserving all columns."""
    annotated = _with_matches(
        docs, benchmark, max_edit_ratio, recall, min_words, block_bytes
    )
    return unnest_row(annotated.filter(size("matches") == 0))


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float,
    recall: float,
    min_words: int,
    block_bytes: int,
) -> DataFrame:
    """Nest each document in a ``row`` struct and add its benchmark ``matches``.

    A single block needs no shuffle. With multiple blocks, each pass materializes only its matches, keyed by text digest.
    """
    if not (0 <= max_edit_ratio < 0.5 and 0 < recall < 1):
        raise ValueError(
            "The share of edits must be below one half, and the recall between 0 and 1"
        )

    def match_block(items: list[tuple[int | None, str]]) -> Column:
        index = WorkerSingleton(
            docs.sparkSession, ItemIndex, items, max_edit_ratio, recall, min_words
        )
        return map_text_batches(
            text_or_empty(), lambda texts: index.get().search(texts), _MATCHES_SCHEMA
        )

    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    first_two = list(islice(blocks, 2))
    if len(first_two) < 2:
        return nest_row(docs, match_block(list(chain(*first_two))).alias("matches"))
    digest = sha2(text_or_empty(), 256).alias("digest")
    block_matches = [
        materialize(docs.select(digest, explode(match_block(items))))
        for items in chain(first_two, blocks)
    ]
    matches = (
        reduce(DataFrame.union, block_matches)
        .distinct()
        .groupBy("digest")
        .agg(collect_list("col").alias("matches"))
    )
    annotated = join_dimension(nest_row(docs, digest), matches, ["digest"], "left")
    return annotated.withColumn(
        "matches", coalesce("matches", array().cast(_MATCHES_SCHEMA))
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield the deduplicated benchmark items in blocks that exceed ``block_bytes`` by at most one item."""
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"),
        to_valid_utf8(text_or_empty()).alias("text"),
    )
    item_bytes = octet_length("text") + 8
    items = items.distinct().withColumns(
        {"all": lit(0), "tie": xxhash64("text"), "bytes": item_bytes}
    )
    total_bytes = items.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes > block_bytes:
        items = materialize(
            with_running_sum(items, ["all"], ["item_id", "tie"], col("bytes"), "end")
        )
    else:
        items = items.withColumn("end", col("bytes"))
    for offset in range(0, total_bytes, block_bytes):
        block = items.filter(
            (col("end") - col("bytes")).between(offset, offset + block_bytes - 1)
        )
        if rows := block.select("item_id", "text").collect():
            yield [tuple(row) for row in rows]
