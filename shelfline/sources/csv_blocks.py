"""Parallel reading of large CSV files stored as text blocks split at arbitrary offsets.

Record boundaries within a block depend on the parser state at the start of that block. Each block is
therefore scanned once per possible state, and a prefix scan over those small summaries resolves the actual
states. A file is then split into small sheets: the complete records of each block, and the records that span blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    greatest,
    length,
    lit,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
)

from shelfline.functions.columns import let
from shelfline.functions.csv_text import (
    BOM,
    ends_inside_quotes,
    first_record,
    has_line_end,
    split_records_with_blanks,
    strip_bom,
)
from shelfline.operators.frames import compute_once
from shelfline.operators.joins import join_dimension
from shelfline.operators.ordered import with_preceding_max
from shelfline.operators.prefixes import prefix_scan
from shelfline.storage.scratch import materialize

# Sort key for the chunks of a file: the block a chunk starts in, and whether it extends past that block.
CHUNK_ORDER = ["at", "is_spanning"]

# Parser states: at the start of the file, where a quote would open or continue a quoted cell, inside
# an unquoted cell, or inside a quoted cell. Each state has a text prefix that puts the parser in it.
_START, _READY, _UNQUOTED, _QUOTED = range(4)
_STATE_PREFIXES = ["", "", "x", '"']

_BLOCK_KEY = ["file_id", "at"]


def blocks_to_sheets(blocks: DataFrame) -> DataFrame:
    """Split files into small sheets keyed by ``file_id`` and ``CHUNK_ORDER``. Each ``content`` includes the file's header.

    ``blocks`` has a unique ``block_id``, a ``file_id`` and a ``content``. Files with no records produce no rows.
    """
    min_id, max_id = blocks.agg(F.min("block_id"), F.max("block_id")).first()
    indexed = blocks.select(
        "file_id", (col("block_id") - (min_id or 0)).alias("at"), "content"
    )
    split_blocks = _split_at_line_boundaries(
        indexed.filter(col("content") != ""), (max_id or 0) - (min_id or 0)
    )

    # A spanning record starts in the last block with a line ending and includes the heads of the following blocks.
    heads = split_blocks.select(
        "file_id",
        coalesce("opener", lit(-1)).alias("start"),
        "at",
        col("head").alias("text"),
    )
    tails = split_blocks.filter(col("tail").isNotNull()).select(
        "file_id", col("at").alias("start"), "at", "tail"
    )
    concatenated = expr("listagg(text) WITHIN GROUP (ORDER BY `at`)")
    spanning = (
        heads.union(tails)
        .groupBy("file_id", "start")
        .agg(concatenated.alias("content"))
    )
    spanning = materialize(
        spanning.withColumns(
            {"first": first_record(col("content")), "is_spanning": lit(True)}
        )
    )
    complete = split_blocks.select(
        *_BLOCK_KEY,
        col("middle").alias("content"),
        "first",
        lit(False).alias("is_spanning"),
    )
    chunks = complete.union(spanning).filter(col("first").isNotNull())

    headers = chunks.groupBy("file_id").agg(
        F.min(struct(*CHUNK_ORDER, "first")).alias("header")
    )
    has_header = (col("at") == col("header.at")) & (
        col("is_spanning") == col("header.is_spanning")
    )
    header = when(has_header, "").otherwise(concat("header.first", lit("\n")))
    # The file's original BOM was already stripped. Prepend one for the sheet parser to strip instead.
    content = concat(lit(BOM), header, "content")
    return join_dimension(chunks.drop("first"), headers, ["file_id"]).select(
        "file_id", *CHUNK_ORDER, content.alias("content")
    )


def _split_at_line_boundaries(blocks: DataFrame, max_block_index: int) -> DataFrame:
    """Split each block into the ``head`` before its first line ending, the ``tail`` after its last, and the ``middle``.

    ``opener`` is the closest preceding block in the file with a line ending outside quotes, and ``first`` is the
    first record in ``middle``.
    """
    prefixed_texts = [
        _with_state_prefix(lit(state)) for state in (_START, _READY, _UNQUOTED, _QUOTED)
    ]
    exits = array(*[let(text, _exit_state) for text in prefixed_texts])
    breaks = array(*map(has_line_end, prefixed_texts))
    summaries = materialize(
        blocks.select(*_BLOCK_KEY, exits.alias("exits"), breaks.alias("breaks"))
    )
    states = materialize(
        summaries.join(
            _resolve_entry_states(summaries.drop("breaks"), max_block_index), _BLOCK_KEY
        )
    )
    line_break_block = when(col("breaks")[col("state")], col("at"))
    states = with_preceding_max(
        states, ["file_id"], ["at"], line_break_block, "opener"
    ).select(*_BLOCK_KEY, "state", "opener")

    lines, n_lines = col("lines"), size("lines")
    split_blocks = compute_once(
        blocks.join(states, _BLOCK_KEY),
        lines=split_records_with_blanks(_with_state_prefix(col("state"))),
    )
    return materialize(
        split_blocks.select(
            *_BLOCK_KEY,
            "opener",
            substr(lines[0], length(lit(_STATE_PREFIXES)[col("state")]) + 1).alias(
                "head"
            ),
            array_join(F.slice(lines, 2, greatest(n_lines - 2, lit(0))), "\n").alias(
                "middle"
            ),
            when(n_lines > 1, element_at(lines, -1)).alias("tail"),
        ).withColumn("first", first_record(col("middle")))
    )


def _with_state_prefix(state: Column) -> Column:
    """Prefix the block's content so that it parses as if the parser had started in ``state``."""
    content = col("content")
    return when(state == _START, strip_bom(content)).otherwise(
        concat(lit(_STATE_PREFIXES)[state], content)
    )


def _exit_state(text: Column) -> Column:
    is_ready = ends_inside_quotes(concat(text, lit('"')))
    return (
        when(ends_inside_quotes(text), _QUOTED)
        .when(is_ready, _READY)
        .otherwise(_UNQUOTED)
    )


def _resolve_entry_states(blocks: DataFrame, max_block_index: int) -> DataFrame:
    """Compute each block's entry ``state`` from ``exits``, which maps every entry state to an exit state."""

    def compose_transitions(first: Column, second: Column) -> Column:
        return transform(first, lambda state: second[state])

    identity = sequence(lit(_START), lit(_QUOTED))
    scanned = prefix_scan(
        blocks.withColumnRenamed("exits", "value"),
        ["file_id"],
        compose_transitions,
        identity,
        max_block_index,
    )
    return scanned.select(*_BLOCK_KEY, col("before")[_START].alias("state"))
