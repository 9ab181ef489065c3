"""Chat formatting by token-level assembly.

The text of each turn is encoded separately, and the markers around it are inserted as reserved ids
outside the vocabulary. No token spans a marker, and no text can produce one. Control strings in a
text are also escaped, so the formatted string is as unambiguous as its ids.
"""

import hashlib
import itertools
import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfline.llm.tasks import (
    WorkerSingleton,
    Ragged,
    expand_counts,
    lengths_to_offsets,
    split_batch,
    to_valid_utf8,
)
from shelfline.llm.tokenizer import Encoder, parse_tokenizer, read_definition
from shelfline.operators.joins import Dimension, join_dimension
from shelfline.operators.ordered import with_row_number

TURNS_PER_ROW = 512

_SORT_COLUMNS = ("conv_id", "first_turn", "part")
_POSITION_COLUMNS = (*_SORT_COLUMNS, "is_whole")
_POSITION_SCHEMA = "conv_id long, first_turn long, part long, is_whole boolean"
_DECODED_SCHEMA = "struct<turns: array<struct<role: string, text: string>>, loss_text: string, formatted: string>"
_DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"""


@dataclass(frozen=True)
class ChatTemplate:
    """The opening and closing markers for each role. Unlisted roles have their name encoded as text.

    With ``train_on_end``, the loss mask also covers the closing marker of a trained turn.
    """

    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"
    train_on_end: bool = False

    @property
    def markers(self) -> list[str]:
        """All markers, ordered by reserved id."""
        return [*itertools.chain(*self.roles.values()), *self.other_role]


def format_chats(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Tokenize rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``ids`` with a ``loss_mask``.

    Each conversation yields one row per ``turns_per_row`` turn numbers, so a very long one is spread across
    tasks; order its rows by ``first_turn`` and ``part``. Ties on turn number are broken by role and text,
    and null turn numbers sort first. Null roles and texts are treated as empty, rows with a null
    ``conv_id`` form one conversation, duplicate rows become repeated turns, and other columns are ignored.
    ``is_whole`` marks single-row conversations with a non-null id and no null turn numbers.
    ``tokenizer_path`` must point to a byte-level ``tokenizers`` file, so that encoding is lossless.
    """
    definition = read_definition(turns.sparkSession, tokenizer_path)
    config = json.loads(definition)
    if config["normalizer"] or (config["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError(
            "Chat formatting needs a byte-level tokenizer without a normalizer"
        )
    codec = WorkerSingleton(
        turns.sparkSession, lambda text: _ChatCodec(text, template), definition
    )

    normalized = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        col("turn").cast("long").alias("turn"),
        *[
            to_valid_utf8(col(name).cast("string")).alias(name)
            for name in ("role", "text")
        ],
    ).withColumn("section", call_function("div", col("turn"), lit(turns_per_row)))
    chunks = _chunk_conversations(normalized, turns_per_row).select(
        *_POSITION_COLUMNS,
        col("turns.role").alias("roles"),
        col("turns.text").alias("texts"),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in split_batch(pc.binary_join(batch["texts"], "")):
                ids, mask = codec.get().assemble(
                    batch["roles"][span], batch["texts"][span]
                )
                yield batch[span].select(_POSITION_COLUMNS).append_column(
                    "ids", ids
                ).append_column("loss_mask", mask)

    return chunks.mapInArrow(
        encode_batches, f"{_POSITION_SCHEMA}, ids array<int>, loss_mask array<boolean>"
    )


def _chunk_conversations(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Collect each section into a sorted ``turns`` array.

    Duplicate or null turn numbers can push a section over ``turns_per_row``. Oversized sections are
    numbered with a distributed sort and split again by position.
    """

    def collect_turns(df: DataFrame, part: Column) -> DataFrame:
        sorted_turns = sort_array(collect_list(struct("turn", "role", "text"))).alias(
            "turns"
        )
        return df.groupBy("conv_id", "section", part.alias("part")).agg(
            F.min("turn").alias("first_turn"), sorted_turns
        )

    keyed = turns.withColumn("key", struct("conv_id", "section"))
    oversized = Dimension(
        keyed.groupBy("key").count().filter(col("count") > turns_per_row), ["key"]
    )
    within_limit = oversized.join_to(keyed, "anti") if oversized.n_rows else turns
    chunks = collect_turns(
        within_limit.repartition("conv_id", "section"), lit(0).cast("long")
    )
    chunks = chunks.join(
        _find_single_row_conversations(turns, turns_per_row).hint("shuffle_hash"),
        ["conv_id", "section"],
        "left",
    )
    if oversized.n_rows:
        numbered = with_row_number(
            oversized.join_to(keyed, "semi"), ["key", "turn", "role", "text"], "place"
        )
        with_offsets = join_dimension(
            numbered,
            numbered.groupBy("key").agg(F.min("place").alias("first_place")),
            ["key"],
        )
        part = call_function(
            "div", col("place") - col("first_place"), lit(turns_per_row)
        )
        chunks = chunks.unionByName(
            collect_turns(with_offsets, part), allowMissingColumns=True
        )
    return chunks.fillna({"is_whole": False})


def _find_single_row_conversations(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Flag conversations that fit in one row. This reads no text, and joining it back reuses the text shuffle."""
    n_turns = count(lit(1))
    fits_one_row = (
        (F.min("section") == F.max("section"))
        & (count("section") == n_turns)
        & (n_turns <= turns_per_row)
    )
    return turns.groupBy("conv_id").agg(
        F.min("section").alias("section"), fits_one_row.alias("is_whole")
    )


def decode_chats(
    formatted: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode the output of ``format_chats`` using only its ids and loss masks.

    Returns the original ``turns``, the unescaped ``loss_text`` selected by the mask, and the ``formatted`` string.
    """
    spark = formatted.sparkSession
    codec = WorkerSingleton(
        spark,
        lambda text: _ChatCodec(text, template),
        read_definition(spark, tokenizer_path),
    )

    def decode(ids: pa.Array, masks: pa.Array) -> pa.Array:
        rows = (
            (row.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False))
            for row, mask in zip(ids, masks)
        )
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        decoded_type = pa.struct(
            {
                "turns": pa.list_(turn_type),
                "loss_text": pa.string(),
                "formatted": pa.string(),
            }
        )
        return pa.array(itertools.starmap(codec.get().decode, rows), decoded_type)

    decoded = arrow_udf(decode, _DECODED_SCHEMA)("ids", "loss_mask")
    return formatted.select(*_POSITION_COLUMNS, decoded.alias("decoded")).select(
        *_POSITION_COLUMNS, "decoded.*"
    )


def compute_conversation_digests(decoded: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of ``decode_chats`` output, to audit a formatted dataset.

    Single-row conversations are hashed map-side, so their text is not shuffled. Hashing is order-dependent,
    so the rows of a longer conversation are streamed in order through a single task.
    """

    def format_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def hash_if_single_row(text: Column) -> Column:
        return when(col("is_whole"), unhex(sha2(text.cast("binary"), 256))).otherwise(
            text.cast("binary")
        )

    chunks = decoded.select(
        *_POSITION_COLUMNS,
        size("turns").alias("n_turns"),
        hash_if_single_row(array_join(transform("turns", format_turn), "")).alias(
            "transcript"
        ),
        hash_if_single_row(col("loss_text")).alias("loss"),
        length("loss_text").alias("loss_chars"),
        length("formatted").alias("formatted_chars"),
    )
    return (
        chunks.repartition("conv_id")
        .sortWithinPartitions(*_SORT_COLUMNS)
        .mapInArrow(_compute_digests, _DIGEST_SCHEMA)
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_conversation(conv_id: int | None, chunks: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = np.zeros(3, np.int64)
        for chunk in chunks:
            totals += chunk["n_turns"], chunk["loss_chars"], chunk["formatted_chars"]
            if chunk["is_whole"]:
                return (
                    conv_id,
                    totals[0],
                    chunk["transcript"].hex(),
                    totals[1],
                    chunk["loss"].hex(),
                    totals[2],
                )
            turns_hash.update(chunk["transcript"])
            loss_hash.update(chunk["loss"])
        return (
            conv_id,
            totals[0],
            turns_hash.hexdigest(),
            totals[1],
            loss_hash.hexdigest(),
            totals[2],
        )

    names = [column.split()[0] for column in _DIGEST_SCHEMA.split(",")]
    schema = pa.schema(
        {name: pa.string() if name.endswith("sha256") else pa.int64() for name in names}
    )
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    digests = itertools.starmap(
        hash_conversation, itertools.groupby(chunks, key=lambda chunk: chunk["conv_id"])
    )
    for rows in itertools.batched(digests, 4096):
        yield pa.record_batch(list(zip(*rows)), schema)


class Escaper:
    """Escapes control strings with a backslash after their first character: ``</s>`` becomes ``<\\/s>``.

    A string that already looks escaped gets another backslash, so escaping is reversible. Other text is unchanged.
    """

    def __init__(self, control_strings: list[str]):
        if len(set(control_strings)) < len(control_strings) or any(
            len(s) < 2 or "\\" in s for s in control_strings
        ):
            raise ValueError(
                "Control strings must differ, have two or more characters, and hold no backslash"
            )
        lookarounds = "|".join(
            rf"(?<={re.escape(s[0])})(?=\\*{re.escape(s[1:])})" for s in control_strings
        )
        first_char = f"([{re.escape(''.join({s[0] for s in control_strings}))}])"
        self._plain = re.compile(f"{first_char}(?:{lookarounds})")
        self._escaped = re.compile(rf"{first_char}(?:{lookarounds})\\")

    def escape(self, text: str) -> str:
        return self._plain.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)


class _ChatCodec:
    def __init__(self, definition: str, template: ChatTemplate):
        tokenizer = parse_tokenizer(definition)
        self._template = template
        self._encoder = Encoder(definition)
        self._bytes = _build_token_byte_table(tokenizer)
        self._first_reserved = len(self._bytes)
        self._reserved = {
            marker: self._first_reserved + i
            for i, marker in enumerate(template.markers)
        }
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._escaper = Escaper(
            [
                *template.markers,
                *[token for token in added_tokens if token not in self._reserved],
            ]
        )

    def assemble(
        self, roles_per_row: pa.ListArray, texts_per_row: pa.ListArray
    ) -> tuple[pa.Array, pa.Array]:
        """Build the token ids and loss mask for each row of turns."""
        template = self._template
        roles = roles_per_row.flatten().to_pylist()
        is_other_role = np.array([role not in template.roles for role in roles], bool)
        marker_pairs = [
            template.roles.get(role, template.other_role[::2]) for role in roles
        ]
        opening_ids, closing_ids = np.array(
            [[self._reserved[marker] for marker in pair] for pair in marker_pairs]
        ).T
        role_tokens = self._encoded(
            [role if is_other else "" for role, is_other in zip(roles, is_other_role)]
        )
        text_tokens = self._encoded(texts_per_row.flatten().to_pylist())

        # Turn layout: opening marker, role name and separator (unlisted roles only), text, closing marker.
        turn_offsets = lengths_to_offsets(
            1 + role_tokens.lengths + is_other_role + text_tokens.lengths + 1
        )
        text_ends = turn_offsets[1:] - 1
        text_starts = text_ends - text_tokens.lengths
        ids = np.empty(turn_offsets[-1], np.int32)
        ids[turn_offsets[:-1]], ids[text_ends] = opening_ids, closing_ids
        ids[text_starts[is_other_role] - 1] = self._reserved[template.other_role[1]]
        for segments, starts in (
            (role_tokens, turn_offsets[:-1] + 1),
            (text_tokens, text_starts),
        ):
            turn_indices, positions = expand_counts(segments.lengths)
            ids[starts[turn_indices] + positions] = segments.values

        is_trained = np.array([role == template.trained_role for role in roles], bool)
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[text_starts[is_trained]] += 1
        mask_deltas[text_ends[is_trained] + template.train_on_end] -= 1
        mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

        row_offsets = turn_offsets[
            lengths_to_offsets(roles_per_row.value_lengths().to_numpy())
        ]
        return Ragged(ids, row_offsets).as_lists(), Ragged(mask, row_offsets).as_lists()

    def decode(self, ids: np.ndarray, mask: np.ndarray) -> dict:
        markers = self._template.markers
        unescape = self._escaper.unescape
        role_by_marker = {
            opening: role for role, (opening, _) in self._template.roles.items()
        }
        turns = []
        loss_texts = []
        formatted = []
        role_name = ""
        for start, end in itertools.pairwise(
            [*np.flatnonzero(ids >= self._first_reserved), len(ids)]
        ):
            marker = markers[ids[start] - self._first_reserved]
            segment = ids[start + 1 : end]
            segment_mask = mask[start + 1 : end]
            text = self._decoded(segment)
            formatted += marker, text
            loss_texts.append(
                unescape(
                    text if segment_mask.all() else self._decoded(segment[segment_mask])
                )
            )
            if marker == self._template.other_role[0]:
                role_name = unescape(text)
            elif marker in role_by_marker or marker == self._template.other_role[1]:
                turns.append(
                    {
                        "role": role_by_marker.get(marker, role_name),
                        "text": unescape(text),
                    }
                )
        return {
            "turns": turns,
            "loss_text": "".join(loss_texts),
            "formatted": "".join(formatted),
        }

    def _encoded(self, texts: list[str]) -> Ragged:
        return self._encoder.encode(
            pa.array(map(self._escaper.escape, texts), pa.large_string())
        )

    def _decoded(self, ids: np.ndarray) -> str:
        return b"".join(self._bytes[ids].tolist()).decode()


def _build_token_byte_table(tokenizer: Tokenizer) -> np.ndarray:
    """Map each token id to its bytes. Byte-level vocabularies encode unprintable bytes as characters from U+0100 up."""
    alphabet = set(ByteLevel.alphabet())
    unprintable = [byte for byte in range(256) if chr(byte) not in alphabet]
    codepoint_to_byte = dict(enumerate(unprintable, 0x100))
    table = np.full(tokenizer.get_vocab_size(), b"", object)
    for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        table[token_id] = token.translate(codepoint_to_byte).encode("latin-1")
    return table
