"""Encode text using a ``tokenizers`` file, producing exactly the same token ids as the library."""

import json
import os
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfline.llm.tasks import WorkerSingleton, Ragged
from shelfline.llm.words import Split, WordCache, keep_whole, split_words
from shelfline.storage import files

# The pre-tokenizer pattern used by lowercasing vocabularies with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}

# Pre-tokenizers that split at every split_words boundary, and normalizers that need no context across one.
_SPLITTING_PRE_TOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
)
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# With these pre-tokenizers, a plain word (Latin-1 letters only) is always a single pre-token.
_PLAIN_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PLAIN_WORD = re.compile(f" ?{_PLAIN_LETTERS}")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return files.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON from a local path or any URI that Spark supports. Executors do not need the file."""
    return (
        files.read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )


def parse_tokenizer(definition: str) -> Tokenizer:
    # Each task has one core, so disable the library's multithreading.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def select_splitter(definition: str) -> Split:
    """Return ``split_words`` if word-by-word encoding is known to produce the same ids, otherwise ``keep_whole``."""
    config = json.loads(definition)
    steps = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    pre_tokenizer = [
        {key: value for key, value in step.items() if key != "trim_offsets"}
        for step in steps
    ]
    can_split = (
        pre_tokenizer in _SPLITTING_PRE_TOKENIZERS
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _get_stage_steps(config["normalizer"], "normalizers")
        )
        and all(_is_preserved_by_split(token) for token in config["added_tokens"])
    )
    return split_words if can_split else keep_whole


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _is_preserved_by_split(token: dict) -> bool:
    depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    is_bracketed = re.fullmatch(r"<\S*>", token["content"]) is not None
    return (
        is_bracketed
        and not depends_on_context
        and len(split_words(pa.array([token["content"]]))[0]) == 1
    )


class Encoder:
    """Encodes texts as token ids, without BOS or EOS tokens. Each distinct word is tokenized once and cached."""

    def __init__(self, definition: str):
        self._tokenizer = parse_tokenizer(definition)
        splitter = select_splitter(definition)
        self._merge = self._tokenizer.model.tokenize
        self._spelling = (
            _build_plain_char_map(self._tokenizer) if splitter is split_words else None
        )
        ignores_case_and_space = (
            self._spelling and " A".translate(self._spelling) == "a"
        )
        self._cache = WordCache(
            self._encode_words,
            splitter,
            _lowercase_plain_words if ignores_case_and_space else None,
        )

    def encode(self, texts: pa.Array) -> Ragged:
        return self._cache.joined(texts)

    def _encode_words(self, words: list[str]) -> pa.Array:
        return pa.array(map(self._encode_word, words), pa.list_(pa.int32()))

    def _encode_word(self, word: str) -> list[int]:
        if self._spelling and _PLAIN_WORD.fullmatch(word):
            return [token.id for token in self._merge(word.translate(self._spelling))]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


def _lowercase_plain_words(words: pa.Array) -> pa.Array:
    trimmed = pc.ascii_ltrim(words, " \n")
    return pc.if_else(
        pc.match_substring_regex(trimmed, f"^{_PLAIN_LETTERS}$"),
        pc.utf8_lower(trimmed),
        words,
    )


def _build_plain_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from each plain-word character to its normalized, pre-tokenized form.

    These two steps cost three times as much as the BPE merges, and for a plain word they only substitute characters.
    """

    def get_first_pre_token(word: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        return tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]

    letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
    return {ord(letter): get_first_pre_token(letter) for letter in letters} | {
        ord(" "): get_first_pre_token(" a").removesuffix("a")
    }


def broadcast_encoder(spark: SparkSession, path: str) -> WorkerSingleton:
    """Broadcast the tokenizer definition and return a per-worker ``Encoder`` singleton for use in tasks."""
    return WorkerSingleton(spark, Encoder, read_definition(spark, path))
