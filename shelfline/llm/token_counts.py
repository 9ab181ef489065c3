"""Exact token counting with a fast path for single-token strings.

Most pre-tokens in ordinary text are in the vocabulary. That does not guarantee they encode to one token,
since the BPE merges may segment them differently, so each vocabulary string is tokenized once up front.
Pre-tokens known to produce a single token count as 1; only the rest go through the merges.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from shelfline.llm.rows import doc_id, text_or_empty
from shelfline.llm.tasks import WorkerSingleton, lengths_to_offsets, map_text_batches
from shelfline.llm.tokenizer import parse_tokenizer, read_definition, select_splitter
from shelfline.llm.words import WordCache


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, without a shuffle.

    ``tokenizer_path`` points to a ``tokenizers`` file. Counts match the library's, excluding BOS and
    EOS tokens; a special token's string within a text counts as that token. Null and empty texts
    have 0 bytes and 0 tokens. Duplicate rows are counted separately.
    """
    spark = docs.sparkSession
    definition = read_definition(spark, tokenizer_path)
    counter = WorkerSingleton(
        spark,
        TokenCounter,
        definition,
        find_single_token_strings(parse_tokenizer(definition)),
    )
    n_tokens = map_text_batches(
        text_or_empty(), lambda texts: counter.get().count(texts), "long"
    )
    return docs.select(
        doc_id(),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token in isolation."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    strings = {
        token.removesuffix(suffix)
        for token in tokenizer.get_vocab(with_added_tokens=False)
    }
    return frozenset(
        string for string in strings if len(tokenizer.model.tokenize(string)) == 1
    )


class TokenCounter:
    def __init__(self, definition: str, single_token_strings: frozenset[str]):
        self._tokenizer = parse_tokenizer(definition)
        self._whole = single_token_strings
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._normalize = normalizer.normalize_str if normalizer else str
        self._pre_tokenize = (
            pre_tokenizer.pre_tokenize_str
            if pre_tokenizer
            else lambda word: [(word, None)]
        )
        self._merge = self._tokenizer.model.tokenize
        self._cache = WordCache(
            lambda words: pa.array(map(self._count, words), pa.int64()),
            select_splitter(definition),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        counts, text_offsets = self._cache.per_word(texts)
        return pa.array(np.diff(lengths_to_offsets(counts.to_numpy())[text_offsets]))

    def _count(self, word: str) -> int:
        normalized = self._normalize(word)
        if any(token in word or token in normalized for token in self._added):
            return len(self._tokenizer.encode(word, add_special_tokens=False))
        pre_tokens = self._pre_tokenize(normalized) if normalized else []
        return sum(
            1 if pre_token in self._whole else len(self._merge(pre_token))
            for pre_token, _ in pre_tokens
        )
