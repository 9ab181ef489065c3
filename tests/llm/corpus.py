"""Small test corpora. All text is synthetic."""

import functools
import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from tokenizers import Tokenizer

from shelfline.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from shelfline.llm.tokenizer import tokenizer_path

WORDS = tokenizer_path(WORD_TOKENIZER)
BYTES = tokenizer_path(BYTE_TOKENIZER)

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "winner",
    "rank",
    "tie",
    "identity",
    "matches",
    "score",
    "length",
    "ids",
    "lane",
    "count",
    "fingerprint",
    "Piece",
    "shard",
    "spans",
    "label",
    "key",
    "with.dot",
)
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string()}
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "it's  they'LL\n\n  don't,'s .5 1,000.25!? a.b,c;d:e",
    "no\u00a0 break\u2003 em \u3000 wide\u0085\nnext\u2028 line\u200b zero\x1c sep\ufeff mark",
    "ΟΔΟΣ ΟΔΟΣ. İstanbul ǅ ß e\u0301 \u0301alone =\u0338 é, ×. »,",
    "日本語のテキスト と 中文。 한국어 🙂🙂 👩\u200d👩\u200d👧 \U0010ffff",
    "<|endoftext|> in<|endoftext|>side <|ENDOFTEXT|>. <|startoftext|>, <|end oftext|>",
    "nul\x00 and\x7f del \\ back\\slash",
    "a" * 30_000,
)

_SYLLABLES = "an ber co dil en for ga hu in jo ka lem mo ne or pa qui ren sol tu ur vi wes xa yo zen".split()
_STOP_WORDS = "the of and to in is that it was for".split()


def word(rng: random.Random) -> str:
    return (
        rng.choice(_STOP_WORDS)
        if rng.random() < 0.3
        else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random words with sentence punctuation and line breaks."""
    parts, capitalize_next = [], True
    for _ in range(n_words):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        parts += word(rng).capitalize() if capitalize_next else word(rng), separator
        capitalize_next = "." in separator
    return "".join(parts).rstrip()


def make_edge_case_documents() -> list[dict]:
    """Build documents with edge-case and long texts, null and extreme IDs, duplicates, and conflicting columns."""
    rng = random.Random(2)
    rows = [{"doc_id": n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        {"doc_id": 100, "text": generate_text(rng, 40_000)},
        {"doc_id": None, "text": None},
    ]
    rows += [
        {"doc_id": doc_id, "text": generate_text(rng, 60)}
        for doc_id in (None, None, 101, 101, -(2**63), 2**63 - 1)
    ]
    rows += [{"doc_id": 102, "text": generate_text(rng, 60)}] * 3
    return [
        row | {name: f"{name} of {row['doc_id']}" for name in CONFLICTING_COLUMNS}
        for row in rows
    ]


@functools.cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def reference_token_ids(path: str, text: str | None) -> list[int]:
    return library(path).encode(text or "", add_special_tokens=False).ids


def to_multiset(rows: Iterable[dict]) -> Counter:
    """Convert documents to a multiset of tuples, treating missing columns as null."""
    return Counter(
        tuple(row.get(name) for name in DOCUMENT_SCHEMA.names) for row in rows
    )
