"""Generators for valid and malformed JSON, with sequential reference parsers."""

import json
import random

from tests.support import plain_feeds

_KEYS = ["id", "a", "b", "a.b", "", "products", "it's", "é", 'q"', "\\", "{", "rating"]
_TEXTS = [
    "",
    "x",
    "'",
    "7'",
    "true",
    "{}",
    '["',
    '"},{"',
    "\\",
    '\\"',
    "\\\\",
    "a,b]",
    "é🙂\n",
    "Infinity",
    "\\uD83D",
]
_SCALARS = [
    "null",
    "true",
    "false",
    "0",
    "-0",
    "12",
    "1.50",
    "-2.5E+3",
    "1e400",
    "12500000.0",
    "9" * 30,
]
_CORRUPTION_FRAGMENTS = [
    *'{}[]",:\\ 0x',
    ",,",
    '],"a":[',
    ',"end of frame"',
    ',"end of frame"]',
]


class RawNumber(str):
    """A JSON number stored as its source text."""


class ObjectWithPairs(dict):
    """A JSON object that keeps its original ``pairs``, since objects inside arrays must preserve duplicate keys."""

    def __init__(self, pairs: list[tuple]):
        super().__init__(pairs)
        self.pairs = pairs


def value(rng: random.Random, depth: int) -> str:
    kind = rng.randrange(4 if depth else 2)
    if kind == 0:
        return rng.choice(_SCALARS)
    if kind == 1:
        return json.dumps(rng.choice(_TEXTS), ensure_ascii=rng.random() < 0.5)
    if kind == 2:
        return _format_container(
            rng, "[]", [value(rng, depth - 1) for _ in range(rng.randrange(4))]
        )
    return random_record(rng, depth - 1)


def random_record(rng: random.Random, depth: int = 3) -> str:
    keys = rng.choices(_KEYS, k=rng.randrange(5))
    return _format_container(
        rng, "{}", [f"{json.dumps(key)}: {value(rng, depth)}" for key in keys]
    )


def random_response_body(rng: random.Random) -> str:
    """Generate a usually valid response, as a bare array or wrapper object. About a third get a small mutation."""
    text = _format_container(
        rng,
        "[]",
        [
            random_record(rng) if rng.random() < 0.98 else value(rng, 1)
            for _ in range(rng.randrange(7))
        ],
    )
    if rng.random() < 0.6:
        members = [
            f"{json.dumps(key)}:{value(rng, 2)}"
            for key in rng.choices(_KEYS, k=rng.randrange(3))
        ]
        members.insert(
            rng.randint(0, len(members)),
            rng.choice(['"products" : ', '"pr\\u006fducts":']) + text,
        )
        text = _format_container(rng, "{}", members)
    if rng.random() < 1 / 3:
        delimiter_positions = [pos for pos, char in enumerate(text) if char in "[]{},"]
        pos = rng.choice(
            [len(text), rng.randrange(len(text)), rng.choice(delimiter_positions)]
        )
        text = (
            text[:pos]
            + rng.choice(["", *_CORRUPTION_FRAGMENTS])
            + text[pos + rng.randrange(2) :]
        )
    return rng.choice(["", " \n" * 9]) + text + rng.choice(["", "\r\n"])


def parse_response_records(text: str | None) -> list[dict] | None:
    """Return the records in a response body, or None if it is invalid."""
    return plain_feeds.Page.of({"http_status": 200, "body": text}).records


def parse_json_lossless(text: str) -> object:
    return json.loads(
        text,
        parse_int=RawNumber,
        parse_float=RawNumber,
        object_pairs_hook=ObjectWithPairs,
    )


def reference_leaves(text: str) -> list[dict]:
    """Return a record's leaf fields, with top-level fields before nested ones."""
    members = parse_json_lossless(text)
    top_level = dict.fromkeys(
        key for key, field_value in members.items() if not isinstance(field_value, dict)
    )
    type_names = {**plain_feeds.JSON_TYPE_NAMES, RawNumber: "number"}
    return [
        {
            "path": path,
            "kind": type_names[type(leaf)],
            "text": _to_compact_json(leaf) if isinstance(leaf, list | bool) else leaf,
        }
        for path, leaf in (top_level | plain_feeds.flatten_record(members)).items()
    ]


def _to_compact_json(found: object) -> str:
    if isinstance(found, list):
        return f"[{','.join(map(_to_compact_json, found))}]"
    if isinstance(found, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(key)}:{_to_compact_json(field_value)}"
                for key, field_value in found.pairs
            )
            + "}"
        )
    return (
        found if isinstance(found, RawNumber) else json.dumps(found, ensure_ascii=False)
    )


def _format_container(rng: random.Random, brackets: str, items: list[str]) -> str:
    space = rng.choice(["", "", " ", "\n\t"])
    return brackets[0] + space + f"{space},{space}".join(items) + space + brackets[1]
