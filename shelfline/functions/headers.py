"""Convert raw headers to unique column names.

Each rule has two implementations, tested for equivalence: one over a Python list, for the columns of
a single DataFrame, and one over an array column, for the headers of millions of uploaded sheets.
"""

import itertools
import re
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_position,
    element_at,
    format_string,
    get,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from shelfline.functions.columns import let
from shelfline.functions.text import WHITESPACE, normalize_label


def parse_header_names(header: Sequence[str]) -> list[str]:
    """Name empty header cells ``Unnamed: <position>`` and suffix the k-th duplicate with ``.k``."""
    names, counts = [], Counter()
    for position, cell in enumerate(header):
        prior_count = counts[cell]
        counts[cell] += 1
        names.append(
            f"Unnamed: {position}"
            if not cell
            else f"{cell}.{prior_count}" if prior_count else cell
        )
    return names


def normalize_name(name: str) -> str:
    """Strip and lowercase a name, replacing each whitespace run and each other non-word character with ``_``."""
    return re.sub(r"\s+|\W", "_", name.strip().lower())


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Keep the first occurrence of each name and give duplicates the first unused suffix: ``_1``, ``_2``, ..."""
    used_names = set(names)
    suffix_counters = {}
    result = []
    for name in names:
        if name in suffix_counters:
            name = next(
                f"{name}_{n}"
                for n in suffix_counters[name]
                if f"{name}_{n}" not in used_names
            )
            used_names.add(name)
        else:
            suffix_counters[name] = itertools.count(1)
        result.append(name)
    return result


def parse_header_array(header: Column) -> Column:
    """Apply the ``parse_header_names`` rules to an array column."""

    def rename_all(cells: Column, duplicates: Column) -> Column:
        def resolve_name(cell: Column, position: Column) -> Column:
            return (
                when(cell == "", format_string("Unnamed: %d", position))
                .when(_is_first_occurrence(cells, duplicates, cell, position), cell)
                .otherwise(
                    format_string(
                        "%s.%d", cell, _count_prior_occurrences(cells, cell, position)
                    )
                )
            )

        return transform(cells, resolve_name)

    return _with_duplicates(header, rename_all)


def normalize_name_array(names: Column) -> Column:
    """Apply the ``normalize_name`` rules to each element of an array column."""
    return transform(names, normal_name_of)


def normal_name_of(name: Column) -> Column:
    return regexp_replace(
        normalize_label(name), rf"[{WHITESPACE}]+|[^\p{{L}}\p{{N}}_]", "_"
    )


def deduplicate_name_array(names: Column) -> Column:
    """Apply the ``deduplicate_names`` rules to an array column."""

    def rename_all(originals: Column, duplicates: Column) -> Column:
        def resolve_name(name: Column, position: Column) -> Column:
            suffixes = sequence(lit(1), size(originals))
            candidates = transform(suffixes, lambda n: format_string("%s_%d", name, n))
            unique_name = element_at(
                array_except(candidates, originals),
                _count_prior_occurrences(originals, name, position),
            )
            return when(
                _is_first_occurrence(originals, duplicates, name, position), name
            ).otherwise(unique_name)

        return transform(originals, resolve_name)

    return _with_duplicates(names, rename_all)


def header_to_column_names(header: Column) -> Column:
    """Convert an array column of raw header cells to database column names."""
    return deduplicate_name_array(normalize_name_array(parse_header_array(header)))


def _with_duplicates(items: Column, body: Callable[[Column, Column], Column]) -> Column:
    """Call ``body`` with the array and its duplicate values, so that only duplicates need a full array scan."""

    def find_duplicates(sorted_items: Column) -> Column:
        return array_distinct(
            F.filter(sorted_items, lambda item, i: item == get(sorted_items, i + 1))
        )

    return let(
        items,
        lambda arr: let(
            let(sort_array(arr), find_duplicates),
            lambda duplicates: body(arr, duplicates),
        ),
    )


def _is_first_occurrence(
    items: Column, duplicates: Column, item: Column, position: Column
) -> Column:
    return ~array_contains(duplicates, item) | (array_position(items, item) > position)


def _count_prior_occurrences(items: Column, item: Column, position: Column) -> Column:
    return size(F.filter(F.slice(items, 1, position), lambda other: other == item))
