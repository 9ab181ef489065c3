"""Exact set similarity join that finds the best match for each word set without comparing all pairs.

Uses Jaccard similarity: the size of the intersection divided by the size of the union.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    bit_count,
    bit_get,
    ceil,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    flatten,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfline.functions.columns import drop_first
from shelfline.operators.joins import Dimension, join_dimension
from shelfline.storage.scratch import materialize

# Sets with at most this many candidate subsets are matched by subset enumeration.
MAX_SUBSETS = 100
MAX_KEY_WORDS = 4


def find_best_matches(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the best-matching ``partner`` from ``right`` and its ``similarity`` for each set in ``left``.

    Both sides must hold distinct sets as sorted, non-empty ``words`` arrays. Sets with no match at or
    above ``threshold`` are omitted. The search is exact, with no false negatives.
    """
    max_short_size = _max_short_set_size(threshold)
    matches = _match_by_subsets(left, right, threshold, max_short_size)
    if any(
        not df.filter(F.size("words") > max_short_size).isEmpty()
        for df in (left, right)
    ):
        matches = matches.unionByName(
            _match_by_prefix_filter(left, right, threshold, max_short_size)
        )
    return _select_best_match(matches, ["words"])


def _max_short_set_size(threshold: Fraction) -> int:
    def count_subsets(size: int) -> int:
        return sum(
            math.comb(size, subset_size)
            for subset_size in range(math.ceil(threshold * size), size + 1)
        )

    return max(size for size in range(1, 16) if count_subsets(size) <= MAX_SUBSETS)


def _match_by_subsets(
    left: DataFrame, right: DataFrame, threshold: Fraction, max_size: int
) -> DataFrame:
    """Match short sets by joining on their subsets.

    The intersection of two similar sets is one of the few large subsets of each. The smallest set
    containing a subset is the best match for it, so only that one is kept and the join stays
    many-to-one regardless of how many sets are similar.
    """
    masks_by_size = [
        [mask for mask in range(1, 1 << size) if mask.bit_count() >= threshold * size]
        for size in range(1, max_size + 1)
    ]
    masks = element_at(
        from_json(lit(str(masks_by_size)), "array<array<int>>"), F.size("words")
    )

    def explode_subsets(df: DataFrame) -> DataFrame:
        masked_df = df.filter(F.size("words") <= max_size).withColumn(
            "mask", explode(masks)
        )
        subset_words = F.filter("words", lambda _, index: bit_get("mask", index) == 1)
        return masked_df.withColumn("subset", array_join(subset_words, " "))

    smallest_candidate = F.min(struct(F.size("words").alias("partner_size"), "partner"))
    candidates = (
        explode_subsets(right)
        .groupBy("subset")
        .agg(smallest_candidate.alias("smallest"))
        .select("subset", "smallest.*")
    )
    pairs = join_dimension(explode_subsets(left), candidates, ["subset"])
    return _filter_similar_pairs(
        pairs, bit_count("mask"), F.size("words"), threshold
    ).select("words", "partner", "similarity")


def _match_by_prefix_filter(
    left: DataFrame, right: DataFrame, threshold: Fraction, max_short_size: int
) -> DataFrame:
    """Match pairs that include a long set using prefix filtering.

    The rarest words shared by two similar sets are among the rarest of each. Sets are therefore joined on
    combinations of up to four rare words, which unrelated sets seldom share even with a small vocabulary.
    The first pass probes only each set's rarest combination. A match raises the minimum overlap, leaving
    fewer keys, often none, to probe in the second pass. Sets generated from the same template thus join
    on their serial numbers.
    """
    min_size = math.ceil(threshold * (max_short_size + 1))
    word_sets = _with_shared_words(left, right, min_size)
    size = col("size")
    signature_columns = ["shared", "size"]
    min_overlap = ceil(size * threshold.numerator / threshold.denominator)
    size_ranges = _size_ranges_by_key_width(threshold, min_size)

    def build_join_keys(required_overlap: Column, size_ratio: Fraction) -> Column:
        """Build keys of every width used by sets of this size, or of a size within ``size_ratio`` of it."""
        keys_by_width = [
            when(
                size.between(
                    math.ceil(lower * size_ratio), math.floor(upper / size_ratio)
                ),
                _combination_keys(width, required_overlap),
            )
            for width, (lower, upper) in size_ranges.items()
        ]
        return flatten(array_compact(array(*keys_by_width)))

    candidate_index = Dimension(
        word_sets.filter(~col("is_left"))
        .groupBy(*signature_columns)
        .agg(F.min("partner").alias("partner"))
        .select(
            "*",
            inline(build_join_keys(min_overlap, threshold)),
            (size > max_short_size).alias("is_long"),
        )
        .withColumnsRenamed(
            {name: f"partner_{name}" for name in ("shared", "size", "at_most")}
        ),
        ["key", "is_long"],
    )

    def match_on_keys(probes: DataFrame, probe_keys: Column) -> DataFrame:
        # Skip pairs of short sets, which subset matching already covers.
        is_long_values = when(size > max_short_size, lit([True, False])).otherwise(
            lit([True])
        )
        pairs = candidate_index.join_to(
            probes.select(*signature_columns, inline(probe_keys)).withColumn(
                "is_long", explode(is_long_values)
            )
        )
        may_be_similar = _meets_jaccard_threshold(
            least("at_most", "partner_at_most"), size, threshold
        )
        overlap = F.size(array_intersect("shared", "partner_shared"))
        return _select_best_match(
            _filter_similar_pairs(
                pairs.filter(may_be_similar), overlap, size, threshold
            ),
            signature_columns,
        )

    left_sets = word_sets.filter("is_left").select("words", *signature_columns)
    probes = left_sets.select(*signature_columns).distinct()
    first_pass = materialize(
        match_on_keys(probes, F.slice(build_join_keys(min_overlap, Fraction(1)), 1, 1))
    )
    overlap_to_improve = greatest(min_overlap, floor(col("similarity") * size) + 1)
    second_pass = match_on_keys(
        probes.join(first_pass, signature_columns, "left"),
        drop_first(build_join_keys(overlap_to_improve, Fraction(1))),
    )
    best_matches = _select_best_match(
        first_pass.unionByName(second_pass), signature_columns
    )
    return join_dimension(left_sets, best_matches, signature_columns).drop(
        *signature_columns
    )


def _size_ranges_by_key_width(
    threshold: Fraction, min_size: int
) -> dict[int, tuple[int, int]]:
    """Map each key width (words per key) to the minimum and maximum size of the sets that use it.

    Each set uses the largest width that generates at most ``MAX_SUBSETS`` keys.
    """
    size_ranges, lower = {}, 1
    for width in range(min(MAX_KEY_WORDS, min_size), 1, -1):
        max_unmatched = {
            size: size - math.ceil(threshold * size)
            for size in range(lower, MAX_SUBSETS)
        }
        eligible_sizes = [
            size
            for size in max_unmatched
            if math.comb(max_unmatched[size] + width, width) <= MAX_SUBSETS
        ]
        if eligible_sizes:
            size_ranges[width], lower = (lower, eligible_sizes[-1]), eligible_sizes[
                -1
            ] + 1
    return size_ranges | {1: (lower, 1 << 31)}


def _combination_keys(width: int, required_overlap: Column) -> Column:
    """Build a hash ``key`` for each combination that could be the ``width`` rarest of ``required_overlap`` shared words.

    ``at_most`` is the upper bound on the overlap if those are the rarest shared words.
    """

    def hash_combinations(words: Column, n_words: int, seed: Column) -> Column:
        if not n_words:
            return array(seed)
        hashes_by_last_word = transform(
            words,
            lambda word, i: hash_combinations(
                F.slice(words, 1, i), n_words - 1, xxhash64(seed, word)
            ),
        )
        return flatten(hashes_by_last_word)

    def build_keys_ending_at(word: Column, index: Column) -> Column:
        max_overlap = (F.size("shared") - index - 1 + width).alias("at_most")
        keys = hash_combinations(F.slice("shared", 1, index), width - 1, xxhash64(word))
        return transform(keys, lambda key: struct(key.alias("key"), max_overlap))

    prefix = F.slice(
        "shared",
        1,
        greatest(F.size("shared") - required_overlap + width, lit(0)).cast("int"),
    )
    return flatten(transform(prefix, build_keys_ending_at))


def _with_shared_words(left: DataFrame, right: DataFrame, min_size: int) -> DataFrame:
    """Union both sides and add each set's ``size`` and ``shared``: its words that occur on both sides, rarest first.

    Sets that differ only in words absent from the other side can then be deduplicated and matched once.
    """
    combined_df = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False)), allowMissingColumns=True
    )
    word_sets = materialize(
        combined_df.filter(F.size("words") >= min_size).withColumn(
            "set_id", monotonically_increasing_id()
        )
    )
    occurrences = word_sets.select("set_id", "is_left", explode("words").alias("word"))
    n_pairs = count_if("is_left").cast("double") * count_if(~col("is_left"))
    vocabulary = (
        occurrences.groupBy("word")
        .agg(n_pairs.alias("n_pairs"))
        .filter(col("n_pairs") > 0)
    )
    rarest_first = sort_array(collect_list(struct("n_pairs", "word")))["word"]
    shared_words = (
        join_dimension(occurrences, vocabulary, ["word"])
        .groupBy("set_id")
        .agg(rarest_first.alias("shared"))
    )
    return materialize(
        word_sets.join(shared_words, "set_id").withColumn("size", F.size("words"))
    )


def _filter_similar_pairs(
    pairs: DataFrame, overlap: Column, size: Column, threshold: Fraction
) -> DataFrame:
    similarity = overlap / (size + col("partner_size") - overlap)
    return pairs.filter(_meets_jaccard_threshold(overlap, size, threshold)).withColumn(
        "similarity", similarity
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator
        >= (size + col("partner_size") - overlap) * threshold.numerator
    )


def _select_best_match(pairs: DataFrame, keys: list[str]) -> DataFrame:
    best_match = F.max(struct("similarity", "partner"))
    return pairs.groupBy(*keys).agg(
        best_match["partner"].alias("partner"),
        best_match["similarity"].alias("similarity"),
    )
