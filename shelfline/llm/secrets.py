"""Detect credentials in text using only DataFrame operations.

Known formats are matched by regex. Keys in unknown formats are detected by running randomness tests on
every long token. Cutoffs are computed over the whole corpus, per alphabet and length bucket, to control
the false discovery rate; see ``false_discovery``.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    ceil,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    log10,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfline.functions.columns import let
from shelfline.llm.false_discovery import (
    MOST_STEPS,
    STEPS_PER_DECADE,
    dismissal_cutoff,
    report_cutoff,
)
from shelfline.llm.randomness import infer_alphabet, randomness_p_value
from shelfline.llm.rows import doc_id, text_or_empty
from shelfline.storage.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for one kind of secret.

    The secret is the last capture group, or the whole match if ``group`` is 0.
    Secrets shorter than ``shortest`` are ignored.
    """

    kind: str
    pattern: str
    shortest: int
    group: int = 0


# Match values assigned to credential-like names, cloud access key ids, and long hex strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, 12, group=2),
    SecretRule("access", "AKIA[A-Z0-9]{14,}", 18),
    SecretRule("hex", "[0-9a-f]{16,}", 16),
)
RANDOM = "random"

# Allowed fraction of dismissed tokens that are actually random, keyed by minimum token length. The tests
# have low power on short tokens, so those need a higher rate to filter out ordinary words.
DISMISSAL_RATES = {16: 0.05, 20: 0.05, 24: 0.02, 32: 0.01, 64: 0.005}
# Allowed fraction of reported tokens that are ordinary text, per alphabet and length bucket.
FALSE_DISCOVERY_RATE = 0.05

_MATCHES_SCHEMA = "array<struct<start: long, end: long, value: string>>"


def find_secrets(
    docs: DataFrame,
    rules: tuple[SecretRule, ...] = RULES,
    dismissal_rates: Mapping[int, float] = DISMISSAL_RATES,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start`` and exclusive ``end``, in code points).

    Each rule contributes its leftmost non-overlapping matches, and the randomness tests add spans of kind
    ``random``. Spans are sorted by start offset, then by rule order. Null and empty texts have no spans.
    Duplicate rows are each scanned, but tokens are deduplicated when computing the cutoffs.
    By default a rule's span covers only the secret. With ``whole_matches`` it covers the entire match, including,
    for example, the name in an assignment. Texts are read once and never shuffled.
    """
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    rule_spans = concat(
        *[
            _find_rule_spans(col("text"), rule, rank, whole_matches)
            for rank, rule in enumerate(rules)
        ]
    )
    scored_tokens = _score_tokens(col("text"), min(dismissal_rates))
    scanned = materialize(
        texts.select("doc_id", rule_spans.alias("known"), scored_tokens.alias("tested"))
    )

    cutoffs = _compute_cutoffs(
        scanned.select(explode("tested").alias("token")),
        dismissal_rates,
        false_discovery_rate,
    )
    random_tokens = F.filter(
        "tested",
        lambda token: token["evidence"] < cutoffs[_stratum(token, dismissal_rates)],
    )
    random_spans = transform(
        random_tokens,
        lambda token: _span_struct(token["start"], len(rules), token["end"], RANDOM),
    )
    sorted_spans = sort_array(concat("known", random_spans))
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return scanned.select("doc_id", spans.alias("spans"))


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for every match, deriving offsets from cumulative match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = _prefix_sums(
            zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        matches = zip_with(
            ends,
            values,
            lambda end, value: _match_struct(end - F.length(value), end, value),
        )
        return when(size(values) > 0, matches).otherwise(array().cast(_MATCHES_SCHEMA))

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a two-level block scan. Appending to one array would be quadratic in the match count."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)

    def split_into_blocks(values: Column) -> Column:
        block_size = ceil(sqrt(size(values))).cast("int")
        return transform(
            sequence(lit(1), size(values), block_size),
            lambda start: F.slice(values, start, block_size),
        )

    def scan_block(block: Column, offset: Column) -> Column:
        return transform(
            block, lambda _, i: offset + array_sum(F.slice(block, 1, i + 1))
        )

    def scan_all_blocks(blocks: Column) -> Column:
        offsets = let(
            transform(blocks, array_sum),
            lambda sums: transform(sums, lambda _, i: array_sum(F.slice(sums, 1, i))),
        )
        return flatten(zip_with(blocks, offsets, scan_block))

    return let(let(numbers, split_into_blocks), scan_all_blocks)


def _find_rule_spans(
    text: Column, rule: SecretRule, rank: int, whole_matches: bool
) -> Column:
    def secret_length(match: Column) -> Column:
        return F.length(
            regexp_extract(match["value"], rule.pattern, rule.group)
            if rule.group
            else match["value"]
        )

    def to_span(match: Column) -> Column:
        return _span_struct(
            match["start"] if whole_matches else match["end"] - secret_length(match),
            rank,
            match["end"],
            rule.kind,
        )

    return transform(
        F.filter(
            find_matches(text, rule.pattern),
            lambda match: secret_length(match) >= rule.shortest,
        ),
        to_span,
    )


def _score_tokens(text: Column, min_length: int) -> Column:
    """Extract long tokens and score the ``evidence`` against randomness as a quantized negative log p-value."""

    def add_subtokens(token: Column) -> Column:
        # A prefix such as "key-" changes the inferred alphabet, so also test each alphanumeric subtoken.
        subtokens = F.filter(
            find_matches(token["value"], f"[A-Za-z0-9]{{{min_length},}}"),
            lambda m: m["value"] != token["value"],
        )
        offset = token["start"]
        return array_prepend(
            transform(
                subtokens,
                lambda m: _match_struct(
                    offset + m["start"], offset + m["end"], m["value"]
                ),
            ),
            token,
        )

    def score_token(token: Column) -> Column:
        def score_with_alphabet(alphabet: Column) -> Column:
            min_p_value = lit(10.0 ** (-MOST_STEPS / STEPS_PER_DECADE))
            p_value = greatest(
                randomness_p_value(token["value"], alphabet), min_p_value
            )
            evidence = greatest(floor(-log10(p_value) * STEPS_PER_DECADE), lit(0))
            return struct(
                token["start"].alias("start"),
                token["end"].alias("end"),
                xxhash64(token["value"]).alias("hash"),
                alphabet.alias("alphabet"),
                when(alphabet.isNotNull(), evidence).alias("evidence"),
            )

        return let(infer_alphabet(token["value"]), score_with_alphabet)

    tokens = flatten(
        transform(
            find_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}"), add_subtokens
        )
    )
    return F.filter(
        transform(tokens, score_token), lambda token: token["evidence"].isNotNull()
    )


def _compute_cutoffs(
    tokens: DataFrame, dismissal_rates: Mapping[int, float], false_discovery_rate: float
) -> Column:
    """Build a map from each ``_stratum`` to its evidence cutoff. Only tokens below the cutoff are reported."""
    stratified = tokens.select(
        _stratum(col("token"), dismissal_rates).alias("stratum"),
        "token.hash",
        "token.evidence",
    )
    by_stratum = defaultdict(Counter)
    by_length = defaultdict(Counter)
    for stratum, evidence, count in (
        stratified.distinct().groupBy("stratum", "evidence").count().collect()
    ):
        by_stratum[stratum][evidence] = count
        by_length[stratum.length][evidence] += count
    entries = []
    for (alphabet, length), counts in by_stratum.items():
        cutoff = min(
            dismissal_cutoff(by_length[length], dismissal_rates[length]),
            report_cutoff(counts, false_discovery_rate),
        )
        entries += struct(lit(alphabet), lit(length)), lit(cutoff)
    return create_map(*entries).cast("map<struct<alphabet: string, length: int>, int>")


def _stratum(token: Column, length_buckets: Mapping[int, float]) -> Column:
    """Return a struct of the token's ``alphabet`` and the lower bound of its ``length`` bucket."""
    cases = [
        when(token["end"] - token["start"] >= min_length, min_length)
        for min_length in sorted(length_buckets, reverse=True)
    ]
    return struct(token["alphabet"].alias("alphabet"), coalesce(*cases).alias("length"))


def _match_struct(start: Column, end: Column, value: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"), value.alias("value"))


def _span_struct(start: Column, rank: int, end: Column, kind: str) -> Column:
    """Build a span struct. The field order determines how spans are sorted."""
    return struct(
        start.alias("start"),
        lit(rank).alias("rank"),
        end.alias("end"),
        lit(kind).alias("kind"),
    )
