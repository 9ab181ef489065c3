"""Column expressions that test whether a token looks randomly drawn from its alphabet.

The alphabet is inferred first, since random hex would fail a test that assumes base64. Four tests then
check that the symbols are uniform and independent, and their p-values are combined with Fisher's method.
These tests have low power on short or single-case words, so a fifth checks for natural-language letter patterns.
"""

import math
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    exp,
    greatest,
    instr,
    least,
    length,
    lit,
    ln,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from shelfline.functions.columns import let

# Each encoding's symbols in value order. Alphabets are listed from smallest to largest.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "lower_letters": ascii_lowercase,
    "upper_letters": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

_SYMBOL_CLASSES = ("[AEIOUaeiou]", "[A-Z&&[^AEIOU]]", "[a-z&&[^aeiou]]", "[^A-Za-z]")
# Vowels and these consonants account for most letters in Latin-script text.
_VOWELS, _COMMON_CONSONANTS = "aeiou", "dhlnrst"
_MIN_P_VALUE = 1e-300
# The runs and serial correlation tests are correlated (0.75), so the four tests count as three independent ones.
_INDEPENDENT_TESTS = 3


def infer_alphabet(token: Column) -> Column:
    """Return the smallest alphabet containing every symbol in the token, or null if there is none."""
    candidates = [
        when(token.rlike(f"^[{re.escape(symbols)}]+$"), symbols)
        for symbols in ALPHABETS.values()
    ]
    return coalesce(*candidates)


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Return the p-value for the null hypothesis that the token was drawn uniformly at random from the alphabet."""
    alphabet_size = length(alphabet).cast("double")
    centred = transform(
        split(token, ""),
        lambda symbol: instr(alphabet, symbol) - (alphabet_size + 1) / 2,
    )

    def run_tests(values: Column) -> Column:
        uniformity_p_values = _symbol_uniformity_test(
            token, alphabet
        ), _class_uniformity_test(token, alphabet)
        return _combine_p_values(
            *uniformity_p_values,
            _runs_test(values),
            _serial_correlation_test(values, alphabet_size),
        )

    def apply_language_test(p_value: Column) -> Column:
        letters = lower(regexp_replace(token, "[^A-Za-z]", ""))
        # Apply the Šidák correction to the smaller p-value. Hex has too few letters for the language test.
        corrected = let(
            least(p_value, let(letters, _natural_language_test)), lambda p: p * (2 - p)
        )
        return when(alphabet_size >= len(ascii_lowercase), corrected).otherwise(p_value)

    return let(let(centred, run_tests), apply_language_test)


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test for uniform symbol frequencies."""
    n = length(token)
    alphabet_size = length(alphabet)
    squared_counts = transform(
        split(alphabet, ""), lambda symbol: F.pow(n - length(replace(token, symbol)), 2)
    )
    return _chi_squared_tail(
        _array_sum(squared_counts) * alphabet_size / n - n, alphabet_size - 1
    )


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test over vowels, uppercase consonants, lowercase consonants and non-letters.

    Using few cells gives the test power even on short tokens.
    """
    n = length(token)
    alphabet_size = length(alphabet)

    def build_cell(pattern: Column) -> Column:
        observed = regexp_count(token, pattern)
        expected = regexp_count(alphabet, pattern) / alphabet_size * n
        return struct(observed.alias("seen"), expected.alias("due"))

    def compute_p_value(valid_cells: Column) -> Column:
        deviations = transform(
            valid_cells, lambda cell: F.pow(cell["seen"] - cell["due"], 2) / cell["due"]
        )
        return _chi_squared_tail(_array_sum(deviations), size(valid_cells) - 1)

    cells = array(*[build_cell(lit(pattern)) for pattern in _SYMBOL_CLASSES])
    return let(F.filter(cells, lambda cell: cell["due"] > 0), compute_p_value)


def _runs_test(values: Column) -> Column:
    """Test runs above and below the alphabet midpoint. Under the null, each pair crosses it with probability 0.5."""
    sign_changes = _array_sum(
        _map_adjacent_pairs(
            values, lambda left, right: (left * right < 0).cast("double")
        )
    )
    n_pairs = size(values) - 1
    return 2 * _normal_tail(F.abs(2 * sign_changes - n_pairs) / sqrt(n_pairs))


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    """Test for lag-1 autocorrelation in the symbol values."""
    variance = (alphabet_size * alphabet_size - 1) / 12
    products = _map_adjacent_pairs(values, lambda left, right: left * right)
    return 2 * _normal_tail(
        F.abs(_array_sum(products)) / variance / sqrt(size(values) - 1)
    )


def _natural_language_test(letters: Column) -> Column:
    """Test whether common letters and vowel/consonant transitions are more frequent than in random letters."""
    p_vowel = len(_VOWELS) / len(ascii_lowercase)
    p_common = len(_VOWELS + _COMMON_CONSONANTS) / len(ascii_lowercase)
    p_transition = 2 * p_vowel * (1 - p_vowel)
    # Covariance terms: adjacent transitions share a letter, and each depends on whether its two letters are common.
    cov_adjacent = p_transition / 2 - p_transition**2
    cov_common = (
        p_transition / 2 + (p_common - p_vowel) * p_vowel - p_common * p_transition
    )
    variance = (
        p_common * (1 - p_common)
        + p_transition * (1 - p_transition)
        + 2 * cov_adjacent
        + 4 * cov_common
    )

    n = length(letters)
    n_common = regexp_count(letters, lit(f"[{_VOWELS}{_COMMON_CONSONANTS}]"))
    n_transitions = regexp_count(
        letters, lit(f"[{_VOWELS}](?=[^{_VOWELS}])|[^{_VOWELS}](?=[{_VOWELS}])")
    )
    excess = n_common + n_transitions - n * p_common - (n - 1) * p_transition
    return when(n > 1, _normal_tail(excess / sqrt(n * variance))).otherwise(1.0)


def _map_adjacent_pairs(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    n_pairs = size(values) - 1
    return zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), combine)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def _combine_p_values(*p_values: Column) -> Column:
    """Combine p-values using Fisher's method with Brown's (1975) correction for dependent tests."""
    statistic = (
        sum(-ln(greatest(p, lit(_MIN_P_VALUE))) for p in p_values)
        * _INDEPENDENT_TESTS
        / len(p_values)
    )
    return let(
        statistic,
        lambda x: exp(-x)
        * sum(F.pow(x, i) / math.factorial(i) for i in range(_INDEPENDENT_TESTS)),
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Compute the chi-squared upper-tail probability using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _normal_tail(z: Column) -> Column:
    """Approximate the normal upper-tail probability (Börjesson and Sundberg), with relative error below 0.3%."""

    def upper_tail(z: Column) -> Column:
        tail_prob = (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, upper_tail)
