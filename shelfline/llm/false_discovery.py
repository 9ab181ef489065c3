"""Compute thresholds between random and ordinary tokens from a histogram of evidence against randomness.

Evidence is -log10(p-value) in bins of width 0.1, so the histogram has a fixed size for any corpus.
The Benjamini-Hochberg procedure is applied in both directions: a token is reported only if it cannot be
shown to be ordinary and looks significantly more random than the ordinary tokens in the corpus.
"""

from collections.abc import Mapping
from statistics import NormalDist

import numpy as np

STEPS_PER_DECADE, MOST_STEPS = 10, 200

# The z-scores of random tokens are standard normal. Ordinary tokens follow a mixture of the null components.
_RANDOM_DISTRIBUTION = NormalDist()
_NULL_COMPONENTS = [
    NormalDist(mean, stddev) for mean in np.arange(2, 10.5, 0.5) for stddev in (0.5, 1)
]
# Pseudocount added to the observed random tokens, so that a single key is not misclassified as a word.
PRIOR_RANDOM_TOKENS = 10
_FITTING_STEPS = 1000


def dismissal_cutoff(counts: Mapping[int, int], fdr: float) -> int:
    """Return the minimum evidence to dismiss a token. At most about ``fdr`` of dismissed tokens are random."""
    cutoff = MOST_STEPS + 1
    n_dismissed = 0
    total = sum(counts.values())
    for evidence in sorted(counts, reverse=True):
        n_dismissed += counts[evidence]
        if 10 ** (-evidence / STEPS_PER_DECADE) <= fdr * n_dismissed / total:
            cutoff = evidence
    return cutoff


def report_cutoff(counts: Mapping[int, int], fdr: float) -> int:
    """Return the exclusive evidence limit for reporting. At most about ``fdr`` of reported tokens are ordinary."""
    histogram = np.bincount(list(counts), list(counts.values()), MOST_STEPS + 1)
    is_within_fdr = (
        np.cumsum(estimate_null_counts(histogram)) <= fdr * np.cumsum(histogram)
    ) & (histogram > 0)
    return int(np.flatnonzero(is_within_fdr).max(initial=-1)) + 1


def estimate_null_counts(histogram: np.ndarray) -> np.ndarray:
    """Estimate the empirical null (expected ordinary tokens per bin) by fitting the mixture weights with EM."""
    bin_edges = [
        -_RANDOM_DISTRIBUTION.inv_cdf(10 ** (-step / STEPS_PER_DECADE))
        for step in range(1, MOST_STEPS + 1)
    ]
    cdfs = [
        [0, *map(component.cdf, bin_edges), 1]
        for component in (_RANDOM_DISTRIBUTION, *_NULL_COMPONENTS)
    ]
    bin_probs = np.maximum(np.diff(cdfs), 1e-30)
    component_counts = np.ones(len(bin_probs))
    for _ in range(_FITTING_STEPS):
        component_counts *= bin_probs @ (histogram / (component_counts @ bin_probs))
        component_counts[0] += PRIOR_RANDOM_TOKENS
    return component_counts[1:] @ bin_probs[1:]
