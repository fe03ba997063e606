"""Word log-odds between two classes of texts, smoothed with a mixture of Dirichlet priors.

No single prior suits all words. Most are neutral and need strong shrinkage towards zero, or
thousands of rare words look informative by chance. A few are class-specific, and three occurrences
of those should count. The prior is therefore a mixture with weights fitted to the vocabulary, as in
Sjolander et al., "Dirichlet Mixtures" (CABIOS 1996). With two classes, each component is a Beta.
"""

from dataclasses import dataclass
from math import lgamma, log

import numpy as np

_FITTING_STEPS = 100

_log_gamma = np.vectorize(lgamma, otypes=[float])


@dataclass(frozen=True)
class WordPrior:
    """A Beta mixture with ``weights`` and positive and negative ``pseudo_counts`` per component.

    ``base_rate`` is the fraction of all word occurrences that are in positive-class texts.
    """

    base_rate: float
    pseudo_counts: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, pos_counts: np.ndarray, neg_counts: np.ndarray, num_words: np.ndarray
    ) -> "WordPrior":
        """Fit the weights of the neutral, diffuse and positive-class components by EM.

        ``num_words`` is the number of words with each pair of counts.
        """
        base_rate = (num_words @ pos_counts) / (num_words @ (pos_counts + neg_counts))
        means = np.array([base_rate, base_rate, 1 - (1 - base_rate) / 50])
        pseudo_counts = np.array([5_000, 5, 5])[:, None] * np.column_stack(
            [means, 1 - means]
        )
        likelihoods = _relative_likelihoods(pseudo_counts, pos_counts, neg_counts)
        weights = np.array([0.98, 0.01, 0.01])
        for _ in range(_FITTING_STEPS):
            weights = (
                num_words @ _normalise_rows(likelihoods * weights) + 1e-3
            ) / num_words.sum()
        return cls(base_rate, pseudo_counts, weights)

    def log_odds(self, pos_counts: np.ndarray, neg_counts: np.ndarray) -> np.ndarray:
        """Return the posterior predictive log-odds of the positive class, relative to the base rate."""
        posterior = _normalise_rows(
            _relative_likelihoods(self.pseudo_counts, pos_counts, neg_counts)
            * self.weights
        )
        total_counts = (pos_counts + neg_counts)[:, None] + self.pseudo_counts.sum(
            axis=1
        )
        rate = (
            posterior * (pos_counts[:, None] + self.pseudo_counts[:, 0]) / total_counts
        ).sum(axis=1)
        return np.log(rate / (1 - rate)) - log(self.base_rate / (1 - self.base_rate))


def _relative_likelihoods(
    pseudo_counts: np.ndarray, pos_counts: np.ndarray, neg_counts: np.ndarray
) -> np.ndarray:
    """Return each count pair's likelihood under each component, relative to the most likely one."""

    def log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)

    a, b = pseudo_counts.T
    log_likelihoods = log_beta(
        pos_counts[:, None] + a, neg_counts[:, None] + b
    ) - log_beta(a, b)
    return np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
