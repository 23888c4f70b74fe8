"""Variational inference for latent Dirichlet allocation (Blei et al. 2003) on one batch of documents."""

import numpy as np

TOLERANCE = 1e-3

_SHIFTS = range(5)
_WORDS_PER_BATCH = 2**15


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of the log-gamma function using its recurrence relation and asymptotic series."""
    inverse = 1 / (x + len(_SHIFTS))
    inverse_sq = inverse * inverse
    series = (
        np.log(inverse)
        + inverse / 2
        + inverse_sq * (1 / 12 - inverse_sq * (1 / 120 - inverse_sq / 252))
    )
    return -series - sum(1 / (x + shift) for shift in _SHIFTS)


def trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of the digamma function using its recurrence relation and asymptotic series."""
    inverse = 1 / (x + len(_SHIFTS))
    series = (
        inverse + inverse**2 / 2 + inverse**3 / 6 - inverse**5 / 30 + inverse**7 / 42
    )
    return series + sum((x + shift) ** -2 for shift in _SHIFTS)


def dirichlet_expectation(parameters: np.ndarray) -> np.ndarray:
    """Compute E[log theta] under the Dirichlet distribution given by each row of `parameters`."""
    return digamma(parameters) - digamma(parameters.sum(axis=1, keepdims=True))


def term_affinities(term_counts: np.ndarray, topic_totals: np.ndarray) -> np.ndarray:
    """Compute the topic-term weights exp(E[log beta]) from expected term counts and per-topic totals."""
    return np.exp(digamma(term_counts) - digamma(topic_totals))


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)), avoiding the logarithm and combining the five recurrence terms pairwise."""
    shifted = x + 5
    middle = x + 2
    ends_product = x * (x + 4)
    inverse = 1 / shifted
    inverse_sq = inverse * inverse
    exponent = inverse_sq * (inverse_sq * (1 / 120 - inverse_sq * (1 / 252)) - 1 / 12)
    exponent -= 0.5 * inverse
    exponent -= 1 / middle + middle * (2 / ends_product + 2 / (ends_product + 3))
    return shifted * np.exp(exponent, out=exponent)


def _iterate_to_convergence(
    start: np.ndarray, words: np.ndarray, priors: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return each document's converged Dirichlet parameters. `words` holds one zero-padded matrix per document."""
    converged, gamma = np.empty_like(start), start
    indices, is_active = np.arange(len(start)), np.ones(len(start), bool)
    while len(indices):
        topic_weights = _exp_digamma(gamma)
        inverse_norms = 1 / (words @ topic_weights[:, :, None] + 1e-300)
        updated = (
            priors + topic_weights * (inverse_norms.transpose(0, 2, 1) @ words)[:, 0]
        )
        just_converged = is_active & ~(
            np.einsum("ij->i", np.abs(updated - gamma)) > tolerance * gamma.shape[1]
        )
        gamma = updated
        if just_converged.any():
            converged[indices[just_converged]], is_active[just_converged] = (
                gamma[just_converged],
                False,
            )
            # Compacting copies the active rows, so it is only worthwhile once at least 20% have converged.
            if 5 * np.count_nonzero(is_active) <= 4 * len(indices):
                indices, gamma, words, priors, is_active = (
                    x[is_active] for x in (indices, gamma, words, priors, is_active)
                )
    return converged


def _word_shares(
    parameters: np.ndarray, lengths: np.ndarray, affinities: np.ndarray
) -> np.ndarray:
    phi = affinities * np.repeat(_exp_digamma(parameters), lengths, axis=0)
    phi /= np.einsum("ij->i", phi)[:, None] + 1e-300
    return phi


def infer_topic_distributions(
    lengths: np.ndarray,
    affinities: np.ndarray,
    priors: np.ndarray,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Infer each document's Dirichlet parameters over topics (gamma) and each word's topic distribution (phi).

    `affinities` has one row per word, with documents concatenated, and `priors` has one row per document. Each document
    is updated independently until the mean absolute change in its parameters is at most `tolerance`.
    """
    posteriors = priors + lengths[:, None] / priors.shape[1]
    offsets = np.cumsum(lengths) - lengths
    padded = np.vstack([affinities, np.zeros(priors.shape[1])])
    # Bucket documents by length so that each update is two matrix products and never materializes per-word phi.
    buckets = np.ceil(np.log2(np.maximum(lengths, 8))).astype(int) * (lengths > 0)
    for log2_length in np.unique(buckets[buckets > 0]):
        doc_indices = np.flatnonzero(buckets == log2_length)
        for batch in np.array_split(
            doc_indices,
            min(
                len(doc_indices),
                1 + (len(doc_indices) << log2_length) // _WORDS_PER_BATCH,
            ),
        ):
            positions = np.arange(lengths[batch].max())
            words = padded[
                np.where(
                    positions < lengths[batch, None],
                    offsets[batch, None] + positions,
                    -1,
                )
            ]
            posteriors[batch] = _iterate_to_convergence(
                posteriors[batch], words, priors[batch], tolerance
            )
    return posteriors, _word_shares(posteriors, lengths, affinities)


def update_priors(priors: np.ndarray, mean_log_theta: np.ndarray) -> np.ndarray:
    """Apply one Newton step to each row's prior, given its documents' mean `dirichlet_expectation` (Minka 2000)."""
    gradient = mean_log_theta - dirichlet_expectation(priors)
    inverse_diag = -1 / trigamma(priors)
    denominator = 1 / trigamma(priors.sum(axis=1, keepdims=True)) + inverse_diag.sum(
        axis=1, keepdims=True
    )
    step = inverse_diag * (
        gradient - (gradient * inverse_diag).sum(axis=1, keepdims=True) / denominator
    )
    return np.maximum(priors - step, priors / 2)
