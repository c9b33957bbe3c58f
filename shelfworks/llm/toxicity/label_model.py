"""A generative model of how voters fire on toxic and non-toxic documents.

To avoid double-counting correlated voters, each may depend on one other voter as well as the latent
class. These dependencies form the forest that maximises conditional mutual information; see
Friedman, Geiger and Goldszmidt, "Bayesian Network Classifiers" (1997). The firing rates and forest
are estimated by expectation-maximisation (EM) from the document count of each vote combination.
"""

from dataclasses import dataclass

import numpy as np

ITERATIONS = 100

# Until the classes separate, all accurate voters appear weakly correlated. The first half of the
# iterations therefore only allows dependencies with at least this absolute correlation.
_STRONG_CORRELATION = 0.8

# Prior firing rates on non-toxic and toxic documents, each with a pseudocount of one document.
# The prior also breaks the symmetry between the two latent classes, fixing which one is toxic.
_PRIOR_RATES = np.array([0.01, 0.3])


@dataclass(frozen=True)
class LabelModel:
    """Class priors and firing rates, indexed as ``rates[voter, class, parent_vote]``.

    Class 1 is toxic. A voter with no dependency has parent -1.
    """

    class_shares: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each vote bitmask."""
        vote_matrix = _unpack_votes(votes, len(self.parents))
        rates = self.rates[
            np.arange(len(self.parents)),
            :,
            _get_parent_votes(vote_matrix, self.parents),
        ]
        log_likelihood = np.log(
            np.where(vote_matrix[:, :, None], rates, 1 - rates)
        ).sum(axis=1)
        log_non_toxic, log_toxic = (log_likelihood + np.log(self.class_shares)).T
        return np.exp(log_toxic - np.logaddexp(log_non_toxic, log_toxic))


def fit_label_model(
    votes: np.ndarray, doc_counts: np.ndarray, labels: np.ndarray, voters: int
) -> LabelModel:
    """Fit the label model to the bitmasks in ``votes``, weighted by ``doc_counts``.

    ``labels`` holds the class where known and NaN otherwise; it may be all NaN. In the result,
    ``accuracies`` is each voter's probability of being correct when it fires, and
    ``correlations`` holds the within-class correlations between voters.
    """
    vote_matrix = _unpack_votes(votes, voters)
    toxic_probs = 1 - 0.99 * 0.5 ** vote_matrix.sum(axis=1)
    for iteration in range(ITERATIONS):
        toxic_probs = np.where(np.isnan(labels), toxic_probs, labels)
        weights = doc_counts[:, None] * np.column_stack([1 - toxic_probs, toxic_probs])
        model = _run_m_step(
            vote_matrix,
            weights,
            _STRONG_CORRELATION if iteration < ITERATIONS // 2 else 0,
        )
        toxic_probs = model.posterior(votes)
    return model


def _run_m_step(
    vote_matrix: np.ndarray, weights: np.ndarray, min_correlation: float
) -> LabelModel:
    """Estimate the most likely model given the per-class weights of each vote combination."""
    voter_indices = np.arange(vote_matrix.shape[1])
    class_counts = weights.sum(axis=0)
    marginal_rates = (vote_matrix.T @ weights + _PRIOR_RATES) / (class_counts + 1)
    # joint_counts[i, j, class, vote of i, vote of j]
    one_hot = np.stack([1 - vote_matrix, vote_matrix], axis=2)
    joint_counts = np.einsum(
        "pia,pjb,pc->ijcab", one_hot, one_hot, weights, optimize=True
    )

    correlations = _compute_correlations(joint_counts)
    parents = _learn_dependency_forest(
        joint_counts, allowed=np.abs(correlations) >= min_correlation
    )
    parent_counts = joint_counts[voter_indices, parents]
    rates = (parent_counts[:, :, 1] + marginal_rates[:, :, None]) / (
        parent_counts.sum(axis=2) + 1
    )
    rates[parents < 0] = marginal_rates[parents < 0, :, None]

    class_priors = (class_counts + 1) / (class_counts.sum() + 2)
    accuracies = (
        marginal_rates[:, 1] * class_priors[1] / (marginal_rates @ class_priors)
    )
    return LabelModel(class_priors, parents, rates, accuracies, correlations)


def _learn_dependency_forest(
    joint_counts: np.ndarray, allowed: np.ndarray
) -> np.ndarray:
    """Return each voter's parent in the maximum spanning forest of allowed, significant edges."""
    counts = joint_counts + 1e-9
    row_totals = counts.sum(axis=4, keepdims=True)
    column_totals = counts.sum(axis=3, keepdims=True)
    expected = row_totals * column_totals / row_totals.sum(axis=3, keepdims=True)
    gains = (counts * np.log(counts / expected)).sum(axis=(2, 3, 4)) - np.log1p(
        joint_counts[0, 0].sum()
    )

    parents = np.full(len(gains), -1)
    visited = np.zeros(len(gains), bool)
    best_gain = np.zeros(len(gains))
    while not visited.all():
        voter = np.where(visited, -1, best_gain).argmax()
        visited[voter] = True
        improves_gain = ~visited & allowed[voter] & (gains[voter] > best_gain)
        parents[improves_gain], best_gain[improves_gain] = (
            voter,
            gains[voter, improves_gain],
        )
    return parents


def _compute_correlations(joint_counts: np.ndarray) -> np.ndarray:
    determinants = (
        joint_counts[..., 1, 1] * joint_counts[..., 0, 0]
        - joint_counts[..., 1, 0] * joint_counts[..., 0, 1]
    )
    covariance = (determinants / np.maximum(joint_counts.sum(axis=(3, 4)), 1e-9)).sum(
        axis=2
    )
    std_dev = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    return covariance / np.outer(std_dev, std_dev)


def _unpack_votes(votes: np.ndarray, voters: int) -> np.ndarray:
    return votes[:, None] >> np.arange(voters) & 1


def _get_parent_votes(vote_matrix: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents < 0, 0, vote_matrix[:, parents])
