"""A generative model of labeling function (LF) votes given the latent class (based on Ratner et al., 2016).

Each LF's accuracy is modeled as a firing rate per class. LFs that remain correlated given the class are
linked in a Chow-Liu tree to avoid double-counting their agreement. Expectation-maximization (EM) fits
both the rates and the dependencies from the counts of distinct vote patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior firing rates of a labeling function on clean and toxic texts.
PRIOR_RATES = np.array([0.002, 0.2])
PRIOR_TOXIC_SHARE = 0.1
PRIOR_PSEUDOCOUNT = 2.0
MAX_ITERATIONS = 300
TOLERANCE = 1e-5


@dataclass(frozen=True)
class LabelModel:
    """Fitted class balance, LF dependencies and conditional firing rates.

    ``rates[c, p, j]`` is the probability that LF ``j`` fires given class ``c`` and vote ``p`` from LF
    ``parents[j]``. An LF without a parent has parent index -1.
    """

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each row of boolean votes with each class (clean, toxic)."""
        rates = np.where(
            _parent_votes(votes, self.parents),
            self.rates[:, 1, None],
            self.rates[:, 0, None],
        )
        class_priors = [[1 - self.toxic_share], [self.toxic_share]]
        return np.log(np.where(votes, rates, 1 - rates)).sum(axis=2) + np.log(
            class_priors
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each row of boolean votes."""
        log_clean, log_toxic = self.log_joint(votes)
        return sigmoid(log_toxic - log_clean)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    votes: np.ndarray, labeled_counts: np.ndarray, unlabeled_counts: np.ndarray
) -> LabelModel:
    """Fit a model from distinct vote patterns, their labeled counts (rows: clean, toxic) and their unlabeled counts.

    Labels are optional. If present, the total unlabeled weight is capped at the total labeled weight so that a
    large corpus cannot make the latent classes drift from the labels. Without labels for both classes, two
    redundant LFs could be mistaken for ground truth. In that case EM is restarted with the top 0, 1, 2, ...
    correlations as initial dependencies, and the best model is selected by BIC.
    """
    if 0 < labeled_counts.sum() < unlabeled_counts.sum():
        unlabeled_counts = unlabeled_counts * (
            labeled_counts.sum() / unlabeled_counts.sum()
        )
    edge_penalty = np.log(labeled_counts.sum() + unlabeled_counts.sum() + np.e)

    def compute_expected_counts(model: LabelModel) -> np.ndarray:
        toxic_prob = model.posterior(votes)
        return labeled_counts + unlabeled_counts * np.stack(
            [1 - toxic_prob, toxic_prob]
        )

    def run_em(model: LabelModel, parents: np.ndarray) -> LabelModel:
        for _ in range(MAX_ITERATIONS):
            previous_model = model
            model = _estimate(votes, compute_expected_counts(model), parents)
            if np.abs(model.rates - previous_model.rates).max() < TOLERANCE:
                break
        return model

    def fit_from_structure(parents: np.ndarray) -> LabelModel:
        model = run_em(_estimate(votes, labeled_counts, parents), parents)
        return run_em(
            model,
            _build_dependency_forest(
                votes, compute_expected_counts(model), edge_penalty
            )[0],
        )

    def compute_penalized_log_likelihood(model: LabelModel) -> float:
        log_joint = model.log_joint(votes)
        log_likelihood = (
            labeled_counts * log_joint
        ).sum() + unlabeled_counts @ np.logaddexp(*log_joint)
        return log_likelihood - edge_penalty * np.count_nonzero(model.parents >= 0)

    if labeled_counts.any(axis=1).all():
        return fit_from_structure(
            _build_dependency_forest(votes, labeled_counts, edge_penalty)[0]
        )
    parents, gains = _build_dependency_forest(
        votes, unlabeled_counts[None], edge_penalty
    )
    return max(
        (
            fit_from_structure(np.where(gains > cutoff, parents, -1))
            for cutoff in np.unique(gains)
        ),
        key=compute_penalized_log_likelihood,
    )


def _estimate(
    votes: np.ndarray, weights: np.ndarray, parents: np.ndarray
) -> LabelModel:
    """Run the M-step on counts per class and pattern, smoothing low-support rates toward the marginals and priors."""
    class_counts = weights.sum(axis=1)
    marginal_rates = (weights @ votes + PRIOR_PSEUDOCOUNT * PRIOR_RATES[:, None]) / (
        class_counts[:, None] + PRIOR_PSEUDOCOUNT
    )
    parent_masks = (_parent_votes(votes, parents) == vote for vote in (False, True))
    rates = [
        (weights @ (votes & mask) + PRIOR_PSEUDOCOUNT * marginal_rates)
        / (weights @ mask + PRIOR_PSEUDOCOUNT)
        for mask in parent_masks
    ]
    toxic_share = (class_counts[1] + PRIOR_PSEUDOCOUNT * PRIOR_TOXIC_SHARE) / (
        class_counts.sum() + PRIOR_PSEUDOCOUNT
    )
    return LabelModel(float(toxic_share), parents, np.stack(rates, axis=1))


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)


def _build_dependency_forest(
    votes: np.ndarray, weights: np.ndarray, edge_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each LF's parent and net gain in the maximum spanning forest of edges that gain more than ``edge_penalty``."""
    gains = sum(_mutual_information(votes, counts) for counts in weights) - edge_penalty
    num_lfs = votes.shape[1]
    parents = np.full(num_lfs, -1)
    best_gains = np.zeros(num_lfs)
    unvisited = np.ones(num_lfs, bool)
    for _ in range(num_lfs):
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        is_improved = unvisited & (gains[node] > best_gains)
        parents[is_improved], best_gains[is_improved] = node, gains[node, is_improved]
    return parents, best_gains


def _mutual_information(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain from modeling each LF pair jointly (mutual information times total count)."""
    outcomes = np.concatenate([votes, ~votes], axis=1).astype(float)
    joint = (outcomes.T * counts) @ outcomes
    marginal = counts @ outcomes
    expected = np.outer(marginal, marginal)
    lift = np.divide(
        joint * counts.sum(),
        expected,
        out=np.ones_like(joint),
        where=(joint > 0) & (expected > 0),
    )
    return (
        (joint * np.log(lift))
        .reshape(2, votes.shape[1], 2, votes.shape[1])
        .sum(axis=(0, 2))
    )
