"""Generative label model that estimates a latent label from the votes of noisy, correlated labelling functions (LFs).

Whether an LF fires depends on the label and on one parent LF. These dependencies form the tree that maximises
conditional mutual information (Chow and Liu, 1968), so redundant LFs are not double-counted. The model is fitted by
expectation maximisation (EM) on vote pattern counts, with labelled rows held fixed at their known labels.
"""

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1
EM_ITERATIONS = 40
# Additive smoothing: the pseudocount added to every combination of two votes and a label.
PRIOR_PSEUDOCOUNT = 0.5
# Maximum ratio of total unlabelled weight to total labelled weight. Applies only when there are labelled rows.
UNLABELLED_WEIGHT = 1.0


@dataclass(frozen=True)
class LabelModel:
    """Tree-structured label model over binary labelling functions (LFs).

    ``rates[label, parent_fired, lf]`` is the probability that an LF fires given the label and its parent's vote.
    ``accuracies`` holds each LF's precision (how often it is correct when it fires), and ``correlations`` its
    correlation with its parent conditional on the label. The first LF is the root and is its own parent.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        polarities: np.ndarray,
    ) -> "LabelModel":
        """Fit the model on the patterns in ``votes``, given their ``counts`` and ``labels`` (0, 1 or ``UNKNOWN``).

        ``polarities`` holds the label that each LF votes for when it fires.
        """
        votes = votes.astype(np.int64)
        posteriors = _initialize_labels(votes, counts, polarities)
        counts = _downweight_unlabelled(counts, labels == UNKNOWN)
        for _ in range(EM_ITERATIONS):
            soft_labels = np.where(labels == UNKNOWN, posteriors, labels)
            model = cls._most_likely(
                votes,
                np.stack([counts * (1 - soft_labels), counts * soft_labels]),
                polarities,
            )
            posteriors = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of ``votes``."""
        rates = self.rates[
            :, votes[:, self.parents].astype(np.int64), np.arange(len(self.parents))
        ]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        log_odds = (
            log_likelihood_1 - log_likelihood_0 + np.log(self.prior / (1 - self.prior))
        )
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights: np.ndarray, polarities: np.ndarray
    ) -> "LabelModel":
        """Run the M-step: estimate the model from ``weights[label]``, each pattern's expected row count per label."""
        lf_idx = np.arange(votes.shape[1])
        states = np.stack([1 - votes, votes])
        # joint[label, a, b, i, j] is the weighted count of rows where LF i is in state a and LF j is in state b.
        joint = (
            np.einsum("ln,ani,bnj->labij", weights, states, states, optimize=True)
            + PRIOR_PSEUDOCOUNT
        )
        marginal_i = joint.sum(axis=2, keepdims=True)
        marginal_j = joint.sum(axis=1, keepdims=True)
        label_marginal = marginal_i.sum(axis=1, keepdims=True)
        parents = _maximum_spanning_tree(
            (joint * np.log(joint * label_marginal / (marginal_i * marginal_j))).sum(
                axis=(0, 1, 2)
            )
        )

        parent_joint = joint[:, :, :, parents, lf_idx]
        rates = parent_joint[:, :, 1] / parent_joint.sum(axis=2)
        fire_counts = parent_joint[:, :, 1].sum(axis=1)
        label_counts = parent_joint.sum(axis=(1, 2))
        rates[:, :, 0] = (fire_counts / label_counts)[:, :1]
        covariance = (
            parent_joint[:, 0, 0] * parent_joint[:, 1, 1]
            - parent_joint[:, 0, 1] * parent_joint[:, 1, 0]
        )
        std_product = np.sqrt(
            parent_joint.sum(axis=1).prod(axis=1)
            * parent_joint.sum(axis=2).prod(axis=1)
        )
        return cls(
            prior=float(label_counts[1, 0] / label_counts[:, 0].sum()),
            parents=parents,
            rates=rates,
            accuracies=fire_counts[polarities, lf_idx] / fire_counts.sum(axis=0),
            correlations=np.average(
                covariance / std_product, axis=0, weights=label_counts
            ),
        )


def _initialize_labels(
    votes: np.ndarray, counts: np.ndarray, polarities: np.ndarray
) -> np.ndarray:
    """Return initial soft labels, close to 1 for patterns whose vote margin is well above the mean.

    Highly correlated LFs are downweighted to share a single vote; initialising from a plain majority vote would
    mistake their agreement for the label.
    """
    frequencies = counts / max(counts.sum(), 1)
    centred = votes - frequencies @ votes
    covariance = (centred.T * counts) @ centred + np.eye(len(polarities))
    squared_correlation = covariance**2 / np.outer(
        covariance.diagonal(), covariance.diagonal()
    )
    margins = centred @ ((2 * polarities - 1) / (squared_correlation**2).sum(axis=0))
    z_scores = margins / max(np.sqrt(frequencies @ margins**2), 0.5)
    return 0.5 + 0.5 * np.tanh(1.5 * z_scores - 1)


def _downweight_unlabelled(counts: np.ndarray, is_unknown: np.ndarray) -> np.ndarray:
    """Scale down the ``counts`` of unlabelled rows so they cannot dominate labelled rows, whatever the corpus size."""
    n_unknown = counts[is_unknown].sum()
    n_known = counts[~is_unknown].sum()
    scale = (
        min(1, UNLABELLED_WEIGHT * n_known / n_unknown) if n_known and n_unknown else 1
    )
    return np.where(is_unknown, counts * scale, counts)


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(edge_weights), np.int64)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
