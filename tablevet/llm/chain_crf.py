"""A linear-chain conditional random field (CRF) with binary labels 0 and 1.

Each item has a list of feature names, whose weights sum to the score for label 1, and a *step*:
the type of transition from the previous item, which selects a transition weight matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np


@dataclass(frozen=True)
class Chain:
    """A sequence of items, with labels when used for training."""

    features: Sequence[Sequence[str]]
    steps: Sequence[int]
    labels: Sequence[int] = ()


@dataclass(frozen=True)
class ChainModel:
    """Feature weights by name, and transition weights by type, previous label and current label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, chain: Chain) -> list[int]:
        """Return the most likely labels (Viterbi). Unknown features are ignored; ties go to 0."""
        if not chain.features:
            return []
        emissions = [
            sum(map(self.weights.get, names, repeat(0.0))) for names in chain.features
        ]
        best_0 = 0.0
        best_1 = emissions[0]
        backpointers = []
        for emission, transition_type in zip(
            emissions[1:], chain.steps[1:], strict=True
        ):
            (w_00, w_01), (w_10, w_11) = self.transitions[transition_type]
            to_0 = (best_0 + w_00, best_1 + w_10)
            to_1 = (best_0 + w_01, best_1 + w_11)
            backpointers.append((int(to_0[1] > to_0[0]), int(to_1[1] > to_1[0])))
            best_0, best_1 = max(to_0), max(to_1) + emission
        labels = [int(best_1 > best_0)]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


class ChainLogLikelihood:
    """The conditional log-likelihood of labelled chains, padded to a common length."""

    def __init__(self, chains: Sequence[Chain], num_transition_types: int) -> None:
        self.names = sorted(
            {name for chain in chains for item in chain.features for name in item}
        )
        self.size = len(self.names) + 4 * num_transition_types
        feature_ids = {name: index for index, name in enumerate(self.names)}
        lengths = np.array([len(chain.labels) for chain in chains])
        self._filled = np.arange(lengths.max()) < lengths[:, None]
        self._labels, self._steps = np.zeros((2, *self._filled.shape), np.int64)
        self._labels[self._filled] = np.concatenate([chain.labels for chain in chains])
        self._steps[self._filled] = np.concatenate([chain.steps for chain in chains])
        items = [item for chain in chains for item in chain.features]
        self._cells = np.repeat(
            np.flatnonzero(self._filled), [len(item) for item in items]
        )
        self._features = np.array(
            [feature_ids[name] for item in items for name in item], np.int64
        )

    def model(self, parameters: np.ndarray) -> ChainModel:
        weights, transitions = np.split(parameters, [len(self.names)])
        weights_by_name = dict(zip(self.names, weights.tolist(), strict=True))
        return ChainModel(weights_by_name, transitions.reshape(-1, 2, 2).tolist())

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return the gradient: observed minus expected counts for each feature and transition."""
        weights, transitions = np.split(parameters, [len(self.names)])
        emissions = np.bincount(self._cells, weights[self._features], self._filled.size)
        node_potentials = np.exp(
            emissions.reshape(*self._filled.shape, 1) * [-0.5, 0.5]
        )
        edge_mask = self._filled[:, 1:]
        edge_potentials = np.exp(transitions.reshape(-1, 2, 2))[self._steps[:, 1:]]
        edge_potentials[~edge_mask] = 1
        label_marginals, pair_marginals = _compute_marginals(
            node_potentials, edge_potentials
        )

        residuals = (self._labels - label_marginals[..., 1]).ravel()[self._cells]
        offsets = 4 * self._steps[:, 1:][edge_mask]
        observed = (
            offsets
            + 2 * self._labels[:, :-1][edge_mask]
            + self._labels[:, 1:][edge_mask]
        )
        expected = np.bincount(
            (offsets[:, None] + np.arange(4)).ravel(),
            pair_marginals[edge_mask].ravel(),
            len(transitions),
        )
        feature_grad = np.bincount(self._features, residuals, len(weights))
        return np.append(
            feature_grad, np.bincount(observed, minlength=len(transitions)) - expected
        )


def fit_crf(
    chains: Sequence[Chain],
    num_transition_types: int,
    penalty: float = 1.0,
    iterations: int = 120,
) -> ChainModel:
    """Fit with Adam, maximizing log-likelihood minus ``penalty / 2`` times the squared L2 norm."""
    likelihood = ChainLogLikelihood(chains, num_transition_types)
    parameters, first_moment, second_moment = np.zeros((3, likelihood.size))
    for iteration, learning_rate in enumerate(np.linspace(0.3, 0.02, iterations), 1):
        gradient = likelihood.gradient(parameters) - penalty * parameters
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        rms = np.sqrt(second_moment / (1 - 0.9**iteration)) + 1e-8
        parameters = (
            parameters + learning_rate * first_moment / (1 - 0.8**iteration) / rms
        )
    return likelihood.model(parameters)


def _compute_marginals(
    node_potentials: np.ndarray, edge_potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginals of each label and each adjacent label pair using forward-backward."""
    edge_potentials = edge_potentials * node_potentials[:, 1:, None, :]
    forward = np.empty_like(node_potentials)
    backward = np.ones_like(node_potentials)
    forward[:, 0] = node_potentials[:, 0]
    for t in range(edge_potentials.shape[1]):
        forward[:, t + 1] = _normalize_probabilities(
            np.einsum("ci,cij->cj", forward[:, t], edge_potentials[:, t])
        )
    for t in reversed(range(edge_potentials.shape[1])):
        backward[:, t] = _normalize_probabilities(
            np.einsum("cij,cj->ci", edge_potentials[:, t], backward[:, t + 1])
        )
    pair_scores = forward[:, :-1, :, None] * edge_potentials * backward[:, 1:, None, :]
    return _normalize_probabilities(forward * backward), pair_scores / pair_scores.sum(
        axis=(2, 3), keepdims=True
    )


def _normalize_probabilities(scores: np.ndarray) -> np.ndarray:
    return scores / (scores[..., :1] + scores[..., 1:])
