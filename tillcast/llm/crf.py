"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF that scores binary labellings of a sequence of feature vectors.

    Attributes:
        weights: Emission weight of each feature, applied where the label is true.
        transitions: Transition scores for adjacent labels: false-false, false-true, true-false and true-true.
    """

    weights: tuple[float, ...]
    transitions: tuple[float, float, float, float]

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to false."""
        if not len(features):
            return []
        false_to_false, false_to_true, true_to_false, true_to_true = self.transitions
        first_emission, *remaining_emissions = (features @ self.weights).tolist()
        false_score = 0.0
        true_score = first_emission
        backpointers = []
        for emission in remaining_emissions:
            false_paths = false_score + false_to_false, true_score + true_to_false
            true_paths = false_score + false_to_true, true_score + true_to_true
            backpointers.append(
                (false_paths[1] > false_paths[0], true_paths[1] > true_paths[0])
            )
            false_score = max(false_paths)
            true_score = max(true_paths) + emission
        labels = [true_score > false_score]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]

    def fitted(
        self,
        sequences: Sequence[np.ndarray],
        labels: Sequence[Sequence[bool]],
        penalty: float = 1.0,
    ) -> ChainCrf:
        """Return the MAP estimate for the labelled sequences, using a Gaussian prior centred on this model."""
        if not sequences:
            return self
        lengths = np.array([len(sequence) for sequence in sequences])
        mask = np.arange(lengths.max()) < lengths[:, None]
        features = np.zeros((*mask.shape, len(self.weights)))
        targets = np.zeros(mask.shape, int)
        features[mask], targets[mask] = np.concatenate(sequences), np.concatenate(
            labels
        )
        transition_ids = (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]]
        observed = np.concatenate(
            [
                features[targets == 1].sum(axis=0),
                np.bincount(transition_ids, minlength=4),
            ]
        )
        prior = np.array([*self.weights, *self.transitions])

        def compute_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = _forward_backward(parameters, features, mask)
            delta = parameters - prior
            loss = log_partition - parameters @ observed + penalty * delta @ delta / 2
            return loss / len(sequences), (expected - observed + penalty * delta) / len(
                sequences
            )

        optimum = _minimise_bfgs(compute_loss, prior).tolist()
        return ChainCrf(tuple(optimum[:-4]), tuple(optimum[-4:]))


def _forward_backward(
    parameters: np.ndarray, features: np.ndarray, mask: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run forward-backward to compute the log partition function and its gradient, summed over padded sequences."""
    emissions = (features @ parameters[:-4]).T
    transitions = parameters[-4:].reshape(2, 2, 1)
    forward = np.stack([np.zeros_like(emissions), emissions], axis=1)
    backward_probs = np.empty((len(emissions), 2, 2, emissions.shape[1]))
    for step in range(1, len(emissions)):
        path_scores = forward[step - 1, :, None] + transitions
        incoming_scores = np.logaddexp(path_scores[0], path_scores[1])
        backward_probs[step] = np.exp(path_scores - incoming_scores)
        forward[step] = np.where(
            mask[:, step], forward[step] + incoming_scores, forward[step - 1]
        )
    log_partition = np.logaddexp(*forward[-1])
    marginal = np.exp(forward[-1] - log_partition)
    true_probs = np.empty_like(emissions)
    transition_counts = np.zeros((2, 2))
    for step in range(len(emissions) - 1, 0, -1):
        true_probs[step] = marginal[1]
        joint = backward_probs[step] * marginal
        transition_counts += joint @ mask[:, step]
        marginal = np.where(mask[:, step], joint.sum(axis=1), marginal)
    true_probs[0] = marginal[1]
    return log_partition.sum(), np.concatenate(
        [np.tensordot(true_probs.T, features), transition_counts.ravel()]
    )


def _minimise_bfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using BFGS with a backtracking line search."""
    inverse_hessian = identity = np.eye(len(point))
    loss, gradient = loss_fn(point)
    for _ in range(_MAX_ITERATIONS):
        step = -inverse_hessian @ gradient
        if -step @ gradient < 1e-8:
            break
        while (trial := loss_fn(point + step))[0] > loss + 1e-4 * step @ gradient:
            step /= 2
        gradient_delta = trial[1] - gradient
        correction = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = correction @ inverse_hessian @ correction.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
        point, (loss, gradient) = point + step, trial
    return point
