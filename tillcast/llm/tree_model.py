"""A tree-structured graphical model with exact marginals computed by sum-product message passing.

Each node is `FRAME` (a container with content among its descendants), `CONTENT` or `BOILERPLATE`. Edge potentials give
the probability of a child's state given its features and its parent's state. Node potentials score how much a node
itself resembles content. The upward pass propagates evidence from text to its enclosing elements, and the downward
pass propagates it from sections to their paragraphs. Each depth level is vectorized across all trees.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillcast.llm.arrays import RaggedArray, find_run_offsets

FRAME, CONTENT, BOILERPLATE = range(3)

# Each feature has one weight per parent-to-child transition listed here, relative to a transition to boilerplate,
# plus a final weight for the node potential. Boilerplate is an absorbing state, and content cannot transition to frame.
_TRANSITIONS = (FRAME, FRAME, CONTENT), (FRAME, CONTENT, CONTENT)
WEIGHTS_PER_FEATURE = 4
_LOG_ZERO = -60.0


class Forest(NamedTuple):
    """A batch of trees stored as per-node arrays.

    Attributes:
        parents: Parent index of each node; -1 for a root, whose parent is treated as a frame.
        depths: Distance of each node from its root.
        features: Feature indices of each node.
        shares: Scaling factor for each node's potential. These sum to at most 1 per tree, so that a large number of
            paragraphs cannot outweigh the evidence from their enclosing element.
    """

    parents: np.ndarray
    depths: np.ndarray
    features: RaggedArray
    shares: np.ndarray


def log_potentials(
    forest: Forest, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edge log-potentials by (node, parent state, state) and the node log-potentials by (node, state)."""
    num_nodes = len(forest.parents)
    node_indices = forest.features.owners()
    *transition_scores, node_scores = (
        np.bincount(node_indices, column[forest.features.values], num_nodes)
        for column in weights.T
    )
    edge_potentials = np.full((num_nodes, 3, 3), _LOG_ZERO)
    node_potentials = np.zeros((num_nodes, 3))
    edge_potentials[:, :, BOILERPLATE], edge_potentials[:, *_TRANSITIONS] = (
        0,
        np.column_stack(transition_scores),
    )
    node_potentials[:, CONTENT] = node_scores * forest.shares
    return edge_potentials - _logsumexp(edge_potentials)[..., None], node_potentials


def edge_marginals(
    forest: Forest, edge_potentials: np.ndarray, node_potentials: np.ndarray
) -> np.ndarray:
    """Compute each node's joint distribution over (parent state, node state) from the log-potentials."""
    depth_order = np.argsort(forest.depths, kind="stable")
    roots, *levels = np.split(
        depth_order, find_run_offsets(forest.depths[depth_order])[1:-1]
    )
    subtree_scores = node_potentials.copy()
    joint = np.empty_like(edge_potentials)
    for level in [*levels[::-1], roots]:
        scores = edge_potentials[level] + subtree_scores[level, None, :]
        messages = _logsumexp(scores)
        joint[level] = np.exp(scores - messages[..., None])
        if level is not roots:
            np.add.at(subtree_scores, forest.parents[level], messages)
    joint[roots, FRAME + 1 :] = 0
    for level in levels:
        joint[level] *= joint[forest.parents[level]].sum(axis=1)[..., None]
    return joint


def content_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return the marginal probability that each node is content."""
    return edge_marginals(forest, *log_potentials(forest, weights))[:, :, CONTENT].sum(
        axis=1
    )


def likelihood_gradient(
    forest: Forest, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood gradient for labels of 1 (content), 0 (not content) or -1 (unobserved).

    The gradient is the expected feature counts conditioned on the labels minus the unconditioned expected counts.
    """
    edge_potentials, node_potentials = log_potentials(forest, weights)
    conflict_mask = (labels[:, None] >= 0) & (
        labels[:, None] != (np.arange(3) == CONTENT)
    )
    marginal_diff = edge_marginals(
        forest, edge_potentials, node_potentials + _LOG_ZERO * conflict_mask
    ) - edge_marginals(forest, edge_potentials, node_potentials)
    transition_grads = (
        marginal_diff
        - marginal_diff.sum(axis=2, keepdims=True) * np.exp(edge_potentials)
    )[:, *_TRANSITIONS]
    node_grads = [
        *transition_grads.T,
        marginal_diff[:, :, CONTENT].sum(axis=1) * forest.shares,
    ]
    node_indices = forest.features.owners()
    return np.column_stack(
        [
            np.bincount(forest.features.values, column[node_indices], len(weights))
            for column in node_grads
        ]
    )


def fit_weights(
    forest: Forest,
    labels: np.ndarray,
    prior: np.ndarray,
    prior_std: float = 1.5,
    num_iterations: int = 30,
) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior with Rprop, which grows each step while its gradient keeps its sign."""
    weights = prior.copy()
    step_sizes = np.full(prior.shape, 0.25)
    prev_signs = np.zeros(prior.shape)
    for _ in range(num_iterations if len(labels) else 0):
        gradient = (
            likelihood_gradient(forest, labels, weights)
            - (weights - prior) / prior_std**2
        )
        signs = np.sign(gradient.round(6))
        step_sizes = np.minimum(
            step_sizes * np.choose((signs * prev_signs).astype(int) + 1, [0.5, 1, 1.2]),
            1,
        )
        prev_signs = np.where(signs * prev_signs < 0, 0, signs)
        weights += prev_signs * step_sizes
    return weights


def _logsumexp(values: np.ndarray) -> np.ndarray:
    first, second, third = np.moveaxis(values, -1, 0)
    max_value = np.maximum(np.maximum(first, second), third)
    return max_value + np.log(
        np.exp(first - max_value)
        + np.exp(second - max_value)
        + np.exp(third - max_value)
    )
