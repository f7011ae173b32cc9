"""A binary linear-chain conditional random field (CRF), vectorized across many chains.

The score of a labelling is the sum of the ``unary_scores`` of the elements labelled 1, plus ``coupling`` for each
adjacent pair with equal labels. See Lafferty et al., "Conditional random fields" (2001).
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from carrel.llm.kernels.arrays import time_major_layout, sigmoid


class Posterior(NamedTuple):
    """The result of CRF inference.

    ``marginals`` is each element's probability of label 1. ``agreements`` (the expected number of adjacent
    pairs with equal labels) and ``log_partition`` (the log normalizer) are summed over all chains.
    """

    marginals: np.ndarray
    agreements: float
    log_partition: float


def forward_backward(
    unary_scores: np.ndarray, offsets: np.ndarray, coupling: float
) -> Posterior:
    """Run exact forward-backward inference. With two labels, each message is a single log-odds value."""

    def compute_message(belief: np.ndarray) -> np.ndarray:
        return np.logaddexp(belief + coupling, 0) - np.logaddexp(belief, coupling)

    indices, steps = time_major_layout(offsets[:-1], np.diff(offsets))
    unary = unary_scores[indices]
    forward = unary.copy()
    backward = unary.copy()
    is_last = np.ones(len(unary), bool)
    edges = [
        (slice(left.start, left.start + right.stop - right.start), right)
        for left, right in zip(steps, steps[1:])
    ]
    for left, right in edges:
        forward[right] += compute_message(forward[left])
        is_last[left] = False
    for left, right in reversed(edges):
        backward[left] += compute_message(backward[right])

    marginals = np.empty(len(unary))
    marginals[indices] = sigmoid(forward + backward - unary)
    alpha = forward[~is_last]
    beta = backward[is_last.sum() :]
    agreements = sigmoid(
        coupling + np.logaddexp(alpha + beta, 0) - np.logaddexp(alpha, beta)
    ).sum()
    log_partition = (
        np.logaddexp(alpha, coupling).sum() + np.logaddexp(forward[is_last], 0).sum()
    )
    return Posterior(marginals, agreements, log_partition)


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    prior: np.ndarray,
    l2: float,
) -> np.ndarray:
    """Return the MAP feature weights, followed by the coupling, under a Gaussian prior with mean ``prior``."""
    equal_to_next = labels[1:] == labels[:-1]
    agreements = equal_to_next.sum() - equal_to_next[offsets[1:-1] - 1].sum()

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        unary_scores = features @ parameters[:-1]
        coupling = parameters[-1]
        deviation = parameters - prior
        posterior = forward_backward(unary_scores, offsets, coupling)
        loss = (
            posterior.log_partition
            - unary_scores @ labels
            - coupling * agreements
            + l2 / 2 * deviation @ deviation
        )
        gradient = np.append(
            (posterior.marginals - labels) @ features, posterior.agreements - agreements
        )
        return loss, gradient + l2 * deviation

    return _minimize_lbfgs(loss_and_gradient, prior)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with a backtracking line search."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction = direction * (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for step, grad_diff in history:
            direction = direction + step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )

        while (trial := objective(x + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if loss - trial[0] <= 1e-5 * (1 + abs(loss)):
            return x + direction
        history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
