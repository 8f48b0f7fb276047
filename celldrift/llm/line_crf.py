"""Linear-chain conditional random field (Lafferty et al., 2001) that labels lines good or bad.

A label sequence's score is the sum of the unary score (*evidence*) of each good line, plus a
transition weight (*coupling*) for each adjacent pair with the same label. With two labels, each
forward or backward message is a single log-odds value. Chains are concatenated into one array and
processed as a batch, one position at a time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _chain_start_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of each chain's first line. Rolling it by -1 marks each chain's last line."""
    is_first = np.zeros(lengths.sum(), bool)
    is_first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    return is_first


def add_neighbour_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, chain start and end flags, and a bias term."""
    is_first = _chain_start_mask(lengths)[:, None]
    is_last = np.roll(is_first, -1)
    prev_features = np.roll(features, 1, axis=0) * ~is_first
    next_features = np.roll(features, -1, axis=0) * ~is_last
    return np.hstack(
        [
            features,
            prev_features,
            next_features,
            is_first,
            is_last,
            np.ones_like(is_first),
        ]
    )


def _forward(evidence: np.ndarray, lengths: np.ndarray, coupling: float) -> np.ndarray:
    """Return the log-odds that each line is good, given its chain up to and including that line."""
    order = np.argsort(lengths)
    starts = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    log_odds = evidence.astype(float)
    for step in range(1, lengths.max(initial=0)):
        indices = starts[lengths.searchsorted(step, "right") :] + step
        previous = log_odds[indices - 1]
        log_odds[indices] += np.logaddexp(previous + coupling, 0) - np.logaddexp(
            previous, coupling
        )
    return log_odds


def _forward_backward(
    evidence: np.ndarray, lengths: np.ndarray, coupling: float
) -> tuple:
    backward = _forward(evidence[::-1], lengths[::-1], coupling)[::-1]
    return _forward(evidence, lengths, coupling), backward


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: one weight per :func:`add_neighbour_features` column, plus the coupling."""

    weights: np.ndarray
    coupling: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return the unary score of the good label for each line of a single chain."""
        return (
            add_neighbour_features(features, np.array([len(features)])) @ self.weights
        )

    def marginals(self, evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each line is good, given its whole chain."""
        forward, backward = _forward_backward(evidence, lengths, self.coupling)
        return _sigmoid(forward + backward - evidence)


def loss_and_gradient(
    params: np.ndarray, inputs: np.ndarray, is_good: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient at ``params`` (weights, then coupling)."""
    evidence = inputs @ params[:-1]
    coupling = params[-1]
    forward, backward = _forward_backward(evidence, lengths, coupling)
    is_first = _chain_start_mask(lengths)
    right_idx = np.flatnonzero(~is_first)
    left = forward[right_idx - 1]
    right = backward[right_idx]
    log_partition = np.logaddexp(left, coupling).sum()
    log_partition += np.logaddexp(forward[np.roll(is_first, -1)], 0).sum()
    n_same_label = (is_good[right_idx - 1] == is_good[right_idx]).sum()
    same_label_probs = _sigmoid(
        coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    residuals = _sigmoid(forward + backward - evidence) - is_good
    loss = log_partition - evidence @ is_good - coupling * n_same_label
    return loss, np.append(residuals @ inputs, same_label_probs.sum() - n_same_label)


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS search direction from recent (step, gradient difference) pairs."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if not history:
        return direction / np.linalg.norm(direction)
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def _minimize_lbfgs(
    objective: Callable, params: np.ndarray, max_iter: int
) -> np.ndarray:
    """Approximately minimize a strictly convex objective that returns its value and gradient."""
    (value, gradient), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-4 * (1 + value):
            break
        step = _lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step = step / 2
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial
    return params


def fit_crf(
    features: np.ndarray,
    is_good: np.ndarray,
    lengths: np.ndarray,
    l2_penalty: float,
    max_iter: int,
) -> LineModel:
    """Fit the CRF by L2-regularized maximum likelihood. ``l2_penalty`` must be positive."""
    inputs = add_neighbour_features(features, lengths).astype(float)
    # Centring the inputs greatly speeds up convergence; the bias absorbs the shift afterwards.
    means = np.append(inputs[:, :-1].sum(axis=0) / max(len(inputs), 1), 0)
    inputs -= means

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_and_gradient(params, inputs, is_good, lengths)
        return loss + l2_penalty * params @ params / 2, gradient + l2_penalty * params

    params = _minimize_lbfgs(objective, np.zeros(inputs.shape[1] + 1), max_iter)
    weights = params[:-1]
    weights[-1] -= weights @ means
    return LineModel(weights, float(params[-1]))
