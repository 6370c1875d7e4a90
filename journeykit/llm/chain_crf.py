"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

An item's emission score for label 1 is linear in its own features and in those of both neighbours, and
``coupling`` is the transition weight for adjacent items with the same label. Sequences are concatenated
into one array; ``starts`` marks the first item of each.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_EVIDENCE = 100.0
_CHUNK_SIZE = 8192


@dataclass(frozen=True)
class ChainCrf:
    """A fitted CRF. ``weights`` has one row per feature, and columns for the previous, current and next item."""

    centre: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    def evidence(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each item's emission score: the log-odds of label 1 from the features alone."""
        chunks = np.split(features, range(_CHUNK_SIZE, len(features), _CHUNK_SIZE))
        to_next, emissions, to_prev = np.concatenate(
            [(chunk - self.centre) @ self.weights for chunk in chunks]
        ).T
        same_seq = ~starts[1:]
        emissions[1:] += to_next[:-1] * same_seq
        emissions[:-1] += to_prev[1:] * same_seq
        return np.clip(emissions + self.bias, -_MAX_EVIDENCE, _MAX_EVIDENCE)

    def marginals(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole sequence."""
        emissions = self.evidence(features, starts)
        forward, backward = forward_backward(emissions, starts, self.coupling)
        return _sigmoid(forward + backward - emissions)


def forward_backward(
    emissions: np.ndarray, starts: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward and backward log-odds. Both include the item's own emission score."""
    ends = np.roll(starts, -1)
    return (
        _forward(emissions, starts, coupling),
        _forward(emissions[::-1], ends[::-1], coupling)[::-1],
    )


def _forward(emissions: np.ndarray, starts: np.ndarray, coupling: float) -> np.ndarray:
    """Run the forward pass as a prefix scan over 2 x 2 transfer matrices, in log n steps for a sequence of n items.

    Both rows of a sequence's first matrix are equal, which makes its results independent of earlier sequences.
    """
    transition_odds = np.where(starts, 1.0, np.exp(coupling))
    odds = np.exp(emissions)
    products = np.array(
        [[transition_odds, odds], [np.ones_like(odds), transition_odds * odds]]
    )
    max_seq_len = np.diff(np.flatnonzero(starts), append=len(starts)).max(initial=0)
    stride = 1
    while stride < max_seq_len:
        combined = np.einsum(
            "ijn,jkn->ikn", products[:, :, :-stride], products[:, :, stride:]
        )
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return np.log(products[0, 1] / products[0, 0])


def fit_chain_crf(
    features: np.ndarray,
    starts: np.ndarray,
    labels: np.ndarray,
    penalty: float = 1e-3,
    max_steps: int = 100,
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularised mean conditional log-likelihood. Empty input gives a uniform model."""
    n_items, n_features = features.shape
    if not n_items:
        return ChainCrf(np.zeros(n_features), np.zeros((n_features, 3)), 0.0, 0.0)
    mean = features.mean(axis=0, dtype=float)
    scale = np.maximum(features.std(axis=0, dtype=float), 0.01)
    standardised = (features - mean) / scale
    same_seq = ~starts[1:]
    n_same_label = np.sum(same_seq & (labels[1:] == labels[:-1]))

    def build_model(theta: np.ndarray) -> ChainCrf:
        return ChainCrf(
            mean,
            theta[2:].reshape(-1, 3) / scale[:, None],
            float(theta[0]),
            float(theta[1]),
        )

    def loss_and_gradient(theta: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = build_model(theta).evidence(features, starts)
        coupling = theta[1]
        forward, backward = forward_backward(emissions, starts, coupling)
        log_partition = (
            coupling * same_seq.sum()
            + np.logaddexp(0, forward - coupling * np.append(same_seq, False)).sum()
        )
        neg_log_likelihood = (
            log_partition - emissions @ labels - coupling * n_same_label
        )

        errors = _sigmoid(forward + backward - emissions) - labels
        left = forward[:-1][same_seq]
        right = backward[1:][same_seq]
        p_same_label = _sigmoid(
            coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        )
        score_grads = np.column_stack(
            [
                np.append(errors[1:] * same_seq, 0),
                errors,
                np.append(0, errors[:-1] * same_seq),
            ]
        )
        gradient = np.concatenate(
            [
                [errors.sum(), p_same_label.sum() - n_same_label],
                (standardised.T @ score_grads).ravel(),
            ]
        )
        return (
            neg_log_likelihood / n_items + penalty * theta @ theta / 2,
            gradient / n_items + penalty * theta,
        )

    return build_model(
        _minimize(loss_and_gradient, np.zeros(2 + 3 * n_features), max_steps)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    theta: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise a strictly convex loss using BFGS with a backtracking line search."""
    identity = inverse_hessian = np.eye(len(theta))
    loss, gradient = loss_fn(theta)
    for _ in range(max_steps):
        step = -inverse_hessian @ gradient
        while True:
            if -gradient @ step < 1e-9:
                return theta
            new_loss, new_gradient = loss_fn(theta + step)
            if new_loss <= loss + 1e-4 * gradient @ step:
                break
            step /= 2
        grad_diff = new_gradient - gradient
        projection = identity - np.outer(step, grad_diff) / (step @ grad_diff)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ grad_diff)
        theta = theta + step
        loss = new_loss
        gradient = new_gradient
    return theta
