"""A linear-chain conditional random field (CRF) with two states: bad (0) and good (1).

Sequences are concatenated into shared arrays; the ``is_start`` mask marks the first element of each.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Beyond these log-odds a state is effectively certain, and products of potentials would underflow.
_SATURATED_LOG_ODDS = 50.0
_MOST_STEPS = 100
_REMEMBERED_STEPS = 10
_LEAST_GAIN = 1e-5


@dataclass(frozen=True)
class ChainModel:
    """The weights of a linear-chain CRF.

    Attributes:
        emission: three rows of feature weights, for the current, previous and next element.
        bias: the intercept of the log-odds of the good state.
        transition: the log-potential of each transition, indexed by source state (row) and target state (column).
    """

    emission: np.ndarray
    bias: float
    transition: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_start: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> "ChainModel":
        """Maximise the conditional likelihood of ``labels`` under a Gaussian prior with precision ``l2_penalty``."""
        non_start_indices = np.flatnonzero(~is_start)
        observed_counts = np.bincount(
            2 * labels[non_start_indices - 1] + labels[non_start_indices], minlength=4
        ).reshape(2, 2)

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls._from_vector(weights)
            log_odds = model.log_odds(features, is_start)
            marginals, expected_counts, log_partition = forward_backward(
                log_odds, model.transition, is_start
            )
            loss = (
                log_partition
                - log_odds @ labels
                - (model.transition * observed_counts).sum()
            )
            error = marginals - labels
            emission_gradient = (
                np.stack([error, _lead(error, is_start), _lag(error, is_start)])
                @ features
            )
            gradient = np.concatenate(
                [
                    emission_gradient.ravel(),
                    [error.sum()],
                    (expected_counts - observed_counts).ravel(),
                ]
            )
            return (
                loss + l2_penalty / 2 * weights @ weights,
                gradient + l2_penalty * weights,
            )

        return cls._from_vector(
            _minimise_lbfgs(loss_and_gradient, np.zeros(3 * features.shape[1] + 5))
        )

    def log_odds(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Compute each element's emission log-odds of the good state from its own and its neighbours' features."""
        current_scores, previous_scores, next_scores = self.emission @ features.T
        return np.clip(
            self.bias
            + current_scores
            + _lag(previous_scores, is_start)
            + _lead(next_scores, is_start),
            -_SATURATED_LOG_ODDS,
            _SATURATED_LOG_ODDS,
        )

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each element's marginal probability of the good state, given its full sequence."""
        return forward_backward(
            self.log_odds(features, is_start), self.transition, is_start
        )[0]

    @classmethod
    def _from_vector(cls, weights: np.ndarray) -> "ChainModel":
        return cls(
            weights[:-5].reshape(3, -1),
            weights[-5],
            np.clip(weights[-4:], -_SATURATED_LOG_ODDS, _SATURATED_LOG_ODDS).reshape(
                2, 2
            ),
        )


def forward_backward(
    log_odds: np.ndarray, transition: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the good-state marginals, the expected transition counts and the log-partition summed over sequences."""
    # At a sequence start both rows of the potential matrix are equal, so no message crosses sequence boundaries.
    potentials = np.where(is_start, 1.0, np.exp(transition)[:, :, None]) * np.stack(
        [np.ones_like(log_odds), np.exp(log_odds)]
    )
    max_length = np.diff(np.flatnonzero(is_start), append=len(is_start)).max(initial=0)
    forward = _compute_messages(potentials, max_length)
    backward = _compute_messages(potentials.swapaxes(0, 1)[:, :, ::-1], max_length)[
        :, ::-1
    ]
    forward_potentials = forward[:, None] * potentials
    pairwise_marginals = forward_potentials * backward
    pairwise_marginals /= pairwise_marginals.sum(axis=(0, 1))
    log_partition = np.log(forward_potentials.sum(axis=(0, 1))).sum()
    return (
        pairwise_marginals[:, 1].sum(axis=0),
        pairwise_marginals[:, :, ~is_start].sum(axis=2),
        log_partition,
    )


def _compute_messages(potentials: np.ndarray, max_length: int) -> np.ndarray:
    """Compute the normalised message into each position from all preceding positions.

    Uses a prefix scan that doubles its span on each pass, so a million-line sequence takes twenty passes.
    """
    products = potentials / potentials.sum(axis=(0, 1))
    span = 1
    while span < max_length:
        left = products[:, :, :-span]
        right = products[:, :, span:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, span:] = combined / combined.sum(axis=(0, 1))
        span *= 2
    messages = np.full(potentials.shape[1:], 0.5)
    messages[:, 1:] = products.sum(axis=0)[:, :-1]
    return messages


def _lag(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    return np.where(is_start, 0.0, np.roll(values, 1))


def _lead(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    return np.roll(np.where(is_start, 0.0, values), -1)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    """Minimise a convex objective that returns (loss, gradient), using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_REMEMBERED_STEPS)
    loss, gradient = objective(weights)
    for _ in range(_MOST_STEPS):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step and np.abs(step).max() > 1e-9:
            step /= 2
        if loss - trial[0] <= _LEAST_GAIN * abs(loss):
            break
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction
