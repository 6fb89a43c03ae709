"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

Each row is scored with a single weight vector, and ordered thresholds map the scores to grades:
P(level > k) = sigmoid(score - thresholds[k]).
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


class CsrMatrix(NamedTuple):
    """A matrix in compressed sparse row (CSR) format.

    Row i is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``. Rows must not be empty.
    """

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, one score per row."""
        return np.add.reduceat(weights[self.columns] * self.values, self.bounds[:-1])


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(level >= k) for each score and level k. This is always 1 for the lowest level."""
    return _sigmoid(scores[:, None] - np.append(-np.inf, thresholds))


def fit(
    features: CsrMatrix, levels: np.ndarray, penalty: float, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L2 term of ``penalty / 2 * ||weights||^2``.

    Levels are zero-based, and each must occur at least once. The gaps between thresholds are fitted in log
    space to keep the thresholds ordered.
    """
    counts = np.bincount(levels)
    row_sizes = np.diff(features.bounds)
    num_features = int(features.columns.max()) + 1
    if len(counts) == 1:
        return np.zeros(num_features), np.zeros(0)

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.append(params[num_features], np.exp(params[num_features + 1 :]))
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        cutpoints = np.concatenate(([-np.inf], unpack_thresholds(params), [np.inf]))
        scores = features.times(weights)
        logit_below = cutpoints[levels] - scores
        logit_above = scores - cutpoints[levels + 1]
        # Avoid catastrophic cancellation by factoring each row's likelihood as
        # sigmoid(-logit_below) * sigmoid(-logit_above) * (1 - exp(-gap)).
        gaps = np.exp(params[num_features + 1 :])
        loss = (
            np.logaddexp(0, logit_below).sum()
            + np.logaddexp(0, logit_above).sum()
            - counts[1:-1] @ np.log(-np.expm1(-gaps))
        )

        prob_below = _sigmoid(logit_below)
        prob_above = _sigmoid(logit_above)
        weight_grad = np.bincount(
            features.columns,
            np.repeat(prob_above - prob_below, row_sizes) * features.values,
            num_features,
        )
        threshold_grad = (
            np.bincount(levels, prob_below)[1:] - np.bincount(levels, prob_above)[:-1]
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1]
        log_gap_grad = gaps * (
            increment_grad[1:] + counts[1:-1] * np.exp(-gaps) / np.expm1(-gaps)
        )
        gradient = np.concatenate(
            (weight_grad + penalty * weights, increment_grad[:1], log_gap_grad)
        )
        return loss + penalty / 2 * weights @ weights, gradient

    cumulative_probs = np.cumsum(counts)[:-1] / len(levels)
    prior_logits = np.log(cumulative_probs / (1 - cumulative_probs))
    fitted_params = _minimise(
        loss_and_gradient,
        np.concatenate(
            (np.zeros(num_features), prior_logits[:1], np.log(np.diff(prior_logits)))
        ),
        max_steps,
    )
    return fitted_params[:num_features], unpack_thresholds(fitted_params)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        step = -_inverse_hessian_times(gradient, history)
        with np.errstate(all="ignore"):
            while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
                gradient @ step
            ):
                step /= 2
        loss_decrease = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if loss_decrease <= _TOLERANCE * loss:
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return params


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
