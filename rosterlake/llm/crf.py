"""A binary linear-chain conditional random field (CRF), vectorized across texts.

The log weight of a tag sequence is the sum of the `scores` of its tagged tokens, plus `coupling` for each adjacent
tagged pair. With binary tags and untagged start and end states, any transition matrix can be reduced to this form.
"""

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_SCORE = 60.0


class Posterior(NamedTuple):
    """Per-token tag probabilities, the expected number of adjacent tagged pairs, and the log partition function."""

    marginals: np.ndarray
    tagged_pairs: float
    log_partition: float


def forward_backward(
    scores: np.ndarray, coupling: float, has_next: np.ndarray
) -> Posterior:
    """Run exact inference on concatenated texts. `has_next` is false at the last token of each text."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transitions = np.where(
        has_next, math.exp(min(max(coupling, -_MAX_SCORE), _MAX_SCORE)), 1.0
    )
    forward_messages = _compute_forward_messages(odds, transitions)
    backward_messages = _compute_forward_messages(
        odds[::-1], np.roll(transitions, 1)[::-1]
    )[::-1]

    forward_odds = odds * forward_messages
    next_odds = np.roll(odds * backward_messages, -1)
    pair_weights = forward_odds * next_odds * transitions
    posterior_odds = forward_odds * backward_messages
    expected_pairs = (
        pair_weights / (1 + forward_odds + next_odds + pair_weights)
    ) @ has_next
    return Posterior(
        posterior_odds / (1 + posterior_odds),
        float(expected_pairs),
        float(np.log1p(forward_odds).sum()),
    )


def fit(
    features: np.ndarray,
    word_ids: np.ndarray,
    tags: np.ndarray,
    has_next: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the feature weights and coupling that maximize the L2-regularized log-likelihood of `tags`.

    `word_ids[t]` is the word id of token `t`, and row `w` of `features` holds the feature indices of word `w`.
    """
    n_features = int(features.max()) + 1
    tagged_pairs = np.count_nonzero(tags & np.roll(tags, -1) & has_next)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        scores = parameters[features].sum(axis=1)[word_ids]
        coupling = parameters[-1]
        posterior = forward_backward(scores, coupling, has_next)
        loss = (
            posterior.log_partition
            - np.minimum(scores[tags], _MAX_SCORE).sum()
            - coupling * tagged_pairs
        )
        word_gradient = np.bincount(word_ids, posterior.marginals - tags, len(features))
        feature_gradient = np.bincount(
            features.ravel(), np.repeat(word_gradient, features.shape[1]), n_features
        )
        gradient = np.append(feature_gradient, posterior.tagged_pairs - tagged_pairs)
        return (
            loss + l2_penalty / 2 * (parameters @ parameters),
            gradient + l2_penalty * parameters,
        )

    weights = minimize(loss_and_gradient, np.zeros(n_features + 1))
    return weights[:-1], float(weights[-1])


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimize a strictly convex function with L-BFGS. `objective` returns its value and gradient."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    value, gradient = objective(point)
    while gradient.any():
        step = -_apply_inverse_hessian(gradient, history)
        new_value, new_gradient = objective(point + step)
        while new_value > value + 1e-4 * (gradient @ step):
            step /= 2
            new_value, new_gradient = objective(point + step)
        point = point + step
        if history and value - new_value <= tolerance * max(abs(new_value), 1e-9):
            break
        history.append((step, new_gradient - gradient))
        value, gradient = new_value, new_gradient
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        result += step * (alpha - gradient_delta @ result / (step @ gradient_delta))
    return result


def _compute_forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the factor by which the preceding tokens scale each token's odds.

    Steps of the recurrence m' = (1 + transition * odds * m) / (1 + odds * m) compose like 2x2 matrices, which allows a
    blocked prefix scan. Tokens are split into lanes. A vectorized pass computes each lane's matrix product, these
    products give each lane its initial message, and a second vectorized pass runs the recurrence in all lanes.
    """
    n_steps = math.isqrt(len(odds) // 16) + 1
    padding = -len(odds) % n_steps
    lane_odds, lane_transitions = (
        np.pad(row, (0, padding)).reshape(-1, n_steps).T.copy()
        for row in (odds, transitions)
    )

    numerator, denominator = np.repeat(
        np.eye(2)[:, :, None], lane_odds.shape[1], axis=2
    )
    for step_odds, step_transitions in zip(lane_odds, lane_transitions):
        weighted = numerator * step_odds
        numerator = denominator + weighted * step_transitions
        denominator = denominator + weighted
        scale = 1 / (denominator[0] + denominator[1])
        numerator = numerator * scale
        denominator = denominator * scale

    initial_messages = [1.0]
    for a, b, c, d in zip(*numerator.tolist(), *denominator.tolist()):
        initial_messages.append(
            (a * initial_messages[-1] + b) / (c * initial_messages[-1] + d)
        )

    messages = np.empty_like(lane_odds)
    current = np.array(initial_messages[:-1])
    for step, (step_odds, step_transitions) in enumerate(
        zip(lane_odds, lane_transitions)
    ):
        messages[step], weighted = current, current * step_odds
        current = (1 + weighted * step_transitions) / (1 + weighted)
    return messages.T.ravel()[: len(odds)]
