"""A linear-chain conditional random field (CRF) with binary labels.

A sequence has four scores per position: ``scores[i, 2 * a + b]`` scores the transition from label
``a`` to label ``b`` at position ``i``. The label before the first position is 0.
"""

import math

import numpy as np


def _log_add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def viterbi(scores: np.ndarray) -> list[int]:
    """Return the highest-scoring label sequence, breaking ties in favour of label 0."""
    best_0, best_1, backpointers = 0.0, -math.inf, []
    for score_00, score_01, score_10, score_11 in scores.tolist():
        to_0 = (best_0 + score_00, best_1 + score_10)
        to_1 = (best_0 + score_01, best_1 + score_11)
        backpointers.append((int(to_0[1] > to_0[0]), int(to_1[1] > to_1[0])))
        best_0, best_1 = max(to_0), max(to_1)
    label, labels = int(best_1 > best_0), []
    for previous in reversed(backpointers):
        labels.append(label)
        label = previous[label]
    return labels[::-1]


def marginals(scores: np.ndarray) -> np.ndarray:
    """Compute the marginals of the four transitions at each position using forward-backward."""
    transitions = scores.tolist()
    forward = [(0.0, -math.inf)]
    backward = [(0.0, 0.0)]
    for score_00, score_01, score_10, score_11 in transitions:
        total_0, total_1 = forward[-1]
        forward.append(
            (
                _log_add(total_0 + score_00, total_1 + score_10),
                _log_add(total_0 + score_01, total_1 + score_11),
            )
        )
    for score_00, score_01, score_10, score_11 in reversed(transitions):
        total_0, total_1 = backward[-1]
        backward.append(
            (
                _log_add(score_00 + total_0, score_01 + total_1),
                _log_add(score_10 + total_0, score_11 + total_1),
            )
        )
    log_alpha = np.repeat(forward[:-1], 2, axis=1)
    log_beta = np.tile(backward[-2::-1], 2)
    return np.exp(log_alpha + scores + log_beta - backward[-1][0])


def loss_gradient(scores: np.ndarray, labels: list[int]) -> np.ndarray:
    """Return the gradient of the labels' negative log-likelihood with respect to the scores."""
    gradient = marginals(scores)
    gradient[np.arange(len(labels)), 2 * np.array([0, *labels[:-1]]) + labels] -= 1
    return gradient
