"""A linear-chain conditional random field (CRF) with binary labels."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np


class Crf(NamedTuple):
    """CRF parameters. A sequence scores ``features @ weights`` per label 1, plus transitions."""

    weights: Sequence[float]
    transitions: Sequence[float]
    """Transition scores for 0 to 0, 0 to 1, 1 to 0 and 1 to 1."""


def viterbi(scores: Sequence[float], transitions: Sequence[float]) -> list[bool]:
    """Decode the best label sequence from the emission scores of label 1. Ties resolve to 1."""
    if not scores:
        return []
    trans_00, trans_01, trans_10, trans_11 = transitions
    best_0, best_1 = 0.0, scores[0]
    backpointers = []
    for score in scores[1:]:
        to_0 = (best_0 + trans_00, best_1 + trans_10)
        to_1 = (best_0 + trans_01, best_1 + trans_11)
        backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
        best_0, best_1 = max(to_0), max(to_1) + score
    labels = [best_1 >= best_0]
    for prev_labels in reversed(backpointers):
        labels.append(prev_labels[labels[-1]])
    return labels[::-1]


def fit(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]], prior: Crf, l2: float = 1.0
) -> Crf:
    """Fit a CRF to ``(features, labels)`` sequences by MAP estimation with a Gaussian prior."""
    if not sequences:
        return prior
    shape = (max(len(labels) for _, labels in sequences), len(sequences))
    features = np.zeros((*shape, len(prior.weights)))
    labels = np.zeros(shape, int)
    mask = np.zeros(shape, bool)
    for i, (seq_features, seq_labels) in enumerate(sequences):
        index = np.s_[: len(seq_labels), i]
        features[index], labels[index], mask[index] = seq_features, seq_labels, True
    trans_counts = np.bincount((2 * labels[:-1] + labels[1:])[mask[1:]], minlength=4)
    observed = np.concatenate([np.tensordot(labels, features), trans_counts])
    prior_mean = np.concatenate(prior)

    def loss_and_grad(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_partition, expected = forward_backward(features, mask, parameters)
        deviation = parameters - prior_mean
        loss = log_partition - observed @ parameters + l2 / 2 * deviation @ deviation
        return loss, expected - observed + l2 * deviation

    # The Hessian for independent labels with probability 0.5 is a good initial estimate.
    hessian = np.diag(
        np.concatenate([np.zeros(len(prior.weights)), trans_counts]) / 4 + l2
    )
    hessian[:-4, :-4] += features[mask].T @ features[mask] / 4
    fitted = _minimise_bfgs(loss_and_grad, prior_mean, np.linalg.inv(hessian)).tolist()
    return Crf(fitted[:-4], fitted[-4:])


def forward_backward(
    features: np.ndarray, mask: np.ndarray, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the log partition function and its gradient over padded sequences.

    ``features`` has axes (position, sequence, feature); ``parameters`` ends with the transitions.
    """
    emissions = features @ parameters[:-4]
    scores = np.stack([np.zeros_like(emissions), emissions], axis=-1)
    potentials = parameters[-4:].reshape(2, 2) + scores[:, :, None, :]
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for t in range(1, len(scores)):
        path_scores = forward[t - 1, :, :, None] + potentials[t]
        next_forward = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        forward[t] = np.where(mask[t, :, None], next_forward, forward[t - 1])
    for t in range(len(scores) - 1, 0, -1):
        path_scores = potentials[t] + backward[t, :, None, :]
        backward[t - 1] = (
            np.logaddexp(path_scores[..., 0], path_scores[..., 1]) * mask[t, :, None]
        )
    log_z = np.logaddexp(*forward[-1].T)
    backward -= log_z[:, None]
    marginals = np.exp(forward[..., 1] + backward[..., 1])
    pair_marginals = np.exp(
        (forward[:-1, :, :, None] + potentials[1:] + backward[1:, :, None, :])[mask[1:]]
    )
    return log_z.sum(), np.concatenate(
        [np.tensordot(marginals, features), pair_marginals.sum(0).ravel()]
    )


def _minimise_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    hess_inv: np.ndarray,
) -> np.ndarray:
    """Minimize a strictly convex objective using BFGS with a backtracking line search."""
    loss, grad = objective(x)
    for _ in range(200):
        step = -hess_inv @ grad
        if -(step @ grad) < 1e-4:
            break
        while (trial := objective(x + step))[0] > loss + 1e-4 * step @ grad:
            step /= 2
        grad_diff = trial[1] - grad
        update = np.eye(len(x)) - np.outer(step, grad_diff) / (step @ grad_diff)
        hess_inv = update @ hess_inv @ update.T + np.outer(step, step) / (
            step @ grad_diff
        )
        x, (loss, grad) = x + step, trial
    return x
