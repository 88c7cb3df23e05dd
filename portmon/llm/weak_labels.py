"""Combining overlapping, fallible labellers without labelled data."""

from __future__ import annotations

import numpy as np


def estimate_labels(votes: np.ndarray, counts: np.ndarray, confirms: float = 0.8, rejects: float = 0.8, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote combinations.

    ``votes`` has a row per combination and a column per labeller (1 yes, 0 no,
    -1 abstains), ``counts`` how often each combination occurs. Returns the
    posterior chance of "yes" per combination, and per labeller the chances that
    it confirms a true "yes" and rejects a true "no". A labeller may miss most
    of one sort and still be telling if it seldom errs on the other.
    ``confirms`` and ``rejects`` are the first guesses of these chances.
    """
    right = np.tile([confirms, rejects], (votes.shape[1], 1))
    prior, posterior = 0.5, np.full(len(votes), 0.5)
    for _ in range(rounds if len(votes) else 0):
        yes = np.log(prior) + np.where(votes == 1, np.log(right[:, 0]), np.where(votes == 0, np.log(1 - right[:, 0]), 0)).sum(axis=1)
        no = np.log(1 - prior) + np.where(votes == 0, np.log(right[:, 1]), np.where(votes == 1, np.log(1 - right[:, 1]), 0)).sum(axis=1)
        posterior = 1 / (1 + np.exp(np.clip(no - yes, -50, 50)))
        for side, weight in enumerate((posterior * counts, (1 - posterior) * counts)):
            # Two made-up votes, one of them wrong, keep the chances off 0 and 1.
            right[:, side] = np.clip((weight @ (votes == 1 - side) + 1) / (weight @ (votes >= 0) + 2), 0.05, 0.999)
        prior = float(np.clip((posterior * counts).sum() / counts.sum(), 0.02, 0.98))
    return posterior, right
