"""A generative model of noisy labellers, and the linear classifier trained on its posterior labels.

Labellers vote 1, 0 or -1 (no vote) on each row. Expectation maximisation estimates, without trusting
any of them, how often each votes 1 or 0 on rows of either class. Labellers that agree beyond what
the class explains are correlated; each then counts for less, so that ten copies of one rule do not
outvote two independent ones.
"""

from __future__ import annotations

import numpy as np


class LabelModel:
    """Accuracies and correlations of labellers over a matrix of votes.

    ``start`` holds first guesses for the rows, by default the mean vote without near copies.
    ``trusted`` fixes the accuracy of the last labeller, for labels given by people.
    """

    def __init__(self, votes: np.ndarray, prior: float, start: np.ndarray | None = None, rounds: int = 30,
                 trusted: float | None = None):
        voted = np.stack([votes == v for v in (1, 0, -1)]).astype(float)  # vote, row, labeller
        same = np.nan_to_num(np.corrcoef(votes.T.astype(float) + 1e-9)).reshape((votes.shape[1],) * 2)
        np.fill_diagonal(same, 1)
        self.weight, self.prior = 1 / (same > 0.8).sum(0), prior  # near copies share one vote
        if start is None:
            worth = self.weight * (votes >= 0)
            start = np.clip((worth * votes).sum(1) / np.maximum(worth.sum(1), 1e-9), 0.05, 0.95)
        p = start
        for step in range(rounds):
            share = []
            for q in (p, 1 - p):
                counts = np.einsum("vrl,r->vl", voted, q) + 0.5
                share.append(counts / counts.sum(0))
            self.table = np.log(share[0]) - np.log(share[1])
            self.share = np.array(share)
            if trusted:
                self.table[:2, -1] = np.log(trusted / (1 - trusted)) * np.array([1, -1])
            if step in (rounds // 3, 2 * rounds // 3):
                self.weight = 1 / self._agreement(voted[0], p).sum(0)
                if trusted:
                    self.weight[-1] = 1
            p = self.posterior(votes)
        self.accuracy = np.stack([self.share[0, 0], self.share[1, 1]])

    def _agreement(self, ones: np.ndarray, p: np.ndarray) -> np.ndarray:
        """Correlation of the labellers' votes within the classes, positive parts only."""
        self.correlation = np.zeros((ones.shape[1],) * 2)
        for q in (p, 1 - p):
            away = ones - (ones * q[:, None]).sum(0) / (q.sum() + 1e-9)
            both = (away * q[:, None]).T @ away
            size = np.sqrt(np.diag(both)) + 1e-9
            self.correlation += both / np.outer(size, size) * q.mean()
        agreed = np.where(self.correlation > 0.1, self.correlation, 0)
        np.fill_diagonal(agreed, 1)
        return agreed

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of votes."""
        given = np.where(votes == 1, self.table[0], np.where(votes == 0, self.table[1], self.table[2]))
        odds = np.log(self.prior / (1 - self.prior)) + given @ self.weight
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(features: list[np.ndarray], target: np.ndarray, size: int, sparsity: float = 2e-4,
               rounds: int = 150, least: float = -np.inf) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of feature numbers below ``size`` with probabilities as target.

    An L1 penalty keeps the weights of features without evidence at zero, and none falls below
    ``least``: with 0, the many ordinary words of a long text cannot outweigh a telling one. Returns
    weights and bias.
    """
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    flat = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
    used, flat = np.unique(flat, return_inverse=True)
    w, bias, n = np.zeros(len(used)), 0.0, max(1, len(features))
    past, bias_past = np.full(len(used), 1e-8), 1e-8
    for _ in range(rounds):
        odds = bias + np.bincount(rows, w[flat], len(features))
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        slope = np.bincount(flat, error[rows], len(used)) / n
        past += slope ** 2
        bias_past += error.mean() ** 2
        rate = 0.5 / np.sqrt(past)
        w -= rate * slope
        w = np.sign(w) * np.maximum(np.abs(w) - rate * sparsity, 0)
        w = np.maximum(w, least)
        bias -= 0.5 * error.mean() / np.sqrt(bias_past)
    weights = np.zeros(size)
    weights[used] = w
    return weights, bias
