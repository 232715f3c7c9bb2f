"""In-batch contrastive quantities of one mini-batch, in NumPy float64.

Rows are batch positions: ``u[i]`` is the user embedding and ``v[i]`` the
item embedding of pair ``i``; ``s[i, j] = u[i] . v[j]``.  The positive of
row ``i`` is position ``i``; repeated items elsewhere in the batch still
count as negatives.
"""

from __future__ import annotations

import numpy as np


def info_nce(s: np.ndarray, temperature: float, weights: np.ndarray | None = None) -> tuple[np.ndarray, float, float]:
    """Row losses ``logsumexp_j(s_ij / t) - s_ii / t``, their mean and weighted mean."""
    z = s / temperature
    m = z.max(axis=1, keepdims=True)
    lse = (m + np.log(np.exp(z - m).sum(axis=1, keepdims=True)))[:, 0]
    loss = lse - np.diag(z)
    mean = float(loss.mean()) if len(loss) else float("nan")
    if weights is None:
        return loss, mean, mean
    w = weights.astype(np.float64)
    weighted = float((w * loss).sum() / w.sum()) if w.sum() != 0 else float("nan")
    return loss, mean, weighted


def hard_negatives(s: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per row, the ``floor(n * ratio)`` other positions with the highest score.

    Ties go to the lower position.  Returns (row, neg_rank from 1, neg_pos, score).
    """
    n = s.shape[0]
    m = int(np.floor(n * ratio))
    if m <= 0:
        e = np.zeros(0, dtype=np.int64)
        return e, e, e, np.zeros(0)
    masked = s.copy()
    np.fill_diagonal(masked, -np.inf)
    order = np.argsort(-masked, axis=1, kind="stable")[:, :m]
    rows = np.repeat(np.arange(n), m)
    ranks = np.tile(np.arange(1, m + 1), n)
    cols = order.reshape(-1)
    return rows, ranks, cols, s[rows, cols]


def margin_violations(s: np.ndarray) -> int:
    """Off-diagonal pairs whose score is strictly above their row's positive."""
    pos = np.diag(s)[:, None]
    above = s > pos
    np.fill_diagonal(above, False)
    return int(above.sum())
