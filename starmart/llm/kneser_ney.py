"""Modified Kneser-Ney smoothing of n-gram counts."""

from __future__ import annotations

import numpy as np


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What n-grams seen 0, 1, 2 and more times give up, from how many were seen one to four times."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    return np.clip([0, 1 - 2 * y * n2 / max(n1, 1), 2 - 3 * y * n3 / max(n2, 1), 3 - 4 * y * n4 / max(n3, 1)], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """log2 p(last symbol | symbols before) for every n-gram, from a table of counts with one axis per symbol.

    Lower orders count the distinct symbols seen before an n-gram.  Three discounts
    per order, estimated from the n-grams seen one to four times, pay for the rest.
    """
    orders = [counts]
    while orders[-1].ndim > 1:
        orders.append((orders[-1] > 0).sum(axis=0))
    probability = np.full(counts.shape[-1], 1 / counts.shape[-1])
    for table in reversed(orders):
        taken = discounts(*((table == k).sum() for k in (1, 2, 3, 4)))[np.minimum(table, 3)]
        total = table.sum(axis=-1, keepdims=True)
        known = np.maximum(total, 1)
        probability = np.where(total > 0, (table - taken) / known + taken.sum(axis=-1, keepdims=True) / known * probability, probability)
    return np.log2(probability)
