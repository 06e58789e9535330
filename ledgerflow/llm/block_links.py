"""Links inside one block of members."""

from __future__ import annotations

import numpy as np


def lowest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the lowest index that its links reach."""
    n = len(linked)
    linked = linked | np.eye(n, dtype=bool)
    root = np.arange(n)
    while True:
        lower = np.where(linked, root[None, :], n).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower
