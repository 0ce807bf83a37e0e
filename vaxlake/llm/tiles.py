"""What operators that compare items tile by tile share."""

from __future__ import annotations

import numpy as np


def connect(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of ``near`` the number of a row that its links reach.

    ``near`` marks linked pairs; every row and column needs a link. Elements get
    the same row exactly if they are connected, so one link for each of them
    stands for all pairs.
    """
    top = np.int32(2**31 - 1)
    rows, columns = np.arange(len(near), dtype=np.int32), np.full(near.shape[1], top)
    while True:
        now = np.minimum(columns, np.where(near, rows[:, None], top).min(axis=0))
        rows = np.minimum(rows, np.where(near, now[None, :], top).min(axis=1))
        if np.array_equal(now, columns):
            return rows, now
        columns = now
