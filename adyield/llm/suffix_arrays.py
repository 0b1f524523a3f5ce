"""Suffix arrays by doubling the length that suffixes are ordered by.

Suffixes are first ordered by one symbol, then by two, four and so on. The
order by the next length follows from two ranks in the order before: that of
the suffix itself and that of the one which starts where its known part ends.
Only suffixes that still share a rank are sorted again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(data: Sequence[int] | np.ndarray) -> list[int]:
    """Start positions of all suffixes of ``data`` in ascending order."""
    symbols = np.array(data, np.int64) if isinstance(data, np.ndarray) else np.array(list(data), np.int64)
    n = len(symbols)
    order, rank = np.empty(n, np.int64), np.empty(n, np.int64)
    tied, places, keys, length = np.arange(n), np.arange(n), symbols, 1
    while len(tied):
        by_key = np.argsort(keys, kind="stable")
        tied, keys = tied[by_key], keys[by_key]
        order[places] = tied
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        # Suffixes that are still alike share the place of the first one as their rank.
        rank[tied] = places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        shared = ~(new & np.append(new[1:], True))
        tied, places = tied[shared], places[shared]
        after = tied + length
        # A suffix that ends comes before all that go on.
        keys = rank[tied] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        length *= 2
    return order.tolist()
