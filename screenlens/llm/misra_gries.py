"""Misra-Gries heavy-hitter summaries, merged as in Agarwal et al., "Mergeable Summaries" (PODS 2012)."""

import numpy as np

from screenlens.llm.ragged import find_run_offsets


class Summary:
    """Approximate frequency counters for at most ``capacity`` 32-bit keys.

    A key's true count lies between its counter (0 if untracked) and that value plus ``error``. Each unit of error
    subtracts more than ``capacity`` from the counters' sum, so the error is at most ``total_count / (capacity + 1)``.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.keys = np.empty(0, np.uint32)
        self.counts = np.empty(0, np.int64)
        self.error = 0

    @classmethod
    def guaranteeing(cls, threshold: int, total_count: int) -> "Summary":
        """Create an empty summary sized to retain every key seen ``threshold`` or more times in ``total_count`` items."""
        return cls(total_count // threshold + 1)

    def merge(self, keys: np.ndarray, counts: np.ndarray, error: int = 0) -> None:
        """Merge the counters and error of other summaries into this one. ``keys`` may contain duplicates."""
        keys = np.concatenate([self.keys, keys])
        counts = np.concatenate([self.counts, counts])
        order = np.sort(
            keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
        ).astype(np.uint32)
        run_starts = find_run_offsets(keys[order])[:-1]
        keys = keys[order[run_starts]]
        counts = np.add.reduceat(counts[order], run_starts)
        decrement = (
            int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            if len(keys) > self.capacity
            else 0
        )
        self.keys, self.counts = (
            keys[counts > decrement],
            counts[counts > decrement] - decrement,
        )
        self.error += error + decrement

    def possibly_reaching(self, threshold: int) -> np.ndarray:
        """Return the tracked keys whose true count may be at least ``threshold``."""
        return self.keys[self.counts + self.error >= threshold]
