"""What a Python process remembers of the distinct words that it has met, as arrays that grow at a constant cost per word."""

from __future__ import annotations

import numpy as np


class HashIndex:
    """Numbers distinct 64-bit hashes from 0 in the order in which they are added.

    Hashes lie in a few sorted runs, each more than twice as long as the next, so that adding some copies
    the long runs seldom.
    """

    def __init__(self):
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        out = np.full(len(hashes), -1)
        left = np.arange(len(hashes))
        for keys, numbers in self.runs:
            at = np.minimum(np.searchsorted(keys, hashes[left]), len(keys) - 1)
            there = keys[at] == hashes[left]
            out[left[there]] = numbers[at[there]]
            left = left[~there]
        return out

    def add(self, hashes: np.ndarray) -> np.ndarray:
        """Number new, distinct hashes."""
        numbers = np.arange(self.size, self.size + len(hashes))
        self.size += len(hashes)
        keys, run = hashes, numbers
        while self.runs and len(self.runs[-1][0]) <= 2 * len(keys):
            more, others = self.runs.pop()
            keys, run = np.append(more, keys), np.append(others, run)
        order = np.argsort(keys)
        if len(keys):
            self.runs.append((keys[order], run[order]))
        return numbers


class Growing:
    """An array to which others are appended; its room doubles when it is full."""

    def __init__(self, kind):
        self.room, self.size = np.zeros(1024, kind), 0

    def append(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.room):
            room = np.zeros(max(end, 2 * len(self.room)), self.room.dtype)
            room[: self.size] = self.room[: self.size]
            self.room = room
        self.room[self.size : end] = values
        self.size = end

    @property
    def values(self) -> np.ndarray:
        return self.room[: self.size]
