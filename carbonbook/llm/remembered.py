"""Ids of words that recur: each distinct word is encoded once in a task's process and then looked up."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from carbonbook.llm.flat import RangeHash, mix


def range_positions(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of consecutive ranges, one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


class RememberedWords:
    """Looks up words that lie in a byte array. ``encode`` gives all ids of a list of new words, and how many
    each has.

    When more than ``most`` words are known, all are forgotten.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[Sequence[int], Sequence[int]]], most: int = 300_000):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words from ``starts`` to ``ends``, and how many each word has."""
        if len(self.places) > self.most:
            self.forget()
        sizes = ends - starts
        _, sample, word = np.unique(mix(RangeHash(data).of(starts, ends)), return_index=True, return_inverse=True)
        alike = (sizes == sizes[sample[word]]).all() and np.array_equal(
            data[range_positions(starts, sizes)], data[range_positions(starts[sample[word]], sizes)])
        if not alike:  # two words share a hash
            sample = word = np.arange(len(starts))
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist())]
        new = [w for w in dict.fromkeys(words) if w not in self.places]
        if new:
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            ids, counts = self.encode(new)
            self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts, dtype=np.int64)])
        place = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))[word]
        counts = self.ends[place + 1] - self.ends[place]
        return self.ids[range_positions(self.ends[place], counts)], counts
