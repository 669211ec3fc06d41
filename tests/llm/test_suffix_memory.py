"""The memory that sorting suffixes takes in a task."""

from __future__ import annotations

import tracemalloc

import numpy as np

from carbonbook.llm.flat import row_hashes
from carbonbook.llm.suffix_runs import BEFORE, LENGTH, RUN_SUFFIXES, _runs


def test_a_full_run_of_suffixes_is_hashed_in_little_memory():
    rng, n = np.random.default_rng(1), RUN_SUFFIXES
    held = [(rng.integers(0, 2**63, n).astype(np.uint64), rng.integers(0, 256, (n, LENGTH), np.uint8), rng.integers(0, 256, (n, BEFORE), np.uint8),
             np.full(n, LENGTH), np.full(n, BEFORE), np.arange(n), np.arange(n), np.full(n, BEFORE))]
    tracemalloc.start()
    batches = list(_runs(held, 4))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(b.num_rows for b in batches) == 4
    assert peak < 150e6


def test_equal_rows_have_equal_hashes():
    rows = np.array([[1, 2, 3], [3, 2, 1], [1, 2, 3], [0, 0, 0]], np.uint8)
    hashes = row_hashes(rows)
    assert hashes[0] == hashes[2] and len(set(hashes.tolist())) == 3
