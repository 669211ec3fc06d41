"""Hard-negative mining against scoring all pairs, on made-up vectors."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from carbonbook.llm import hard_negatives
from . import brute_force as plain

SCHEMA = "vec_id long, label int, vector array<long>, rank string, block int"  # the last two clash with result names


def made_up_vectors() -> list[tuple]:
    """Clusters, copies, zeros, one long vector and vectors of other lengths."""
    draw = random.Random(5)
    centres = [[draw.randint(-200, 200) for _ in range(6)] for _ in range(8)]
    rows = [(i, draw.randint(0, 3), [x + draw.randint(-20, 20) for x in draw.choice(centres)]) for i in range(600)]
    rows += [(600 + i, i % 4, centres[0]) for i in range(100)]
    return rows + [(700, 1, [0] * 6), (701, 1, [9000] * 6), (702, 2, [50, 60]), (703, 2, []), (704, 9, centres[1])]


@pytest.mark.parametrize("block, leaf", [(20_000, 512), (100, 8)])
def test_negatives_equal_a_search_through_all_pairs(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf)
    rows = made_up_vectors()
    given = [*rows, rows[3], (None, 1, [1] * 6), (800, None, [1] * 6), (801, 1, None)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in given], SCHEMA).repartition(3)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == plain.hard_negatives(rows, set(range(0, 720, 20)))


def test_the_tree_leaves_out_distant_nodes():
    import numpy as np
    draw = np.random.default_rng(1)
    vectors = np.concatenate([draw.integers(-9, 9, (600, 8)) + 900 * np.eye(8, dtype=int)[k] for k in range(8)])
    tree = hard_negatives.CoverTree(np.arange(4800), np.repeat(np.arange(8), 600), vectors)
    looked_at = []

    def allowed(labels):
        looked_at.append(len(labels))
        return np.ones(len(labels), bool)

    best = tree.search(-1, vectors[0], allowed, None, None, 5)
    scores = vectors @ vectors[0]
    assert [s for s, _ in best] == sorted(scores.tolist(), reverse=True)[:5] and sum(looked_at) <= 1200


def test_whole_numbers_and_empty_tables(spark):
    rows = [([0.5, -0.001],), ([None, 1.0],), ([float("nan")],), ([float("-inf")],), (None,)]
    whole = spark.createDataFrame(rows, "v array<float>").select(hard_negatives.whole_numbers(F.col("v")).alias("v"))
    assert [r.v for r in whole.collect()] == [[128, -1], None, None, None, None]
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0
