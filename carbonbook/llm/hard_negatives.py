"""Hard negatives: rows of another label that score nearly as high for an anchor as its positives.

Scores are inner products. Candidates are dealt to blocks of bounded size, each searched with a cover tree.
The tree adds a component to every vector that gives all the same length, so they lie on a sphere and the
angle to an anchor orders them by score. A node knows the largest angle between its centre and its rows;
this bounds the scores of all its rows from both sides. The search takes the node with the highest bound
first, leaves out nodes that lie outside the wanted range of scores or below the best rows found, and
computes the scores of the remaining leaves exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonbook.llm.sorted_runs import map_stream, runs
from carbonbook.llm.tables import stored

BLOCK_ROWS = 20_000
LEAF_ROWS, FAN_OUT, SHRINK = 512, 64, 1.3


class CoverTree:
    """A cover tree over integer vectors on the sphere that their longest one spans."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        points = vectors.astype(np.float64)
        squares = (points ** 2).sum(1)
        self.length = max(float(squares.max()) ** 0.5, 1.0)
        points = np.column_stack([points, np.sqrt(np.maximum(self.length ** 2 - squares, 0))]) / self.length
        self.centres, self.angles, self.children, self.leaves = [points[0]], [np.pi], {}, {}
        order, placed, level = [], 0, [(0, np.arange(len(points)))]
        while level:
            deeper = []
            for node, members in level:
                if len(members) <= LEAF_ROWS or not self.angles[node]:
                    self.leaves[node] = slice(placed, placed + len(members))
                    order.append(members)
                    placed += len(members)
                    continue
                first = len(self.centres)
                for centre, angle, inside in self._cover(points[members], self.centres[node], self.angles[node] / SHRINK):
                    deeper.append((len(self.centres), members[inside]))
                    self.centres.append(centre)
                    self.angles.append(angle)
                self.children[node] = slice(first, len(self.centres))
            level = deeper
        order = np.concatenate(order)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.centres, self.angles = np.array(self.centres), np.array(self.angles)

    @staticmethod
    def _cover(points: np.ndarray, centre: np.ndarray, wanted: float) -> Iterator[tuple[np.ndarray, float, np.ndarray]]:
        """Centres over ``wanted`` apart, each with the rows nearest to it and the largest angle to them.

        The next centre is the row farthest from all earlier ones, until the rows are covered or the node
        has enough children.
        """
        nearest, owner, centres = np.full(len(points), -2.0), np.zeros(len(points), np.int64), []
        while True:
            near = points @ centre
            owner[near > nearest] = len(centres)
            nearest = np.maximum(nearest, near)
            centres.append(centre)
            far = int(nearest.argmin())
            if len(centres) > 1 and (np.arccos(min(nearest[far], 1.0)) <= wanted or len(centres) == FAN_OUT):
                break
            centre = points[far]
        for i, centre in enumerate(centres):
            inside = np.flatnonzero(owner == i)
            if len(inside):
                least = float(np.clip(nearest[inside].min(), -1, 1))
                same = (points[inside] == points[inside[0]]).all()
                yield (points[inside[0]], 0.0, inside) if same else (centre, float(np.arccos(least)) + 1e-7, inside)

    def search(self, anchor: int, vector: np.ndarray, allowed: Callable[[np.ndarray], np.ndarray], low: int | None,
               high: int | None, count: int) -> list[tuple[int, int]]:
        """The ``count`` best (score, id) among rows of allowed labels with low <= score <= high.

        Equal scores go by the smaller id; the anchor itself is left out.
        """
        size = float(np.sqrt((vector.astype(np.float64) ** 2).sum()))
        reach, slack = size * self.length, 1e-6 * size * self.length + 1e-6
        unit = np.append(vector / size if size else vector.astype(float), 0.0)
        queue: list[tuple[float, int]] = [(-np.inf, 0)]
        best: list[tuple[int, int]] = []
        while queue:
            bound, node = heapq.heappop(queue)
            if len(best) == count and -bound < best[-1][0]:
                break
            if node in self.children:
                nodes = self.children[node]
                to_centre = np.arccos(np.clip(self.centres[nodes] @ unit, -1, 1))
                upper = reach * np.cos(np.maximum(to_centre - self.angles[nodes], 0)) + slack
                lower = reach * np.cos(np.minimum(to_centre + self.angles[nodes], np.pi)) - slack
                inside = (upper >= (-np.inf if low is None else low)) & (lower <= (np.inf if high is None else high))
                for i in np.flatnonzero(inside).tolist():
                    heapq.heappush(queue, (-float(upper[i]), nodes.start + i))
                continue
            rows = self.leaves[node]
            scores = self.vectors[rows] @ vector
            fits = allowed(self.labels[rows]) & (self.ids[rows] != anchor)
            if low is not None:
                fits &= scores >= low
            if high is not None:
                fits &= scores <= high
            if len(best) == count:
                fits &= scores >= best[-1][0]
            found = np.flatnonzero(fits)
            if len(found):
                chosen = found[np.lexsort((self.ids[rows][found], -scores[found]))[:count]]
                best = sorted([*best, *zip(scores[chosen].tolist(), self.ids[rows][chosen].tolist())],
                              key=lambda pair: (-pair[0], pair[1]))[:count]
        return best


def whole_numbers(vector: Column, factor: int = 256) -> Column:
    """Each component times ``factor``, rounded down; null for a null vector or one with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        lowest: int = 30, highest: int = 90) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``vectors`` has vec_id, label and vector (array of long); ``is_anchor`` picks the anchors, which are
    searched for in all rows. An anchor's positives are the best other rows of its label. The negatives of
    a positive are the best rows of other labels that score from ``lowest`` to ``highest`` per cent of it.
    Higher scores come first, then smaller ids.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Rows with a null
    id, label or vector take no part; rows that share an id count once, the least of them; a shorter
    vector ends in zeros. Scores must fit a long. Other columns are not read.
    """
    known = (vectors.where("vec_id is not null and label is not null and vector is not null").groupBy("vec_id")
             .agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector"))
    known = stored(known, "vectors")
    blocks = max(1, -(-known.count() // BLOCK_ROWS))
    anchors = known.where(is_anchor).withColumn("wanted", F.array(F.struct(
        F.lit(None).cast("long").alias("positive_id"), F.lit(None).cast("long").alias("positive_score"))))

    def best(wanted: DataFrame, count: int, same: bool) -> DataFrame:
        found = _search_blocks(known, wanted, blocks, count, same, lowest, highest)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = best(anchors, positives, True).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("wanted"))
    return best(anchors.drop("wanted").join(near, "vec_id"), negatives, False).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _search_blocks(known: DataFrame, anchors: DataFrame, blocks: int, count: int, same: bool, lowest: int, highest: int) -> DataFrame:
    """Search every block of candidates for all anchors; each block gives at most ``count`` rows a range.

    The rows of a block come first in its partition and make the tree; the anchors then stream past it.
    """
    rows = known.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("kind"),
                        "vec_id", "label", "vector", F.lit(None).cast(anchors.schema["wanted"].dataType).alias("wanted"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("kind"),
                           "vec_id", "label", "vector", "wanted")
    ordered = rows.unionByName(asked).repartitionById(blocks, "block").sortWithinPartitions("block", "kind")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tree = None
        for (_, kind), parts in runs(batches, 2):
            if kind == 0:
                held = pa.Table.from_batches(parts)
                tree = CoverTree(np.asarray(held["vec_id"]), np.asarray(held["label"]), _matrix(held["vector"].combine_chunks()))
                continue
            for part in parts if tree else ():
                width = tree.vectors.shape[1]
                vectors = _matrix(part.column(4), width)
                for i, (anchor, label, wanted) in enumerate(zip(*(part.column(k).to_pylist() for k in (2, 3, 5)))):
                    allowed = (lambda other: other == label) if same else (lambda other: other != label)
                    for pair in wanted:
                        score = pair["positive_score"]
                        low, high = (None, None) if score is None else (-(-lowest * score // 100), highest * score // 100)
                        if low is None or low <= high:
                            for found, row in tree.search(anchor, vectors[i], allowed, low, high, count):
                                yield anchor, pair["positive_id"], score, row, found
            tree = None

    return map_stream(ordered, search, "anchor_id long, positive_id long, positive_score long, found_id long, score long")


def _matrix(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as the rows of a matrix, ended by zeros or cut to ``width`` (by default the longest)."""
    sizes = np.diff(np.asarray(lists.offsets))
    values = np.asarray(lists.flatten())
    width = max(int(sizes.max()), 1) if width is None else width
    if (sizes == width).all():
        return values.reshape(-1, width)
    row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[row[place < width], place[place < width]] = values[place < width]
    return matrix
