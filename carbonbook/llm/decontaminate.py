"""Find and remove benchmark passages in training texts.

Benchmark items become hashes of word windows, small enough to broadcast in blocks of fixed size.
Tasks hash every word window of their texts, look it up, and compare the words behind each hit.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonbook.llm.flat import (ALPHANUMERIC, LOWER, RangeHash, covered, list_array, map_columns, mix, spans,
                                 text_slices)

WINDOW = 13
#: Items whose texts total about this many bytes are broadcast together.
BLOCK_BYTES = 32_000_000
_FILTER_BITS = 22


class WindowIndex:
    """The normalised word windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        by_length: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        texts = pa.array([text for _, text in items], pa.string())
        for start, _, data, offsets in text_slices(texts):
            words, begins, ends, first = normal_words(data, offsets)
            for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                size = min(window, b - a)
                hashes = RangeHash(words[a:b]).windows(size) if size else []
                for k, h in enumerate(mix(hashes).tolist() if size else []):
                    by_length[size][h][passage(data, begins, ends, a + k, size)].add(items[start + i][0])
        self.tables = {}
        for size, table in by_length.items():
            may = np.zeros(1 << _FILTER_BITS, bool)
            hashes = np.sort(np.fromiter(table, np.uint64, len(table)))
            may[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.tables[size] = (may, hashes, {h: dict(t) for h, t in table.items()})

    def search(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[list[tuple[int, int, str]]]]:
        """Words of each text, and its hits as (first word, end word, item)."""
        words, begins, ends, first = normal_words(data, offsets)
        hits: list[list[tuple[int, int, str]]] = [[] for _ in range(len(offsets) - 1)]
        owner = np.repeat(np.arange(len(hits)), np.diff(first))
        hashed = RangeHash(words)
        for size, (may, known, table) in self.tables.items():
            windows = mix(hashed.windows(size))
            at = np.flatnonzero(may[windows >> np.uint64(64 - _FILTER_BITS)])
            at = at[(owner[at] == owner[at + size - 1]) & np.isin(windows[at], known)]
            for k, h in zip(at.tolist(), windows[at].tolist()):
                text = int(owner[k])
                for item in table[h].get(passage(data, begins, ends, k, size), ()):
                    hits[text].append((k - int(first[text]), k - int(first[text]) + size, item))
        return np.diff(first), hits


def normal_words(data: np.ndarray, offsets: np.ndarray):
    """Hashes, starts and ends of the words (letters and digits, A to Z lower-cased)."""
    begins, ends, first = spans(ALPHANUMERIC[data], offsets)
    return mix(RangeHash(LOWER[data]).of(begins, ends)), begins, ends, first


def passage(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, at: int, size: int) -> bytes:
    return b" ".join(LOWER[data[a:b]].tobytes() for a, b in zip(begins[at:at + size], ends[at:at + size]))


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES):
    """Yield the items (id as text, text) in blocks that are small enough to broadcast.

    Items without an id or text are left out: they have no name to report or no words to find.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for k in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text, n_words, hits) of every row of the documents.

    hits lists (first, last, item) for each run of words that equals a window of an item: ``window``
    consecutive words, or the whole item if it has fewer; last is exclusive. A null text has no words.
    """
    schema = "doc_id long, text string, n_words long, hits array<struct<first:int,last:int,item:string>>"
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<first:int,last:int,item:string>>)").alias("hits"))
    kind = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("item", pa.string())])
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(WindowIndex(items, window))

        def search(batch: pa.RecordBatch, shared=shared):
            for first, end, data, offsets in text_slices(batch.column(1)):
                counts, hits = shared.value.search(data, offsets)
                earlier = batch.column(3).slice(first, end - first).to_pylist()
                rows = [[(h["first"], h["last"], h["item"]) for h in old] + new for old, new in zip(earlier, hits)]
                flat = [h for row in rows for h in row]
                values = pa.StructArray.from_arrays([pa.array([h[i] for h in flat], kind[i].type) for i in range(3)], fields=list(kind))
                yield pa.record_batch([batch.column(0).slice(first, end - first), batch.column(1).slice(first, end - first),
                                       pa.array(counts), list_array(values, np.array([len(r) for r in rows]))],
                                      names=["doc_id", "text", "n_words", "hits"])

        found = map_columns(found, search, ["doc_id", "text", "n_words", "hits"], schema)
    return found


def hit_counts(found: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated): words inside any hit, and the sorted items.

    A text is contaminated if it has a hit and at least a twentieth of its words lie in hits.
    """
    marks = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["first"], h["last"] - 1))))
    counted = found.select("doc_id", "n_words", F.size(marks).cast("long").alias("n_hit"),
                           F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"]))).alias("items"))
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def cut_passages(texts: list[str], hits: list[list[tuple[int, int]]]) -> list[str]:
    """The texts without the words inside hits; what stood between the remaining words stays."""
    out = []
    for text, found in zip(texts, hits):
        data = np.frombuffer(text.encode(), np.uint8)
        begins, ends, _ = spans(ALPHANUMERIC[data], np.array([0, len(data)]))
        gone = covered(len(data), begins[[a for a, _ in found]], ends[[b - 1 for _, b in found]]) if found else np.zeros(len(data), bool)
        out.append(data[~gone].tobytes().decode())
    return out
