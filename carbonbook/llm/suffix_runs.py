"""Remove byte strings that occurred earlier, by a distributed merge sort of suffixes.

Every string of ``LENGTH`` bytes holds an anchor: the start of the 32 bytes in it with the lowest hash.
Equal strings have equal anchors, so only suffixes at anchors need sorting, and of these only the ones
whose 32 bytes occur more than once. Tasks sort their suffixes into runs and send them front-coded:
each suffix is stored as the length it shares with the one before and the rest. A loser tree merges the
runs and compares two suffixes only beyond the prefix they are known to share. Runs are dealt out by the
hash of the first 32 bytes, so equal suffixes meet and no range of the alphabet is crowded.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonbook.llm.flat import RangeHash, covered, map_columns, mix, row_hashes, text_slices
from carbonbook.llm.passages import known_id

LENGTH = 100
GRAM = 32
BEFORE = LENGTH - GRAM
RUN_SUFFIXES = 60_000


def slide(best, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) over every window of ``width`` values."""
    out, reach = values, 1
    while 2 * reach <= width:
        out = best(out[:-reach], out[reach:])
        reach *= 2
    n = len(values) - width + 1
    return best(out[:n], out[width - reach:width - reach + n])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The anchors of all strings of ``LENGTH`` bytes within a text: their positions and gram hashes, and
    how many bytes before and from an anchor its strings take up together."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = mix(RangeHash(data).windows(GRAM))
    order = (grams >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    lowest = slide(np.minimum, order, BEFORE + 1)
    long = np.diff(offsets) >= LENGTH
    lowest[~covered(len(lowest), offsets[:-1][long], offsets[1:][long] - LENGTH + 1)] = 0
    around = np.zeros(len(lowest) + 2 * BEFORE, np.uint32)
    around[BEFORE:BEFORE + len(lowest)] = lowest
    at = np.flatnonzero(slide(np.maximum, around, BEFORE + 1) == order)
    # The strings of an anchor start in one run of equal minima, the last such run up to the anchor.
    runs = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    ends = np.append(runs[1:], len(lowest))
    keys = lowest[runs].astype(np.uint64) << np.uint64(32) | runs.astype(np.uint64)
    by_key = np.argsort(keys)
    run = by_key[np.searchsorted(keys[by_key], order[at].astype(np.uint64) << np.uint64(32) | at.astype(np.uint64), side="right") - 1]
    first, last = np.maximum(runs[run], at - BEFORE), np.minimum(ends[run] - 1, at)
    return at, grams[at], at - first, last + LENGTH - at


def text_grams(docs: DataFrame) -> DataFrame:
    """(key_id, gram, times) for the anchors of every text."""
    def find(batch: pa.RecordBatch):
        for a, b, data, offsets in text_slices(batch.column(1)):
            at, grams, _, _ = anchors(data, offsets)
            owner = np.searchsorted(offsets, at, side="right") - 1
            order = np.lexsort((grams, owner))
            new = np.flatnonzero(np.append(True, (np.diff(owner[order]) != 0) | (grams[order[1:]] != grams[order[:-1]]))[:len(at)])
            ids = np.asarray(batch.column(0).slice(a, b - a))
            yield pa.record_batch([pa.array(ids[owner[order[new]]]), pa.array(grams[order[new]].view(np.int64)),
                                   pa.array(np.diff(np.append(new, len(at))).astype(np.int32))], names=["key_id", "gram", "times"])

    return map_columns(docs, find, ["key_id", "text"], "key_id long, gram long, times int")


def contexts(data: np.ndarray, at: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes from each position, and those before it, nearest first, filled up with zeros."""
    steps = np.arange(LENGTH)
    right = data[np.minimum(at[:, None] + steps, len(data) - 1)] * (steps < after[:, None])
    steps = np.arange(BEFORE)
    return right, data[np.maximum(at[:, None] - 1 - steps, 0)] * (steps < before[:, None])


def front_code(right: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The lengths that sorted suffixes share with the one before, and what follows them."""
    shared = np.zeros(len(right), np.uint8)
    differ = right[1:] != right[:-1]
    shared[1:] = np.where(differ.any(1), differ.argmax(1), LENGTH)
    return shared, right[np.arange(LENGTH) >= shared[:, None]].tobytes()


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """The length of the common prefix of two suffixes that share at least ``known`` bytes."""
    different = int.from_bytes(a[known:], "big") ^ int.from_bytes(b[known:], "big")
    return LENGTH - (different.bit_length() + 7) // 8


def merge_runs(runs: list[tuple[np.ndarray, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs with a loser tree.

    Returns the run of each suffix in sorted order, and the length it shares with the one before. Each
    loser remembers what it shares with the winner that beat it. Of two suffixes the one that shares
    more with the last output is smaller; only if both share the same are bytes compared, from there.
    """
    shared, rest = [r[0].tolist() for r in runs], [r[1] for r in runs]
    size = 1 << max(0, len(runs) - 1).bit_length()
    place, used, now = [0] * len(runs), [0] * len(runs), [bytes(LENGTH)] * len(runs)

    def advance(run: int) -> int:
        """Load the run's next suffix; returns what it shares with the one before, -1 at the end."""
        k = place[run]
        if k == len(shared[run]):
            return -1
        keep = shared[run][k]
        begin = used[run]
        used[run] = begin + LENGTH - keep
        now[run] = now[run][:keep] + rest[run][begin:used[run]]
        place[run] = k + 1
        return keep

    loser, loser_shares = [0] * size, [-1] * size

    def play(node: int) -> tuple[int, int]:
        if node >= size:
            run = node - size
            return (run, advance(run)) if run < len(runs) else (run, -1)
        (a, x), (b, y) = play(2 * node), play(2 * node + 1)
        if x == y >= 0:
            both = common_prefix(now[a], now[b], x)
            if both < LENGTH and now[b][both] < now[a][both]:
                a, b = b, a
            y = both
        elif y > x:
            a, b, x, y = b, a, y, x
        loser[node], loser_shares[node] = b, y
        return a, x if x < 0 else 0

    winner, shares = play(1)
    order, lengths = [], []
    while shares >= 0:
        order.append(winner)
        lengths.append(shares)
        shares = advance(winner)
        node = (winner + size) >> 1
        while node:
            other = loser_shares[node]
            if other > shares:
                winner, loser[node], shares, loser_shares[node] = loser[node], winner, other, shares
            elif other == shares >= 0:
                rival = loser[node]
                a, b = now[winner], now[rival]
                both = common_prefix(a, b, shares)
                if both < LENGTH and b[both] < a[both]:
                    winner, loser[node] = rival, winner
                loser_shares[node] = both
            node >>= 1
    return np.array(order, np.int64), np.array(lengths, np.int64)


def repeated_ranges(shares: np.ndarray, left: np.ndarray, after: np.ndarray, before: np.ndarray, rank: np.ndarray):
    """For sorted suffixes, the bytes before and after each anchor that an earlier place also has.

    For every split of a string into bytes before and from the anchor, suffixes that share the second
    part form a run of the order, and those with equal first parts in it are one string; all but its
    first place are covered. Returns (before, after), both 0 where nothing is.
    """
    back, ahead = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
    hashes = np.zeros(len(rank), np.uint64)
    for o in range(BEFORE + 1):
        if o:
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + left[:, o - 1].astype(np.uint64) + np.uint64(1)
        joined = shares >= LENGTH - o
        joined[:1] = False
        paired = joined | np.append(joined[1:], False)
        some = np.flatnonzero(paired & (before >= o) & (after >= LENGTH - o))
        if not len(some):
            continue
        key = mix(hashes[some] + mix(np.cumsum(~joined)[some].astype(np.uint64)))
        order = np.argsort(key)
        first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        earliest = np.repeat(np.minimum.reduceat(rank[some[order]], first), np.diff(np.append(first, len(order))))
        hit = some[order[rank[some[order]] != earliest]]
        back[hit] = o
        ahead[hit] = np.maximum(ahead[hit], LENGTH - o)
    return back, ahead


_ROW = "part int, run binary, key_id long, key_hash long, first int, last int"
_RANGE = pa.schema([("key_id", pa.int64()), ("key_hash", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """(key_id, ranges) of documents with bytes that a string of ``LENGTH`` bytes repeats.

    Takes (key_id, key_hash, text); earlier means a lower key, or an earlier start in the same text.
    ranges lists (key_hash, first, last), as several texts may share an id.
    """
    grams = text_grams(docs)
    repeated = grams.groupBy("gram").agg(F.sum("times").alias("n")).where("n > 1").select("gram")
    wanted = grams.join(repeated, "gram").groupBy("key_id").agg(F.collect_set("gram").alias("grams"))
    texts = docs.join(wanted, "key_id").select("key_id", "key_hash", "text", "grams")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(2)):
                at, found, before, after = anchors(data, offsets)
                owner = np.searchsorted(offsets, at, side="right") - 1
                lists = batch.column(3).slice(a, b - a)
                bounds = np.searchsorted(owner, np.arange(b - a + 1))
                keep = np.concatenate([np.isin(found[s:e], np.asarray(x.values).view(np.uint64))
                                       for s, e, x in zip(bounds[:-1], bounds[1:], lists)] + [np.zeros(0, bool)])
                at, found, before, after, owner = (x[keep] for x in (at, found, before, after, owner))
                right, left = contexts(data, at, before, after)
                ids, hashes = (np.asarray(batch.column(i).slice(a, b - a))[owner] for i in (0, 1))
                held.append((found, right, left, after, before, ids, hashes, at - offsets[owner]))
                size += len(at)
                if size >= RUN_SUFFIXES:
                    yield from _runs(held, parts)
                    held, size = [], 0
        if size:
            yield from _runs(held, parts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, runs = None, []
        for batch in batches:
            ranges = batch.filter(pa.array(np.asarray(batch.column(1).is_null())))
            if ranges.num_rows:
                yield ranges.select(["key_id", "key_hash", "first", "last"])
            for k, run in zip(batch.column(0).to_pylist(), batch.column(1)):
                if run.is_valid:
                    if k != part:
                        yield from _merged(runs)
                        part, runs = k, []
                    runs.append(pickle.loads(zstandard.decompress(run.as_py())))
        yield from _merged(runs)

    dealt = texts.mapInArrow(send, _ROW).repartition(parts, "part").sortWithinPartitions("part")
    ranges = dealt.mapInArrow(merge, "key_id long, key_hash long, first int, last int")
    return ranges.groupBy("key_id").agg(F.collect_set(F.struct("key_hash", "first", "last")).alias("ranges"))


def _runs(held: list[tuple], parts: int) -> Iterator[pa.RecordBatch]:
    """Sort suffixes into one run for each part. Of places with equal bytes all around only the first is
    sent; for the others the covered range is known and goes out as it is."""
    found, right, left, after, before, ids, hashes, at = (np.concatenate(x) for x in zip(*held))
    rank = np.lexsort((at, hashes, ids))
    around = np.hstack([right, left, after[:, None].astype(np.uint8), before[:, None].astype(np.uint8)])[rank]
    whole = row_hashes(around)
    _, first = np.unique(whole, return_index=True)
    copy = np.ones(len(rank), bool)
    copy[first] = False
    copies, sent = rank[copy], rank[~copy]
    part = (found % np.uint64(parts)).astype(np.int64)
    # A row that comes twice is the same place, not a repetition.
    if len(copies):
        origin = np.unique(whole, return_inverse=True)[1]
        source = rank[first[origin[np.argsort(rank)[copies]]]]
        copies = copies[(ids[source] != ids[copies]) | (hashes[source] != hashes[copies]) | (at[source] != at[copies])]
        spread = (ids[copies] + at[copies]) % parts  # known ranges need no meeting place
        yield pa.record_batch([pa.array(spread.astype(np.int32)), pa.nulls(len(copies), pa.binary()), pa.array(ids[copies]),
                               pa.array(hashes[copies]), pa.array((at - before)[copies].astype(np.int32)), pa.array((at + after)[copies].astype(np.int32))],
                              names=["part", "run", "key_id", "key_hash", "first", "last"])
    order = sent[np.argsort(np.ascontiguousarray(right[sent]).view(f"S{LENGTH}").ravel(), kind="stable")]
    order = order[np.argsort(part[order], kind="stable")]
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    names, runs = [], []
    for run in np.split(order, cuts):
        names.append(int(part[run[0]]))
        runs.append(zstandard.compress(pickle.dumps((front_code(right[run]), left[run], after[run].astype(np.uint8), before[run].astype(np.uint8),
                                  ids[run], hashes[run], at[run].astype(np.int32)), protocol=5)))
    empty = pa.nulls(len(runs), pa.int64())
    yield pa.record_batch([pa.array(names, pa.int32()), pa.array(runs, pa.binary()), empty, empty,
                           empty.cast(pa.int32()), empty.cast(pa.int32())], names=["part", "run", "key_id", "key_hash", "first", "last"])


def _merged(runs: list[tuple]) -> Iterator[pa.RecordBatch]:
    """The ranges that the suffixes of one part repeat."""
    if not runs:
        return
    order, shares = merge_runs([r[0] for r in runs])
    # Suffixes leave each run in its own order, so a stable sort by run finds their rows again.
    place = np.empty(len(order), np.int64)
    place[np.argsort(order, kind="stable")] = np.arange(len(order))
    left, after, before, ids, hashes, at = (np.concatenate([r[k] for r in runs])[place] for k in range(1, 7))
    by_rank = np.lexsort((at, hashes, ids))
    new = np.zeros(len(order), bool)
    for column in (ids, hashes, at):
        new[1:] |= column[by_rank[1:]] != column[by_rank[:-1]]
    rank = np.empty(len(order), np.int64)
    rank[by_rank] = np.cumsum(new)
    back, ahead = repeated_ranges(shares, left, after.astype(np.int64), before.astype(np.int64), rank)
    hit = np.flatnonzero(ahead)
    yield pa.record_batch([pa.array(ids[hit]), pa.array(hashes[hit]), pa.array((at[hit] - back[hit]).astype(np.int32)),
                           pa.array((at[hit] + ahead[hit]).astype(np.int32))], schema=_RANGE)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row.

    kept holds the text's UTF-8 bytes without those that lie in a string of ``LENGTH`` bytes which also
    starts earlier: in a document with a lower doc_id, or earlier in the same one. Strings are judged
    on the input, so overlapping repetitions count, and never reach across documents. A null text is
    empty and a null doc_id ranks last. Texts under one doc_id rank by their hashes; a row that comes
    twice is one document and both rows get its result.
    """
    # Both joins with the texts take the same columns by the same key, so Spark shuffles them once.
    keyed = docs.select(known_id(docs).alias("key_id"), F.xxhash64("text").alias("key_hash"), "text")
    joined = (keyed.join(repeated_bytes(keyed), "key_id", "left")
              .withColumn("doc_id", F.when(F.col("key_id") < 2**63 - 1, F.col("key_id"))))

    def cut(batch: pa.RecordBatch):
        for a, b, data, offsets in text_slices(batch.column(1)):
            rows: list[tuple[int, int, int, bytes]] = []
            hashes = np.asarray(batch.column(3).slice(a, b - a))
            for i, ranges in enumerate(batch.column(2).slice(a, b - a)):
                text = data[offsets[i]:offsets[i + 1]]
                if not ranges.is_valid:
                    rows.append((len(text), 0, 0, text.tobytes()))
                    continue
                own = np.asarray(ranges.values.field("key_hash")) == hashes[i]
                first, last = (np.asarray(ranges.values.field(k))[own] for k in ("first", "last"))
                gone = covered(len(text), first, last)
                rows.append((len(text), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()), text[~gone].tobytes()))
            columns = list(zip(*rows))
            yield pa.record_batch([batch.column(0).slice(a, b - a), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_columns(joined, cut, ["doc_id", "text", "ranges", "key_hash"], "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
