"""Join texts whose sets of five-word shingles are similar (Jaccard), pruning with Bayes' rule.

MinHash bands propose which texts may be similar. Within a group of proposals, signatures are compared
a few values at a time, and a pair is dropped once the posterior chance that it reaches the threshold
falls below a tolerance. The shingle sets decide on the rest exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonbook.llm.components import connected_components
from carbonbook.llm.flat import LOWER, NOT_BLANK, RangeHash, list_array, map_columns, mix, spans, text_slices
from carbonbook.llm.passages import known_id
from carbonbook.llm.tables import stored

SHINGLE = 5
BANDS, BAND_SIZE = 28, 5
STEP = 20
#: Different texts that one task compares at once; larger groups are split into pairs of blocks.
BLOCK = 2000
_FACTORS = np.random.default_rng(3).integers(1, 2**63, BANDS * BAND_SIZE).astype(np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and each text's first one.

    A text of one to four words is a single shingle.
    """
    starts, ends, first = spans(NOT_BLANK[data], offsets)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    words = RangeHash(mix(RangeHash(LOWER[data]).of(starts, ends)))
    windows = words.windows(SHINGLE)
    whole = np.flatnonzero(owner[:len(windows)] == owner[len(owner) - len(windows):])
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    owners = np.concatenate([owner[whole], short])
    hashes = mix(np.concatenate([windows[whole], words.of(first[:-1][short], first[1:][short])]))
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(counts) + 1))


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of non-empty sets, one row for each set."""
    out = np.empty((len(first) - 1, len(_FACTORS)), np.uint32)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = np.minimum.reduceat(hashes * factor, first[:-1]) >> np.uint64(32)
    return out


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each number of compared values, the fewest matches that keep a pair.

    Under a uniform prior, the chance that the similarity reaches ``threshold`` after m of n matches
    is that of at most m successes in n + 1 draws with that probability.
    """
    least = []
    for n in range(len(_FACTORS) + 1):
        chance, m = (1 - threshold) ** (n + 1), 0
        while chance < tolerance and m < n:
            m += 1
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return least


def similar_members(hashes: np.ndarray, first: np.ndarray, side: np.ndarray, threshold: float, tolerance: float):
    """Yield (member, later members similar to it). ``side`` is 0 or 1 for pairs across two blocks
    only, and -1 throughout for all pairs."""
    least, signature, sizes = least_matches(threshold, tolerance), signatures(hashes, first), np.diff(first)
    for i in range(len(sizes) - 1):
        left = np.arange(i + 1, len(sizes))
        if side[i] >= 0:
            left = left[side[left] != side[i]]
        matches = np.zeros(len(left), np.int32)
        for k in range(0, len(_FACTORS), STEP):
            matches += (signature[left, k:k + STEP] == signature[i, k:k + STEP]).sum(1, dtype=np.int32)
            stay = matches >= least[min(k + STEP, len(_FACTORS))]
            left, matches = left[stay], matches[stay]
            if not len(left):
                break
        if len(left):
            own = hashes[first[i]:first[i + 1]]
            others = np.concatenate([hashes[first[j]:first[j + 1]] for j in left])
            shared = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
            common = np.add.reduceat(shared, np.append(0, np.cumsum(sizes[left])[:-1]), dtype=np.int64)
            found = left[common >= threshold * (sizes[i] + sizes[left] - common) - 1e-9]
            if len(found):
                yield i, found


def compare_group(texts: list[str], side: np.ndarray, copies: np.ndarray, threshold: float, tolerance: float):
    """For each text the documents similar to it, and the lowest member of its group of links."""
    parts, firsts = [], [np.zeros(1, np.int64)]
    for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
        hashes, first = shingle_sets(data, offsets)
        parts.append(hashes)
        firsts.append(first[1:] + firsts[-1][-1])
    links, root = np.zeros(len(texts), np.int64), np.arange(len(texts))
    for i, found in similar_members(np.concatenate(parts), np.concatenate(firsts), side, threshold, tolerance):
        links[i] += copies[found].sum()
        links[found] += copies[i]
        joined = np.unique(root[np.append(found, i)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return links, root


def text_signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, content, bands) of every row; content names the shingle set, null if empty."""
    def sign(batch: pa.RecordBatch):
        for a, b, data, offsets in text_slices(batch.column(2)):
            hashes, first = shingle_sets(data, offsets)
            filled = np.diff(first) > 0
            content = np.zeros(b - a, np.uint64)
            bands = np.zeros((0, BANDS), np.uint64)
            if filled.any():
                begins = first[:-1][filled]
                content[filled] = np.add.reduceat(mix(hashes), begins)
                values = signatures(hashes, np.append(begins, len(hashes))).astype(np.uint64).reshape(-1, BANDS, BAND_SIZE)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(begins), BANDS)).copy()
                for k in range(BAND_SIZE):
                    bands = mix(bands * np.uint64(31) + values[:, :, k])
            yield pa.record_batch([batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a),
                                   pa.array(content.view(np.int64), mask=~filled),
                                   list_array(bands.ravel().view(np.int64), filled * BANDS)],
                                  names=["doc_id", "text_hash", "content", "bands"])

    keyed = docs.select(known_id(docs).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return map_columns(keyed, sign, ["doc_id", "text_hash", "text"], "doc_id long, text_hash long, content long, bands array<long>")


def near_copy_classes(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """(doc_id, text_hash, class_id, n_links) of every row.

    n_links counts the other documents at least ``threshold`` similar to this one; class_id is the
    lowest doc_id that chains of such links reach. Texts with equal shingle sets are compared once.
    Words are compared without letter case (A to Z). A text without words has no links and is a class
    of its own. A null doc_id takes the largest long; text_hash is xxhash64 of the text.
    """
    signed = stored(text_signatures(docs), "signatures")
    contents = (signed.where("content is not null").groupBy("content")
                .agg(F.min(F.struct("doc_id", "text_hash")).alias("one"), F.count("*").alias("copies")))
    bands = signed.where("content is not null").select("content", F.explode("bands").alias("band")).distinct()
    buckets = bands.groupBy("band").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high")
    proposed = bands.join(buckets, "band").select(F.col("content").alias("a"), F.col("low").alias("b"))
    groups = connected_components(proposed).withColumnRenamed("node", "content").withColumnRenamed("component", "cluster")

    sizes = groups.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "cluster").join(contents, "content")
    left, right = docs.select(known_id(docs).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text"), members
    texts = (right.join(left, (F.col("one.doc_id") == F.col("doc_id")) & (F.col("one.text_hash") == F.col("text_hash")))
             .select("content", "cluster", "blocks", "copies", "text").dropDuplicates(["content"])
             .withColumn("own", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    dealt = (texts.select("cluster", "low", "high", "own", "content", "copies", "text")
             .repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high", "content"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for low, high, own, content, copies, text in _groups(batches):
            side = np.full(len(own), -1) if low == high else (np.array(own) == high).astype(int)
            links, root = compare_group(text, side, np.array(copies), threshold, tolerance)
            ids = np.array(content)
            yield pa.record_batch([pa.array(ids), pa.array(links), pa.array(ids[root])], names=["content", "links", "root"])

    compared = stored(dealt.mapInArrow(compare, "content long, links long, root long"), "near-copy-links")
    links = compared.groupBy("content").agg(F.sum("links").alias("links"))
    joined = connected_components(compared.select(F.col("content").alias("a"), F.col("root").alias("b")))
    placed = (signed.drop("bands").join(contents.select("content", "copies"), "content", "left").join(links, "content", "left")
              .join(joined.withColumnRenamed("node", "content"), "content", "left")
              .withColumn("class", F.coalesce("component", "content")))
    lowest = placed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return placed.join(lowest, "class", "left").select(
        "doc_id", "text_hash", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))


def _groups(batches: Iterator[pa.RecordBatch]):
    """The rows of each (cluster, low, high), which follow each other but may span batches."""
    key, rows = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([np.asarray(batch.column(i)) for i in range(3)])
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            new, part = tuple(keys[a].tolist()), [batch.column(i).slice(a, b - a).to_pylist() for i in range(3, 7)]
            if new == key:
                rows = [old + more for old, more in zip(rows, part)]
            else:
                if key is not None:
                    yield key[1], key[2], *rows
                key, rows = new, part
    if key is not None:
        yield key[1], key[2], *rows
