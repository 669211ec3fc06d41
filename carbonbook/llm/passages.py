"""Remove passages that repeat across documents, by the hashes of their sentences, lines and stretches.

A unit is a line, or a sentence within it, or a stretch of words between places that the words
themselves choose. Stretches line up inside a passage wherever it was cut out, sentences also where
their order changed. Normalised units are hashed and grouped over all documents; the document with
the lowest doc_id keeps a unit, later ones lose it where enough repeated words follow each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonbook.llm.flat import (LOWER, NOT_BLANK, RangeHash, byte_class, covered, list_array, map_columns, mix, spans,
                                 text_slices)

SHORTEST_UNIT = 4
_STOP = byte_class([(ord(c), ord(c)) for c in ".!?"])


def chosen_words(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Places of words whose hash is the lowest within ``SHORTEST_UNIT`` - 1 words on both sides.

    They depend on nearby words only and stand at least ``SHORTEST_UNIT`` words apart: of equal ones
    that are closer, as in "no no no no no", the first is taken and then the next that is far enough.
    """
    lowest = np.ones(len(hashes), bool)
    for k in range(1, SHORTEST_UNIT):
        apart = owner[k:] != owner[:-k]
        lowest[:-k] &= apart | (hashes[:-k] <= hashes[k:])
        lowest[k:] &= apart | (hashes[k:] <= hashes[:-k])
    at = np.flatnonzero(lowest)
    kept = np.ones(len(at), bool)
    taken = -1
    for k in (np.flatnonzero((np.diff(at) < SHORTEST_UNIT) & (owner[at[1:]] == owner[at[:-1]])) + 1).tolist():
        taken = at[k - 1] if kept[k - 1] else taken
        kept[k] = at[k] - taken >= SHORTEST_UNIT
    return at[kept]


def text_units(data: np.ndarray, offsets: np.ndarray):
    """Units of all texts: hash, text, first word and word after the last; then each word's first and
    last byte and each text's first word.

    A sentence ends with a full stop, exclamation or question mark at the end of a word, or with a
    line; those under ``SHORTEST_UNIT`` words are no units. A stretch spans two successive pieces
    between chosen words, so it overlaps the next one and short sentences are part of it.
    """
    starts, ends, first = spans(NOT_BLANK[data], offsets)
    if not len(starts):
        nothing = np.zeros(0, np.int64)
        return nothing.astype(np.uint64), nothing, nothing, nothing, starts, ends, first
    text_first = first[:-1][np.diff(first) > 0]
    text_end = first[1:][np.diff(first) > 0]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    lines = np.concatenate([[0], np.cumsum(data == 0x0A)])
    last = _STOP[data[ends - 1]]
    last[:-1] |= lines[starts[1:]] > lines[ends[:-1]]
    last[text_end - 1] = True
    sentence_end = np.flatnonzero(last) + 1
    sentence = np.append(0, sentence_end[:-1])
    long = sentence_end - sentence >= SHORTEST_UNIT

    hashes = mix(RangeHash(LOWER[data]).of(starts, ends))
    bounds = np.append(np.union1d(text_first, chosen_words(hashes, owner)), len(starts))
    paired = owner[bounds[:-2]] == owner[bounds[1:-1]]
    from_word = np.concatenate([sentence[long], bounds[:-2][paired]])
    pair_end = np.minimum(bounds[2:], first[owner[bounds[:-2]] + 1])
    to_word = np.concatenate([sentence_end[long], pair_end[paired]])
    return mix(RangeHash(hashes).of(from_word, to_word)), owner[from_word], from_word, to_word, starts, ends, first


def distinct_units(docs: DataFrame) -> DataFrame:
    """(doc_id, unit) for each distinct unit in a row's text."""
    def cut(batch: pa.RecordBatch):
        for first, end, data, offsets in text_slices(batch.column(1)):
            units, owner = text_units(data, offsets)[:2]
            order = np.lexsort((units, owner))
            new = np.ones(len(order), bool)
            new[1:] = (units[order[1:]] != units[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
            ids = np.asarray(batch.column(0).slice(first, end - first))
            yield pa.record_batch([pa.array(ids[owner[order[new]]]), pa.array(units[order[new]].view(np.int64))],
                                  names=["doc_id", "unit"])

    keyed = docs.select(known_id(docs).alias("doc_id"), "text")
    return map_columns(keyed, cut, ["doc_id", "text"], "doc_id long, unit long")


def known_id(docs: DataFrame):
    """The doc_id, or the largest long for a null one: joins need an id, and such rows rank last."""
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(2**63 - 1))


def cut_repeats(data: np.ndarray, offsets: np.ndarray, repeated: list[np.ndarray], least_words: int):
    """For each text, the (start, end) bytes of removed runs.

    A run holds units that an earlier document has or that came earlier in the text, with fewer than
    ``SHORTEST_UNIT`` words between them, and at least ``least_words`` words.
    """
    units, owner, from_word, to_word, begins, ends, first = text_units(data, offsets)
    # By text, hash and place, a unit that follows an equal one came earlier; a sentence may also be a stretch.
    order = np.lexsort((from_word, units, owner))
    here, before = order[1:], order[:-1]
    gone = np.zeros(len(units), bool)
    gone[here] = (units[here] == units[before]) & (owner[here] == owner[before]) & (from_word[here] > from_word[before])
    bounds = np.searchsorted(owner[order], np.arange(len(offsets)))
    for i, known in enumerate(repeated):
        if len(known):
            own = order[bounds[i]:bounds[i + 1]]
            gone[own] |= np.isin(units[own], known)
    at, to, run_first = spans(covered(len(begins), from_word[gone], to_word[gone]), first)
    removed = []
    for a, b in zip(run_first[:-1].tolist(), run_first[1:].tolist()):
        runs: list[list[int]] = []
        for s, e in zip(at[a:b].tolist(), to[a:b].tolist()):
            if runs and s - runs[-1][1] < SHORTEST_UNIT:
                runs[-1][1] = e
            else:
                runs.append([s, e])
        removed.append([(int(begins[s]), int(ends[e - 1])) for s, e in runs if e - s >= least_words])
    return removed


def remove_repeats(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """(doc_id, text_hash, text, removed) of every row, without repeated passages.

    removed lists the (start, end) of each removed run in characters of the original text, so the
    text can be restored; text_hash is xxhash64 of that text. Units compare without letter case (A to
    Z) and white space. Texts that share a doc_id count as one document and do not shorten each
    other; a null doc_id ranks last. A null text stays null.
    """
    units = distinct_units(docs)
    first = units.groupBy("unit").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeats = (units.join(first, "unit").where("doc_id > first").groupBy("doc_id")
               .agg(F.collect_set("unit").alias("units")).withColumnRenamed("doc_id", "known"))
    texts = docs.select("doc_id", known_id(docs).alias("known"), F.xxhash64("text").alias("text_hash"), "text")
    schema = "doc_id long, text_hash long, text string, removed array<struct<start:int,end:int>>"
    pair = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def cut(batch: pa.RecordBatch):
        for first_row, end_row, data, offsets in text_slices(batch.column(2)):
            part = batch.slice(first_row, end_row - first_row)
            lists = part.column(3)
            known = [np.asarray(x.values).view(np.uint64) if x.is_valid else np.zeros(0, np.uint64) for x in lists]
            runs = cut_repeats(data, offsets, known, least_words)
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            texts_out, places = [], []
            for i, found in enumerate(runs):
                a, b = int(offsets[i]), int(offsets[i + 1])
                if not part.column(2)[i].is_valid:
                    texts_out.append(None)
                elif not found:
                    texts_out.append(data[a:b].tobytes().decode())
                else:
                    edges = [a, *(x for run in found for x in run), b]
                    kept = [data[s:e].tobytes().decode().strip(" \t") for s, e in zip(edges[::2], edges[1::2])]
                    texts_out.append(" ".join(k for k in kept if k))
                places += [(int(characters[s] - characters[a]), int(characters[e] - characters[a])) for s, e in found]
            values = pa.StructArray.from_arrays([pa.array([p[k] for p in places], pa.int32()) for k in (0, 1)], fields=list(pair))
            yield pa.record_batch([part.column(0), part.column(1), pa.array(texts_out, pa.string()),
                                   list_array(values, np.array([len(r) for r in runs]))],
                                  names=["doc_id", "text_hash", "text", "removed"])

    joined = texts.join(repeats, "known", "left")
    return map_columns(joined, cut, ["doc_id", "text_hash", "text", "units"], schema)
