"""Quality rules: repetition inside a text, and lines that a host repeats across documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonbook.llm.flat import (LOWER, NOT_BLANK, RangeHash, byte_class, covered, list_array, map_columns, mix, spans,
                                 text_slices)
from carbonbook.llm.tables import stored

WINDOW = 8
SYMBOLS = byte_class([(ord(c), ord(c)) for c in "#*$%&|<>"])
_CONTINUATION = byte_class([(0x80, 0xBF)])
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_boilerplate_words")
# Most boilerplate lines, of all hosts together, that are shipped whole to every task.
BROADCAST_LINES = 2_000_000


def repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags: the value came earlier in its text; and it comes at least twice there."""
    keyed = mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keyed, kind="stable")
    same = keyed[order[1:]] == keyed[order[:-1]]
    later, twice = np.zeros(len(keyed), bool), np.zeros(len(keyed), bool)
    later[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return later, twice


def normal_lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, text, words and hash without letter case and white space of each line that has a word.

    ``starts`` and ``ends`` are those of the words.
    """
    line_start, line_end, line_first = spans(data != 0x0A, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(line_first))
    from_word, to_word = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    worded = to_word > from_word
    normal = RangeHash(mix(RangeHash(LOWER[data]).of(starts, ends))).of(from_word[worded], to_word[worded])
    return line_start[worded], line_end[worded], owner[worded], (to_word - from_word)[worded], normal


def measure_slice(data: np.ndarray, offsets: np.ndarray, common: list[np.ndarray]) -> tuple[dict[str, np.ndarray], list[bytes]]:
    """The counts of each text, and the text without the lines whose hashes are in its array of ``common``.

    Other lines stay as they are, empty ones too.
    """
    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    starts, ends, first = spans(NOT_BLANK[data], offsets)
    words = np.diff(first)
    owner = np.repeat(np.arange(len(words)), words)
    windows = RangeHash(mix(RangeHash(data).of(starts, ends))).windows(WINDOW)
    whole = np.flatnonzero(owner[:len(windows)] == owner[len(owner) - len(windows):]) if len(windows) else np.zeros(0, np.int64)
    at = whole[repeated(windows[whole], owner[whole])[1]]

    line_start, line_end, line_owner, line_words, normal = normal_lines(data, offsets, starts, ends)
    raw = RangeHash(data).of(line_start, line_end)
    lost, texts = cut_lines(data, offsets, common, line_start, line_owner, line_words, normal)
    return {
        "n_words": words, "word_chars": per_text(NOT_BLANK[data] & ~_CONTINUATION[data], offsets),
        "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_owner[repeated(raw, line_owner)[0]], minlength=len(words)),
        "n_repeat_words": per_text(covered(len(starts), at, at + WINDOW), first), "n_boilerplate_words": lost,
    }, texts


def cut_lines(data: np.ndarray, offsets: np.ndarray, common: list[np.ndarray], line_start: np.ndarray, owner: np.ndarray,
              line_words: np.ndarray, normal: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The words that each text loses with its common lines, and what is left of it."""
    newlines = np.concatenate([[0], np.cumsum(data == 0x0A)])
    first = np.searchsorted(owner, np.arange(len(offsets)))
    lost, texts = np.zeros(len(common), np.int64), []
    for k, lines in enumerate(common):
        text = data[offsets[k]:offsets[k + 1]].tobytes()
        at = slice(first[k], first[k + 1])
        cut = np.isin(normal[at].view(np.int64), lines) if len(lines) else np.zeros(0, bool)
        if cut.any():
            lost[k] = line_words[at][cut].sum()
            numbers = set((newlines[line_start[at][cut]] - newlines[offsets[k]]).tolist())
            text = b"\n".join(line for i, line in enumerate(text.split(b"\n")) if i not in numbers)
        texts.append(text)
    return lost, texts


def lines_of_texts(hosted: DataFrame) -> DataFrame:
    """The host and hash of every text, with the hashes of its different lines."""
    def find(batch: pa.RecordBatch):
        for first, end, data, offsets in text_slices(batch.column(2)):
            starts, ends, _ = spans(NOT_BLANK[data], offsets)
            _, _, owner, _, normal = normal_lines(data, offsets, starts, ends)
            new = ~repeated(normal, owner)[0]
            lines = list_array(normal[new].view(np.int64), np.bincount(owner[new], minlength=end - first))
            yield pa.record_batch([*(batch.column(i).slice(first, end - first) for i in range(2)), lines], names=["host", "text_hash", "lines"])

    hashed = hosted.select("host", F.xxhash64("text").alias("text_hash"), "text")
    return map_columns(hashed, find, hashed.columns, "host string, text_hash long, lines array<long>")


def boilerplate_lines(texts: DataFrame, most_texts: int, most_share: float) -> DataFrame:
    """(host, line) of the lines in more than ``most_texts`` and ``most_share`` of a host's different texts.

    ``texts`` has the host, hash and lines of each text. Only counts above ``most_texts`` are stored.
    """
    # The line null stands once for each text, so its count is the number of a host's texts.
    each = texts.dropDuplicates(["host", "text_hash"]).select("host", F.explode(F.concat("lines", F.array(F.lit(None).cast("long")))).alias("line"))
    counts = stored(each.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > most_texts), "line-counts")
    sizes = counts.where("line is null").select("host", F.col("n").alias("n_texts"))
    return (counts.where("line is not null").join(sizes, "host").where(F.col("n") > most_share * F.col("n_texts"))
            .select("host", "line"))


def quality_rules(docs: DataFrame, most_texts: int = 5, lost_share: float = 0.5, most_share: float = 0.02) -> DataFrame:
    """Apply the rules to documents with doc_id, text and source (the host), and cut boilerplate from their texts.

    Lines are compared without letter case (A to Z) and white space. A line that stands in more than
    ``most_share`` of the different texts of one host, and in more than ``most_texts``, is
    boilerplate, however many texts the host has, and is removed; a document that loses more than
    ``lost_share`` of its words with such lines is depleted. base_failed marks texts of fewer than
    20 words or with over 30 % repeated words; kept is false for these and for depleted documents.

    Returns one row per input row: doc_id, the counts of the whole text, base_failed, kept, n_boilerplate_words
    and text, which is what is left. A null text counts as empty and stays null; rows without a source form one
    host. Copies of a text count once, so a host that repeats whole documents does not lose their lines.

    The documents are read twice, first for their lines' hashes. Texts are neither stored nor shuffled: each
    host's boilerplate goes to them, unless it is more than ``BROADCAST_LINES`` in all.
    """
    hosted = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), "text")
    boilerplate = stored(boilerplate_lines(lines_of_texts(hosted), most_texts, most_share), "boilerplate")
    by_host = boilerplate.groupBy("host").agg(F.collect_list("line").alias("common"))
    if boilerplate.count() <= BROADCAST_LINES:
        by_host = F.broadcast(by_host)
    with_common = hosted.join(by_host, "host", "left").select("doc_id", "text", F.coalesce("common", F.array().cast("array<long>")).alias("common"))

    def measure(batch: pa.RecordBatch):
        ids, texts, common = batch.columns
        bounds, lines = common.offsets.to_numpy(), common.values.to_numpy()
        for first, end, data, offsets in text_slices(texts):
            counts, left = measure_slice(data, offsets, [lines[bounds[k]:bounds[k + 1]] for k in range(first, end)])
            whole = texts.slice(first, end - first)
            text = pc.if_else(whole.is_null(), pa.scalar(None, pa.string()), pa.array(left, pa.binary()).cast(pa.string()))
            yield pa.record_batch([ids.slice(first, end - first), *(pa.array(counts[name].astype(np.int64)) for name in _COUNTS), text],
                                  names=["doc_id", *_COUNTS, "text"])

    schema = ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *(f"{name} long" for name in _COUNTS), "text string"])
    measured = map_columns(with_common, measure, with_common.columns, schema)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    kept = ~failed & (F.col("n_boilerplate_words") <= lost_share * F.col("n_words"))
    return measured.select("doc_id", *_COUNTS[:-1], failed.alias("base_failed"), kept.alias("kept"), "n_boilerplate_words", "text")
