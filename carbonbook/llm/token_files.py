"""Token files that can be read a document at a time.

A file holds one zstandard frame for each document with its ids as little-endian unsigned 32-bit
integers. Two skippable frames follow: the doc_ids, and a seek table in the public seekable-zstandard
layout (compressed size, size and checksum of each frame, then their number, a flag byte and a magic
number). A reader takes the table from the end of the file and fetches only the frames it wants.
"""

from __future__ import annotations

import itertools
import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carbonbook.llm.flat import LOWER, NOT_BLANK, map_columns, text_slices
from carbonbook.llm.remembered import RememberedWords, range_positions
from carbonbook.llm.tables import stored
from carbonbook.session import run_folder

#: Magic numbers of skippable frames and of the seek table's last four bytes; the flag says that
#: entries carry checksums (the low 32 bits of xxHash64 over the uncompressed frame).
SKIPPABLE_IDS, SKIPPABLE_TABLE, SEEK_MAGIC, WITH_CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
READ_BYTES = 4_000_000
REMEMBERED_WORDS, LINE_WORDS = 1_000_000, 500
#: Kinds of bytes: blanks, ASCII letters and digits, marks that may follow or precede them, and the rest.
_PLAIN, _MARK, _REST = 1, 5, 2
_MARKS = b'.,;:!?()"'
_KIND = np.where(NOT_BLANK, _REST, 0).astype(np.uint8)
_KIND[[i for i in range(128) if chr(i).isalnum()]] = _PLAIN
_KIND[list(_MARKS)] = _MARK


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path in it; a path without a scheme is local."""
    if "://" not in uri:
        uri = "file://" + re.sub(r"^file:", "", uri)
    return fs.FileSystem.from_uri(uri)


def write_file(target: pa.NativeFile, documents: Iterable[tuple[int, bytes]]) -> tuple[int, int]:
    """Write (doc_id, ids as bytes) in order; returns the numbers of documents and ids."""
    packer = zstandard.ZstdCompressor(level=3)
    ids, entries, total = [], [], 0
    for doc_id, data in documents:
        frame = packer.compress(data)
        target.write(frame)
        ids.append(doc_id)
        entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        total += len(data) // 4
    listed = np.array(ids, "<i8").tobytes()
    table = np.array(entries, _ENTRY).tobytes() + struct.pack("<IBI", len(ids), WITH_CHECKSUMS, SEEK_MAGIC)
    target.write(struct.pack("<II", SKIPPABLE_IDS, len(listed)) + listed)
    target.write(struct.pack("<II", SKIPPABLE_TABLE, len(table)) + table)
    return len(ids), total


def read_file(source: pa.NativeFile, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """Yield (doc_id, ids before it in the file, ids as bytes) for the wanted documents, or for all.

    Frames of unwanted documents are neither read nor unpacked. A damaged frame raises ValueError.
    """
    size = source.size()
    count, flags, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
    if magic != SEEK_MAGIC or flags != WITH_CHECKSUMS:
        raise ValueError("no seek table at the end of the file")
    table_at = size - 9 - count * _ENTRY.itemsize
    table = np.frombuffer(source.read_at(count * _ENTRY.itemsize, table_at), _ENTRY)
    ids = np.frombuffer(source.read_at(8 * count, table_at - 8 - 8 * count), "<i8")
    ends = np.cumsum(table["packed"].astype(np.int64))
    begins = ends - table["packed"]
    before = (np.cumsum(table["size"].astype(np.int64)) - table["size"]) // 4
    chosen = np.arange(count) if wanted is None else np.flatnonzero(np.isin(ids, list(wanted)))
    unpacker = zstandard.ZstdDecompressor()
    k = 0
    while k < len(chosen):
        last = k  # neighbouring frames are fetched together
        while last + 1 < len(chosen) and chosen[last + 1] == chosen[last] + 1 and ends[chosen[last + 1]] - begins[chosen[k]] <= READ_BYTES:
            last += 1
        start = int(begins[chosen[k]])
        data = memoryview(source.read_at(int(ends[chosen[last]]) - start, start))
        for i in chosen[k:last + 1].tolist():
            ids_of = unpacker.decompress(data[int(begins[i]) - start:int(ends[i]) - start], max_output_size=int(table["size"][i]))
            if xxhash.xxh64_intdigest(ids_of) & 0xFFFFFFFF != table["checksum"][i]:
                raise ValueError(f"damaged frame of document {ids[i]}")
            yield int(ids[i]), int(before[i]), ids_of
        k = last + 1


class WordEncoder:
    """Encodes with the tokenizers library, asking it once for each distinct word.

    Only for tokenizers that lower-case, split at white space and drop it, and split between letters or
    digits and other signs. Texts are cut at ASCII blanks, and between an ASCII letter or digit and the marks
    of ``_MARKS``; what stands between two cuts encodes alone as it does in the text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words = RememberedWords(self.encode_words, REMEMBERED_WORDS)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has."""
        texts = [w.decode("utf-8", "replace") for w in words]
        plain = np.fromiter(map(str.isalpha, texts), bool, len(texts))
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        sizes = np.empty(len(texts), np.int64)
        # Words of letters only end in one id that closes a word, so a line of them is faster than a list.
        chosen = [texts[i] for i in order[:plain.sum()]]
        lines = [" ".join(chosen[i:i + LINE_WORDS]) for i in range(0, len(chosen), LINE_WORDS)]
        ids = [i for line in lines for i in self.tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids]
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(chosen):  # the tokenizer takes some letter apart
            order, chosen, ids, ends = np.arange(len(texts)), [], [], np.empty(0, np.int64)
        found = self.tokenizer.encode([texts[i] for i in order[len(chosen):]], is_pretokenized=True, add_special_tokens=False)
        sizes[order] = np.append(np.diff(ends, prepend=0), np.bincount(np.array(found.word_ids, np.int64), minlength=len(texts) - len(chosen)))
        starts = np.empty(len(texts), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.array(ids + found.ids, np.uint32)[range_positions(starts, sizes)], sizes

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The ids of each text that lies from one offset to the next, as little-endian 32-bit integers."""
        if b"<|" not in data.tobytes():  # special tokens are told by their case
            data = LOWER[data]
        kind = _KIND[data]
        before = np.append(np.uint8(0), kind[:-1])
        before[offsets[:-1][np.diff(offsets) > 0]] = 0
        begins = (kind > 0) & ((before == 0) | (kind + before == _PLAIN + _MARK))
        stops = np.append(begins[1:] | (kind[1:] == 0), True)[:len(kind)]
        starts = np.flatnonzero(begins)
        ids, counts = self.words.find(data, starts, np.flatnonzero((kind > 0) & stops) + 1)
        heads = 4 * np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)]
        raw = ids.astype("<u4").tobytes()
        return [raw[a:b] for a, b in zip(heads[:-1].tolist(), heads[1:].tolist())]


_encoders: dict[int, WordEncoder] = {}


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode all documents in ascending order of doc_id and write them as token files.

    Every document ends with ``end_id``; a null text has only that. Null ids come first and are
    stored as the lowest long; repeated ids follow each other. Without a ``folder`` the files go to a
    new one in the cluster's shared location. Returns one row per file: part, path, n_docs, n_ids. A
    task that runs again writes a new file, and only files listed here count.
    """
    target = folder or run_folder(docs.sparkSession, "token-files")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoders.setdefault(hash(shared.value), _encoders.get(hash(shared.value)) or WordEncoder(shared.value))
        end = np.array([end_id], "<u4").tobytes()

        def documents(first: pa.RecordBatch):
            for batch in itertools.chain([first], batches):
                yield from encoded(batch)

        def encoded(batch: pa.RecordBatch):
            for a, b, data, offsets in text_slices(batch.column(1)):
                yield from zip(batch.column(0).slice(a, b - a).to_pylist(), (ids + end for ids in coder.encode(data, offsets)))

        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        system, root = file_system(target)
        system.create_dir(root, recursive=True)
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            n_docs, n_ids = write_file(out, documents(first))
        yield pa.record_batch({"part": pa.array([part]), "path": pa.array([f"{target}/{name}"]),
                               "n_docs": pa.array([n_docs]), "n_ids": pa.array([n_ids])})

    ordered = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long"), "token-file-list")


def read_token_files(files: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """(doc_id, start, tokens) from the listed files: all documents, or the wanted ids only.

    start counts the ids of all documents before this one over all files; tokens holds the ids as
    little-endian unsigned 32-bit integers.
    """
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.withColumn("before", F.coalesce(before, F.lit(0)))
    chosen = None if wanted is None else set(wanted)

    def read(batch: pa.RecordBatch):
        for path, offset in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            system, name = file_system(path)
            rows: list[tuple[int, int, bytes]] = []
            with system.open_input_file(name) as source:
                for doc_id, start, ids in read_file(source, chosen):
                    rows.append((doc_id, offset + start, ids))
                    if len(rows) == 2000:
                        yield _rows(rows)
                        rows = []
            yield _rows(rows)

    return map_columns(placed.repartition(files.count() or 1, "part"), read, ["path", "before"], "doc_id long, start long, tokens binary")


def _rows(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary())],
                           names=["doc_id", "start", "tokens"])
