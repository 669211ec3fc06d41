"""Byte-level BPE encoding and decoding of whole texts.

Words that a task has not seen yet are encoded together: their symbols lie in one flat array, and
each merge round finds the rank of adjacent pairs by binary search over the sorted pair keys, then
merges every word's lowest-ranked pair at once. Encoded words are remembered up to a fixed number.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from carbonbook.llm.flat import list_array, map_columns, text_slices

#: The byte-level split rule: English contractions, then letters, digits or other signs with an
#: optional leading blank, then white space, of which the last blank goes with the next word.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A blank next to other white space, or at the end of a text, belongs to a longer run.
BLANKS_MEET = regex.compile(r" \s|\s | $")
REMEMBERED_WORDS = 300_000
_NONE = np.int64(2**62)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the other 68 for the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class BytePairCoder:
    """Encodes and decodes with the vocabulary of a byte-level tokenizer file (JSON)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], _NONE)
        self.ranks = np.append(np.arange(len(keys))[order], _NONE)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([self.width, *(i + 1 for i in self.special.values())])
        pieces = [b""] * size
        for token, i in vocab.items():
            pieces[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self.pieces = pa.array(pieces, pa.large_binary())
        self.split = regex.compile(SPLIT)
        names = sorted(self.special, key=len, reverse=True)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.known = self.special_words()

    def special_words(self) -> dict[str, bytes]:
        return {token: np.array([i], "<i4").tobytes() for token, i in self.special.items()}

    def pair_ranks(self, symbols: np.ndarray, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge ranks of the pairs that begin at the positions ``at``."""
        key = symbols[at] * self.width + symbols[at + 1]
        found = np.searchsorted(self.keys, key)
        return np.where((self.keys[found] == key) & (words[at] == words[at + 1]), self.ranks[found], _NONE)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.first[np.frombuffer(b"".join(raw), np.uint8)]
        owner = np.repeat(np.arange(len(raw)), sizes)
        done_owner, done_symbols = [], []
        ranks = np.full(len(symbols), _NONE)
        ranks[:-1] = self.pair_ranks(symbols, owner, np.arange(max(0, len(symbols) - 1)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(symbols))))
            ended = lowest == _NONE
            if ended.any():
                done_owner.append(owner[ended])
                done_symbols.append(symbols[ended])
                symbols, owner, ranks, lowest = (x[~ended] for x in (symbols, owner, ranks, lowest))
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == lowest)
            # In a run such as "aaa" pairs overlap; the leftmost goes first, then every other one.
            run = np.append(True, np.diff(at) != 1)
            step = np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]
            at = at[step % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            place = np.cumsum(stay) - 1
            symbols, owner, ranks = symbols[stay], owner[stay], ranks[stay]
            changed = place[at]
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            ranks[changed[changed == len(symbols) - 1]] = _NONE
            changed = changed[changed < len(symbols) - 1]
            ranks[changed] = self.pair_ranks(symbols, owner, changed)
        owner = np.concatenate([*done_owner, np.empty(0, np.int64)])
        order = np.argsort(owner, kind="stable")
        ids = np.concatenate([*done_symbols, np.empty(0, np.int64)])[order].astype("<i4").tobytes()
        ends = (np.cumsum(np.bincount(owner, minlength=len(raw))) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def split_text(self, text: str) -> list[str]:
        """The words of a text; special tokens stand alone."""
        if self.at_special is None or not self.at_special.search(text):
            return self.split.findall(text)
        words = []
        for i, part in enumerate(self.at_special.split(text)):
            words += [part] if i % 2 else self.split.findall(part)
        return words

    def chunks(self, text: str) -> list[str]:
        """Pieces that encode alone as they do in the text, cheaply cut where possible.

        A blank between two visible characters always begins a word, so plain text is cut there.
        """
        if BLANKS_MEET.search(text) or any(token in text for token in self.special):
            return self.split_text(text)
        head, *rest = text.split(" ")
        return [head, *[" " + r for r in rest]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = self.special_words()
        cut = [self.chunks(t) for t in texts]
        new = set().union(*cut).difference(self.known)
        # Chunks hold no special tokens: those stand alone and are known.
        words = {chunk: self.split.findall(chunk) for chunk in new}
        unseen = list(set().union(*words.values()).difference(self.known))
        self.known.update(zip(unseen, self.encode_words(unseen)))
        self.known.update((chunk, b"".join(map(self.known.__getitem__, w))) for chunk, w in words.items() if len(w) != 1)
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in cut]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of id lists that lie in one array, each from one offset to the next."""
        pieces = self.pieces.take(pa.array(ids))
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[:len(ids) + 1][offsets]
        texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(ends), pieces.buffers()[2]])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:  # some text is not UTF-8
            raw = texts.view(pa.large_binary()).to_pylist()
            texts = pa.array([text.decode("utf-8", "replace") for text in raw], pa.large_string())
        return texts


def tokenizer_definition(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; without a path, ``name`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _PerProcess:
    """Builds a coder once in each worker process from a broadcast definition."""

    _built: dict[int, BytePairCoder] = {}

    def __init__(self, frame: DataFrame, definition: str):
        self.definition = frame.sparkSession.sparkContext.broadcast(definition)

    def coder(self) -> BytePairCoder:
        text = self.definition.value
        return self._built.setdefault(hash(text), self._built.get(hash(text)) or BytePairCoder(text))


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids array<int>) of every document.

    A null text is empty and has no ids. Special tokens written out in a text get their own id.
    Other columns are not read; repeated rows give repeated results.
    """
    shared = _PerProcess(docs, definition)

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        coder = shared.coder()
        for first, end, _, _ in text_slices(batch.column(1)):
            texts = batch.column(1).slice(first, end - first).to_pylist()
            ids = coder.encode([t or "" for t in texts])
            counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            values = np.frombuffer(b"".join(ids), "<i4")
            yield pa.record_batch([batch.column(0).slice(first, end - first), list_array(values, counts)],
                                  names=["doc_id", "ids"])

    return map_columns(docs, encode, ["doc_id", "text"], "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids, text) of every row of (doc_id, ids); null or empty ids give an empty text.

    Special tokens are written out. Bytes that are not UTF-8 become replacement characters.
    """
    shared = _PerProcess(encoded, definition)

    def decode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        coder, lists = shared.coder(), batch.column(1)
        offsets = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0), dtype=np.int64))
        texts = coder.decode(np.asarray(lists.flatten()), offsets)
        yield pa.record_batch([*batch.columns, texts.cast(pa.string())], names=["doc_id", "ids", "text"])

    return map_columns(encoded, decode, ["doc_id", "ids"], "doc_id long, ids array<int>, text string")
