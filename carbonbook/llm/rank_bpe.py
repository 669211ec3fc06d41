"""Byte-level BPE encoding by a file of merge ranks, and decoding.

Word boundaries are found without a regular expression. Every character gets a symbol for its class and
for what follows it. A symbol is a transition function of a small automaton that knows whether the next
character begins a word. Such functions are associative under composition, so numpy scans a million
characters in about a thousand steps. Each distinct word is then merged once and remembered.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carbonbook.llm.flat import list_array, map_columns, text_slices
from carbonbook.llm.remembered import RememberedWords, range_positions

# Character classes, in the order of the first symbols below.
_LETTER, _NUMBER, _OTHER, _BLANK = range(4)
#: The characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Symbols beyond the classes: an apostrophe before one or two letters that make a contraction, and
#: white space before another character: a plain blank joins the next word, any other stands alone.
_SHORT, _LONG, _JOINS, _ALONE = range(4, 8)
_SYMBOLS = 8
#: States: what the last character belongs to. After FREE the next character begins a word.
_FREE, _LETTERS, _NUMBERS, _OTHERS, _BLANKS, _JOINED, _ONE_LEFT, _TWO_LEFT = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a character with this symbol begins a word after ``state``."""
    if symbol == _LETTER and state in (_ONE_LEFT, _TWO_LEFT):
        return (_FREE if state == _ONE_LEFT else _ONE_LEFT), False
    if symbol in (_SHORT, _LONG) and state not in (_OTHERS, _JOINED):
        return (_ONE_LEFT if symbol == _SHORT else _TWO_LEFT), True
    if symbol in (_JOINS, _ALONE):
        return (_JOINED if symbol == _JOINS else _FREE), True
    to = {_LETTER: _LETTERS, _NUMBER: _NUMBERS, _BLANK: _BLANKS}.get(symbol, _OTHERS)
    return to, state not in (to, _JOINED)


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number every function that composing symbols can give.

    Returns the number of each symbol (those after ``_SYMBOLS`` begin a text), the table of compositions,
    what each function makes of each state, and where a symbol begins a word.
    """
    moves = [tuple(_step(state, s)[0] for state in range(8)) for s in range(_SYMBOLS)]
    moves += [(move[_FREE],) * 8 for move in moves]
    known = dict.fromkeys(moves)
    todo = list(known)
    while todo:
        first = todo.pop()
        for then in moves:
            both = tuple(then[state] for state in first)
            if both not in known:
                known[both] = None
                todo.append(both)
    number = {move: i for i, move in enumerate(known)}
    composed = np.array([[number[tuple(b[state] for state in a)] for b in known] for a in known], np.uint16)
    begins = np.array([[_step(state, s)[1] for s in range(_SYMBOLS)] for state in range(8)])
    return np.array([number[m] for m in moves], np.uint16), composed, np.array(list(known), np.uint8), begins


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    initial = "".join(unicodedata.category(chr(i))[0] for i in range(0x110000))
    letters = np.frombuffer(initial.encode(), np.uint8)
    table = np.select([letters == ord("L"), letters == ord("N")], [_LETTER, _NUMBER], _OTHER).astype(np.uint8)
    table[WHITE_SPACE] = _BLANK
    return table


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 bytes and the position of each."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at].astype(np.int32)
    points = lead.copy()
    padded = np.append(data, np.zeros(3, np.uint8))
    for size, low, high, mask in ((2, 0xC0, 0xE0, 0x1F), (3, 0xE0, 0xF0, 0x0F), (4, 0xF0, 0x100, 0x07)):
        wide = np.flatnonzero((lead >= low) & (lead < high))
        value = lead[wide] & mask
        for k in range(1, size):
            value = value << 6 | (padded[at[wide] + k] & 0x3F)
        points[wide] = value
    return np.minimum(points, 0x10FFFF), at


def _scan(codes: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """The composition of every function with all before it, in blocks that are scanned side by side."""
    if len(codes) < 64:
        out = codes.copy()
        for i in range(1, len(out)):
            out[i] = composed[out[i - 1], out[i]]
        return out
    width = int(len(codes) ** 0.5)
    blocks = -(-len(codes) // width)
    table = np.ascontiguousarray(np.pad(codes, (0, width * blocks - len(codes)), "edge").reshape(blocks, width).T)
    for i in range(1, width):
        table[i] = composed[table[i - 1], table[i]]
    before = _scan(table[-1], composed)[:-1]
    table[:, 1:] = composed[before, table[:, 1:]]
    return table.T.reshape(-1)[:len(codes)]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The positions at which words begin in UTF-8 texts that lie from one offset to the next."""
    if not len(data):
        return np.empty(0, np.int64)
    symbol_numbers, composed, states, begins = _automaton()
    points, at = code_points(data)
    symbols = _classes()[points]
    first = np.zeros(len(at), bool)
    first[np.searchsorted(at, offsets[:-1][np.diff(offsets) > 0])] = True
    last = np.append(first[1:], True)
    follows = np.append(symbols[1:], _BLANK)
    before_other = (symbols == _BLANK) & (follows != _BLANK) & ~last
    quotes = np.flatnonzero((points == ord("'")) & ~last)
    next1 = points[quotes + 1]
    after = np.minimum(quotes + 2, len(points) - 1)
    next2 = np.where(last[quotes + 1], 0, points[after])
    short = np.isin(next1, [ord(c) for c in "stmd"])
    long = np.isin(next1 * 0x110000 + next2.astype(np.int64), [ord(a) * 0x110000 + ord(b) for a, b in ("re", "ve", "ll")])
    symbols[before_other] = np.where(points[before_other] == 0x20, _JOINS, _ALONE)
    symbols[quotes[short]] = _SHORT
    symbols[quotes[long]] = _LONG
    reached = states[_scan(symbol_numbers[symbols + _SYMBOLS * first], composed), _FREE]
    previous = np.append(np.uint8(_FREE), reached[:-1])
    previous[first] = _FREE
    return at[begins[previous, symbols]]


class RankCoder:
    """Encodes and decodes with the ranks of a rank file (base64 token and rank on each line)."""

    def __init__(self, definition: str):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, definition.splitlines())}
        pieces = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            pieces[rank] = token
        self.pieces = pa.array(pieces, pa.large_binary())
        self.sizes = np.array(list(map(len, pieces)), np.int64)
        self.words = RememberedWords(self.merge_all)

    def merge(self, word: bytes) -> list[int]:
        """Join the neighbouring pieces of the lowest rank, the leftmost first, while any pair has a rank."""
        ranks, n = self.ranks, len(word)
        if word in ranks:
            return [ranks[word]]
        end, before = list(range(1, n + 2)), list(range(-1, n))
        queue = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, a, c = heapq.heappop(queue)
            b = end[a]
            if b >= c or end[b] != c:  # one of the pieces has been merged since
                continue
            end[a], end[b], before[c] = c, n + 1, a
            for left, right in ((before[a], c), (a, end[c] if c < n else n + 1)):
                if left >= 0 and right <= n and (rank := ranks.get(word[left:right])) is not None:
                    heapq.heappush(queue, (rank, left, right))
        found, i = [], 0
        while i < n:
            found.append(ranks[word[i:end[i]]])
            i = end[i]
        return found

    def merge_all(self, words: list[bytes]) -> tuple[list[int], list[int]]:
        found = list(map(self.merge, words))
        return [i for ids in found for i in ids], list(map(len, found))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode texts that lie from one offset to the next.

        Returns all ids, the byte at which each begins (and the end), and the index of each text's first id
        (and their number).
        """
        starts = word_starts(data, offsets)
        ids, _ = self.words.find(data, starts, np.append(starts[1:], len(data))[:len(starts)])
        bounds = np.append(0, np.cumsum(self.sizes[ids]))
        return ids, bounds, np.append(np.searchsorted(bounds[:-1], offsets[:-1]), len(ids))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return self.pieces.take(pa.array(ids)).buffers()[2].to_pybytes() if len(ids) else b""


_coders: dict[int, RankCoder] = {}


def _coder(definition: str) -> RankCoder:
    """Build a coder once in each worker process."""
    key = hash(definition)
    if key not in _coders:
        _coders[key] = RankCoder(definition)
    return _coders[key]


def rank_definition(path: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The text of a rank file; without a path, ``name`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="ascii") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, tokens, offsets) of every document.

    tokens holds the ids as little-endian unsigned 32-bit integers; offsets the byte of the text at which
    each id begins, and the text's length. A null or empty text has no ids. Special tokens written out in
    a text are ordinary text. Other columns are not read; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for first, end, data, offsets in text_slices(batch.column(1)):
            ids, bounds, heads = coder.encode(data, offsets)
            sizes = np.diff(heads)
            raw = ids.astype("<u4").tobytes()
            tokens = [raw[4 * a:4 * b] for a, b in zip(heads[:-1].tolist(), heads[1:].tolist())]
            kept = range_positions(heads[:-1], sizes + 1)
            places = (bounds[kept] - np.repeat(offsets[:-1], sizes + 1)).astype(np.int32)
            yield pa.record_batch([batch.column(0).slice(first, end - first), pa.array(tokens, pa.binary()),
                                   list_array(places, sizes + 1)], names=["doc_id", "tokens", "offsets"])

    return map_columns(docs, encode, ["doc_id", "text"], "doc_id long, tokens binary, offsets array<int>")


def decode_tokens(encoded: DataFrame, definition: str) -> DataFrame:
    """(doc_id, tokens, text) of every row of ``encode_texts``, with text in bytes; null tokens are none."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for first, end, data, _ in text_slices(batch.column(1)):
            rows = batch.slice(first, end - first)
            text = coder.decode(np.frombuffer(data.tobytes(), "<u4"))
            places = rows.column(2)
            ends = np.cumsum([places[i][-1].as_py() if places[i].is_valid else 0 for i in range(len(places))]).tolist()
            texts = [text[a:b] for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.record_batch([rows.column(0), rows.column(1), pa.array(texts, pa.binary())], names=["doc_id", "tokens", "text"])

    return map_columns(encoded, decode, ["doc_id", "tokens", "offsets"], "doc_id long, tokens binary, text binary")
