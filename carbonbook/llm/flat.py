"""Whole texts of an Arrow batch as flat UTF-8 byte arrays, cut into words and hashed with numpy.

Every operator that reads text by the word or byte works on slices of about a million bytes, so a
task's memory depends on the slice and its longest text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def byte_class(ranges: list[tuple[int, int]]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: White space is the ASCII blank and the control characters from tab to carriage return.
NOT_BLANK = ~byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Letters and digits; every byte of a character beyond ASCII counts as a letter.
ALPHANUMERIC = byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
#: Lower-cases A to Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of consecutive rows with about ``size`` bytes, of strings or binaries.

    ``offsets`` has one entry more than there are rows and starts at 0. A null text is empty.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(len(texts), max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that stay within a text.

    Returns the runs' starts and ends, and for each text the index of its first run (one entry more
    than there are texts).
    """
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    filled = np.diff(offsets) > 0
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class RangeHash:
    """64-bit polynomial hashes of any ranges of a sequence, each in constant time.

    The base is odd, so it has an inverse modulo 2**64 and equal content has equal hashes wherever
    it stands. ``mix`` spreads the weaker low bits before hashes are ordered or bucketed.
    """

    _letters = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        cls, n = RangeHash, len(values)
        if len(cls._powers) <= n:
            room = max(2 * SLICE_BYTES, n + 1)
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                table = np.full(room, base, np.uint64)
                table[0] = 1
                setattr(cls, name, np.cumprod(table))
        weights = cls._letters[values] if values.dtype == np.uint8 else values
        self._prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(weights * cls._powers[:n], out=self._prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._prefix[ends] - self._prefix[starts]) * RangeHash._inverses[starts]

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` values."""
        n = max(0, len(self._prefix) - length)
        return (self._prefix[length:] - self._prefix[:n]) * RangeHash._inverses[:n]


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """The hash of every row of a byte matrix, taken column by column, so it needs only one number for each row."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = hashes * np.uint64(_BASE) + RangeHash._letters[column]
    return hashes


def mix(hashes: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that makes every bit depend on every other."""
    h = hashes ^ (hashes >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags of the positions that lie in at least one of the ranges."""
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(steps[:length]) > 0


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """An Arrow list column with ``counts`` values in each row."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values) if isinstance(values, np.ndarray) else values)


def map_columns(frame, function, columns: list[str], schema: str):
    """Apply ``function`` (a record batch to a record batch) to the named columns of a DataFrame."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)

    return frame.select(*columns).mapInArrow(run, schema)
