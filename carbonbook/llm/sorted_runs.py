"""Reading a sorted partition as a stream of groups, without holding a whole group."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS, BATCH_CHARACTERS = 5_000, 16_000_000


def _changes(column: pa.Array) -> np.ndarray:
    """True where a value differs from the one before it; nulls equal each other."""
    now, before = column.slice(1), column.slice(0, len(column) - 1)
    differ = pc.fill_null(pc.not_equal(now, before), False)
    return np.asarray(pc.or_(differ, pc.xor(pc.is_null(now), pc.is_null(before))))


def runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield (key, batches) for each run of rows that agree in the first ``keys`` columns.

    The batches of a run must be read before the next run is asked for.
    """
    def pieces():
        for batch in batches:
            if batch.num_rows:
                changed = np.logical_or.reduce([_changes(batch.column(k)) for k in range(keys)])
                bounds = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
                for a, b in zip(bounds[:-1], bounds[1:]):
                    yield tuple(batch.column(k)[a].as_py() for k in range(keys)), batch.slice(a, b - a)

    for key, parts in itertools.groupby(pieces(), key=lambda piece: piece[0]):
        yield key, (part for _, part in parts)


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of a bounded number of rows and characters."""
    def batch(columns) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, field.type) for c, field in zip(columns, schema)], names=schema.names)

    ready, length = [], 0
    for row in rows:
        ready.append(row)
        length += sum(len(value) for value in row if isinstance(value, str))
        if len(ready) == BATCH_ROWS or length > BATCH_CHARACTERS:
            yield batch(zip(*ready))
            ready, length = [], 0
    if ready:
        yield batch(zip(*ready))


def map_stream(frame: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply a generator of rows to the record batches of each partition, in their order."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return frame.mapInArrow(lambda batches: _in_batches(rows(batches), arrow), schema)
