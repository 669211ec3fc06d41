"""Sums of many indicators in one aggregation.

A row may count for many indicators. Its weights, an array with a place for each of them, tell for which; a null
weight means that it does not count. The sums of a group then stand side by side in one row, so a shuffle carries
the labels once for each group and not once for each indicator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WEIGHTS, COUNTED = "_cb_weights", "_cb_counted"
# Places in one of the numbers that note, bit by bit, which indicators a group's rows count in.
_BITS = 62


def weight_lookup(spark: SparkSession, weights: dict[tuple, dict], indicators: list, key_schema: str) -> DataFrame:
    """The weights of each key, a catalog-sized lookup. ``weights`` gives them by key and indicator."""
    rows = spark.createDataFrame([(*key, [row.get(i) for i in indicators]) for key, row in weights.items()],
                                 f"{key_schema}, {WEIGHTS} array<int>")
    return with_counted(rows, len(indicators))


def weights_of_ids(ids: str, n: int) -> Column:
    """Weights from a group's rows with indicator ids 1 to ``n`` in column ``ids``: how often each comes."""
    return F.expr(f"transform(sequence(1, {n}), i -> nullif(size(filter(`{ids}`, x -> x = i)), 0))")


def with_counted(lookup: DataFrame, n: int) -> DataFrame:
    """Add the bits of the indicators that have a weight."""
    words = [f"aggregate(filter(sequence({a}, {min(a + _BITS, n) - 1}), i -> {WEIGHTS}[i] is not null), 0L, (bits, i) -> bits | shiftleft(1L, i - {a}))"
             for a in range(0, n, _BITS)]
    return lookup.withColumn(COUNTED, F.expr(f"array({', '.join(words)})"))


def side_by_side(rows: DataFrame, keys: list[Column], value: str, n: int) -> DataFrame:
    """Per key, the ``n`` weighted sums of ``value``, and the bits of those in which any row counts."""
    return rows.groupBy(*keys).agg(*[F.expr(f"sum(`{value}` * {WEIGHTS}[{i}]) as _cb_sum{i}") for i in range(n)],
                                   *[F.expr(f"bit_or({COUNTED}[{w}]) as _cb_bits{w}") for w in range(-(-n // _BITS))])


def merged(sums: DataFrame, keys: list[Column], n: int) -> DataFrame:
    """Sums side by side brought together under coarser keys."""
    return sums.groupBy(*keys).agg(*[F.expr(f"sum(_cb_sum{i}) as _cb_sum{i}") for i in range(n)],
                                   *[F.expr(f"bit_or(_cb_bits{w}) as _cb_bits{w}") for w in range(-(-n // _BITS))])


def one_row_each(sums: DataFrame, keys: list[Column], indicators: list[dict], value: str) -> DataFrame:
    """A row for each key and indicator that any row counts in: keys, the indicator's columns and its sum."""
    n = len(indicators)
    each = ", ".join(f"struct(_cb_sum{i} as total, (shiftright(_cb_bits{i // _BITS}, {i % _BITS}) & 1) = 1 as counted)" for i in range(n))
    return (sums.select(*keys, F.expr(f"posexplode(array({each})) as (_cb_at, _cb_row)")).where("_cb_row.counted")
            .select(*keys, *[F.lit([names[k] for names in indicators])[F.col("_cb_at")].alias(k) for k in indicators[0]],
                    F.col("_cb_row.total").alias(value)))
