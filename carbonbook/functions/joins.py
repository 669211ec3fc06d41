"""Join helpers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task instead of being shuffled.
BROADCAST_ROW_LIMIT = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows, else leave it to a shuffle join.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap whatever the input size.
    Use it for lookups derived from the catalog and a dimension table, whose size depends on
    the dimension's contents.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_optional(rows: DataFrame, lookup: DataFrame, keys: list[str], optional: str, spread_by: list[str]) -> DataFrame:
    """Left join on ``keys``, of which ``optional`` is null in many rows.

    Null keys match nothing but would all be shuffled to one task, so they are spread by a hash of the
    columns ``spread_by``. The lookup's side of that extra key is computed from its id, not a literal,
    or the optimizer would take it out of the shuffle key.
    """
    spread = F.when(F.col(optional).isNull(), F.xxhash64(*spread_by)).otherwise(F.lit(0))
    return (rows.withColumn("_cb_spread", spread)
            .join(lookup.withColumn("_cb_spread", F.pmod(F.col(optional).cast("long"), F.lit(1).cast("long"))),
                  [*keys, "_cb_spread"], "left").drop("_cb_spread"))


def catalog_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a lookup built from the catalog alone: its size is that of the catalog file."""
    return F.broadcast(df)


# Keys looked for when a table is checked for busy ones, and those the check keeps track of.
BUSY_KEYS, TRACKED_KEYS = 100, 10_000


def busy_keys(rows: DataFrame, key: str) -> dict[int, int]:
    """Keys that hold a large part of a shuffle partition's share of ``rows``, with the parts to cut them into.

    One pass over the key column finds the most frequent values with a sketch of fixed size. Parts are a
    quarter of an average partition.
    """
    top, total = rows.agg(F.expr(f"approx_top_k(`{key}`, {BUSY_KEYS}, {TRACKED_KEYS})"), F.count(F.lit(1))).first()
    part = max(1.0, total / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) / 4)
    return {item["item"]: math.ceil(item["count"] / part) for item in top or [] if item["item"] is not None and item["count"] > part}


def join_busy(rows: DataFrame, lookup: DataFrame, keys: list[str], busy_key: str, busy: dict[int, int], spread_by: list[str],
              how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a few values of ``busy_key`` are in very many rows.

    Rows of a busy value are spread over its parts by a hash of the columns ``spread_by``, and the lookup's
    row is repeated for each part, so no task gets all of them. Other values are joined as usual.
    """
    if not busy:
        return rows.join(lookup, keys, how)
    known = F.create_map(*[F.lit(v) for pair in busy.items() for v in pair])
    parts = F.coalesce(F.try_element_at(known, F.col(busy_key)), F.lit(1))
    spread = rows.withColumn("_cb_part", F.pmod(F.xxhash64(*spread_by), parts).cast("int"))
    repeated = lookup.withColumn("_cb_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return spread.join(repeated, [*keys, "_cb_part"], how).drop("_cb_part")
