"""Column expressions shared by the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def age_range(start: Column, end: Column) -> Column:
    """Age-class label: ``N/A`` for start -1, ``<start>+`` for end -1, else ``<start>-<end>``."""
    return (F.when(start == -1, F.lit("N/A"))
            .when(end == -1, F.concat(start.cast("string"), F.lit("+")))
            .otherwise(F.concat(start.cast("string"), F.lit("-"), end.cast("string"))))


def q(name: str) -> Column:
    """A column by exact name, safe for names holding dots or spaces."""
    return F.col(f"`{name.replace('`', '``')}`")


def previous(name: str) -> str:
    return f"{name}_previous"


def null_safe_on(left: DataFrame, right: DataFrame, nullable: list[str], exact: list[str] = ()) -> Column:
    """Join condition: null-safe equality on ``nullable`` columns, plain equality on ``exact``."""
    conds = [left[f"`{c}`"].eqNullSafe(right[f"`{c}`"]) for c in nullable]
    conds += [left[f"`{c}`"] == right[f"`{c}`"] for c in exact]
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def maybe_round(c: Column, precision: int | None) -> Column:
    """Round half away from zero to ``precision`` places, or leave as is when ``None``."""
    return c if precision is None else F.round(c, precision)


def per_hectare(total: Column, area: Column) -> Column:
    """total / area, null when area is zero (division never raises)."""
    return F.try_divide(total, area)
