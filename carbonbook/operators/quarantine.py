"""Rows that no star report can use, and the first reason for each.

A fact row counts in a report only through its location's label, so a fact without one is unusable. Rows with
other dangling references stay where some report still counts them: a flux of an unknown event, for instance,
is in the flux indicators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carbonbook.functions.joins import busy_keys, join_busy
from carbonbook.operators.star import location_labels
from carbonbook.sources.sinks import ReportSink
from carbonbook.sources.star import StarTables

KEPT = "kept"


@dataclass(frozen=True)
class Rule:
    """Rows whose ``column`` names no row of ``known`` are unusable for ``reason``."""

    reason: str
    column: str
    known: str


LABELS = "location labels"
RULES = {
    "locationdimension": [Rule("missing_label", "id", LABELS)],
    "fluxes": [Rule("missing_location", "locationdimid", LABELS)],
    "pools": [Rule("missing_location", "locationdimid", LABELS), Rule("missing_pool", "poolid", "pooldimension")],
    "agearea": [Rule("missing_location", "locationdimid", LABELS), Rule("missing_age_class", "ageclassdimid", "ageclassdimension")],
    "disturbancedimension": [Rule("missing_type", "disturbancetypedimid", "disturbancetypedimension")],
}
AMOUNTS = {"locationdimension": "area", "fluxes": "fluxvalue", "pools": "poolvalue", "agearea": "area", "disturbancedimension": "area"}


def with_reason(star: StarTables, name: str) -> DataFrame:
    """Table ``name`` with a last column ``reason``: the first rule that a row breaks, or null for a usable row."""
    rows = star.tables[name]
    columns, broken = rows.columns, []
    for i, rule in enumerate(RULES[name]):
        shared = rule.known == "pooldimension"
        part = [] if shared else star.part
        known = location_labels(star).withColumnRenamed("locationdimid", "id") if rule.known == LABELS else star.tables[rule.known]
        known = known.select(*part, F.col("id").alias(rule.column), F.lit(True).alias(f"_cb_found{i}")).distinct()
        busy = busy_keys(rows, rule.column) if rule.known == LABELS and rule.column != "id" else {}
        rows = join_busy(rows, known, [*part, rule.column], rule.column, busy, columns, "left")
        broken.append(F.when(F.col(f"_cb_found{i}").isNull(), rule.reason))
    return rows.select(*columns, F.coalesce(*broken).alias("reason"))


def quarantine(star: StarTables, sink: ReportSink) -> DataFrame:
    """Write ``<table>_clean`` and ``<table>_quarantine`` for the five tables with unusable rows.

    Every row goes to exactly one of them; the second also has the reason. All star reports are the same from
    the clean tables. Returns (source_table, reason, rows, total) for each reason, and ``kept`` for the clean rows;
    total sums area, fluxvalue or poolvalue. The figures are taken while the tables are written.
    """
    found = []
    for name, rules in RULES.items():
        rows, amount = with_reason(star, name), F.col(AMOUNTS[name]).cast("double")
        kept, moved = Observation(f"{name} kept"), Observation(f"{name} moved")
        sums = [(F.count(F.when(F.col("reason") == r.reason, 1)).alias(f"{r.reason} rows"),
                 F.sum(F.when(F.col("reason") == r.reason, amount)).alias(f"{r.reason} total")) for r in rules]
        clean = rows.where("reason is null").drop("reason").observe(kept, F.count(F.lit(1)).alias("rows"), F.sum(amount).alias("total"))
        sink.write(f"{name}_clean", clean, read_back=False)
        sink.write(f"{name}_quarantine", rows.where("reason is not null").observe(moved, *[c for pair in sums for c in pair]), read_back=False)
        found += [(name, r.reason, moved.get[f"{r.reason} rows"], moved.get[f"{r.reason} total"] or 0.0) for r in rules]
        found.append((name, KEPT, kept.get["rows"], kept.get["total"] or 0.0))
    return sink.spark.createDataFrame(found, "source_table string, reason string, rows bigint, total double")


def clean_tables(star: StarTables, sink: ReportSink) -> StarTables:
    """The run with the clean tables that ``quarantine`` wrote."""
    return star.with_tables(**{name: sink.read(f"{name}_clean") for name in RULES})
