"""Reading an indicator catalog.

A catalog is a JSON object with five sections: ``pool_collections`` (name -> pool names),
``fluxes`` (name -> ``source``/``from``/``to``), ``flux_collections`` (name -> flux names),
``stock_changes`` (name -> ``+``/``-`` lists of flux collections) and ``pool_indicators``
(name -> pool collection). It is configuration, not data: a few hundred names at most, so it is
held on the driver and turned into small lookup DataFrames by ``carbonbook.operators.catalog``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from carbonbook.sources.default_catalog import default_catalog_dict

SECTIONS = ("pool_collections", "fluxes", "flux_collections", "stock_changes", "pool_indicators")

# The built-in pool collection holding every pool of the pool table.
ANY = "Any"

# Flux causes: which fluxes an indicator counts, by whether they come from a disturbance event.
ANNUAL_PROCESS = "Annual Process"
DISTURBANCE = "Disturbance"
COMBINED = "Combined"
CAUSES = (ANNUAL_PROCESS, DISTURBANCE, COMBINED, ANY)


@dataclass(frozen=True)
class FluxIndicator:
    name: str
    source: str
    src: str
    dst: str


@dataclass(frozen=True)
class Catalog:
    """An indicator catalog with every section in file order."""

    pool_collections: list[tuple[str, list[str]]] = field(default_factory=list)
    fluxes: list[FluxIndicator] = field(default_factory=list)
    flux_collections: list[tuple[str, list[str]]] = field(default_factory=list)
    stock_changes: list[tuple[str, list[tuple[str, list[str]]]]] = field(default_factory=list)
    pool_indicators: list[tuple[str, str]] = field(default_factory=list)

    @staticmethod
    def from_dict(obj: dict) -> "Catalog":
        def _names(v) -> list[str]:
            return [str(x) for x in (v or [])]

        return Catalog(
            pool_collections=[(str(k), _names(v)) for k, v in obj.get("pool_collections", {}).items()],
            fluxes=[FluxIndicator(str(k), str(v.get("source", COMBINED)), str(v["from"]), str(v["to"]))
                    for k, v in obj.get("fluxes", {}).items()],
            flux_collections=[(str(k), _names(v)) for k, v in obj.get("flux_collections", {}).items()],
            stock_changes=[(str(k), [(str(s), _names(m)) for s, m in (v or {}).items()])
                           for k, v in obj.get("stock_changes", {}).items()],
            pool_indicators=[(str(k), str(v)) for k, v in obj.get("pool_indicators", {}).items()],
        )

    def to_dict(self) -> dict:
        return {
            "pool_collections": {k: list(v) for k, v in self.pool_collections},
            "fluxes": {f.name: {"source": f.source, "from": f.src, "to": f.dst} for f in self.fluxes},
            "flux_collections": {k: list(v) for k, v in self.flux_collections},
            "stock_changes": {k: {s: list(m) for s, m in terms} for k, terms in self.stock_changes},
            "pool_indicators": {k: v for k, v in self.pool_indicators},
        }


def default_catalog() -> Catalog:
    """The standard catalog of pools, fluxes, collections, stock changes and pool indicators."""
    return Catalog.from_dict(default_catalog_dict())


def parse_catalog(text: str) -> Catalog:
    """Parse catalog JSON text, keeping the order of every section."""
    return Catalog.from_dict(json.loads(text))


def read_catalog(spark: SparkSession, path: str | None = None) -> Catalog:
    """Read a catalog file from any Spark-readable path, or return the default catalog.

    The file is read through Spark so that it may live on any file system the cluster can reach.
    """
    if path is None:
        return default_catalog()
    row = spark.read.text(path, wholetext=True).first()
    if row is None:
        raise ValueError(f"catalog file {path} is empty")
    return parse_catalog(row[0])
