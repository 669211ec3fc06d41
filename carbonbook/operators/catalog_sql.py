"""The catalog as SQL ``VALUES`` tables, for SQL statements of the reports.

The tables hold the catalog exactly as written (repeats and unknown names included); resolving
names, removing repeats and choosing signs is left to the SQL that reads them.
"""

from __future__ import annotations

from carbonbook.sources.catalog import Catalog, default_catalog


def _lit(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, int):
        return str(v)
    return "'" + str(v).replace("'", "''") + "'"


def _values(name: str, cols: list[str], rows: list[tuple]) -> str:
    if not rows:
        nulls = ", ".join("NULL" for _ in cols)
        return f"{name}({', '.join(cols)}) AS (SELECT {nulls} WHERE FALSE)"
    body = ",\n    ".join("(" + ", ".join(_lit(v) for v in r) + ")" for r in rows)
    return f"{name}({', '.join(cols)}) AS (VALUES\n    {body})"


def catalog_ctes(catalog: Catalog) -> str:
    """Five CTEs: cat_pool_collections, cat_fluxes, cat_flux_collections, cat_stock_changes and
    cat_pool_indicators, each with the entry's catalog position."""
    pools = [(i + 1, name, pool) for i, (name, members) in enumerate(catalog.pool_collections) for pool in members]
    fluxes = [(i + 1, f.name, f.source, f.src, f.dst) for i, f in enumerate(catalog.fluxes)]
    colls = [(i + 1, name, m) for i, (name, members) in enumerate(catalog.flux_collections) for m in members]
    changes = [(name, j + 1, key, m)
               for name, terms in catalog.stock_changes
               for j, (key, members) in enumerate(terms) for m in members]
    pinds = [(i + 1, name, coll) for i, (name, coll) in enumerate(catalog.pool_indicators)]
    return ",\n".join([
        _values("cat_pool_collections", ["position", "pool_collection", "pool_name"], pools),
        _values("cat_fluxes", ["position", "indicator", "source", "src_collection", "dst_collection"], fluxes),
        _values("cat_flux_collections", ["position", "flux_collection", "member"], colls),
        _values("cat_stock_changes", ["indicator", "list_position", "list_key", "flux_collection"], changes),
        _values("cat_pool_indicators", ["position", "indicator", "collection"], pinds),
    ])


DEFAULT_CATALOG_CTES = catalog_ctes(default_catalog())
