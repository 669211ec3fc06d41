"""SQL statements (DuckDB dialect) stating what the flat tables and flat reports return.

The flat tables are built from the star tables as the flat builders do, then the flat reports
are stated over them, for the six classifiers of ``star_sql`` and the default catalog.
"""

from __future__ import annotations

from carbonbook.operators.star_sql import ALL_CTES, CLASSIFIERS

C = ", ".join(CLASSIFIERS)
C_PREV = ", ".join(f"{c}_previous" for c in CLASSIFIERS)
D = f"year, {C}, unfccc_land_class, {C_PREV}, unfccc_land_class_previous, disturbance_type, disturbance_code"


def _cols(prefix: str) -> str:
    return ", ".join(f"{prefix}{c}" for c in CLASSIFIERS)


def _prev(prefix: str) -> str:
    return ", ".join(f"{prefix}{c} AS {c}_previous" for c in CLASSIFIERS)


FLAT_CTES = ALL_CTES + f""",
raw_ages AS (
    SELECT L.year, {_cols('L.')}, L.land_class AS unfccc_land_class, L.age_range, g.area
    FROM agearea g JOIN L ON L.locationdimid = g.locationdimid
    WHERE g.ageclassdimid IN (SELECT id FROM ageclassdimension)
),
raw_pools AS (
    SELECT L.year, {_cols('L.')}, L.land_class AS unfccc_land_class, L.age_range, pd.poolname AS pool,
           p.poolvalue AS pool_tc
    FROM pools p JOIN pooldimension pd ON pd.id = p.poolid JOIN L ON L.locationdimid = p.locationdimid
),
raw_fluxes AS (
    SELECT L.year, {_cols('L.')}, L.land_class AS unfccc_land_class, {_prev('pv.')},
           pv.land_class AS unfccc_land_class_previous,
           CASE WHEN e.id IS NOT NULL THEN t.disturbancetypename
                WHEN f.disturbancedimid IS NULL AND f.moduleinfodimid = 1 THEN '' END AS disturbance_type,
           t.disturbancetype AS disturbance_code, L.age_range, pv.age_range AS age_range_previous,
           ps.poolname AS from_pool, pd.poolname AS to_pool, f.fluxvalue AS flux_tc
    FROM fluxes f
    JOIN L ON L.locationdimid = f.locationdimid
    JOIN pooldimension ps ON ps.id = f.poolsrcdimid
    JOIN pooldimension pd ON pd.id = f.pooldstdimid
    LEFT JOIN disturbancedimension e ON e.id = f.disturbancedimid
    LEFT JOIN L pv ON pv.locationdimid = e.previouslocationdimid
    LEFT JOIN disturbancetypedimension t ON t.id = e.disturbancetypedimid
),
raw_disturbances AS (
    SELECT cur.year, {_cols('cur.')}, cur.land_class AS unfccc_land_class, {_prev('pv.')},
           pv.land_class AS unfccc_land_class_previous, t.disturbancetypename AS disturbance_type,
           t.disturbancetype AS disturbance_code, cur.age_range, pv.age_range AS age_range_previous, e.area
    FROM disturbancedimension e
    JOIN disturbancetypedimension t ON t.id = e.disturbancetypedimid
    JOIN L cur ON cur.locationdimid = e.locationdimid
    JOIN L pv ON pv.locationdimid = e.previouslocationdimid
),
spinup AS (
    SELECT CAST(COALESCE(MIN(year) - 1, 0) AS INTEGER) AS spinup_year FROM raw_ages WHERE year > 0
),
flat_routes AS (
    SELECT f.indicator,
           CASE lower(f.source) WHEN 'disturbance' THEN 'Disturbance' WHEN 'annual process' THEN 'Annual Process'
                ELSE 'Combined' END AS cause,
           s.pool_name AS from_pool, d.pool_name AS to_pool
    FROM cat_fluxes f
    JOIN (SELECT DISTINCT pool_collection, pool_name FROM cat_pool_collections) s
      ON lower(s.pool_collection) = lower(f.src_collection)
    JOIN (SELECT DISTINCT pool_collection, pool_name FROM cat_pool_collections) d
      ON lower(d.pool_collection) = lower(f.dst_collection)
),
flat_flux AS (
    SELECT r.indicator, x.year, {_cols('x.')}, x.unfccc_land_class, x.age_range, x.disturbance_type,
           x.disturbance_code, SUM(x.flux_tc) AS flux_tc
    FROM raw_fluxes x JOIN flat_routes r ON r.from_pool = x.from_pool AND r.to_pool = x.to_pool
    WHERE r.cause = 'Combined'
       OR (r.cause = 'Disturbance' AND COALESCE(x.disturbance_type, '') <> '')
       OR (r.cause = 'Annual Process' AND COALESCE(x.disturbance_type, '') = '')
    GROUP BY ALL
),
flat_agg AS (
    SELECT m.flux_collection AS indicator, f.year, {_cols('f.')}, f.unfccc_land_class, f.age_range,
           SUM(f.flux_tc) AS flux_tc
    FROM flat_flux f JOIN (SELECT DISTINCT flux_collection, member FROM cat_flux_collections) m
      ON m.member = f.indicator
    GROUP BY ALL
),
flat_terms AS (
    SELECT s.indicator, s.flux_collection,
           arg_min(CASE s.list_key WHEN '+' THEN 1 ELSE -1 END, s.list_position) AS sign
    FROM cat_stock_changes s JOIN coll_ids i ON i.flux_collection = s.flux_collection
    WHERE s.list_key IN ('+', '-')
    GROUP BY s.indicator, s.flux_collection
),
flat_stock AS (
    SELECT t.indicator, a.year, {_cols('a.')}, a.unfccc_land_class, a.age_range,
           SUM(a.flux_tc * t.sign) AS flux_tc
    FROM flat_agg a JOIN flat_terms t ON t.flux_collection = a.indicator
    GROUP BY ALL
),
flat_pool AS (
    SELECT g.indicator, CASE WHEN g.year <= 0 THEN (SELECT spinup_year FROM spinup) ELSE g.year END AS year,
           {_cols('g.')}, g.unfccc_land_class, g.age_range, g.pool_tc
    FROM (
        SELECT i.indicator, p.year, {_cols('p.')}, p.unfccc_land_class, p.age_range, SUM(p.pool_tc) AS pool_tc
        FROM raw_pools p
        JOIN cat_pool_indicators i ON TRUE
        JOIN (SELECT DISTINCT pool_collection, pool_name FROM cat_pool_collections) c
          ON lower(c.pool_collection) = lower(i.collection) AND c.pool_name = p.pool
        GROUP BY ALL
    ) g
),
dist_sums AS (
    SELECT {D}, age_range, age_range_previous, SUM(flux_tc) AS dist_carbon
    FROM raw_fluxes WHERE COALESCE(disturbance_type, '') <> ''
    GROUP BY ALL
)"""

FLAT_RAW_AGES_SQL = f"{FLAT_CTES}\nSELECT * FROM raw_ages"
FLAT_RAW_POOLS_SQL = f"{FLAT_CTES}\nSELECT * FROM raw_pools"
FLAT_RAW_FLUXES_SQL = f"{FLAT_CTES}\nSELECT * FROM raw_fluxes"
FLAT_RAW_DISTURBANCES_SQL = f"{FLAT_CTES}\nSELECT * FROM raw_disturbances"
SPINUP_YEAR_SQL = f"{FLAT_CTES}\nSELECT * FROM spinup"
FLAT_FLUX_INDICATORS_SQL = f"{FLAT_CTES}\nSELECT * FROM flat_flux"
FLAT_FLUX_AGGREGATES_SQL = f"{FLAT_CTES}\nSELECT * FROM flat_agg"
FLAT_STOCK_CHANGES_SQL = f"{FLAT_CTES}\nSELECT * FROM flat_stock"
FLAT_POOL_INDICATORS_SQL = f"{FLAT_CTES}\nSELECT * FROM flat_pool"
FLAT_AGE_INDICATORS_SQL = f"""{FLAT_CTES}
SELECT CASE WHEN year <= 0 THEN (SELECT spinup_year FROM spinup) ELSE year END AS year,
       {C}, unfccc_land_class, age_range, area
FROM raw_ages"""
FLAT_DISTURBANCE_FLUXES_SQL = f"""{FLAT_CTES}
SELECT {D}, from_pool, to_pool, flux_tc, age_range_previous AS pre_dist_age_range, age_range AS post_dist_age_range
FROM raw_fluxes WHERE COALESCE(disturbance_type, '') <> ''"""
FLAT_DISTURBANCE_INDICATORS_SQL = f"""{FLAT_CTES}
SELECT {', '.join('e.' + c for c in D.split(', '))}, e.age_range_previous AS pre_dist_age_range,
       e.age_range AS post_dist_age_range, e.area AS dist_area, s.dist_carbon,
       CASE WHEN e.area = 0 THEN NULL ELSE s.dist_carbon / e.area END AS dist_carbon_per_ha
FROM raw_disturbances e JOIN dist_sums s
  ON {' AND '.join(f'e.{c} IS NOT DISTINCT FROM s.{c}' for c in D.split(', '))}
 AND e.age_range = s.age_range AND e.age_range_previous = s.age_range_previous"""
FLAT_TOTAL_DISTURBED_AREAS_SQL = f"""{FLAT_CTES}
SELECT {D}, SUM(area) AS dist_area FROM raw_disturbances GROUP BY ALL"""

FLAT_ERROR_INDICATORS_SQL = "SELECT * FROM raw_errors"
