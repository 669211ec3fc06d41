"""SQL statements (DuckDB dialect) stating what each star report and lookup returns.

They are written for star tables whose classifiers are admin_unit, eco_zone, species_group,
site_class, ownership and growth_curve, with the default catalog, and serve as an independent
statement of each report's rows for tests.
"""

from __future__ import annotations

from carbonbook.operators.catalog_sql import DEFAULT_CATALOG_CTES

CLASSIFIERS = ["admin_unit", "eco_zone", "species_group", "site_class", "ownership", "growth_curve"]


def _cols(prefix: str = "", suffix: str = "", alias_suffix: str | None = None) -> str:
    out = []
    for c in CLASSIFIERS:
        expr = f"{prefix}{c}"
        out.append(f"{expr} AS {c}{alias_suffix}" if alias_suffix is not None else expr)
    return ", ".join(out)


C = _cols()
C_PREV = ", ".join(f"{c}_previous" for c in CLASSIFIERS)

LOOKUP_CTES = DEFAULT_CATALOG_CTES + """,
membership AS (
    SELECT 1 AS pool_collection_id, 'Any' AS pool_collection, id AS pool_id, poolname AS pool_name
    FROM pooldimension
    UNION ALL
    SELECT DISTINCT CAST(c.position + 1 AS INTEGER), c.pool_collection, p.id, p.poolname
    FROM cat_pool_collections c JOIN pooldimension p ON p.poolname = c.pool_name
),
routes AS (
    SELECT CAST(f.position AS INTEGER) AS flux_indicator_id, f.indicator,
           CASE lower(f.source) WHEN 'any' THEN 'Combined' WHEN 'combined' THEN 'Combined'
                WHEN 'disturbance' THEN 'Disturbance' WHEN 'annual process' THEN 'Annual Process' END AS cause,
           s.pool_id AS src_pool_id, d.pool_id AS dst_pool_id
    FROM cat_fluxes f
    JOIN membership s ON lower(s.pool_collection) = lower(f.src_collection)
    JOIN membership d ON lower(d.pool_collection) = lower(f.dst_collection)
),
coll_members AS (
    SELECT DISTINCT CAST(c.position AS INTEGER) AS flux_indicator_collection_id, c.flux_collection,
           CAST(f.position AS INTEGER) AS flux_indicator_id, f.indicator
    FROM cat_flux_collections c JOIN cat_fluxes f ON f.indicator = c.member
),
coll_ids AS (
    SELECT DISTINCT CAST(position AS INTEGER) AS flux_indicator_collection_id, flux_collection
    FROM cat_flux_collections
),
terms AS (
    SELECT DISTINCT s.indicator, s.flux_collection, i.flux_indicator_collection_id,
           CASE s.list_key WHEN '+' THEN 1 ELSE -1 END AS sign
    FROM cat_stock_changes s JOIN coll_ids i ON i.flux_collection = s.flux_collection
    WHERE s.list_key IN ('+', '-')
),
pool_members AS (
    SELECT CAST(i.position AS INTEGER) AS indicator_id, i.indicator, m.pool_collection, m.pool_id
    FROM cat_pool_indicators i JOIN membership m ON lower(m.pool_collection) = lower(i.collection)
)"""

LABEL_CTES = f"""
labelled AS (
    SELECT l.id AS locationdimid, {_cols('cs.')}, d.year, lc.name AS land_class,
           ac.startage, ac.endage, l.area
    FROM locationdimension l
    JOIN classifiersetdimension cs ON cs.id = l.classifiersetdimid
    JOIN datedimension d ON d.id = l.datedimid
    JOIN landclassdimension lc ON lc.id = l.landclassdimid
    JOIN ageclassdimension ac ON ac.id = l.ageclassdimid
),
stand AS (
    SELECT {C}, year, land_class, startage AS age_class_start, endage AS age_class_end, SUM(area) AS area
    FROM labelled GROUP BY ALL
),
L AS (
    SELECT b.locationdimid, {_cols('b.')}, b.year, b.land_class,
           CASE WHEN b.startage = -1 THEN 'N/A'
                WHEN b.endage = -1 THEN CAST(b.startage AS VARCHAR) || '+'
                ELSE CAST(b.startage AS VARCHAR) || '-' || CAST(b.endage AS VARCHAR) END AS age_range,
           s.area
    FROM labelled b JOIN stand s
      ON {' AND '.join(f'b.{c} IS NOT DISTINCT FROM s.{c}' for c in CLASSIFIERS)}
     AND b.year = s.year AND b.land_class = s.land_class
     AND b.startage = s.age_class_start AND b.endage = s.age_class_end
)"""

ALL_CTES = "WITH " + LOOKUP_CTES + "," + LABEL_CTES

POOL_MEMBERSHIP_SQL = f"{ALL_CTES}\nSELECT * FROM membership"
FLUX_ROUTES_SQL = f"{ALL_CTES}\nSELECT * FROM routes"
FLUX_COLLECTION_MEMBERS_SQL = f"{ALL_CTES}\nSELECT * FROM coll_members"
STOCK_CHANGE_TERMS_SQL = f"{ALL_CTES}\nSELECT * FROM terms"
FLAT_STOCK_CHANGE_TERMS_SQL = f"""{ALL_CTES}
SELECT s.indicator, s.flux_collection,
       arg_min(CASE s.list_key WHEN '+' THEN 1 ELSE -1 END, s.list_position) AS sign
FROM cat_stock_changes s JOIN coll_ids i ON i.flux_collection = s.flux_collection
WHERE s.list_key IN ('+', '-')
GROUP BY s.indicator, s.flux_collection"""
POOL_INDICATOR_MEMBERS_SQL = f"{ALL_CTES}\nSELECT * FROM pool_members"

STAND_AREA_SQL = f"{ALL_CTES}\nSELECT * FROM stand"
LOCATION_CONTEXT_SQL = f"{ALL_CTES}\nSELECT * FROM L"

_FLUX_CTE = f"""
flux_ind AS (
    SELECT r.flux_indicator_id, {_cols('L.')}, L.land_class AS unfccc_land_class, r.indicator, L.year,
           t.disturbancetype AS disturbance_code, t.disturbancetypename AS disturbance_type, L.age_range,
           SUM(f.fluxvalue) AS flux_tc
    FROM fluxes f
    JOIN routes r ON r.src_pool_id = f.poolsrcdimid AND r.dst_pool_id = f.pooldstdimid
    JOIN L ON L.locationdimid = f.locationdimid
    LEFT JOIN disturbancedimension e ON e.id = f.disturbancedimid
    LEFT JOIN disturbancetypedimension t ON t.id = e.disturbancetypedimid
    WHERE r.cause = 'Combined'
       OR (r.cause = 'Annual Process' AND f.disturbancedimid IS NULL)
       OR (r.cause = 'Disturbance' AND f.disturbancedimid IS NOT NULL)
    GROUP BY ALL
    HAVING SUM(f.fluxvalue) > 0
),
flux_agg AS (
    SELECT m.flux_indicator_collection_id, m.flux_collection AS indicator, f.year, {_cols('f.')},
           f.unfccc_land_class, f.age_range, SUM(f.flux_tc) AS flux_tc
    FROM flux_ind f JOIN coll_members m ON m.flux_indicator_id = f.flux_indicator_id
    GROUP BY ALL
),
stock AS (
    SELECT t.indicator, {_cols('a.')}, a.unfccc_land_class, a.year, a.age_range,
           SUM(a.flux_tc * t.sign) AS flux_tc
    FROM flux_agg a JOIN terms t ON t.flux_indicator_collection_id = a.flux_indicator_collection_id
    GROUP BY ALL
),
ages AS (
    SELECT L.year, {_cols('L.')}, L.land_class AS unfccc_land_class, L.age_range, SUM(g.area) AS area
    FROM agearea g JOIN L ON L.locationdimid = g.locationdimid
    WHERE L.year > 0 AND g.ageclassdimid IN (SELECT id FROM ageclassdimension)
    GROUP BY ALL
)"""

FLUX_CTES = ALL_CTES + "," + _FLUX_CTE

FLUX_INDICATORS_SQL = f"{FLUX_CTES}\nSELECT * FROM flux_ind"
FLUX_INDICATORS_ROUNDED_SQL = f"""{FLUX_CTES}
SELECT * EXCLUDE (flux_tc), CAST(round(CAST(flux_tc AS DECIMAL(38, 10)), 6) AS DOUBLE) AS flux_tc FROM flux_ind"""
FLUX_AGGREGATES_SQL = f"{FLUX_CTES}\nSELECT * FROM flux_agg"
STOCK_CHANGES_SQL = f"{FLUX_CTES}\nSELECT * FROM stock"
AGE_INDICATORS_SQL = f"{FLUX_CTES}\nSELECT * FROM ages"

POOL_INDICATORS_SQL = f"""{ALL_CTES}
SELECT m.indicator_id, {_cols('L.')}, L.land_class AS unfccc_land_class, m.indicator, L.year, L.age_range,
       SUM(p.poolvalue) AS pool_tc
FROM pools p
JOIN pool_members m ON m.pool_id = p.poolid
JOIN L ON L.locationdimid = p.locationdimid
WHERE L.year > 0
GROUP BY ALL"""


def _density(source: str) -> str:
    return f"""{FLUX_CTES},
area AS (SELECT year, SUM(area) AS area FROM ages GROUP BY year),
tot AS (SELECT indicator, year, SUM(flux_tc) AS total FROM {source} GROUP BY indicator, year)
SELECT t.indicator, a.year, COALESCE(t.total, 0.0) AS flux_tc,
       CASE WHEN t.total IS NULL OR a.area = 0 THEN 0.0 ELSE t.total / a.area END AS flux_tc_per_ha
FROM area a LEFT JOIN tot t ON t.year = a.year
ORDER BY t.indicator NULLS FIRST, a.year"""


FLUX_DENSITY_SQL = _density("flux_ind")
FLUX_AGGREGATE_DENSITY_SQL = _density("flux_agg")
STOCK_CHANGE_DENSITY_SQL = _density("stock")

NBP_PER_HECTARE_SQL = f"""{FLUX_CTES},
area AS (SELECT year, SUM(area) AS area FROM ages GROUP BY year),
nbp AS (SELECT year, SUM(flux_tc) AS total FROM stock WHERE indicator = 'NBP' GROUP BY year)
SELECT a.year, n.total AS flux_tc, CASE WHEN a.area = 0 THEN 0.0 ELSE n.total / a.area END AS flux_tc_per_ha
FROM area a JOIN nbp n ON n.year = a.year
ORDER BY a.year"""

_CUR_PREV = f"""
    JOIN L cur ON cur.locationdimid = {{cur_loc}}
    JOIN L prev ON prev.locationdimid = e.previouslocationdimid"""

_T_SELECT = (f"{_cols('cur.')}, {', '.join(f'prev.{c} AS {c}_previous' for c in CLASSIFIERS)}, "
             "cur.land_class AS unfccc_land_class, prev.land_class AS unfccc_land_class_previous, cur.year, "
             "t.disturbancetype AS disturbance_code, t.disturbancetypename AS disturbance_type")

DISTURBANCE_INDICATORS_SQL = f"""{ALL_CTES},
sums AS (
    SELECT locationdimid, moduleinfodimid, disturbancedimid, SUM(fluxvalue) AS carbon
    FROM fluxes WHERE disturbancedimid IS NOT NULL GROUP BY ALL
)
SELECT {_T_SELECT}, prev.age_range AS pre_dist_age_range, cur.age_range AS post_dist_age_range,
       SUM(e.area) AS dist_area, SUM(s.carbon) AS dist_carbon,
       CASE WHEN SUM(e.area) = 0 THEN NULL ELSE SUM(s.carbon) / SUM(e.area) END AS dist_carbon_per_ha
FROM sums s
JOIN disturbancedimension e ON e.id = s.disturbancedimid
JOIN disturbancetypedimension t ON t.id = e.disturbancetypedimid
{_CUR_PREV.format(cur_loc='s.locationdimid')}
WHERE cur.year > 0
GROUP BY ALL"""

TOTAL_DISTURBED_AREAS_SQL = f"""{ALL_CTES}
SELECT {_T_SELECT}, SUM(e.area) AS dist_area
FROM disturbancedimension e
JOIN disturbancetypedimension t ON t.id = e.disturbancetypedimid
{_CUR_PREV.format(cur_loc='e.locationdimid')}
GROUP BY ALL"""

DISTURBANCE_FLUXES_SQL = f"""{ALL_CTES}
SELECT {_T_SELECT}, prev.age_range AS pre_dist_age_range, cur.age_range AS post_dist_age_range,
       ps.poolname AS from_pool, pd.poolname AS to_pool, SUM(f.fluxvalue) AS flux_tc
FROM fluxes f
JOIN disturbancedimension e ON e.id = f.disturbancedimid
JOIN disturbancetypedimension t ON t.id = e.disturbancetypedimid
JOIN pooldimension ps ON ps.id = f.poolsrcdimid
JOIN pooldimension pd ON pd.id = f.pooldstdimid
{_CUR_PREV.format(cur_loc='f.locationdimid')}
WHERE cur.year > 0
GROUP BY ALL"""

_LABELS = ", ".join(f"L.{c}" for c in CLASSIFIERS)
ERROR_INDICATORS_SQL = f"""{ALL_CTES}
SELECT L.year, {_LABELS}, e.module, e.error, SUM(L.area) AS area
FROM errordimension e
LEFT JOIN locationerrordimension k ON k.errordimid = e.id
LEFT JOIN L ON L.locationdimid = k.locationdimid
GROUP BY ALL"""
