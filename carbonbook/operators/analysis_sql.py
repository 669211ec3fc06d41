"""SQL statements (DuckDB dialect) stating what the checks and summaries return.

Written for the six classifiers of ``star_sql`` and the default catalog.
"""

from __future__ import annotations

from carbonbook.operators.flat_sql import FLAT_CTES
from carbonbook.operators.star_sql import (
    ALL_CTES, CLASSIFIERS, DISTURBANCE_FLUXES_SQL, FLUX_CTES, POOL_INDICATORS_SQL, TOTAL_DISTURBED_AREAS_SQL,
)

C = ", ".join(CLASSIFIERS)
LABEL = f"{C}, unfccc_land_class, year, age_range"

_POOLS_CTE = "pool_ind AS (" + POOL_INDICATORS_SQL.split(ALL_CTES, 1)[1] + ")"
_WITH_POOLS = FLUX_CTES + ",\n" + _POOLS_CTE

STOCK_CHANGES_BY_ECO_ZONE_SQL = f"""{FLUX_CTES}
SELECT indicator, eco_zone, year, SUM(flux_tc) AS flux_tc FROM stock GROUP BY ALL"""

AGE_CLASS_DISTRIBUTION_SQL = f"""{FLUX_CTES},
r AS (SELECT year, age_range, SUM(area) AS area FROM ages GROUP BY ALL),
t AS (SELECT year, SUM(area) AS total FROM r GROUP BY year)
SELECT r.year, r.age_range, r.area, CASE WHEN t.total = 0 THEN NULL ELSE r.area / t.total END AS share
FROM r JOIN t USING (year)"""

POOL_INDICATOR_DENSITY_SQL = f"""{_WITH_POOLS},
area AS (SELECT year, SUM(area) AS area FROM ages GROUP BY year),
tot AS (SELECT indicator, year, SUM(pool_tc) AS pool_tc FROM pool_ind GROUP BY ALL)
SELECT t.indicator, t.year, t.pool_tc, CASE WHEN a.area = 0 THEN 0.0 ELSE t.pool_tc / a.area END AS pool_tc_per_ha
FROM tot t JOIN area a USING (year)"""

LANDSCAPE_SUMMARY_SQL = f"""{_WITH_POOLS},
area AS (SELECT year, SUM(area) AS area_ha FROM ages GROUP BY year),
eco AS (SELECT year, SUM(pool_tc) AS v FROM pool_ind WHERE indicator = 'Total Ecosystem' GROUP BY year),
sc AS (SELECT year,
              SUM(CASE WHEN indicator = 'NPP' THEN flux_tc END) AS npp,
              SUM(CASE WHEN indicator = 'NEP' THEN flux_tc END) AS nep,
              SUM(CASE WHEN indicator = 'NBP' THEN flux_tc END) AS nbp,
              SUM(CASE WHEN indicator = 'Total Emissions' THEN flux_tc END) AS em
       FROM stock GROUP BY year)
SELECT a.year, a.area_ha, COALESCE(e.v, 0.0) AS total_ecosystem_tc, COALESCE(s.npp, 0.0) AS npp_tc,
       COALESCE(s.nep, 0.0) AS nep_tc, COALESCE(s.nbp, 0.0) AS nbp_tc, COALESCE(s.em, 0.0) AS total_emissions_tc
FROM area a LEFT JOIN eco e USING (year) LEFT JOIN sc s USING (year)"""

CARBON_BALANCE_CHECK_SQL = f"""{_WITH_POOLS},
stock_y AS (SELECT year, SUM(pool_tc) AS v FROM pool_ind WHERE indicator = 'Total Ecosystem' GROUP BY year),
nbp AS (SELECT year, SUM(flux_tc) AS v FROM stock WHERE indicator = 'NBP' GROUP BY year)
SELECT s.year, s.v AS stock_tc, s.v - p.v AS stock_change_tc, COALESCE(n.v, 0.0) AS nbp_tc,
       (s.v - p.v) - COALESCE(n.v, 0.0) AS residual_tc
FROM stock_y s JOIN stock_y p ON p.year = s.year - 1 LEFT JOIN nbp n ON n.year = s.year"""

TOP_EMITTING_STRATA_SQL = f"""{FLUX_CTES},
em AS (SELECT * FROM stock WHERE indicator = 'Total Emissions'),
ranked AS (SELECT *, CAST(RANK() OVER (PARTITION BY year ORDER BY flux_tc DESC) AS INTEGER) AS rank FROM em)
SELECT year, rank, {C}, unfccc_land_class, age_range, flux_tc FROM ranked WHERE rank <= 10"""

STOCK_CHANGE_IDENTITIES_SQL = f"""{FLUX_CTES},
ids(identity, indicator, side, sign) AS (VALUES
    ('NEP = NPP - Rh', 'NEP', 'l', 1), ('NEP = NPP - Rh', 'NPP', 'r', 1), ('NEP = NPP - Rh', 'Rh', 'r', -1),
    ('NBP = NEP - Disturbance Losses', 'NBP', 'l', 1), ('NBP = NEP - Disturbance Losses', 'NEP', 'r', 1),
    ('NBP = NEP - Disturbance Losses', 'Disturbance Losses', 'r', -1),
    ('NBP = Delta Total Ecosystem', 'NBP', 'l', 1), ('NBP = Delta Total Ecosystem', 'Delta Total Ecosystem', 'r', 1),
    ('Delta Total Ecosystem = Delta Total Biomass + Delta Total DOM', 'Delta Total Ecosystem', 'l', 1),
    ('Delta Total Ecosystem = Delta Total Biomass + Delta Total DOM', 'Delta Total Biomass', 'r', 1),
    ('Delta Total Ecosystem = Delta Total Biomass + Delta Total DOM', 'Delta Total DOM', 'r', 1),
    ('Total Emissions = Total Biomass Emissions + Total DOM Emissions', 'Total Emissions', 'l', 1),
    ('Total Emissions = Total Biomass Emissions + Total DOM Emissions', 'Total Biomass Emissions', 'r', 1),
    ('Total Emissions = Total Biomass Emissions + Total DOM Emissions', 'Total DOM Emissions', 'r', 1),
    ('Total Emissions = Total CO2 Emissions + Total CO Emissions + Total CH4 Emissions', 'Total Emissions', 'l', 1),
    ('Total Emissions = Total CO2 Emissions + Total CO Emissions + Total CH4 Emissions', 'Total CO2 Emissions', 'r', 1),
    ('Total Emissions = Total CO2 Emissions + Total CO Emissions + Total CH4 Emissions', 'Total CO Emissions', 'r', 1),
    ('Total Emissions = Total CO2 Emissions + Total CO Emissions + Total CH4 Emissions', 'Total CH4 Emissions', 'r', 1),
    ('Total Harvest (Biomass + Snags) = Total Harvest (Biomass) + Total Harvest (Snags)', 'Total Harvest (Biomass + Snags)', 'l', 1),
    ('Total Harvest (Biomass + Snags) = Total Harvest (Biomass) + Total Harvest (Snags)', 'Total Harvest (Biomass)', 'r', 1),
    ('Total Harvest (Biomass + Snags) = Total Harvest (Biomass) + Total Harvest (Snags)', 'Total Harvest (Snags)', 'r', 1),
    ('Total Harvest (Biomass) = Softwood Harvest (Biomass) + Hardwood Harvest (Biomass)', 'Total Harvest (Biomass)', 'l', 1),
    ('Total Harvest (Biomass) = Softwood Harvest (Biomass) + Hardwood Harvest (Biomass)', 'Softwood Harvest (Biomass)', 'r', 1),
    ('Total Harvest (Biomass) = Softwood Harvest (Biomass) + Hardwood Harvest (Biomass)', 'Hardwood Harvest (Biomass)', 'r', 1)),
sides AS (
    SELECT i.identity, {', '.join('s.' + c for c in CLASSIFIERS)}, s.unfccc_land_class, s.year, s.age_range,
           SUM(CASE WHEN i.side = 'l' THEN s.flux_tc * i.sign ELSE 0 END) AS lhs,
           SUM(CASE WHEN i.side = 'r' THEN s.flux_tc * i.sign ELSE 0 END) AS rhs
    FROM stock s JOIN ids i ON i.indicator = s.indicator
    GROUP BY ALL
)
SELECT identity, {LABEL}, lhs, rhs FROM sides
WHERE abs(lhs - rhs) > 1e-9 * greatest(1.0, abs(lhs), abs(rhs))"""

_TOTAL_EVENTS = f"""
counted AS (
    SELECT e.id, cur.year, cur.land_class AS unfccc_land_class, prev.land_class AS unfccc_land_class_previous,
           t.disturbancetype AS disturbance_code, t.disturbancetypename AS disturbance_type, e.area
    FROM disturbancedimension e
    JOIN disturbancetypedimension t ON t.id = e.disturbancetypedimid
    JOIN L cur ON cur.locationdimid = e.locationdimid
    JOIN L prev ON prev.locationdimid = e.previouslocationdimid
)"""

DISTURBANCE_FLUX_COVERAGE_SQL = f"""{ALL_CTES},{_TOTAL_EVENTS},
has AS (SELECT DISTINCT disturbancedimid AS id FROM fluxes WHERE disturbancedimid IS NOT NULL)
SELECT c.year, c.disturbance_code, c.disturbance_type, COUNT(*) AS events, SUM(c.area) AS area,
       COUNT(h.id) AS events_with_flux, COALESCE(SUM(CASE WHEN h.id IS NOT NULL THEN c.area END), 0.0) AS area_with_flux
FROM counted c LEFT JOIN has h ON h.id = c.id
GROUP BY ALL"""

LAND_CLASS_TRANSITIONS_SQL = f"""{ALL_CTES},{_TOTAL_EVENTS}
SELECT year, unfccc_land_class_previous, unfccc_land_class, SUM(area) AS dist_area, COUNT(*) AS events
FROM counted GROUP BY ALL"""

DISTURBANCE_EMISSIONS_BY_TYPE_SQL = f"""{ALL_CTES}
SELECT L.year, t.disturbancetype AS disturbance_code, t.disturbancetypename AS disturbance_type,
       pd.poolname AS to_pool, SUM(f.fluxvalue) AS flux_tc
FROM fluxes f
JOIN disturbancedimension e ON e.id = f.disturbancedimid
JOIN disturbancetypedimension t ON t.id = e.disturbancetypedimid
JOIN pooldimension ps ON ps.id = f.poolsrcdimid
JOIN pooldimension pd ON pd.id = f.pooldstdimid
JOIN L ON L.locationdimid = f.locationdimid
JOIN L prev ON prev.locationdimid = e.previouslocationdimid
WHERE L.year > 0 AND pd.poolname IN ('CO2', 'CH4', 'CO')
GROUP BY ALL"""

STAR_INPUT_CHECK_SQL = f"""{ALL_CTES},
ids AS (SELECT locationdimid FROM L)
SELECT 'locationdimension' AS source_table, 'missing_label' AS reason,
       COUNT(*) FILTER (WHERE id NOT IN (SELECT locationdimid FROM ids)) AS count FROM locationdimension
UNION ALL SELECT 'fluxes', 'missing_location', COUNT(*) FILTER (WHERE locationdimid NOT IN (SELECT locationdimid FROM ids)) FROM fluxes
UNION ALL SELECT 'fluxes', 'missing_pool', COUNT(*) FILTER (WHERE poolsrcdimid NOT IN (SELECT id FROM pooldimension)
                                                         OR pooldstdimid NOT IN (SELECT id FROM pooldimension)) FROM fluxes
UNION ALL SELECT 'fluxes', 'missing_event', COUNT(*) FILTER (WHERE disturbancedimid IS NOT NULL
                                                          AND disturbancedimid NOT IN (SELECT id FROM disturbancedimension)) FROM fluxes
UNION ALL SELECT 'pools', 'missing_location', COUNT(*) FILTER (WHERE locationdimid NOT IN (SELECT locationdimid FROM ids)) FROM pools
UNION ALL SELECT 'pools', 'missing_pool', COUNT(*) FILTER (WHERE poolid NOT IN (SELECT id FROM pooldimension)) FROM pools
UNION ALL SELECT 'agearea', 'missing_location', COUNT(*) FILTER (WHERE locationdimid NOT IN (SELECT locationdimid FROM ids)) FROM agearea
UNION ALL SELECT 'agearea', 'missing_age_class', COUNT(*) FILTER (WHERE ageclassdimid NOT IN (SELECT id FROM ageclassdimension)) FROM agearea
UNION ALL SELECT 'disturbancedimension', 'missing_location', COUNT(*) FILTER (WHERE locationdimid NOT IN (SELECT locationdimid FROM ids)) FROM disturbancedimension
UNION ALL SELECT 'disturbancedimension', 'missing_previous_location',
          COUNT(*) FILTER (WHERE previouslocationdimid NOT IN (SELECT locationdimid FROM ids)) FROM disturbancedimension
UNION ALL SELECT 'disturbancedimension', 'missing_type',
          COUNT(*) FILTER (WHERE disturbancetypedimid NOT IN (SELECT id FROM disturbancetypedimension)) FROM disturbancedimension"""

POOL_FLOW_REACHABILITY_SQL = """WITH RECURSIVE
edges AS (
    SELECT poolsrcdimid AS src, pooldstdimid AS dst FROM fluxes
    WHERE poolsrcdimid IN (SELECT id FROM pooldimension) AND pooldstdimid IN (SELECT id FROM pooldimension)
    GROUP BY ALL HAVING SUM(fluxvalue) > 0
),
walk(pool_id, hops) AS (
    SELECT e.dst, 1 FROM edges e JOIN pooldimension p ON p.id = e.src WHERE p.poolname = 'Atmosphere'
    UNION
    SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.pool_id
    WHERE w.hops < (SELECT COUNT(*) FROM pooldimension)
)
SELECT w.pool_id, p.poolname AS pool_name, CAST(MIN(w.hops) AS INTEGER) AS hops
FROM walk w JOIN pooldimension p ON p.id = w.pool_id GROUP BY ALL"""

_STAR_AND_FLAT = FLUX_CTES + FLAT_CTES[len(ALL_CTES):]

STAR_FLAT_FLUX_RECONCILIATION_SQL = f"""{_STAR_AND_FLAT},
s AS (SELECT indicator, year, {C}, unfccc_land_class, age_range, SUM(flux_tc) AS v FROM flux_ind GROUP BY ALL),
f AS (SELECT indicator, year, {C}, unfccc_land_class, age_range, SUM(flux_tc) AS v FROM flat_flux GROUP BY ALL),
j AS (
    SELECT COALESCE(s.indicator, f.indicator) AS indicator, COALESCE(s.year, f.year) AS year,
           {', '.join(f'COALESCE(s.{c}, f.{c}) AS {c}' for c in CLASSIFIERS)},
           COALESCE(s.unfccc_land_class, f.unfccc_land_class) AS unfccc_land_class,
           COALESCE(s.age_range, f.age_range) AS age_range,
           COALESCE(s.v, 0.0) AS star_tc, COALESCE(f.v, 0.0) AS flat_tc
    FROM s FULL OUTER JOIN f
      ON s.indicator = f.indicator AND s.year = f.year AND s.unfccc_land_class = f.unfccc_land_class
     AND s.age_range = f.age_range AND {' AND '.join(f's.{c} IS NOT DISTINCT FROM f.{c}' for c in CLASSIFIERS)}
)
SELECT *, flat_tc - star_tc AS difference FROM j
WHERE abs(flat_tc - star_tc) > 1e-9 * greatest(abs(star_tc), abs(flat_tc))"""

POOL_STOCK_CHANGE_CHECK_SQL = f"""{_WITH_POOLS},
pairs(pool_indicator, member, stock_change) AS (VALUES
    ('Total Ecosystem', 'Total Ecosystem', 'Delta Total Ecosystem'), ('Total Biomass', 'Total Biomass', 'Delta Total Biomass'),
    ('Total DOM', 'Deadwood', 'Delta Total DOM'), ('Total DOM', 'Litter', 'Delta Total DOM'),
    ('Total DOM', 'Soil Carbon', 'Delta Total DOM')),
s AS (SELECT r.pool_indicator, r.stock_change, {C}, unfccc_land_class, year, SUM(pool_tc) AS v
      FROM pool_ind p JOIN pairs r ON r.member = p.indicator GROUP BY ALL),
f AS (SELECT indicator, {C}, unfccc_land_class, year, SUM(flux_tc) AS v FROM stock GROUP BY ALL)
SELECT s.pool_indicator, s.stock_change, {', '.join('s.' + c for c in CLASSIFIERS)}, s.unfccc_land_class, s.year,
       s.v AS stock_tc, s.v - b.v AS change_tc, COALESCE(f.v, 0.0) AS explained_tc, s.v - b.v - COALESCE(f.v, 0.0) AS residual_tc
FROM s JOIN s b ON b.pool_indicator = s.pool_indicator AND b.year = s.year - 1 AND b.unfccc_land_class = s.unfccc_land_class
     AND {' AND '.join(f'b.{c} IS NOT DISTINCT FROM s.{c}' for c in CLASSIFIERS)}
LEFT JOIN f ON f.indicator = s.stock_change AND f.year = s.year AND f.unfccc_land_class = s.unfccc_land_class
     AND {' AND '.join(f'f.{c} IS NOT DISTINCT FROM s.{c}' for c in CLASSIFIERS)}"""

_TRANSITION = (f"{C}, {', '.join(c + '_previous' for c in CLASSIFIERS)}, unfccc_land_class, unfccc_land_class_previous, "
               "year, disturbance_code, disturbance_type")

DISTURBANCE_CARBON_BY_POOL_COLLECTION_SQL = f"""{ALL_CTES},
d AS ({DISTURBANCE_FLUXES_SQL.split(ALL_CTES, 1)[1]}),
c AS (SELECT DISTINCT pool_collection, pool_name FROM cat_pool_collections)
SELECT {_TRANSITION}, c.pool_collection, SUM(out_tc) AS out_tc, SUM(in_tc) AS in_tc, SUM(in_tc) - SUM(out_tc) AS net_tc
FROM (SELECT *, from_pool AS pool, flux_tc AS out_tc, 0.0::DOUBLE AS in_tc FROM d
      UNION ALL SELECT *, to_pool, 0.0::DOUBLE, flux_tc FROM d) x
JOIN c ON c.pool_name = x.pool GROUP BY ALL"""

DISTURBANCE_STOCK_EFFECT_SQL = f"""{ALL_CTES},
density AS (
    SELECT p.locationdimid, SUM(p.poolvalue) / NULLIF(ANY_VALUE(l.area), 0) AS v
    FROM pools p JOIN locationdimension l ON l.id = p.locationdimid
    WHERE p.poolid IN (SELECT pool_id FROM pool_members WHERE indicator = 'Total Ecosystem') GROUP BY ALL),
e AS (
    SELECT cur.year, t.disturbancetype AS disturbance_code, t.disturbancetypename AS disturbance_type, d.area,
           b.v AS before, a.v AS after, a.v IS NOT NULL AND b.v IS NOT NULL AS known
    FROM disturbancedimension d
    JOIN disturbancetypedimension t ON t.id = d.disturbancetypedimid
    JOIN L cur ON cur.locationdimid = d.locationdimid
    JOIN L prev ON prev.locationdimid = d.previouslocationdimid
    LEFT JOIN density a ON a.locationdimid = d.locationdimid
    LEFT JOIN density b ON b.locationdimid = d.previouslocationdimid
    WHERE cur.year > 0),
s AS (
    SELECT year, disturbance_code, disturbance_type, COUNT(*) AS events, COUNT(*) FILTER (WHERE NOT known) AS events_unknown,
           COALESCE(SUM(area) FILTER (WHERE known), 0.0) AS dist_area, COALESCE(SUM(area * before) FILTER (WHERE known), 0.0) AS before_tc,
           COALESCE(SUM(area * after) FILTER (WHERE known), 0.0) AS after_tc
    FROM e GROUP BY ALL)
SELECT *, (after_tc - before_tc) / NULLIF(dist_area, 0) AS change_tc_per_ha FROM s"""


GREENHOUSE_GAS_BALANCE_SQL = f"""{FLUX_CTES},
g AS (
    SELECT year, unfccc_land_class, COALESCE(SUM(flux_tc) FILTER (WHERE indicator = 'NPP'), 0) * 44 / 12 AS uptake_co2_t,
           COALESCE(SUM(flux_tc) FILTER (WHERE indicator = 'Total CO2 Emissions'), 0) * 44 / 12 AS co2_t,
           COALESCE(SUM(flux_tc) FILTER (WHERE indicator = 'Total CO Emissions'), 0) * 28 / 12 AS co_t,
           COALESCE(SUM(flux_tc) FILTER (WHERE indicator = 'Total CH4 Emissions'), 0) * 16 / 12 AS ch4_t
    FROM stock WHERE year > 0 AND indicator IN ('NPP', 'Total CO2 Emissions', 'Total CO Emissions', 'Total CH4 Emissions') GROUP BY ALL)
SELECT *, co2_t + co_t * 44 / 28 + ch4_t * 28 - uptake_co2_t AS net_co2e_t FROM g"""

ERROR_IMPACT_SQL = f"""{ALL_CTES},
place AS (
    SELECT L.year, d.id, d.area, COALESCE((SELECT SUM(poolvalue) FROM pools p WHERE p.locationdimid = d.id
               AND p.poolid IN (SELECT pool_id FROM pool_members WHERE indicator = 'Total Ecosystem')), 0) AS stock
    FROM L JOIN locationdimension d ON d.id = L.locationdimid WHERE L.year > 0),
whole AS (SELECT year, SUM(area) AS area, SUM(stock) AS stock FROM place GROUP BY ALL),
touched AS (SELECT DISTINCT k.locationdimid, e.module, e.error FROM locationerrordimension k JOIN errordimension e ON e.id = k.errordimid)
SELECT p.year, t.module, t.error, COUNT(*) AS locations, SUM(p.area) AS area, SUM(p.area) / NULLIF(ANY_VALUE(w.area), 0) AS area_share,
       SUM(p.stock) AS stock_tc, SUM(p.stock) / NULLIF(ANY_VALUE(w.stock), 0) AS stock_share
FROM touched t JOIN place p ON p.id = t.locationdimid JOIN whole w ON w.year = p.year GROUP BY ALL"""

CARBON_SOURCE_PERIODS_SQL = f"""{FLUX_CTES},
n AS (SELECT admin_unit, eco_zone, year, SUM(flux_tc) AS v FROM stock WHERE indicator = 'NBP' AND year > 0 GROUP BY ALL),
s AS (SELECT *, year - ROW_NUMBER() OVER (PARTITION BY admin_unit, eco_zone ORDER BY year) AS run FROM n WHERE v < 0)
SELECT admin_unit, eco_zone, MIN(year) AS first_year, MAX(year) AS last_year, COUNT(*) AS years, SUM(v) AS nbp_tc,
       MAX(year) = (SELECT MAX(year) FROM n) AS ongoing
FROM s GROUP BY admin_unit, eco_zone, run"""

DISTURBANCE_RETURN_INTERVALS_SQL = f"""{FLUX_CTES},
d AS (SELECT eco_zone, disturbance_code, disturbance_type, SUM(dist_area) AS dist_area
      FROM ({TOTAL_DISTURBED_AREAS_SQL}) WHERE year > 0 GROUP BY ALL),
z AS (SELECT eco_zone, SUM(area) AS area FROM ages WHERE year > 0 GROUP BY ALL)
SELECT d.*, COALESCE(z.area, 0) AS area_years, d.dist_area / NULLIF(z.area, 0) AS yearly_share,
       CASE WHEN z.area <> 0 THEN z.area / NULLIF(d.dist_area, 0) END AS return_interval_years
FROM d LEFT JOIN z ON z.eco_zone IS NOT DISTINCT FROM d.eco_zone"""
