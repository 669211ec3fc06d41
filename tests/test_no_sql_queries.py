"""Queries without a SQL statement, checked against brute-force versions in plain Python."""

from __future__ import annotations

import math

import pyarrow.parquet as pq

from carbonbook.operators import star as st
from carbonbook.plans import jobs


def test_classifier_text_variants_brute_force(spark, odd):
    got = {(r.classifier, r.normalised): (list(r.spellings), r.sets)
           for r in jobs.classifier_text_variants(spark, odd).collect()}
    table = pq.read_table(f"{odd}/classifiersetdimension.parquet").to_pylist()
    classifiers = [c for c in table[0] if c.lower() not in ("id", "jobid")]
    want = {}
    for c in classifiers:
        groups: dict[str, list[str]] = {}
        for row in table:
            v = row[c]
            if v is not None:
                groups.setdefault(v.strip().lower(), []).append(v)
        for norm, values in groups.items():
            if len(set(values)) >= 2:
                want[(c, norm)] = (sorted(set(values)), len(values))
    assert got == want


def test_stratum_nbp_quantiles_within_rank_bounds(spark, sf001):
    star, catalog = jobs.load(spark, sf001)
    changes = jobs.star_stock_changes(spark, star, catalog).where("indicator = 'NBP'").collect()
    ages = st.age_indicators(star).where("area > 0").collect()
    keys = [*star.classifiers, "unfccc_land_class", "year", "age_range"]
    area = {tuple(r[k] for k in keys): r.area for r in ages}
    values: dict[int, list[float]] = {}
    for r in changes:
        k = tuple(r[c] for c in keys)
        if k in area:
            values.setdefault(r.year, []).append(r.flux_tc / area[k])
    got = {r.year: r for r in jobs.stratum_nbp_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for year, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[year].strata == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vs[lo - 1] <= got[year][col] <= vs[hi - 1]


def test_star_and_flat_pools_agree(spark, sf001):
    assert jobs.star_flat_pool_reconciliation(spark, sf001).count() == 0
