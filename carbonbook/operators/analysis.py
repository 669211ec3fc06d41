"""Checks and summaries over the reports: identities, balances, roll-ups, rankings and coverage.

These read report DataFrames (lazy plans or written tables) and add one or two aggregations;
none of them pulls report rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonbook.functions.joins import catalog_broadcast, join_optional
from carbonbook.functions.labels import null_safe_on, q
from carbonbook.functions.sums import side_by_side, weight_lookup
from carbonbook.session import ensure_checkpoint_dir
from carbonbook.sources.star import StarTables

# Accounting identities of the default catalog: (text, left-hand indicators, right-hand terms).
IDENTITIES = [
    ("NEP = NPP - Rh", ["NEP"], [("NPP", 1), ("Rh", -1)]),
    ("NBP = NEP - Disturbance Losses", ["NBP"], [("NEP", 1), ("Disturbance Losses", -1)]),
    ("NBP = Delta Total Ecosystem", ["NBP"], [("Delta Total Ecosystem", 1)]),
    ("Delta Total Ecosystem = Delta Total Biomass + Delta Total DOM", ["Delta Total Ecosystem"],
     [("Delta Total Biomass", 1), ("Delta Total DOM", 1)]),
    ("Total Emissions = Total Biomass Emissions + Total DOM Emissions", ["Total Emissions"],
     [("Total Biomass Emissions", 1), ("Total DOM Emissions", 1)]),
    ("Total Emissions = Total CO2 Emissions + Total CO Emissions + Total CH4 Emissions", ["Total Emissions"],
     [("Total CO2 Emissions", 1), ("Total CO Emissions", 1), ("Total CH4 Emissions", 1)]),
    ("Total Harvest (Biomass + Snags) = Total Harvest (Biomass) + Total Harvest (Snags)",
     ["Total Harvest (Biomass + Snags)"], [("Total Harvest (Biomass)", 1), ("Total Harvest (Snags)", 1)]),
    ("Total Harvest (Biomass) = Softwood Harvest (Biomass) + Hardwood Harvest (Biomass)",
     ["Total Harvest (Biomass)"], [("Softwood Harvest (Biomass)", 1), ("Hardwood Harvest (Biomass)", 1)]),
]


def _differs(a: Column, b: Column, rel: float = 1e-9) -> Column:
    return F.abs(a - b) > F.lit(rel) * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))


def stock_change_identities(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Labels where an accounting identity fails, a missing indicator reading as 0.

    The stock changes are pivoted once per label (one aggregation), then every identity is
    evaluated on that row; a label is tested for an identity when it has any of its indicators.
    """
    names = list(dict.fromkeys(n for _, lhs, rhs in IDENTITIES for n in lhs + [t for t, _ in rhs]))
    alias = {n: f"_v{i}" for i, n in enumerate(names)}
    wide = (changes.where(F.col("indicator").isin(*names))
            .groupBy(*[q(k) for k in keys])
            .agg(*[F.sum(F.when(F.col("indicator") == n, F.col("flux_tc"))).alias(alias[n]) for n in names]))

    def val(n: str) -> Column:
        return F.coalesce(F.col(alias[n]), F.lit(0.0))

    structs = []
    for text, lhs, rhs in IDENTITIES:
        involved = lhs + [t for t, _ in rhs]
        present = reduce(lambda a, b: a | b, [F.col(alias[n]).isNotNull() for n in involved])
        left = reduce(lambda a, b: a + b, [val(n) for n in lhs])
        right = reduce(lambda a, b: a + b, [val(n) * F.lit(float(s)) for n, s in rhs])
        structs.append(F.struct(F.lit(text).alias("identity"), present.alias("present"),
                                left.alias("lhs"), right.alias("rhs")))
    exploded = wide.select(*[q(k) for k in keys], F.explode(F.array(*structs)).alias("_i"))
    out = exploded.where(F.col("_i.present") & _differs(F.col("_i.lhs"), F.col("_i.rhs")))
    return out.select(F.col("_i.identity").alias("identity"), *[q(k) for k in keys],
                      F.col("_i.lhs").alias("lhs"), F.col("_i.rhs").alias("rhs"))


def yearly_total(df: DataFrame, indicator: str, value: str, name: str, part: list[str] = ()) -> DataFrame:
    return (df.where(F.col("indicator") == indicator).groupBy(*part, "year")
            .agg(F.sum(value).alias(name)))


def carbon_balance_check(pools: DataFrame, changes: DataFrame) -> DataFrame:
    """Year-on-year change of total ecosystem stock against that year's NBP, landscape-wide."""
    stock = yearly_total(pools, "Total Ecosystem", "pool_tc", "stock_tc")
    before = stock.select((F.col("year") + 1).alias("year"), F.col("stock_tc").alias("_prev"))
    nbp = yearly_total(changes, "NBP", "flux_tc", "_nbp")
    out = stock.join(before, "year").join(nbp, "year", "left")
    nbp_tc = F.coalesce(F.col("_nbp"), F.lit(0.0))
    change = F.col("stock_tc") - F.col("_prev")
    return out.select("year", "stock_tc", change.alias("stock_change_tc"), nbp_tc.alias("nbp_tc"),
                      (change - nbp_tc).alias("residual_tc"))


def pool_indicator_density(pools: DataFrame, ages: DataFrame) -> DataFrame:
    """Landscape stock per pool indicator and year, and per hectare of the year's area."""
    area = ages.groupBy("year").agg(F.sum("area").alias("_area"))
    tot = pools.groupBy("indicator", "year").agg(F.sum("pool_tc").alias("pool_tc"))
    per_ha = F.coalesce(F.try_divide(F.col("pool_tc"), F.col("_area")), F.lit(0.0))
    return tot.join(area, "year").select("indicator", "year", "pool_tc", per_ha.alias("pool_tc_per_ha"))


def landscape_summary(ages: DataFrame, pools: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per simulated year: area, total ecosystem stock and headline stock changes."""
    area = ages.groupBy("year").agg(F.sum("area").alias("area_ha"))
    stock = yearly_total(pools, "Total Ecosystem", "pool_tc", "total_ecosystem_tc")
    heads = {"NPP": "npp_tc", "NEP": "nep_tc", "NBP": "nbp_tc", "Total Emissions": "total_emissions_tc"}
    flux = (changes.where(F.col("indicator").isin(*heads)).groupBy("year")
            .agg(*[F.sum(F.when(F.col("indicator") == k, F.col("flux_tc"))).alias(v) for k, v in heads.items()]))
    out = area.join(stock, "year", "left").join(flux, "year", "left")
    zero = F.lit(0.0)
    return out.select("year", "area_ha", F.coalesce("total_ecosystem_tc", zero).alias("total_ecosystem_tc"),
                      *[F.coalesce(v, zero).alias(v) for v in heads.values()])


def age_class_distribution(ages: DataFrame) -> DataFrame:
    """Area per year and age range, with the range's share of the year's area.

    The window runs over the already aggregated (year, age range) rows, a few dozen per year.
    """
    rolled = ages.groupBy("year", "age_range").agg(F.sum("area").alias("area"))
    total = F.sum("area").over(Window.partitionBy("year"))
    return rolled.select("year", "age_range", "area", F.try_divide(F.col("area"), total).alias("share"))


def stock_changes_by_classifier(changes: DataFrame, classifier: str) -> DataFrame:
    """Stock changes rolled up to one classifier per indicator and year."""
    return (changes.groupBy("indicator", q(classifier), "year").agg(F.sum("flux_tc").alias("flux_tc")))


def top_per_group(df: DataFrame, group: list[str], label: list[str], value: str, k: int,
                  buckets: int = 64) -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly greater value) is at most ``k``.

    Exact and skew-proof in two steps: rows are first ranked within (group, hash bucket of the
    label), keeping local ranks <= k; every row of the true top k survives, and any survivor
    outside it still sees at least k greater survivors. The final ranking then runs over at
    most ``buckets`` x k rows (plus ties) per group instead of the whole group.
    """
    bucket = F.pmod(F.xxhash64(*[q(c) for c in label]), F.lit(buckets))
    local = Window.partitionBy(*[q(g) for g in group], "_cb_bucket").orderBy(F.col(value).desc())
    survivors = (df.withColumn("_cb_bucket", bucket).withColumn("_cb_rank", F.rank().over(local))
                 .where(F.col("_cb_rank") <= k).drop("_cb_rank", "_cb_bucket"))
    final = Window.partitionBy(*[q(g) for g in group]).orderBy(F.col(value).desc())
    return survivors.withColumn("rank", F.rank().over(final)).where(F.col("rank") <= k)


def top_emitting_strata(changes: DataFrame, classifiers: list[str], k: int = 10) -> DataFrame:
    """The k labels with the largest Total Emissions per year, ties at the cut all kept."""
    label = [*classifiers, "unfccc_land_class", "age_range"]
    em = changes.where(F.col("indicator") == "Total Emissions").select("year", *[q(c) for c in label], "flux_tc")
    ranked = top_per_group(em, ["year"], label, "flux_tc", k)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), *[q(c) for c in label], "flux_tc")


# Leading and trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def classifier_text_variants(classifiersetdimension: DataFrame, classifiers: list[str]) -> DataFrame:
    """Classifier values that differ only by case or surrounding white space.

    The classifier columns are unpivoted into (classifier, value) rows and grouped on the
    normalised value; the distinct spellings per value are few, so the set stays small.
    """
    if not classifiers:
        return classifiersetdimension.sparkSession.createDataFrame(
            [], "classifier string, normalised string, spellings array<string>, sets bigint")
    long = classifiersetdimension.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("classifier"), q(c).cast("string").alias("value"))
                            for c in classifiers])).alias("_c")).select("_c.classifier", "_c.value")
    norm = F.lower(F.regexp_replace(F.col("value"), _EDGE_SPACE, ""))
    grouped = (long.where(F.col("value").isNotNull()).withColumn("normalised", norm)
               .groupBy("classifier", "normalised")
               .agg(F.array_sort(F.collect_set("value")).alias("spellings"), F.count(F.lit(1)).alias("sets")))
    return grouped.where(F.size("spellings") >= 2)


def pool_flow_reachability(spark: SparkSession, pooldimension: DataFrame, fluxes: DataFrame,
                           start: str = "Atmosphere", max_hops: int | None = None) -> DataFrame:
    """Pools reachable from ``start`` along pool pairs with a positive total flux, by fewest hops.

    Breadth-first search as repeated joins of the frontier with the edge table. The edge table
    has at most one row per pool pair; every round checkpoints the reached set so lineage stays
    one round deep. The start pool appears only when it lies on a cycle.
    """
    pools = pooldimension.select(F.col("id").alias("pool_id"), F.col("poolname").alias("pool_name"))
    ids = pools.select("pool_id")
    edges = (fluxes.groupBy("poolsrcdimid", "pooldstdimid").agg(F.sum("fluxvalue").alias("_t"))
             .where(F.col("_t") > 0)
             .join(ids.withColumnRenamed("pool_id", "poolsrcdimid"), "poolsrcdimid", "left_semi")
             .join(ids.withColumnRenamed("pool_id", "pooldstdimid"), "pooldstdimid", "left_semi")
             .select(F.col("poolsrcdimid").alias("src"), F.col("pooldstdimid").alias("dst"))
             .checkpoint())
    frontier = pools.where(F.col("pool_name") == start).select(F.col("pool_id").alias("src"))
    reached = spark.createDataFrame([], "pool_id bigint, hops int")
    limit = max_hops if max_hops is not None else pools.count()
    hop = 0
    while hop < limit:
        hop += 1
        step = (frontier.join(edges, "src").select(F.col("dst").alias("pool_id")).distinct()
                .join(reached.select("pool_id"), "pool_id", "left_anti"))
        new = step.select("pool_id", F.lit(hop).alias("hops")).checkpoint()
        if new.isEmpty():
            break
        reached = reached.unionByName(new).checkpoint()
        frontier = new.select(F.col("pool_id").alias("src"))
    return reached.join(pools, "pool_id").select("pool_id", "pool_name", "hops")


def stratum_nbp_quantiles(changes: DataFrame, ages: DataFrame, classifiers: list[str],
                          accuracy: int = 10000) -> DataFrame:
    """Per year: number of labels with NBP and positive area, and deciles of NBP per hectare.

    ``percentile_approx`` merges per-partition sketches, so no year is sorted in one task; with
    the default accuracy the rank error is at most 1/10000 of the labels.
    """
    nbp = changes.where(F.col("indicator") == "NBP").select(
        *[q(c) for c in classifiers], "unfccc_land_class", "year", "age_range", "flux_tc")
    area = ages.where(F.col("area") > 0)
    cond = null_safe_on(nbp, area, classifiers, ["unfccc_land_class", "year", "age_range"])
    joined = nbp.join(area, cond).select(nbp["year"], (nbp["flux_tc"] / area["area"]).alias("v"))
    qs = F.percentile_approx("v", [0.1, 0.5, 0.9], accuracy)
    return (joined.groupBy("year").agg(F.count(F.lit(1)).alias("strata"), qs.alias("_q"))
            .select("year", "strata", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def reconcile(star: DataFrame, flat: DataFrame, keys: list[str], value: str, indicators: list[str],
              rel: float = 1e-9) -> DataFrame:
    """Match two totals per indicator and key (nulls equal); rows where they differ.

    A missing side counts as 0; the difference is flat - star. The rows of both sides are stacked and summed
    once, all indicators of a key in one row, so nothing is joined.
    """
    names, columns = list(dict.fromkeys(indicators)), [q(k) for k in keys]
    places = [(name, side) for side in (False, True) for name in names]
    lookup = weight_lookup(star.sparkSession, {place: {place: 1} for place in places}, places, "indicator string, _flat boolean")
    rows = reduce(DataFrame.unionByName, [frame.select("indicator", *columns, value, F.lit(side).alias("_flat"))
                                          for frame, side in ((star, False), (flat, True))])
    sums = side_by_side(rows.join(catalog_broadcast(lookup), ["indicator", "_flat"]), columns, value, len(places))
    pairs = ", ".join(f"struct(coalesce(_cb_sum{i}, 0D) as star_tc, coalesce(_cb_sum{i + len(names)}, 0D) as flat_tc)" for i in range(len(names)))
    s, f = F.col("_cb_row.star_tc"), F.col("_cb_row.flat_tc")
    differs = F.abs(f - s) > F.lit(rel) * F.greatest(F.abs(s), F.abs(f))
    return (sums.select(*columns, F.expr(f"posexplode(array({pairs})) as (_cb_at, _cb_row)")).where(differs)
            .select(F.lit(names)[F.col("_cb_at")].alias("indicator"), *columns, s.alias("star_tc"), f.alias("flat_tc"),
                    (f - s).alias("difference")))


def counted_events(star: StarTables) -> DataFrame:
    """Events as the disturbed-area report counts them: both locations labelled, type known.

    Columns: disturbancedimid, year, unfccc_land_class, unfccc_land_class_previous,
    disturbance_code, disturbance_type, dist_area.
    """
    from carbonbook.operators.star import _events, location_labels
    p = star.part
    labels = location_labels(star)
    cur = labels.select(*p, F.col("locationdimid").alias("_cb_event_loc"), "year", "unfccc_land_class")
    prev = labels.select(*p, F.col("locationdimid").alias("previouslocationdimid"),
                         F.col("unfccc_land_class").alias("unfccc_land_class_previous"))
    return (_events(star).join(cur, [*p, "_cb_event_loc"]).join(prev, [*p, "previouslocationdimid"])
            .select(*p, "disturbancedimid", "year", "unfccc_land_class", "unfccc_land_class_previous",
                    "disturbance_code", "disturbance_type", "dist_area"))


def disturbance_flux_coverage(star: StarTables) -> DataFrame:
    """Per year and type: events and area, in total and for events with at least one flux row.

    Event ids with fluxes are de-duplicated map-side before the shuffle, so an event with
    very many flux rows costs one row.
    """
    p = star.part
    with_flux = (star.fluxes.where(F.col("disturbancedimid").isNotNull())
                 .select(*p, "disturbancedimid").distinct().withColumn("_cb_has", F.lit(True)))
    ev = counted_events(star).join(with_flux, [*p, "disturbancedimid"], "left")
    has = F.coalesce(F.col("_cb_has"), F.lit(False))
    return (ev.groupBy(*p, "year", "disturbance_code", "disturbance_type")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("dist_area").alias("area"),
                 F.count(F.when(has, 1)).alias("events_with_flux"),
                 F.coalesce(F.sum(F.when(has, F.col("dist_area"))), F.lit(0.0)).alias("area_with_flux")))


def land_class_transitions(star: StarTables) -> DataFrame:
    """Area disturbed and number of events per year, previous land class and current land class."""
    return (counted_events(star)
            .groupBy(*star.part, "year", "unfccc_land_class_previous", "unfccc_land_class")
            .agg(F.sum("dist_area").alias("dist_area"), F.count(F.lit(1)).alias("events")))


GASES = ("CO2", "CH4", "CO")


def disturbance_emissions_by_type(dist_fluxes: DataFrame) -> DataFrame:
    """Disturbance carbon released to each gas per year and disturbance type."""
    return (dist_fluxes.where(F.col("to_pool").isin(*GASES))
            .groupBy("year", "disturbance_code", "disturbance_type", "to_pool")
            .agg(F.sum("flux_tc").alias("flux_tc")))


def star_input_check(star: StarTables) -> DataFrame:
    """Rows that reports silently drop, per table and reason (a row may count for several).

    Facts are counted per distinct reference first (map-side), so the checks join a few rows
    per location instead of every fact row.
    """
    from carbonbook.operators.star import location_labels
    p = star.part
    labelled = location_labels(star).select(*p, "locationdimid").withColumn("_in_l", F.lit(True))
    pool_ids = star.pooldimension.select(F.col("id").alias("_pid")).withColumn("_ok", F.lit(True))
    event_ids = star.disturbancedimension.select(*p, F.col("id").alias("disturbancedimid")).withColumn(
        "_ev", F.lit(True))
    types = star.disturbancetypedimension.select(*p, F.col("id").alias("disturbancetypedimid")).withColumn(
        "_ty", F.lit(True))
    classes = star.ageclassdimension.select(*p, F.col("id").alias("ageclassdimid")).withColumn("_ac", F.lit(True))

    def flag(col: str) -> Column:
        return F.coalesce(F.col(col), F.lit(False))

    def pool_ok(df: DataFrame, col: str, name: str) -> DataFrame:
        ref = pool_ids.withColumnRenamed("_pid", col).withColumnRenamed("_ok", name)
        return df.join(ref, col, "left")

    def counts(df: DataFrame, table: str, reasons: dict[str, Column]) -> DataFrame:
        agg = df.agg(*[F.sum(F.when(c, F.col("_n")).otherwise(0)).cast("bigint").alias(r)
                       for r, c in reasons.items()])
        return agg.select(F.explode(F.array(*[F.struct(F.lit(table).alias("source_table"), F.lit(r).alias("reason"),
                                                        F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("count"))
                                              for r in reasons])).alias("_r")).select("_r.*")

    loc = (star.locationdimension.select(*p, F.col("id").alias("locationdimid"))
           .join(labelled, [*p, "locationdimid"], "left").withColumn("_n", F.lit(1)))
    fl = (star.fluxes.groupBy(*p, "locationdimid", "poolsrcdimid", "pooldstdimid", "disturbancedimid")
          .agg(F.count(F.lit(1)).alias("_n"))
          .join(labelled, [*p, "locationdimid"], "left"))
    fl = pool_ok(pool_ok(fl, "poolsrcdimid", "_src_ok"), "pooldstdimid", "_dst_ok")
    fl = join_optional(fl, event_ids, [*p, "disturbancedimid"], "disturbancedimid",
                       ["locationdimid", "poolsrcdimid", "pooldstdimid"])
    po = (star.pools.groupBy(*p, "locationdimid", "poolid").agg(F.count(F.lit(1)).alias("_n"))
          .join(labelled, [*p, "locationdimid"], "left"))
    po = pool_ok(po, "poolid", "_pool_ok")
    ag = (star.agearea.groupBy(*p, "locationdimid", "ageclassdimid").agg(F.count(F.lit(1)).alias("_n"))
          .join(labelled, [*p, "locationdimid"], "left").join(classes, [*p, "ageclassdimid"], "left"))
    prev = labelled.select(*p, F.col("locationdimid").alias("previouslocationdimid"), F.col("_in_l").alias("_prev"))
    ev = (star.disturbancedimension.select(*p, "locationdimid", "previouslocationdimid", "disturbancetypedimid")
          .withColumn("_n", F.lit(1))
          .join(labelled, [*p, "locationdimid"], "left").join(prev, [*p, "previouslocationdimid"], "left")
          .join(types, [*p, "disturbancetypedimid"], "left"))
    parts = [
        counts(loc, "locationdimension", {"missing_label": ~flag("_in_l")}),
        counts(fl, "fluxes", {"missing_location": ~flag("_in_l"),
                              "missing_pool": ~(flag("_src_ok") & flag("_dst_ok")),
                              "missing_event": F.col("disturbancedimid").isNotNull() & ~flag("_ev")}),
        counts(po, "pools", {"missing_location": ~flag("_in_l"), "missing_pool": ~flag("_pool_ok")}),
        counts(ag, "agearea", {"missing_location": ~flag("_in_l"), "missing_age_class": ~flag("_ac")}),
        counts(ev, "disturbancedimension", {"missing_location": ~flag("_in_l"),
                                            "missing_previous_location": ~flag("_prev"),
                                            "missing_type": ~flag("_ty")}),
    ]
    return reduce(DataFrame.unionByName, parts)


# Each pool indicator (or sum of them) with the stock change that should explain how it moves.
EXPLAINED_STOCKS = {
    "Total Ecosystem": (["Total Ecosystem"], "Delta Total Ecosystem"),
    "Total Biomass": (["Total Biomass"], "Delta Total Biomass"),
    "Total DOM": (["Deadwood", "Litter", "Soil Carbon"], "Delta Total DOM"),
}


def pool_stock_change_check(pools: DataFrame, changes: DataFrame, classifiers: list[str]) -> DataFrame:
    """Year-on-year change of each stock per label, against the stock change that should explain it.

    Age ranges are merged, as land ages out of them. A label has a row for each year with a stock in
    that year and the one before. This year's stocks, last year's and the stock changes are stacked
    and summed once, so null classifiers match without a join.
    """
    def named(column: str, names: dict[str, str]) -> Column:
        return F.coalesce(*[F.when(F.col(column) == k, F.lit(v)) for k, v in names.items()])

    label = [*[q(c) for c in classifiers], "unfccc_land_class"]
    stock_names = {i: pair for pair, (indicators, _) in EXPLAINED_STOCKS.items() for i in indicators}
    change_names = {change: pair for pair, (_, change) in EXPLAINED_STOCKS.items()}
    nothing = F.lit(None).cast("double")
    now = pools.where(F.col("indicator").isin(*stock_names)).select(
        named("indicator", stock_names).alias("pool_indicator"), *label, "year", F.col("pool_tc").alias("_now"),
        nothing.alias("_before"), nothing.alias("_flux"))
    before = now.select("pool_indicator", *label, (F.col("year") + 1).alias("year"), nothing.alias("_now"),
                        F.col("_now").alias("_before"), nothing.alias("_flux"))
    flux = changes.where(F.col("indicator").isin(*change_names)).select(
        named("indicator", change_names).alias("pool_indicator"), *label, "year", nothing.alias("_now"),
        nothing.alias("_before"), F.col("flux_tc").alias("_flux"))
    rows = (now.unionByName(before).unionByName(flux).groupBy("pool_indicator", *label, "year")
            .agg(*[F.sum(c).alias(c) for c in ("_now", "_before", "_flux")])
            .where("_now is not null and _before is not null"))
    change, explained = F.col("_now") - F.col("_before"), F.coalesce("_flux", F.lit(0.0))
    return rows.select("pool_indicator", named("pool_indicator", {v: k for k, v in change_names.items()}).alias("stock_change"),
                       *label, "year", F.col("_now").alias("stock_tc"), change.alias("change_tc"),
                       explained.alias("explained_tc"), (change - explained).alias("residual_tc"))


def disturbance_carbon_by_collection(dist_fluxes: DataFrame, collections: DataFrame, keys: list[str]) -> DataFrame:
    """Carbon that disturbances took out of and put into each pool collection, per transition.

    ``collections`` lists (pool_collection, pool_name). A flux inside a collection counts on both
    sides and cancels in the net; collections overlap, so a flux may count for several.
    """
    sides = F.array(F.struct(F.col("from_pool").alias("pool_name"), F.col("flux_tc").alias("out"), F.lit(0.0).alias("in")),
                    F.struct(F.col("to_pool").alias("pool_name"), F.lit(0.0).alias("out"), F.col("flux_tc").alias("in")))
    by_pool = (dist_fluxes.select(*[q(k) for k in keys], F.explode(sides).alias("_s")).select(*[q(k) for k in keys], "_s.*")
               .groupBy(*[q(k) for k in keys], "pool_name").agg(F.sum("out").alias("out"), F.sum("in").alias("in")))
    return (by_pool.join(catalog_broadcast(collections.select("pool_collection", "pool_name")), "pool_name")
            .groupBy(*[q(k) for k in keys], "pool_collection").agg(F.sum("out").alias("out_tc"), F.sum("in").alias("in_tc"))
            .withColumn("net_tc", F.col("in_tc") - F.col("out_tc")))


def disturbance_stock_effect(star: StarTables, stock_pools: DataFrame) -> DataFrame:
    """Carbon stock of disturbed land before and after the event, per year and disturbance type.

    ``stock_pools`` lists the pools (poolid) that make up the stock. A location's density is its stock
    over its own area; events with an unknown density on either side are only counted.
    """
    from carbonbook.operators.star import _events, location_labels
    p = star.part
    areas = star.locationdimension.select(*p, F.col("id").alias("locationdimid"), F.col("area").cast("double").alias("_area"))
    density = (star.pools.join(catalog_broadcast(stock_pools), "poolid", "left_semi")
               .groupBy(*p, "locationdimid").agg(F.sum(F.col("poolvalue").cast("double")).alias("_stock"))
               .join(areas, [*p, "locationdimid"])
               .select(*p, "locationdimid", F.try_divide("_stock", "_area").alias("_density")))
    labels = location_labels(star).select(*p, "locationdimid", "year").join(density, [*p, "locationdimid"], "left")
    after = labels.where("year > 0").select(*p, F.col("locationdimid").alias("_cb_event_loc"), "year", F.col("_density").alias("_after"))
    before = labels.select(*p, F.col("locationdimid").alias("previouslocationdimid"), F.col("_density").alias("_before"))
    events = _events(star).join(after, [*p, "_cb_event_loc"]).join(before, [*p, "previouslocationdimid"])
    known = F.col("_after").isNotNull() & F.col("_before").isNotNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(known, value)), F.lit(0.0))

    area = F.col("dist_area")
    sums = events.groupBy(*p, "year", "disturbance_code", "disturbance_type").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(~known, 1)).alias("events_unknown"), total(area).alias("dist_area"),
        total(area * F.col("_before")).alias("before_tc"), total(area * F.col("_after")).alias("after_tc"))
    return sums.withColumn("change_tc_per_ha", F.try_divide(F.col("after_tc") - F.col("before_tc"), F.col("dist_area")))


def compare_scenarios(baseline: DataFrame, scenario: DataFrame) -> DataFrame:
    """Yearly and cumulative difference of every stock change between two runs' reports.

    A run without rows for an indicator and year counts as 0. The window runs over landscape totals,
    one row for each indicator and year.
    """
    both = (baseline.select("indicator", "year", F.col("flux_tc").alias("b"), F.lit(0.0).alias("s"))
            .unionByName(scenario.select("indicator", "year", F.lit(0.0).alias("b"), F.col("flux_tc").alias("s"))))
    totals = (both.where("year > 0").groupBy("indicator", "year").agg(F.sum("b").alias("baseline_tc"), F.sum("s").alias("scenario_tc"))
              .withColumn("difference_tc", F.col("scenario_tc") - F.col("baseline_tc")))
    so_far = Window.partitionBy("indicator").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return totals.withColumn("cumulative_difference_tc", F.sum("difference_tc").over(so_far))


# Tonnes of gas in a tonne of carbon, by molar mass, and tonnes of CO2 that have the effect of a tonne of gas.
# Carbon monoxide counts as the carbon dioxide that it turns into.
GAS_PER_CARBON = {"co2_t": 44 / 12, "co_t": 28 / 12, "ch4_t": 16 / 12}
CO2_EQUIVALENT = {"co2_t": 1.0, "co_t": 44 / 28, "ch4_t": 28.0}
GAS_INDICATORS = {"co2_t": "Total CO2 Emissions", "co_t": "Total CO Emissions", "ch4_t": "Total CH4 Emissions"}


def greenhouse_gas_balance(changes: DataFrame) -> DataFrame:
    """Gas masses and their net CO2 equivalent per simulated year and land class; positive for a source.

    Uptake is net primary production. A year and land class needs at least one of the four indicators; the
    others count as 0.
    """
    def carbon(indicator: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("indicator") == indicator, F.col("flux_tc"))), F.lit(0.0))

    gases = [(carbon(name) * GAS_PER_CARBON[gas]).alias(gas) for gas, name in GAS_INDICATORS.items()]
    masses = (changes.where((F.col("year") > 0) & F.col("indicator").isin("NPP", *GAS_INDICATORS.values()))
              .groupBy("year", "unfccc_land_class").agg((carbon("NPP") * GAS_PER_CARBON["co2_t"]).alias("uptake_co2_t"), *gases))
    emitted = reduce(lambda a, b: a + b, [F.col(gas) * factor for gas, factor in CO2_EQUIVALENT.items()])
    return masses.withColumn("net_co2e_t", emitted - F.col("uptake_co2_t"))


def error_impact(star: StarTables, labels: DataFrame, stock_pools: DataFrame) -> DataFrame:
    """Land and carbon stock that each error touches in a simulated year, and their shares of the whole year.

    Errors with equal module and text are one. A location counts once for an error however often it is linked,
    with its own area; one with several errors counts for each.
    """
    stocks = (star.pools.join(stock_pools, "poolid", "left_semi").groupBy("locationdimid")
              .agg(F.sum(F.col("poolvalue").cast("double")).alias("stock_tc")))
    areas = star.locationdimension.select(F.col("id").alias("locationdimid"), F.col("area").cast("double").alias("area"))
    places = (labels.where("year > 0").select("locationdimid", "year").join(areas, "locationdimid").join(stocks, "locationdimid", "left")
              .fillna(0.0, ["stock_tc"]))
    whole = places.groupBy("year").agg(F.sum("area").alias("_area"), F.sum("stock_tc").alias("_stock"))
    errors = star.errordimension.select(F.col("id").alias("errordimid"), "module", "error")
    touched = (star.locationerrordimension.select("locationdimid", "errordimid").distinct().join(errors, "errordimid")
               .select("locationdimid", "module", "error").distinct().join(places, "locationdimid"))
    sums = touched.groupBy("year", "module", "error").agg(F.count(F.lit(1)).alias("locations"), F.sum("area").alias("area"),
                                                          F.sum("stock_tc").alias("stock_tc"))
    return sums.join(whole, "year").select("year", "module", "error", "locations", "area", F.try_divide("area", "_area").alias("area_share"),
                                           "stock_tc", F.try_divide("stock_tc", "_stock").alias("stock_share"))


def carbon_source_periods(changes: DataFrame, region: list[str]) -> DataFrame:
    """The longest runs of consecutive years in which a region's net biome production is below 0.

    ``ongoing`` tells whether a run lasts to the last year with production anywhere. The yearly totals of
    the regions are stored first, as both the runs and that last year come from them.
    """
    ensure_checkpoint_dir(changes.sparkSession)
    nbp = changes.where((F.col("indicator") == "NBP") & (F.col("year") > 0))
    keys = [q(c) for c in region]
    totals = nbp.groupBy(*keys, "year").agg(F.sum("flux_tc").alias("nbp_tc")).checkpoint()
    losses = totals.where("nbp_tc < 0")
    # Within a run, the year and its rank rise together.
    run = F.col("year") - F.row_number().over(Window.partitionBy(*keys).orderBy("year"))
    periods = losses.withColumn("_run", run).groupBy(*keys, "_run").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).cast("int").alias("years"),
        F.sum("nbp_tc").alias("nbp_tc"))
    return periods.drop("_run").withColumn("ongoing", F.col("last_year") == totals.agg(F.max("year")).scalar())


def disturbance_return_intervals(disturbed: DataFrame, ages: DataFrame, zone: str) -> DataFrame:
    """How often an area as large as a zone is disturbed, by disturbance type.

    The zone's area is summed over all simulated years, also those without such a disturbance.
    """
    areas = disturbed.where("year > 0").groupBy(q(zone), "disturbance_code", "disturbance_type").agg(F.sum("dist_area").alias("dist_area"))
    zones = ages.where("year > 0").groupBy(q(zone).alias("_zone")).agg(F.sum("area").alias("_years"))
    years = F.coalesce("_years", F.lit(0.0))
    return areas.join(zones, F.col(f"`{zone}`").eqNullSafe(F.col("_zone")), "left").select(
        q(zone), "disturbance_code", "disturbance_type", "dist_area", years.alias("area_years"),
        F.try_divide("dist_area", years).alias("yearly_share"),
        F.when(years != 0, F.try_divide(years, "dist_area")).alias("return_interval_years"))
