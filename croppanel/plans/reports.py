"""Named reports over the statistics table.

Each report is a function ``stats DataFrame -> DataFrame`` whose literals
(crop, k, year, span, states, seed) are parameters with the catalogue's
defaults.  Rows count as stored: repeated rows and -1 sentinels count, and
names compare exactly, so ``'West Bengal '`` and ``'WEST BENGAL'`` are other
states.

Two families follow different conventions (see ``operators.aggregates``):

* chart summaries (top states, yearly trends, efficiencies, yield means)
  leave rows with a null group key out and report 0 for a group with no
  value;
* SQL summaries (ranked states per year, two-year comparisons, district
  tables) keep a null key as its own group and report null for a group
  with no value.

All of them are partial-then-final aggregates over one scan; top-k results
are bounded heaps, and the only joins are semi-joins against a top-k list
(broadcast, k rows) or against per-group aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croppanel.functions.expressions import mean_half_up, round_ratio_half_up, safe_divide, whole_number_label
from croppanel.operators import stats as S
from croppanel.operators.aggregates import first_k, group_sums, keep_groups, latest_year, rank_top_n, top_k
from croppanel.operators.ordering import rank_in_order
from croppanel.schema import CROPS, MEASURES, PANEL_COLUMNS, measure

LISTED_STATES = ("Punjab", "Uttar Pradesh", "Haryana", "Madhya Pradesh", "Bihar")
SCATTER_CROPS = ("rice", "wheat", "maize")


# --- chart summaries -------------------------------------------------------


def top_states(stats: DataFrame, crop: str, k: int) -> DataFrame:
    """The ``k`` states with the largest all-time production of ``crop``."""
    col = measure(crop, "production")
    totals = group_sums(stats, ["state_name"], {col: col}, drop_null_keys=True, empty_as_zero=True)
    return top_k(totals, k, col, ["state_name"])


def top_rice_states(stats: DataFrame, k: int = 7) -> DataFrame:
    return top_states(stats, "rice", k)


def top_rice_states_labelled(stats: DataFrame, k: int = 7) -> DataFrame:
    """Top rice states with the whole-number text a chart prints on each bar."""
    top = top_states(stats, "rice", k)
    return top.withColumn("Production_Label", whole_number_label(F.col("rice_production")))


def top_wheat_states(stats: DataFrame, k: int = 5) -> DataFrame:
    return top_states(stats, "wheat", k)


def top_oilseed_states(stats: DataFrame, k: int = 5) -> DataFrame:
    return top_states(stats, "oilseeds", k)


def top_sunflower_states(stats: DataFrame, k: int = 7) -> DataFrame:
    return top_states(stats, "sunflower", k)


def top_groundnut_states(stats: DataFrame, k: int = 7) -> DataFrame:
    return top_states(stats, "groundnut", k)


def top_states_share(stats: DataFrame, crop: str = "wheat", k: int = 5) -> DataFrame:
    """Top states with their percentage of the national total and of the ``k`` shown.

    The national total includes rows whose state is null.  Both shares are
    null when their divisor is 0; ``pct_of_top`` adds up to 100.
    """
    col = measure(crop, "production")
    top = top_states(stats, crop, k)
    national = stats.select(F.sum(col).cast("double")).scalar()
    shown = Window.partitionBy()  # the k rows of the top list, bounded by k
    return top.select(
        "state_name",
        col,
        safe_divide(F.col(col).cast("double") * 100, national).alias("pct_of_total"),
        safe_divide(F.col(col).cast("double") * 100, F.sum(col).over(shown)).alias("pct_of_top"),
    )


def top_wheat_states_share(stats: DataFrame, k: int = 5) -> DataFrame:
    return top_states_share(stats, "wheat", k)


def yearly_totals(stats: DataFrame, crops: Sequence[str]) -> DataFrame:
    """National production per year for each crop in ``crops``."""
    cols = {measure(c, "production"): measure(c, "production") for c in crops}
    return group_sums(stats, ["year"], cols, drop_null_keys=True, empty_as_zero=True)


def sugarcane_trend(stats: DataFrame) -> DataFrame:
    return yearly_totals(stats, ["sugarcane"])


def rice_wheat_trend(stats: DataFrame) -> DataFrame:
    return yearly_totals(stats, ["rice", "wheat"])


def millet_trend(stats: DataFrame) -> DataFrame:
    return yearly_totals(stats, ["pearl_millet", "finger_millet"])


def sorghum_season_trend(stats: DataFrame) -> DataFrame:
    return yearly_totals(stats, ["kharif_sorghum", "rabi_sorghum"])


def state_rice_by_district(stats: DataFrame, state: str = "West Bengal", crop: str = "rice") -> DataFrame:
    """Production of every district name of one state; namesakes merge."""
    col = measure(crop, "production")
    in_state = stats.where(F.col("state_name") == state)
    return group_sums(in_state, ["dist_name"], {col: col}, drop_null_keys=True, empty_as_zero=True)


def top_years(stats: DataFrame, crop: str, k: int, since: int | None = None, state: str | None = None) -> DataFrame:
    """The ``k`` years with the largest production, optionally from ``since`` or in ``state``."""
    col = measure(crop, "production")
    rows = stats
    if since is not None:
        rows = rows.where(F.col("year") >= since)
    if state is not None:
        rows = rows.where(F.col("state_name") == state)
    totals = group_sums(rows, ["year"], {col: col}, drop_null_keys=True, empty_as_zero=True)
    return top_k(totals, k, col, ["year"])


def top_wheat_years_since(stats: DataFrame, since: int = 1990, k: int = 10) -> DataFrame:
    return top_years(stats, "wheat", k, since=since)


def top_wheat_years_in_state(stats: DataFrame, state: str = "Uttar Pradesh", k: int = 10) -> DataFrame:
    return top_years(stats, "wheat", k, state=state)


def production_efficiency(stats: DataFrame, crop: str, k: int) -> DataFrame:
    """Top states by production with total area and production per unit area.

    The ratio is a ratio of sums, null when the area sum is 0.
    """
    prod, area, yld = (measure(crop, m) for m in ("production", "area", "yield"))
    totals = group_sums(stats, ["state_name"], {prod: prod, area: area}, drop_null_keys=True, empty_as_zero=True)
    top = top_k(totals, k, prod, ["state_name"])
    return top.select("state_name", prod, area, safe_divide(F.col(prod), F.col(area)).alias(yld))


def soybean_efficiency(stats: DataFrame, k: int = 5) -> DataFrame:
    return production_efficiency(stats, "soyabean", k)


def oilseed_efficiency(stats: DataFrame, k: int = 7) -> DataFrame:
    return production_efficiency(stats, "oilseeds", k)


def area_production_points(stats: DataFrame, crops: Sequence[str] = SCATTER_CROPS) -> DataFrame:
    """Each row's area and production for each crop in ``crops``, in long form."""
    pairs = [
        F.struct(
            F.lit(c).alias("crop"),
            F.col(measure(c, "area")).alias("area"),
            F.col(measure(c, "production")).alias("production"),
        )
        for c in crops
    ]
    return stats.select("dist_code", "year", F.inline(F.array(*pairs)))


def _complete_pairs(stats: DataFrame, crops: Sequence[str]) -> DataFrame:
    cols = [measure(c, m) for c in crops for m in ("area", "production")]
    return stats.select(*cols).dropna(how="any", subset=cols)


def area_production_fit(stats: DataFrame, crops: Sequence[str] = SCATTER_CROPS) -> DataFrame:
    """Least-squares line of production on area per crop over complete rows.

    A row missing any of the crops' area or production is left out for all
    crops.  Slope and intercept are null for fewer than 2 rows or a
    constant area.
    """
    complete = _complete_pairs(stats, crops)
    moments = complete.agg(
        *[m for i, c in enumerate(crops) for m in S.pair_moments(measure(c, "area"), measure(c, "production"), f"c{i}_")]
    )
    rows = [
        F.struct(
            F.lit(c).alias("crop"),
            F.col(f"c{i}_n").cast("bigint").alias("n"),
            F.when(F.col(f"c{i}_n") >= 2, S.slope_from(f"c{i}_")).alias("slope"),
            F.when(F.col(f"c{i}_n") >= 2, S.intercept_from(f"c{i}_")).alias("intercept"),
        )
        for i, c in enumerate(crops)
    ]
    return moments.select(F.inline(F.array(*rows)))


def area_production_fit_band(
    stats: DataFrame,
    crops: Sequence[str] = SCATTER_CROPS,
    points: int = 100,
    replicates: int = S.DEFAULT_REPLICATES,
    seed: int = S.DEFAULT_SEED,
) -> DataFrame:
    """The fitted line of production on area per crop with its 95% bootstrap band.

    Rows are the complete rows of ``area_production_fit``; the band is
    evaluated on ``points`` area values spanning each crop's range.
    """
    complete = _complete_pairs(stats, crops)
    pairs = complete.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("crop"),
                        F.col(measure(c, "area")).alias("area"),
                        F.col(measure(c, "production")).alias("production"),
                    )
                    for c in crops
                ]
            )
        )
    )
    band = S.linear_fit_band(pairs, ["crop"], "area", "production", points, replicates, seed)
    return band.withColumnRenamed("x", "area")


def area_production_correlation(stats: DataFrame, crops: Sequence[str] = SCATTER_CROPS) -> DataFrame:
    """Pearson r between area and production per crop over complete rows."""
    complete = _complete_pairs(stats, crops)
    moments = complete.agg(
        *[m for i, c in enumerate(crops) for m in S.pair_moments(measure(c, "area"), measure(c, "production"), f"c{i}_")]
    )
    rows = [
        F.struct(F.lit(c).alias("crop"), S.pearson_from(f"c{i}_").alias("correlation")) for i, c in enumerate(crops)
    ]
    return moments.select(F.inline(F.array(*rows)))


def state_yield_comparison(stats: DataFrame, crops: Sequence[str] = ("rice", "wheat")) -> DataFrame:
    """Mean yield per state for each crop; zeros count, nulls are skipped."""
    rows = stats.where(F.col("state_name").isNotNull())
    return rows.groupBy("state_name").agg(
        *[F.avg(measure(c, "yield")).alias(measure(c, "yield")) for c in crops]
    )


def state_yield_long(stats: DataFrame, crops: Sequence[str] = ("rice", "wheat")) -> DataFrame:
    """``state_yield_comparison`` with one row per state and crop."""
    wide = state_yield_comparison(stats, crops)
    return wide.unpivot("state_name", [measure(c, "yield") for c in crops], "Crop", "Yield")


def mean_trend(
    stats: DataFrame,
    columns: Sequence[str],
    replicates: int = S.DEFAULT_REPLICATES,
    seed: int = S.DEFAULT_SEED,
) -> DataFrame:
    """Mean of each column per year with a 95% bootstrap interval."""
    out = S.bootstrap_mean(stats, ["year"], columns, replicates=replicates, seed=seed)
    return out.select("year", "series", "mean", "ci_low", "ci_high")


def sugarcane_mean_trend(stats: DataFrame, replicates: int = S.DEFAULT_REPLICATES, seed: int = S.DEFAULT_SEED):
    return mean_trend(stats, ["sugarcane_production"], replicates, seed)


def rice_wheat_mean_trend(stats: DataFrame, replicates: int = S.DEFAULT_REPLICATES, seed: int = S.DEFAULT_SEED):
    return mean_trend(stats, ["rice_production", "wheat_production"], replicates, seed)


def millet_mean_trend(stats: DataFrame, replicates: int = S.DEFAULT_REPLICATES, seed: int = S.DEFAULT_SEED):
    return mean_trend(stats, ["pearl_millet_production", "finger_millet_production"], replicates, seed)


def sorghum_season_mean(stats: DataFrame, replicates: int = S.DEFAULT_REPLICATES, seed: int = S.DEFAULT_SEED):
    """Mean sorghum production per year and season, with bootstrap intervals."""
    out = mean_trend(stats, ["kharif_sorghum_production", "rabi_sorghum_production"], replicates, seed)
    return out.select(
        "year", F.col("series").alias("Season"), F.col("mean").alias("Production"), "ci_low", "ci_high"
    )


# --- SQL summaries ---------------------------------------------------------


def top_states_per_year(stats: DataFrame, crop: str = "rice", n: int = 3) -> DataFrame:
    """Per year, the states ranked ``<= n`` by total production; ties can add rows."""
    col = measure(crop, "production")
    out = f"total_{col}"
    totals = group_sums(stats, ["year", "state_name"], {out: col})
    return rank_top_n(totals, ["year"], out, n)


def rice_top_states_per_year(stats: DataFrame, n: int = 3) -> DataFrame:
    return top_states_per_year(stats, "rice", n)


def yield_increase(stats: DataFrame, crop: str = "wheat", span: int = 5, k: int = 5) -> DataFrame:
    """Districts whose largest yield rose most between the latest year and ``span`` years before.

    The latest year is the table-wide maximum.  Only districts with rows in
    both years take part; decreases are kept.
    """
    col = measure(crop, "yield")
    latest = latest_year(stats)
    past = latest - span
    rows = stats.where((F.col("year") == latest) | (F.col("year") == past))
    groups = rows.groupBy("dist_code", "dist_name").agg(
        F.max(F.when(F.col("year") == latest, F.col(col))).alias(f"latest_year_{col}"),
        F.max(F.when(F.col("year") == past, F.col(col))).alias(f"past_year_{col}"),
        F.count_distinct("year").alias("_years"),
    )
    both = groups.where(F.col("_years") == 2).withColumn(
        f"{col}_increase", F.col(f"latest_year_{col}") - F.col(f"past_year_{col}")
    )
    top = top_k(both, k, f"{col}_increase", ["dist_code", "dist_name"])
    return top.select(
        "dist_code",
        "dist_name",
        F.col(f"latest_year_{col}").cast("int"),
        F.col(f"past_year_{col}").cast("int"),
        F.col(f"{col}_increase").cast("int"),
        latest.cast("int").alias("latest_year"),
        past.cast("int").alias("past_year"),
    )


def wheat_yield_increase(stats: DataFrame, span: int = 5, k: int = 5) -> DataFrame:
    return yield_increase(stats, "wheat", span, k)


def production_growth_rate(stats: DataFrame, crop: str = "oilseeds", span: int = 5, k: int = 10) -> DataFrame:
    """States with the highest percentage growth of summed production over ``span`` years.

    The rate is computed exactly and rounded half away from zero to 2
    decimals; it is null on a zero base, and null rates sort last.
    """
    col = measure(crop, "production")
    latest = latest_year(stats)
    past = latest - span
    rows = stats.where((F.col("year") == latest) | (F.col("year") == past))
    groups = rows.groupBy("state_name").agg(
        F.sum(F.when(F.col("year") == latest, F.col(col))).alias("latest_production"),
        F.sum(F.when(F.col("year") == past, F.col(col))).alias("past_production"),
        F.count_distinct("year").alias("_years"),
    )
    rated = groups.where(F.col("_years") == 2).withColumn(
        "growth_rate_percentage",
        round_ratio_half_up(
            (F.col("latest_production") - F.col("past_production")) * 100, F.col("past_production"), 2
        ),
    )
    top = top_k(rated, k, "growth_rate_percentage", ["state_name"])
    return top.select(
        "state_name",
        F.col("latest_production").cast("bigint"),
        F.col("past_production").cast("bigint"),
        "growth_rate_percentage",
    )


def oilseed_growth_rate(stats: DataFrame, span: int = 5, k: int = 10) -> DataFrame:
    return production_growth_rate(stats, "oilseeds", span, k)


def district_area_production_avg(stats: DataFrame, crops: Sequence[str] = SCATTER_CROPS, k: int = 10):
    """Mean area and production per district, rounded half up to 4 decimals; first ``k`` by code."""
    cols = [measure(c, m) for c in crops for m in ("area", "production")]
    aggs = []
    for c in cols:
        aggs += [F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]
    groups = stats.groupBy("dist_code", "dist_name").agg(*aggs)
    first = first_k(groups, k, ["dist_code", "dist_name"])
    return first.select(
        "dist_code",
        "dist_name",
        *[mean_half_up(F.col(f"_s_{c}"), F.col(f"_n_{c}"), 4).alias(f"avg_{c}") for c in cols],
    )


def district_area_production_sum(stats: DataFrame, crops: Sequence[str] = SCATTER_CROPS, k: int = 10):
    """Total area and production per district; first ``k`` by code."""
    cols = [measure(c, m) for c in crops for m in ("area", "production")]
    groups = group_sums(stats, ["dist_code", "dist_name"], {c: c for c in cols})
    return first_k(groups, k, ["dist_code", "dist_name"])


def top_state_years(stats: DataFrame, crop: str = "cotton", k: int = 5) -> DataFrame:
    """The ``k`` largest (year, state) totals; a state can appear more than once."""
    col = measure(crop, "production")
    out = f"total_{col}"
    totals = group_sums(stats, ["year", "state_name"], {out: col})
    return top_k(totals, k, out, ["year", "state_name"]).withColumn("states", F.col("state_name"))


def cotton_top_state_years(stats: DataFrame, k: int = 5) -> DataFrame:
    return top_state_years(stats, "cotton", k)


def district_names_in_year(stats: DataFrame, year: int, k: int | None, crop: str = "groundnut") -> DataFrame:
    """Production per district name in one year; namesakes merge."""
    col = measure(crop, "production")
    rows = stats.where(F.col("year") == year)
    totals = group_sums(rows, ["dist_name"], {f"highest_{col}": col}).withColumnRenamed("dist_name", "districts")
    if k is None:
        return totals
    return top_k(totals, k, f"highest_{col}", ["districts"])


def groundnut_top_districts(stats: DataFrame, year: int = 1996, k: int = 10) -> DataFrame:
    return district_names_in_year(stats, year, k)


def groundnut_all_districts(stats: DataFrame, year: int = 2020) -> DataFrame:
    """Every district name of ``year``; empty, with its schema, when the year has no rows."""
    return district_names_in_year(stats, year, None)


def years_reported(stats: DataFrame, crop: str = "groundnut") -> DataFrame:
    """Years with at least one non-null production value; zeros count."""
    return stats.where(F.col(measure(crop, "production")).isNotNull()).select("year").distinct()


def groundnut_years_available(stats: DataFrame) -> DataFrame:
    return years_reported(stats, "groundnut")


def maize_yield_by_year(stats: DataFrame, k: int = 10) -> DataFrame:
    """Mean maize yield of the ``k`` latest years, rounded half up to 4 decimals."""
    groups = stats.groupBy("year").agg(F.sum("maize_yield").alias("_s"), F.count("maize_yield").alias("_n"))
    latest = groups.orderBy(F.col("year").desc_nulls_last()).limit(k)
    return latest.select("year", mean_half_up(F.col("_s"), F.col("_n"), 4).alias("avg_maize_yield"))


def oilseed_area_by_state(stats: DataFrame, k: int = 10) -> DataFrame:
    totals = group_sums(stats, ["state_name"], {"total_oilseeds_area": "oilseeds_area"})
    return top_k(totals, k, "total_oilseeds_area", ["state_name"])


def rice_yield_top_districts(stats: DataFrame, k: int = 10) -> DataFrame:
    """District names by the sum of yearly rice yields (favours long histories)."""
    totals = group_sums(stats, ["dist_name"], {"Highest_Rice_Yield": "rice_yield"})
    return top_k(totals, k, "Highest_Rice_Yield", ["dist_name"])


def _yearly_wheat_rice(rows: DataFrame) -> DataFrame:
    return group_sums(
        rows,
        ["year", "state_name"],
        {"total_wheat_production": "wheat_production", "total_rice_production": "rice_production"},
    )


def wheat_rice_top_states(stats: DataFrame, k: int = 5) -> DataFrame:
    """Yearly wheat and rice totals of the ``k`` states with the most rice overall."""
    states = top_k(group_sums(stats, ["state_name"], {"_rice": "rice_production"}), k, "_rice", ["state_name"])
    return _yearly_wheat_rice(keep_groups(stats, states, "state_name"))


def wheat_rice_listed_states(stats: DataFrame, states: Sequence[str] = LISTED_STATES) -> DataFrame:
    return _yearly_wheat_rice(stats.where(F.col("state_name").isin(list(states))))


def wheat_rice_top_states_last_decade(stats: DataFrame, years: int = 10, k: int = 5) -> DataFrame:
    """Yearly wheat and rice totals over the latest ``years`` years for that period's top rice states."""
    latest = latest_year(stats)
    window = stats.where((F.col("year") >= latest - (years - 1)) & (F.col("year") <= latest))
    named = window.where(F.col("state_name").isNotNull())
    states = top_k(group_sums(named, ["state_name"], {"_rice": "rice_production"}), k, "_rice", ["state_name"])
    return _yearly_wheat_rice(keep_groups(window, states, "state_name"))


def district_area_production_correlation(stats: DataFrame, crops: Sequence[str] = SCATTER_CROPS) -> DataFrame:
    """Pearson r between yearly area and production per district and crop."""
    aggs = [
        m for i, c in enumerate(crops) for m in S.pair_moments(measure(c, "area"), measure(c, "production"), f"c{i}_")
    ]
    groups = stats.groupBy("dist_code", "dist_name").agg(*aggs)
    return groups.select(
        "dist_code", "dist_name", *[S.pearson_from(f"c{i}_").alias(f"{c}_r") for i, c in enumerate(crops)]
    )


def top_states_yearly_growth(stats: DataFrame, crop: str = "cotton", k: int = 5) -> DataFrame:
    """Year-over-year growth of production in the ``k`` states producing the most.

    Growth compares with the same state's total of the calendar year before;
    it is null when that year has no rows or its total is null or 0.
    """
    col = measure(crop, "production")
    named = stats.where(F.col("state_name").isNotNull())
    states = top_k(group_sums(named, ["state_name"], {"_all": col}), k, "_all", ["state_name"])
    yearly = group_sums(
        keep_groups(named, states, "state_name").where(F.col("year").isNotNull()),
        ["state_name", "year"],
        {f"total_{col}": col},
    )
    # At most one row per state and year, so each state's window is bounded by its years.
    w = Window.partitionBy("state_name").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_total = F.lag(f"total_{col}").over(w)
    previous = F.when(prev_year == F.col("year") - 1, prev_total)
    growth = safe_divide((F.col(f"total_{col}") - previous) * 100, previous)
    return yearly.select("state_name", "year", f"total_{col}", growth.alias("growth_pct"))


def cotton_top_states_yearly_growth(stats: DataFrame, k: int = 5) -> DataFrame:
    return top_states_yearly_growth(stats, "cotton", k)


def district_yield_trend(stats: DataFrame, crops: Sequence[str] = SCATTER_CROPS) -> DataFrame:
    """Per district and crop, the least-squares change of yield per year.

    Uses the (year, yield) pairs where both are present; ``n`` counts them.
    The slope is null with fewer than 2 pairs or a single year.
    """
    aggs = [m for i, c in enumerate(crops) for m in S.pair_moments("year", measure(c, "yield"), f"c{i}_")]
    groups = stats.groupBy("dist_code", "dist_name").agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("crop"),
            F.col(f"c{i}_n").cast("bigint").alias("n"),
            F.when(F.col(f"c{i}_n") >= 2, S.slope_from(f"c{i}_")).alias("yield_change_per_year"),
        )
        for i, c in enumerate(crops)
    ]
    return groups.select("dist_code", "dist_name", F.inline(F.array(*rows)))


def sorghum_by_state(stats: DataFrame) -> DataFrame:
    return group_sums(
        stats,
        ["state_name", "year"],
        {"kharif_sorghum_production": "kharif_sorghum_production", "rabi_sorghum_production": "rabi_sorghum_production"},
    )


def area_yield_correlation(stats: DataFrame, crops: Sequence[str] = CROPS) -> DataFrame:
    """Pearson r between area and yield for every crop, over all district-years."""
    moments = stats.agg(
        *[m for i, c in enumerate(crops) for m in S.pair_moments(measure(c, "area"), measure(c, "yield"), f"c{i}_")]
    )
    rows = [
        F.struct(
            F.lit(c).alias("crop"), F.col(f"c{i}_n").cast("bigint").alias("n"), S.pearson_from(f"c{i}_").alias("correlation")
        )
        for i, c in enumerate(crops)
    ]
    return moments.select(F.inline(F.array(*rows)))


def crop_area_comparison(stats: DataFrame, crops: Sequence[str] = CROPS) -> DataFrame:
    """Total area, mean area and mean yield of every crop."""
    aggs = []
    for i, c in enumerate(crops):
        aggs += [
            F.sum(measure(c, "area")).alias(f"c{i}_total"),
            F.avg(measure(c, "area")).alias(f"c{i}_avg_area"),
            F.avg(measure(c, "yield")).alias(f"c{i}_avg_yield"),
        ]
    one = stats.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("crop"),
            F.col(f"c{i}_total").cast("bigint").alias("total_area"),
            F.col(f"c{i}_avg_area").alias("avg_area"),
            F.col(f"c{i}_avg_yield").alias("avg_yield"),
        )
        for i, c in enumerate(crops)
    ]
    return one.select(F.inline(F.array(*rows)))


def global_totals(stats: DataFrame, crops: Sequence[str] = CROPS) -> DataFrame:
    """Rows, first and last year and each crop's production over the whole table."""
    return stats.agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("year").alias("max_year"),
        F.min("year").alias("min_year"),
        *[F.sum(measure(c, "production")).cast("bigint").alias(measure(c, "production")) for c in crops],
    )


def district_counts_by_state(stats: DataFrame) -> DataFrame:
    """Distinct district codes and names per state, as stored, with row counts."""
    return stats.groupBy("state_name").agg(
        F.count_distinct("dist_code").alias("n_codes"),
        F.count_distinct("dist_name").alias("n_names"),
        F.count(F.lit(1)).alias("rows"),
    )


# --- row-level views of the table ----------------------------------------


def panel_long_form(stats: DataFrame) -> DataFrame:
    """One row per row and crop measure; null values are kept."""
    return stats.unpivot(["dist_code", "year", "state_name", "dist_name"], list(MEASURES), "variable", "value")


def distinct_panel_rows(stats: DataFrame) -> DataFrame:
    """Exact repeats removed; null equals null and text compares exactly."""
    return stats.select(*PANEL_COLUMNS).distinct()


def preview_rows(stats: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by every column in table order, nulls first."""
    return first_k(stats.select(*PANEL_COLUMNS), n, list(PANEL_COLUMNS))


def state_crop_share_by_year(stats: DataFrame, crops: Sequence[str] = CROPS) -> DataFrame:
    """Each state's production and its percentage of the year's national total, per crop.

    The national total includes rows whose state is null, which get no row of
    their own.  The window holds one row per state of a year.
    """
    cols = {c: measure(c, "production") for c in crops}
    totals = group_sums(stats.where(F.col("year").isNotNull()), ["year", "state_name"], cols, empty_as_zero=True)
    national = Window.partitionBy("year")
    rows = [
        F.struct(
            F.lit(c).alias("crop"),
            F.col(c).alias("production"),
            safe_divide(F.col(c).cast("double") * 100, F.col(f"_all_{c}")).alias("pct_of_total"),
        )
        for c in crops
    ]
    return (
        totals.select("*", *[F.sum(c).over(national).alias(f"_all_{c}") for c in crops])
        .where(F.col("state_name").isNotNull())
        .select("year", "state_name", F.inline(F.array(*rows)))
        .select("crop", "year", "state_name", "production", "pct_of_total")
    )


def district_crop_ranking(stats: DataFrame, crops: Sequence[str] = CROPS) -> DataFrame:
    """Districts ranked within each crop by all-time production and by production per unit area.

    Equal values share a rank and leave a gap.  A district without area has no
    yield and no yield rank.  The districts of a crop are ranked in many tasks.
    """
    cols = {measure(c, m): measure(c, m) for c in crops for m in ("area", "production")}
    totals = group_sums(stats, ["dist_code"], cols, drop_null_keys=True, empty_as_zero=True)
    rows = [
        F.struct(F.lit(c).alias("crop"), F.col(measure(c, "production")).alias("production"), F.col(measure(c, "area")).alias("area"))
        for c in crops
    ]
    by_yield = F.when(F.col("area") > 0, safe_divide(F.col("production"), F.col("area")))
    ranked = totals.select(F.col("dist_code").cast("bigint"), F.inline(F.array(*rows))).withColumn("crop_yield", by_yield)

    by_production = rank_in_order(ranked, ["crop"], "production", "production_rank")
    return rank_in_order(by_production, ["crop"], "crop_yield", "yield_rank")
