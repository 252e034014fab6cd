"""The dashboard: all its reports as one chart-ready table.

Every numeric column of a report is a series.  A row of the table is one value
of a series, with its place in the report, so a chart needs no further query
and no sorting rule of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from croppanel.functions.expressions import whole_number_label
from croppanel.plans import reports as R

#: The columns that the dashboard's own charts read.
DASHBOARD_EXTRACT = """
SELECT state_name, year, rice_production, wheat_production, oilseeds_production, sunflower_production,
       sugarcane_production, pearl_millet_production, finger_millet_production, kharif_sorghum_production,
       rabi_sorghum_production, groundnut_production, soyabean_production, soyabean_area, oilseeds_area,
       rice_area, wheat_area, maize_area, maize_production, rice_yield, wheat_yield, dist_name
FROM district_crop_stats
"""

#: Each report with its display order; a minus sign means largest first, nulls last.
REPORTS = (
    (R.rice_top_states_per_year, "year -total_rice_production state_name"),
    (R.wheat_yield_increase, "-wheat_yield_increase dist_code dist_name"),
    (R.oilseed_growth_rate, "-growth_rate_percentage state_name"),
    (R.district_area_production_avg, "dist_code dist_name"),
    (R.cotton_top_state_years, "-total_cotton_production year state_name"),
    (R.groundnut_top_districts, "-highest_groundnut_production districts"),
    (R.maize_yield_by_year, "-year"),
    (R.oilseed_area_by_state, "-total_oilseeds_area state_name"),
    (R.rice_yield_top_districts, "-Highest_Rice_Yield dist_name"),
    (R.wheat_rice_top_states, "year state_name"),
    (R.top_rice_states, "-rice_production state_name"),
    (R.top_wheat_states, "-wheat_production state_name"),
    (R.top_oilseed_states, "-oilseeds_production state_name"),
    (R.top_sunflower_states, "-sunflower_production state_name"),
    (R.sugarcane_trend, "year"),
    (R.rice_wheat_trend, "year"),
    (R.state_rice_by_district, "dist_name"),
    (R.top_wheat_years_since, "-wheat_production year"),
    (R.millet_trend, "year"),
    (R.sorghum_season_trend, "year"),
    (R.top_groundnut_states, "-groundnut_production state_name"),
    (R.soybean_efficiency, "-soyabean_production state_name"),
    (R.oilseed_efficiency, "-oilseeds_production state_name"),
    (R.state_yield_comparison, "state_name"),
)
#: Reports whose charts print each value as text.
LABELLED = (R.top_rice_states, R.top_sunflower_states, R.state_rice_by_district)


def _display_order(order: str) -> list[Column]:
    return [F.col(c[1:]).desc_nulls_last() if c[0] == "-" else F.col(c).asc_nulls_first() for c in order.split()]


def chart_rows(report: DataFrame, name: str, order: str, labelled: bool = False) -> DataFrame:
    """One row per report row and series; reports are small, so one window places their rows."""
    series = [c for c, kind in report.dtypes if kind != "string" and c not in ("year", "dist_code")]
    named = next((c for c in ("state_name", "dist_name", "districts") if c in report.columns), None)
    value = [
        F.struct(
            F.lit(c).alias("series"),
            F.col(c).cast("double").alias("value"),
            (whole_number_label(F.col(c)) if labelled else F.lit(None).cast("string")).alias("label"),
        )
        for c in series
    ]
    return report.select(
        F.lit(name).alias("report"),
        F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*_display_order(order))).alias("position"),
        (F.col("year") if "year" in report.columns else F.lit(None)).cast("int").alias("year"),
        (F.col(named) if named else F.lit(None)).cast("string").alias("name"),
        F.inline(F.array(*value)),
    ).select("report", "position", "year", "name", "series", "value", "label")


def dashboard(stats: DataFrame) -> DataFrame:
    """The rows of all dashboard reports."""
    tables = [chart_rows(report(stats), report.__name__, order, report in LABELLED) for report, order in REPORTS]
    return reduce(DataFrame.union, tables)


def publish_dashboard(stats: DataFrame, view: str, path: str) -> DataFrame:
    """Write the dashboard to the new folder ``path``, then let ``view`` show it instead of the previous one.

    Readers see either the old table or the complete new one.  Older folders
    stay until their owner removes them.
    """
    spark = stats.sparkSession
    dashboard(stats).coalesce(1).write.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")
    return spark.table(view)
