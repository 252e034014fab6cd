"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds ``district_crop_raw``, ``district_crop_stats`` and
``source_headers`` as Parquet.  Jobs that write (the clean panel, the CSV
export, the typed table, the stored current panel) put their output in a
fresh folder below the cluster's shared checkpoint folder unless the caller
names one, and return what they wrote, read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croppanel.operators import cleaning, deliveries, growth, headers, profiling
from croppanel.plans import pipelines
from croppanel.plans import reports as R
from croppanel.plans.dashboard import DASHBOARD_EXTRACT, publish_dashboard
from croppanel.plans.pipelines import export_enriched_panel, write_clean_panel
from croppanel.schema import NUMERIC_PANEL_COLUMNS, PANEL_COLUMNS, clean_panel_schema
from croppanel.sources.catalog import load_stats_table, reject_reason
from croppanel.sources.csv import read_csv
from croppanel.sources.panel_store import merge_into_store, read_store
from croppanel.sources.sql import run_sql
from croppanel.sources.tables import STATS_TABLE, read_headers, read_raw, read_stats
from croppanel.workspace import run_dir


def _on_statistics(report: Callable[[DataFrame], DataFrame], purpose: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job that runs ``report`` on the statistics table of a data folder."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(read_stats(spark, data_dir))

    job.__name__, job.__doc__ = report.__name__, purpose
    return job


# --- cleaning and enrichment of raw deliveries -----------------------------


def clean_district_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean raw deliveries into the 46-column panel, write it, and return it."""
    path = out_dir or run_dir(spark, "clean_panel")
    write_clean_panel(read_raw(spark, data_dir), path)
    return spark.read.parquet(path)


def clean_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, kept and dropped by cleaning, and why."""
    return cleaning.row_accounting(read_raw(spark, data_dir))


def enrich_panel_growth(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Growth against the previous clean line in file order, exported as CSV."""
    clean = cleaning.clean_lines(read_raw(spark, data_dir), keep=("source_file", "line_no"))
    path = out_dir or run_dir(spark, "enriched_panel_csv")
    return export_enriched_panel(spark, clean, path, growth.FILE_ORDER)


def publish_state_extracts(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """The current panel as one CSV extract per state, published twice: before and after the deliveries since 2019."""
    place, raw = place or run_dir(spark, "state_extracts"), read_raw(spark, data_dir)
    pipelines.publish_state_extracts(raw.where("loaded_at < timestamp '2019-01-01 00:00:00 UTC'"), place)
    pipelines.publish_state_extracts(raw, place)
    return read_csv(spark, place, clean_panel_schema())


def enrich_panel_growth_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth against the same district's previous clean line."""
    clean = cleaning.clean_lines(read_raw(spark, data_dir), keep=("loaded_at", "source_file", "line_no"))
    return growth.add_growth(clean, growth.DISTRICT_ORDER)


def clean_row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive 0-based positions of clean lines in file order."""
    clean = cleaning.clean_lines(read_raw(spark, data_dir), keep=("source_file", "line_no"))
    return growth.row_positions(clean)


def load_crop_stats_table(
    spark: SparkSession, data_dir: str, table: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Create the typed statistics table, load the clean panel, return its content."""
    base = out_dir or run_dir(spark, "stats_table")
    name = table or f"crop_stats_{uuid.uuid4().hex[:12]}"
    clean = cleaning.clean_panel(read_raw(spark, data_dir))
    result = load_stats_table(spark, clean, name, f"{base}/table", f"{base}/rejected")
    return result.loaded


def stats_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows the typed statistics table cannot hold, with the reason."""
    clean = cleaning.clean_panel(read_raw(spark, data_dir))
    return clean.select(*PANEL_COLUMNS, reject_reason(clean).alias("reason")).where(F.col("reason") != "")


def upsert_late_deliveries(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge every delivery into a stored current panel and return it."""
    target = store or run_dir(spark, "current_panel")
    clean = cleaning.clean_lines(read_raw(spark, data_dir), keep=deliveries.VERSION_COLUMNS)
    merge_into_store(spark, clean, target)
    return read_store(spark, target).select(*PANEL_COLUMNS, "loaded_at")


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures that changed between consecutive clean deliveries of each district-year."""
    clean = cleaning.clean_lines(read_raw(spark, data_dir), keep=deliveries.VERSION_COLUMNS)
    return deliveries.revision_changes(clean)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, clean lines, new and repeated district-years."""
    return deliveries.delivery_audit(read_raw(spark, data_dir))


def district_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed spelling of the names of each district code."""
    return deliveries.district_directory(read_raw(spark, data_dir))


def district_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of years that a district lacks in the clean panel, to be requested again."""
    return deliveries.year_gaps(read_raw(spark, data_dir))


def district_growth_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-years whose crop growth lies far outside the district's usual range."""
    clean = cleaning.clean_lines(read_raw(spark, data_dir), keep=deliveries.VERSION_COLUMNS)
    return growth.growth_outliers(deliveries.latest_versions(clean))


# --- header checks ----------------------------------------------------------


def normalize_source_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw header of each delivered file with its panel column name."""
    return headers.normalize_headers(read_headers(spark, data_dir))


def check_source_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: header count, missing panel columns, colliding names and validity."""
    return headers.check_headers(read_headers(spark, data_dir))


# --- profiling of the raw table --------------------------------------------


def raw_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw deliveries."""
    return profiling.table_shape(read_raw(spark, data_dir))


def raw_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and SQL type of every raw column."""
    return profiling.schema_report(read_raw(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that repeat an earlier row in every column."""
    return profiling.duplicate_count(read_raw(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or NaN cells per raw column, and in total."""
    return profiling.null_counts(read_raw(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct value of every raw column as text, with its row count."""
    return profiling.distinct_values(read_raw(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics of every numeric raw column."""
    return profiling.describe(read_raw(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric raw column with sketched quartiles."""
    return profiling.approx_describe(read_raw(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells and estimated distinct values of every raw column."""
    return profiling.approx_distinct_counts(read_raw(spark, data_dir))


def negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative cells per numeric panel column, and in total."""
    return profiling.negative_counts(read_raw(spark, data_dir), NUMERIC_PANEL_COLUMNS)


def negative_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct panel rows holding at least one negative value."""
    return profiling.negative_row_count(read_raw(spark, data_dir), PANEL_COLUMNS, NUMERIC_PANEL_COLUMNS)


def negative_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric panel columns holding any negative value."""
    return profiling.negative_columns(read_raw(spark, data_dir), NUMERIC_PANEL_COLUMNS)


# --- row-level views of the statistics table -------------------------------


panel_long_form = _on_statistics(R.panel_long_form, "The statistics table with one row per row and crop measure.")


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics table with missing measures set to 0."""
    return cleaning.fill_missing_measures(read_stats(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics rows with no missing column."""
    return cleaning.complete_rows(read_stats(spark, data_dir))


distinct_panel_rows = _on_statistics(R.distinct_panel_rows, "The statistics table with exact repeats removed.")
preview_rows = _on_statistics(R.preview_rows, "The first five statistics rows in a fixed order.")
global_totals = _on_statistics(R.global_totals, "Row count, year range and each crop's production over the whole table.")
district_counts_by_state = _on_statistics(R.district_counts_by_state, "Distinct district codes and names per state, with row counts.")


# --- chart summaries --------------------------------------------------------


top_rice_states = _on_statistics(R.top_rice_states, "The seven largest rice-producing states.")
top_rice_states_labelled = _on_statistics(R.top_rice_states_labelled, "The seven largest rice-producing states with chart labels.")
top_wheat_states = _on_statistics(R.top_wheat_states, "The five largest wheat-producing states.")
top_wheat_states_share = _on_statistics(R.top_wheat_states_share, "The five largest wheat states with their shares of the national and shown totals.")
top_oilseed_states = _on_statistics(R.top_oilseed_states, "The five largest oilseed-producing states.")
top_sunflower_states = _on_statistics(R.top_sunflower_states, "The seven largest sunflower-producing states.")
top_groundnut_states = _on_statistics(R.top_groundnut_states, "The seven largest groundnut-producing states.")
sugarcane_trend = _on_statistics(R.sugarcane_trend, "National sugarcane production per year.")
rice_wheat_trend = _on_statistics(R.rice_wheat_trend, "National rice and wheat production per year.")
millet_trend = _on_statistics(R.millet_trend, "National pearl and finger millet production per year.")
sorghum_season_trend = _on_statistics(R.sorghum_season_trend, "National kharif and rabi sorghum production per year.")
state_rice_by_district = _on_statistics(R.state_rice_by_district, "Rice production of every West Bengal district name.")
top_wheat_years_since = _on_statistics(R.top_wheat_years_since, "The ten largest national wheat years since 1990.")
top_wheat_years_in_state = _on_statistics(R.top_wheat_years_in_state, "The ten largest wheat years in Uttar Pradesh.")
soybean_efficiency = _on_statistics(R.soybean_efficiency, "Top soybean states with area and production per unit area.")
oilseed_efficiency = _on_statistics(R.oilseed_efficiency, "Top oilseed states with area and production per unit area.")
area_production_points = _on_statistics(R.area_production_points, "Area and production of rice, wheat and maize for every row.")
area_production_fit = _on_statistics(R.area_production_fit, "Least-squares lines of production on area for rice, wheat and maize.")
area_production_fit_band = _on_statistics(R.area_production_fit_band, "Those lines with 95% bootstrap bands on a grid of areas.")
area_production_correlation = _on_statistics(R.area_production_correlation, "Correlation of area and production for rice, wheat and maize.")
state_yield_comparison = _on_statistics(R.state_yield_comparison, "Mean rice and wheat yield per state.")
state_yield_long = _on_statistics(R.state_yield_long, "Mean rice and wheat yield per state, one row per crop.")
sugarcane_mean_trend = _on_statistics(R.sugarcane_mean_trend, "Mean district sugarcane production per year with bootstrap intervals.")
rice_wheat_mean_trend = _on_statistics(R.rice_wheat_mean_trend, "Mean district rice and wheat production per year with bootstrap intervals.")
millet_mean_trend = _on_statistics(R.millet_mean_trend, "Mean district millet production per year with bootstrap intervals.")
sorghum_season_mean = _on_statistics(R.sorghum_season_mean, "Mean district sorghum production per year and season with bootstrap intervals.")
area_yield_correlation = _on_statistics(R.area_yield_correlation, "Correlation of area and yield for every crop.")
crop_area_comparison = _on_statistics(R.crop_area_comparison, "Total area, mean area and mean yield of every crop.")


# --- SQL summaries ----------------------------------------------------------


rice_top_states_per_year = _on_statistics(R.rice_top_states_per_year, "Per year, the states ranked up to 3 by rice production.")
wheat_yield_increase = _on_statistics(R.wheat_yield_increase, "Districts whose wheat yield rose most over the latest five years.")
oilseed_growth_rate = _on_statistics(R.oilseed_growth_rate, "States with the highest oilseed growth over the latest five years.")
district_area_production_avg = _on_statistics(R.district_area_production_avg, "Mean area and production of the first ten districts by code.")
district_area_production_sum = _on_statistics(R.district_area_production_sum, "Total area and production of the first ten districts by code.")
cotton_top_state_years = _on_statistics(R.cotton_top_state_years, "The five largest state-year cotton totals.")
groundnut_top_districts = _on_statistics(R.groundnut_top_districts, "The ten district names with the most groundnut in 1996.")


def groundnut_all_districts(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Groundnut production of every district name in one year."""
    return R.groundnut_all_districts(read_stats(spark, data_dir), year)


groundnut_years_available = _on_statistics(R.groundnut_years_available, "Years with a reported groundnut production value.")
maize_yield_by_year = _on_statistics(R.maize_yield_by_year, "Mean maize yield of the ten latest years.")
oilseed_area_by_state = _on_statistics(R.oilseed_area_by_state, "The ten states with the most oilseed area.")
rice_yield_top_districts = _on_statistics(R.rice_yield_top_districts, "The ten district names with the largest summed rice yield.")
wheat_rice_top_states = _on_statistics(R.wheat_rice_top_states, "Yearly wheat and rice totals of the five top rice states.")
wheat_rice_listed_states = _on_statistics(R.wheat_rice_listed_states, "Yearly wheat and rice totals of five named states.")
district_area_production_correlation = _on_statistics(R.district_area_production_correlation, "Per district, correlation of area and production by crop.")
cotton_top_states_yearly_growth = _on_statistics(R.cotton_top_states_yearly_growth, "Year-over-year cotton growth in the five top cotton states.")
wheat_rice_top_states_last_decade = _on_statistics(R.wheat_rice_top_states_last_decade, "Yearly wheat and rice totals over the latest decade for its top rice states.")
district_yield_trend = _on_statistics(R.district_yield_trend, "Per district and crop, the least-squares change of yield per year.")
sorghum_by_state = _on_statistics(R.sorghum_by_state, "Kharif and rabi sorghum production per state and year.")
state_crop_share_by_year = _on_statistics(R.state_crop_share_by_year, "Each state's share of national production per crop and year.")
district_crop_ranking = _on_statistics(R.district_crop_ranking, "Districts ranked within each crop by production and by yield.")


# --- the dashboard ----------------------------------------------------------


def run_sql_text(spark: SparkSession, data_dir: str, query: str = DASHBOARD_EXTRACT) -> DataFrame:
    """The result of a caller's SQL text, which sees the statistics table as ``district_crop_stats``."""
    return run_sql(spark, read_stats(spark, data_dir), query, view=STATS_TABLE)


def dashboard_refresh(spark: SparkSession, data_dir: str, view: str = "dashboard", out_dir: str | None = None) -> DataFrame:
    """Write all dashboard reports as one table and point ``view`` at it, in place of the previous one."""
    return publish_dashboard(read_stats(spark, data_dir), view, out_dir or run_dir(spark, "dashboard"))
