"""Column lists and types of the district-by-year crop panel.

The panel has one row per district and year.  Each of the 14 crops carries
three measures: area (1000 ha), production (1000 tonnes) and yield (kg/ha).
``sorghum`` is roughly kharif plus rabi sorghum and ``oilseeds`` is a total
that includes groundnut, sunflower and soyabean, so summing across all crops
double counts.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 crops, in the panel's column order.
CROPS: tuple[str, ...] = (
    "rice",
    "wheat",
    "kharif_sorghum",
    "rabi_sorghum",
    "sorghum",
    "pearl_millet",
    "maize",
    "finger_millet",
    "groundnut",
    "sunflower",
    "soyabean",
    "oilseeds",
    "sugarcane",
    "cotton",
)

# The three measures kept for every crop, in column order.
METRICS: tuple[str, ...] = ("area", "production", "yield")

ID_COLUMNS: tuple[str, ...] = ("dist_code", "year", "state_name", "dist_name")
NAME_COLUMNS: tuple[str, ...] = ("state_name", "dist_name")

# The 42 crop measures, crop by crop.
MEASURES: tuple[str, ...] = tuple(f"{crop}_{metric}" for crop in CROPS for metric in METRICS)

# The 46 panel columns in table order.
PANEL_COLUMNS: tuple[str, ...] = ID_COLUMNS + MEASURES

# The 44 numeric panel columns that decide whether a raw row is clean.
NUMERIC_PANEL_COLUMNS: tuple[str, ...] = ("dist_code", "year") + MEASURES

GROWTH_COLUMNS: tuple[str, ...] = tuple(f"{crop}_growth" for crop in CROPS)

# Largest text length the statistics table accepts for a name.
MAX_NAME_LENGTH = 255


def measure(crop: str, metric: str) -> str:
    return f"{crop}_{metric}"


def clean_panel_schema() -> T.StructType:
    """Schema of the cleaned panel: integral measures after truncation."""
    fields = [
        T.StructField("dist_code", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("dist_name", T.StringType()),
    ]
    fields += [T.StructField(m, T.LongType()) for m in MEASURES]
    return T.StructType(fields)


def enriched_panel_schema() -> T.StructType:
    """Schema of the clean panel with one composite growth column per crop."""
    return T.StructType(
        clean_panel_schema().fields + [T.StructField(g, T.LongType()) for g in GROWTH_COLUMNS]
    )


def stats_table_ddl() -> str:
    """Column definitions of the typed statistics table, in table order."""
    parts = ["dist_code INT", "year INT", "state_name VARCHAR(255)", "dist_name VARCHAR(255)"]
    parts += [f"{m} INT" for m in MEASURES]
    return ", ".join(parts)
