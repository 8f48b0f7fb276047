"""DuckDB reference queries for the publishing jobs."""

from celldrift.plans import weekly_sql
from celldrift.plans.alarms_sql import PACK_VOLTAGE_ALARM
from celldrift.plans.daily_sql import SOC_FEATURE_DAILY, TEMP_FEATURE_DAILY
from celldrift.plans.weekly_sql import SOC_PT, TEMPERATURE_PT

_LEADING_COLUMNS = (
    "target, pt, vin, abnormal_units, level, warn_level, longitude, latitude"
)

SOC_DIAGNOSIS_PUBLISH = f"""
    SELECT {_LEADING_COLUMNS}, * EXCLUDE ({_LEADING_COLUMNS}) FROM (
        SELECT *, 'details' AS target, {SOC_PT} AS pt FROM ({weekly_sql.SOC_WARNING_DETAILS})
        UNION ALL BY NAME
        SELECT *, 'warnings' AS target, {SOC_PT} AS pt FROM ({weekly_sql.SOC_WARNINGS}))"""

_PT_FROM_STAT_DATE = "strftime(stat_date, '%Y%m%d')"

# Table name -> (source query, partition expression, car type expression).
_PUBLISHED_TABLES = {
    "soc_feature_daily": (SOC_FEATURE_DAILY, _PT_FROM_STAT_DATE, "car_type"),
    "temp_feature_daily": (TEMP_FEATURE_DAILY, _PT_FROM_STAT_DATE, "''"),
    "pack_voltage_alarm": (
        PACK_VOLTAGE_ALARM,
        "strftime(start_time, '%Y%m%d')",
        "car_type",
    ),
    "soc_car_filter": (weekly_sql.SOC_CAR_FILTER, "pt", "car_type"),
    "soc_warning_details": (weekly_sql.SOC_WARNING_DETAILS, SOC_PT, "car_type"),
    "soc_warnings": (weekly_sql.SOC_WARNINGS, SOC_PT, "car_type"),
    "temp_car_filter": (weekly_sql.TEMP_CAR_FILTER, "pt", "''"),
    "temp_warnings": (weekly_sql.TEMP_WARNINGS, TEMPERATURE_PT, "car_type"),
}

CATALOG_PUBLISH = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, pt, car_type, count(*) AS row_count,
               count(DISTINCT vin) AS vehicles
        FROM (SELECT vin, {pt} AS pt, nullif({car_type}, '') AS car_type FROM ({query}))
        GROUP BY ALL""" for name, (query, pt, car_type) in _PUBLISHED_TABLES.items()
)
