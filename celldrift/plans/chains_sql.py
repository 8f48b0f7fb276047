"""DuckDB reference queries for the end-to-end pipelines."""

from celldrift.plans.history_sql import SOC_HISTORY_MERGE, TEMP_HISTORY_MERGE
from celldrift.plans.shared_sql import PROBE_ARRAY
from celldrift.plans.weekly_sql import (
    SOC_PT,
    SOC_WARNINGS,
    TEMP_WARNINGS,
    TEMPERATURE_PT,
)

WEEKLY_SOC_RUN = f"""
    WITH merged AS MATERIALIZED (
        SELECT DISTINCT ON (vin, stat_date) * FROM ({SOC_HISTORY_MERGE})
        ORDER BY vin, stat_date, car_type NULLS LAST)
    SELECT * FROM (
        WITH soc_history AS (SELECT * FROM merged)
        SELECT *, {SOC_PT} AS pt FROM ({SOC_WARNINGS}))"""

_TEMP_WARNINGS_ALL_PROBES = TEMP_WARNINGS.replace(
    PROBE_ARRAY, f"list_concat({PROBE_ARRAY}, more_probes)"
)

WEEKLY_TEMP_RUN = f"""
    WITH merged AS MATERIALIZED ({TEMP_HISTORY_MERGE})
    SELECT * FROM (
        WITH temp_history AS (SELECT * FROM merged)
        SELECT *, {TEMPERATURE_PT} AS pt FROM ({_TEMP_WARNINGS_ALL_PROBES}))"""
