"""DuckDB reference queries for the fully loaded live tables and the first weekly run."""

from celldrift.plans.alarms_sql import PACK_VOLTAGE_ALARM
from celldrift.plans.history_sql import SOC_HISTORY_MERGE, TEMP_HISTORY_MERGE
from celldrift.plans.shared_sql import PROBE_ARRAY
from celldrift.plans.weekly_sql import (
    SOC_PT,
    SOC_WARNINGS,
    TEMP_WARNINGS,
    TEMPERATURE_PT,
)

_RETENTION_FILTER = "QUALIFY dense_rank() OVER (ORDER BY pt DESC) <= 90"

LIVE_TABLES = f"""
    SELECT 'soc' AS target, pt, vin, car_type, NULL::VARCHAR AS fault_details, num,
           end_mileage AS mileage, delta_soc AS deviations
    FROM ({SOC_HISTORY_MERGE}) {_RETENTION_FILTER}
    UNION ALL
    SELECT 'temp', pt, vin, NULL, NULL, num, end_mileage, {PROBE_ARRAY}
    FROM ({TEMP_HISTORY_MERGE}) {_RETENTION_FILTER}
    UNION ALL
    SELECT 'alarm', strftime(start_time, '%Y%m%d'), vin, car_type, fault_details, NULL,
           mileage, NULL
    FROM ({PACK_VOLTAGE_ALARM})"""

RETAINED_DAY_NOTICES = f"""
    WITH kept_soc AS (FROM soc_history {_RETENTION_FILTER}),
         kept_temp AS (FROM temp_history {_RETENTION_FILTER})
    FROM (
        WITH soc_history AS (FROM kept_soc), temp_history AS (FROM kept_temp)
        SELECT 'soc' AS source, {SOC_PT} AS pt, * FROM ({SOC_WARNINGS})
        UNION ALL
        SELECT 'temp', {TEMPERATURE_PT}, * REPLACE (NULL AS mileage) FROM ({TEMP_WARNINGS}))"""
