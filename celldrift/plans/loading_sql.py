"""DuckDB reference queries for the loading jobs."""

from celldrift.plans.ingest_sql import JSON_FRAMES
from celldrift.plans.shared_sql import PLAUSIBLE_PROBES, valid_timestamp_sql

CLEAN_FRAMES = f"""
    WITH decoded AS MATERIALIZED (
        SELECT *, {valid_timestamp_sql("sending_time")} AS sent FROM ({JSON_FRAMES}))
    SELECT rowkey, vin, sent::DATE AS stat_date, total_current, mileage, vol_units,
           count(*) OVER reading - 1 AS dropped
    FROM decoded
    WHERE vin IS NOT NULL AND sent IS NOT NULL AND total_voltage != 0 AND len(vol_units) = cells
      AND list_count(vol_units) = cells AND list_unique(vol_units) > 1 AND {PLAUSIBLE_PROBES}
    WINDOW reading AS (PARTITION BY vin, bir, total_current, vol_units, motor_voltage)
    QUALIFY rowkey = min(rowkey) OVER reading"""

_KEYED_RECORDS = """
    SELECT *, CASE WHEN regexp_full_match(rowkey, '(?s).+[0-9A-Z]{6}')
                   THEN array_to_string(list_reverse(string_split(rowkey[:-7], '')), '')
              END AS key_vin,
           list_sum([(instr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', rowkey[-i]) - 1)
                     * (36 ** (i - 1))::BIGINT FOR i IN range(1, 7)]) AS key_s
    FROM frame_records"""

ROW_STORE_INVENTORY = f"""
    SELECT key_vin, if(key_vin IS NULL, NULL, DATE '1970-01-01' + (key_s // 86400)::INT) AS key_day,
           count(*) AS record_count, min(rowkey) AS first_rowkey, max(rowkey) AS last_rowkey,
           coalesce(sum(strlen(json_text)), 0)::BIGINT AS text_bytes
    FROM ({_KEYED_RECORDS}) GROUP BY ALL"""

FAULTY_VEHICLES_RECORDS = f"""
    SELECT rowkey, json_text FROM ({_KEYED_RECORDS})
    WHERE key_vin IN (SELECT upper(vin) FROM inspections WHERE fault_found = 1)"""
