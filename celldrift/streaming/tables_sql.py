"""DuckDB reference queries for the streaming output tables after all input is processed."""

from celldrift.plans.alarms_sql import MONITORED_ALARMS
from celldrift.plans.daily_sql import resting_raw_frames_sql
from celldrift.plans.ingest_sql import JSON_FRAMES
from celldrift.plans.resistance_sql import VOLTAGE_DELTAS
from celldrift.plans.shared_sql import (
    CODED_CAPACITY,
    SOC_DAYS,
    SOC_RUN_DAY,
    SUSPECT_CONDITION,
    TIMED_FRAMES,
    round_half_up,
    valid_timestamp_sql,
)

RECORD_OUTCOMES = f"""
    SELECT rowkey,
           CASE WHEN NOT readable THEN 'unreadable' WHEN coalesce(vin, '') = '' THEN 'no_vin'
                WHEN sent IS NULL THEN 'bad_time' ELSE 'accepted' END AS outcome,
           vin, CASE WHEN outcome = 'accepted' THEN sent::DATE END AS stat_date
    FROM (SELECT *, {valid_timestamp_sql("sending_time")} AS sent FROM ({JSON_FRAMES}))"""

REST_SESSIONS = f"""
    WITH parked AS (
        SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY vin ORDER BY epoch_s) AS pause
        FROM ({TIMED_FRAMES})
        WHERE charging_status = 3 AND total_current BETWEEN -2 AND 2 AND delay_days BETWEEN 0 AND 7)
    SELECT vin, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS frame_count,
           min(min_vofcells) AS lowest_cell_v, max(max_vofcells) AS highest_cell_v
    FROM (SELECT *, count(*) FILTER (pause > 10) OVER (PARTITION BY vin ORDER BY epoch_s) AS session
          FROM parked)
    GROUP BY vin, session HAVING end_s - start_s > 30"""

LIVE_PACK_ALARMS = f"SELECT * EXCLUDE (latest) FROM ({MONITORED_ALARMS})"

LIVE_TEMP_FEATURES = f"""
    SELECT vin, stat_date, probe, count(*) AS num, avg(reading - middle) AS mean_deviation
    FROM (SELECT *, generate_subscripts(temp_units, 1)::INT AS probe, unnest(temp_units) AS reading
          FROM ({resting_raw_frames_sql(7)}))
    GROUP BY ALL"""

VEHICLE_STATE = f"""
    SELECT DISTINCT ON (vin) vin, rowkey, sending_time, soc, charging_status, total_voltage,
           arg_max(mileage, (sending_time, rowkey)) FILTER (mileage > 0) OVER (PARTITION BY vin)
               AS mileage
    FROM ({TIMED_FRAMES}) WHERE delay_days >= 0 ORDER BY vin, sending_time DESC, rowkey DESC"""

LIVE_CURRENT_STEPS = f"""
    WITH pairs AS (
        SELECT *, lead(rowkey) OVER w AS next_rowkey, lead(vol_units) OVER w AS next_units,
               abs(lead(epoch_s) OVER w - epoch_s) AS apart_s,
               {round_half_up("abs(lead(total_current) OVER w - total_current)", 1)}::DOUBLE AS step_a
        FROM ({TIMED_FRAMES})
        WHERE delay_days = 0 AND total_current IS NOT NULL AND cells > 0
          AND len(vol_units) = cells AND list_count(vol_units) = cells
        WINDOW w AS (PARTITION BY vin, stat_date ORDER BY rowkey))
    SELECT rowkey, next_rowkey, vin, step_a, list_median(resistance) AS median_res,
           list_max(resistance) AS max_res, list_position(resistance, max_res)::INT AS max_cell
    FROM (SELECT *, [abs(change) / step_a FOR change IN {VOLTAGE_DELTAS}] AS resistance FROM pairs
          WHERE apart_s < 11 AND len(next_units) = cells AND step_a > 0
            AND step_a >= {CODED_CAPACITY} / 10)
    WHERE list_min(resistance) > 0"""

WATCHLIST = f"""
    SELECT vin, count(*) FILTER (max_diff >= 5) AS warn_days,
           max(stat_date) FILTER (max_diff >= 5) AS last_warn_day, max(max_diff) AS peak
    FROM ({SOC_DAYS}) WHERE stat_date >= {SOC_RUN_DAY} - 43 GROUP BY vin HAVING {SUSPECT_CONDITION}"""
