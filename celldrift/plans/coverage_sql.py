"""DuckDB reference query for the coverage report."""

from celldrift.plans.daily_sql import SOC_FEATURE_DAILY
from celldrift.plans.rests_sql import IS_MONITORED
from celldrift.plans.shared_sql import LOAD_DAY, LATEST_VEHICLE_INFO, TIMED_FRAMES

_WINDOW_START = f"(SELECT max({LOAD_DAY}) - 42 FROM frames)"

UNSCREENED_VEHICLES = f"""
    WITH staged AS MATERIALIZED (
        SELECT vin, rowkey, delay_days = 0 AS is_on_time,
               is_on_time AND {IS_MONITORED}
                   AND declare_type IN (SELECT declare_type FROM ocv_curves) AS is_covered,
               charging_status = 3 AND total_voltage != 0 AND abs(total_current) <= 2 AS is_parked
        FROM ({TIMED_FRAMES}) WHERE {LOAD_DAY} >= {_WINDOW_START})
    SELECT vin, car_type, declare_type, count(rowkey) AS received,
           count(*) FILTER (is_on_time) AS on_time, count(*) FILTER (is_covered) AS covered,
           count(*) FILTER (is_covered AND is_parked) AS resting,
           CASE 0 WHEN received THEN 'silent' WHEN on_time THEN 'never_on_time'
                  WHEN covered THEN 'model_not_covered' WHEN resting THEN 'never_resting'
                  ELSE 'no_usable_rest' END AS reason,
           (SELECT max(pt) FROM frames WHERE frames.vin = fleet.vin) AS last_pt
    FROM ({LATEST_VEHICLE_INFO}) fleet LEFT JOIN staged USING (vin)
    WHERE vin NOT IN (SELECT vin FROM ({SOC_FEATURE_DAILY}) WHERE stat_date >= {_WINDOW_START})
    GROUP BY fleet.vin, car_type, declare_type"""
