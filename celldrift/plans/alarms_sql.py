"""DuckDB reference queries for the pack alarm jobs."""

from celldrift.plans.rests_sql import IS_MONITORED, resting_frames_sql
from celldrift.plans.shared_sql import forall_sql


def raised_alarms_sql(frames: str, under_mv: int, over_mv: int) -> str:
    """Build a query returning one row per raised alarm, with the day's ``latest`` alarm frame."""
    return f"""
        SELECT DISTINCT vin, stat_date, alarm, frame_count, day_frames,
               first({{mileage: mileage, car_type: car_type, pkg_type: pkg_type,
                       declare_type: declare_type}})
                   OVER (PARTITION BY vin, stat_date ORDER BY rowkey DESC) AS latest
        FROM (SELECT *, count(*) OVER (PARTITION BY vin, stat_date, alarm) AS frame_count,
                     count(*) OVER (PARTITION BY vin, stat_date) AS day_frames
              FROM (SELECT *, CASE WHEN {forall_sql("vol_units", f"x <= {under_mv}")} THEN 'under'
                                   WHEN {forall_sql("vol_units", f"x >= {over_mv}")} THEN 'over'
                              END AS alarm
                    FROM ({frames})))
        WHERE alarm IS NOT NULL AND frame_count >= 10 AND 2 * frame_count >= day_frames"""


MONITORED_ALARMS = raised_alarms_sql(resting_frames_sql(IS_MONITORED), 2500, 4500)

PACK_VOLTAGE_ALARM = f"""
    SELECT vin, '3' AS warn_level, 'None' AS longitude, 'None' AS latitude,
           stat_date AS start_time, stat_date AS end_time, 'PACK' AS abnormal_units,
           '更换模组，请立刻维修' AS suggestion, latest.mileage,
           CASE alarm WHEN 'under' THEN '整包欠压' ELSE '整包过压' END AS fault_details,
           '18' AS warn_kind, latest.car_type, latest.pkg_type, latest.declare_type
    FROM ({MONITORED_ALARMS})"""

_WITH_CHEMISTRY = (
    f"SELECT * FROM ({resting_frames_sql()}) LEFT JOIN pack_models USING (declare_type)"
)

PACK_VOLTAGE_ALARM_LFP = f"""
    SELECT vin, stat_date, alarm, frame_count, frame_count / day_frames AS frame_share,
           latest.mileage
    FROM ({raised_alarms_sql(_WITH_CHEMISTRY + " WHERE chemistry = 'LFP'", 2000, 3700)})"""

PACK_VOLTAGE_FLAGS = f"""
    WITH flagged AS (
        SELECT rowkey, vin, stat_date, min(cell) AS first_cell,
               CASE WHEN mv <= if(chemistry = 'LFP', 2000, 2500) THEN 1
                    WHEN mv >= if(chemistry = 'LFP', 3700, 4500) THEN 2 ELSE 0 END AS flag
        FROM (SELECT *, generate_subscripts(vol_units, 1) AS cell, unnest(vol_units) AS mv
              FROM ({_WITH_CHEMISTRY}))
        GROUP BY ALL)
    SELECT vin, stat_date, vol_flag, count(*) AS frame_count,
           count(*) / sum(count(*)) OVER (PARTITION BY vin, stat_date) AS frame_share
    FROM (SELECT rowkey, vin, stat_date,
                 string_agg(flag::VARCHAR, ',' ORDER BY first_cell) AS vol_flag
          FROM flagged GROUP BY ALL)
    GROUP BY vin, stat_date, vol_flag"""
