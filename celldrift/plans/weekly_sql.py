"""DuckDB reference queries for the weekly jobs."""

from celldrift.plans.alarms_sql import PACK_VOLTAGE_ALARM
from celldrift.plans.drift_sql import (
    DIAGNOSIS_CTES,
    RECENT_ACTIVITY,
    SUSPECT_VINS,
    first_critical_day_sql,
    trend_sql,
)
from celldrift.plans.history_sql import PROBE_VALUES
from celldrift.plans.shared_sql import (
    LATEST_VEHICLE_INFO,
    SOC_DAYS,
    SOC_RUN_DAY,
    SUSPECT_CONDITION,
    TEMPERATURE_DAYS,
    TEMPERATURE_RUN_DAY,
    round_half_up,
    round_deviation,
)

SOC_PT = f"strftime({SOC_RUN_DAY}, '%Y%m%d')"

TEMPERATURE_PT = f"strftime({TEMPERATURE_RUN_DAY} - 1, '%Y%m%d')"

VEHICLE_LOCATIONS = f"""
    SELECT DISTINCT vin, province, city FROM vehicle_locations
    WHERE pt = strftime({SOC_RUN_DAY} - 1, '%Y%m%d')"""

SOC_CAR_FILTER = f"""
    SELECT vin, stat_date, start_mileage, end_mileage, num, delta_soc, max_diff, car_type,
           {SOC_PT} AS pt
    FROM ({SOC_DAYS}) WHERE vin IN ({SUSPECT_VINS})"""

SOC_WARNING_DETAILS = f"""
    {DIAGNOSIS_CTES}
    SELECT vin, 'U' || cell AS abnormal_units, level,
           CASE WHEN high_risk THEN '高' WHEN max_soc >= 10 THEN '中' WHEN max_soc >= 5 THEN '低'
           END AS warn_level,
           start_date AS start_time, end_date AS end_time,
           CASE WHEN high_risk THEN '请立即维修' WHEN max_soc >= 5 THEN '请联系供应商确认'
           END AS suggestion,
           {round_half_up("end_mileage", 1)}::DOUBLE AS mileage,
           CASE WHEN high_risk THEN '单体ΔSOC趋劣' WHEN max_soc >= 5 THEN '单体ΔSOC离群' END
               || ', 最近7天Max(ΔSOC)=' || {round_deviation("max_soc")} || '%' AS fault_details,
           province || city AS warn_location, judge_1, judge_2, judge_3, judge_4, judge_5,
           inflection_type, bad_day, bad_mileage, '18' AS warn_kind,
           car_type, pkg_type, declare_type
    FROM levels JOIN judges USING (vin, cell) JOIN inflections USING (vin, cell)
    JOIN ({RECENT_ACTIVITY}) USING (vin)
    LEFT JOIN ({LATEST_VEHICLE_INFO}) USING (vin) LEFT JOIN ({VEHICLE_LOCATIONS}) USING (vin)
    WHERE level >= 0"""

SOC_WARNINGS = f"""
    SELECT vin, warn_level, 'None' AS longitude, 'None' AS latitude, start_time, end_time,
           abnormal_units, suggestion, mileage, fault_details, warn_kind,
           car_type, pkg_type, declare_type
    FROM ({SOC_WARNING_DETAILS}) WHERE level < 4"""

TEMP_CAR_FILTER = f"""
    WITH days AS MATERIALIZED ({TEMPERATURE_DAYS})
    SELECT * EXCLUDE (pt), {TEMPERATURE_PT} AS pt FROM days
    WHERE vin IN (SELECT vin FROM days WHERE stat_date >= {TEMPERATURE_RUN_DAY} - 43
                  GROUP BY vin HAVING {SUSPECT_CONDITION})"""

TEMP_TREND = f"""
    WITH trends AS (
        SELECT vin, min(stat_date) AS start_date, max(stat_date) AS end_date, max(max_diff) AS peak,
               first(max_diff ORDER BY x) AS first_diff, last(max_diff ORDER BY x) AS last_diff,
               max(x) AS last_x, {trend_sql("smooth", "x")}
        FROM (SELECT *, stat_date - min(stat_date) OVER w AS x,
                     avg(max_diff) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smooth
              FROM ({TEMP_CAR_FILTER}) WHERE max_diff IS NOT NULL
              WINDOW w AS (PARTITION BY vin ORDER BY stat_date))
        GROUP BY vin),
    worst AS (
        SELECT DISTINCT ON (vin) vin, probe FROM ({PROBE_VALUES})
        GROUP BY vin, probe HAVING count(deviation) = count(*)
        ORDER BY vin, abs(last(deviation ORDER BY stat_date)) DESC, probe)
    SELECT vin, start_date, end_date, date30, if(flagged, first_diff, 0) AS start_temp,
           if(flagged, last_diff, 0) AS end_temp, if(flagged, coalesce(probe, 0), 0) AS probe
    FROM (SELECT *, start_date + {first_critical_day_sql("0", "last_x + 89")} AS date30,
                 date30 IS NOT NULL
                 OR peak >= 10 AND round_even(first_diff, 0) <= round_even(last_diff, 0) AS flagged
          FROM trends)
    LEFT JOIN worst USING (vin)"""

TEMP_WARNINGS = f"""
    SELECT vin, urgency::VARCHAR AS warn_level, 'None' AS longitude, 'None' AS latitude,
           start_date AS start_time, end_date AS end_time, 'U' || probe AS abnormal_units,
           ['更换模组，请及时维修', '更换模组，请在预测日期前维修', '更换模组，请立刻维修'][urgency]
               AS suggestion,
           'None' AS mileage,
           '当前温度偏差=' || shown || '℃, '
               || ['有恶化迹象', '预计于' || date30 || '达到30℃', '近期已达到30℃'][urgency]
               AS fault_details,
           '48' AS warn_kind, car_type, pkg_type, declare_type
    FROM (SELECT *, {round_deviation("end_temp")} AS shown,
                 CASE WHEN shown >= 29 THEN 3 WHEN date30 > {TEMPERATURE_RUN_DAY} THEN 2 ELSE 1
                 END AS urgency
          FROM ({TEMP_TREND}) WHERE probe != 0 AND end_temp > 10)
    JOIN ({LATEST_VEHICLE_INFO}) USING (vin)"""

WARNING_FEED = f"""
    SELECT *, CASE WHEN warn_level IN ('3', '高') THEN 3 WHEN warn_level IN ('2', '中') THEN 2 ELSE 1
              END AS severity
    FROM (SELECT 'pack' AS source, strftime(start_time, '%Y%m%d') AS pt, *
          FROM ({PACK_VOLTAGE_ALARM})
          UNION ALL SELECT 'soc', {SOC_PT}, * FROM ({SOC_WARNINGS})
          UNION ALL SELECT 'temp', {TEMPERATURE_PT}, * REPLACE (NULL::DOUBLE AS mileage)
                    FROM ({TEMP_WARNINGS}))"""
