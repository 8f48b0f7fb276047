"""DuckDB reference queries for the fleet reports."""

from celldrift.plans.shared_sql import (
    LATEST_VEHICLE_INFO,
    SOC_DAYS,
    SOC_RUN_DAY,
    SOC_VALUES,
    SUSPECT_CONDITION,
    TEMPERATURE_DAYS,
    TEMPERATURE_RUN_DAY,
)
from celldrift.plans.weekly_sql import VEHICLE_LOCATIONS, SOC_WARNINGS

DEVIATION_BY_MILEAGE = f"""
    SELECT car_type, floor(end_mileage / 10000)::BIGINT * 10000 AS band_km,
           count(*) AS vehicle_days, count(DISTINCT vin) AS vehicles,
           quantile_cont(max_diff, 0.5) AS p50,
           quantile_cont(max_diff, 0.95) AS p95, quantile_cont(max_diff, 0.99) AS p99,
           count(*) FILTER (max_diff >= 5) / count(*) AS share_over_5
    FROM ({SOC_DAYS}) WHERE max_diff IS NOT NULL AND end_mileage > 0 GROUP BY ALL"""

WORST_CELLS_PER_MODEL = f"""
    SELECT pkg_type,
           row_number() OVER (PARTITION BY pkg_type ORDER BY max(v) DESC, vin, cell)::INT AS place,
           vin, cell, max(v) AS peak, first(stat_date ORDER BY v DESC, stat_date) AS peak_day,
           avg(v) AS mean_deviation
    FROM ({SOC_VALUES}) JOIN ({LATEST_VEHICLE_INFO}) USING (vin)
    WHERE stat_date >= {SOC_RUN_DAY} - 43 AND pkg_type IS NOT NULL
    GROUP BY pkg_type, vin, cell QUALIFY place <= 20"""

CAR_FILTER_BACKTEST = f"""
    WITH days AS MATERIALIZED ({SOC_DAYS}),
    mondays AS (
        SELECT * FROM (
            SELECT unnest(generate_series(min(stat_date) + 1, max(stat_date) + 1,
                                          INTERVAL 1 DAY))::DATE AS run_day
            FROM days)
        WHERE isodow(run_day) = 1),
    listed AS (
        SELECT run_day, vin, count(*) FILTER (max_diff >= 5) AS warn_days, max(max_diff) AS peak,
               lag(run_day) OVER (PARTITION BY vin ORDER BY run_day) AS listed_before
        FROM mondays JOIN days ON stat_date BETWEEN run_day - 43 AND run_day - 1
        GROUP BY run_day, vin HAVING {SUSPECT_CONDITION})
    SELECT run_day, vin, warn_days, peak,
           ((run_day - max(run_day) FILTER (listed_before IS DISTINCT FROM run_day - 7)
                       OVER (PARTITION BY vin ORDER BY run_day)) // 7 + 1)::INT AS weeks_in_a_row,
           listed_before IS NULL AS first_time
    FROM listed"""

CROSS_SIGNAL_SUSPECTS = f"""
    WITH vehicles AS (
        SELECT vin, count(*) FILTER (s.max_diff >= 5) AS soc_days, max(s.max_diff) AS soc_peak,
               count(*) FILTER (t.max_diff >= 5) AS temp_days, max(t.max_diff) AS temp_peak,
               count(*) FILTER (s.max_diff >= 5 AND t.max_diff >= 5) AS shared_days,
               soc_days >= 3 OR soc_peak >= 10 AS by_soc,
               temp_days >= 3 OR temp_peak >= 10 AS by_temp
        FROM ({SOC_DAYS}) s FULL JOIN ({TEMPERATURE_DAYS}) t USING (vin, stat_date)
        WHERE stat_date >= greatest({SOC_RUN_DAY}, {TEMPERATURE_RUN_DAY}) - 43
        GROUP BY vin)
    SELECT vin, CASE WHEN by_soc AND by_temp THEN 'both' WHEN by_soc THEN 'soc' ELSE 'temp'
                END AS signals,
           * EXCLUDE (vin, by_soc, by_temp)
    FROM vehicles WHERE by_soc OR by_temp"""

_WARNED = f"""
    SELECT vin, CASE WHEN bool_or(warn_level = '高') THEN 'high'
                     WHEN bool_or(warn_level = '中') THEN 'medium' ELSE 'low' END AS worst
    FROM ({SOC_WARNINGS}) GROUP BY vin"""

REGIONAL_WARNING_RATES = f"""
    SELECT CASE grouping(province, car_type) WHEN 0 THEN 'province_type' WHEN 1 THEN 'province'
                ELSE 'fleet' END AS grain,
           province, car_type, count(*) AS vehicles, count(worst) AS warned,
           count(*) FILTER (worst = 'high') AS high_risk, warned / vehicles AS warned_share
    FROM ({LATEST_VEHICLE_INFO}) LEFT JOIN ({VEHICLE_LOCATIONS}) USING (vin) LEFT JOIN ({_WARNED}) USING (vin)
    GROUP BY ROLLUP (province, car_type) HAVING count(*) > 0"""

WARNING_HIT_RATE = f"""
    SELECT coalesce(worst, 'none') AS grade, count(*) AS inspected,
           count(*) FILTER (found) AS faulty, faulty / inspected AS hit_rate,
           faulty / nullif(sum(faulty) OVER (), 0) AS fault_share
    FROM (SELECT vin, bool_or(fault_found = 1) AS found FROM inspections
          WHERE inspected_on::DATE >= {SOC_RUN_DAY} AND fault_found IS NOT NULL GROUP BY vin)
    LEFT JOIN ({_WARNED}) USING (vin) GROUP BY grade"""
