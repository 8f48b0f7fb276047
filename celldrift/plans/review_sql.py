"""DuckDB reference queries for the review jobs."""

from celldrift.plans.history_sql import MAX_DEVIATION_PROBE
from celldrift.plans.reports_sql import CROSS_SIGNAL_SUSPECTS
from celldrift.plans.shared_sql import (
    LATEST_VEHICLE_INFO,
    SOC_DAYS,
    SOC_RUN_DAY,
    TEMPERATURE_DAYS,
)

SUSPECT_TIMELINES = f"""
    WITH days AS (
        SELECT vin, stat_date,
               if(s.max_diff IS NULL, NULL, list_position(delta_soc, s.max_diff))::INT AS soc_cell,
               s.max_diff AS soc_deviation, probe, deviation AS temp_deviation,
               coalesce(s.end_mileage, t.end_mileage) AS mileage
        FROM ({SOC_DAYS}) s FULL JOIN ({TEMPERATURE_DAYS}) t USING (vin, stat_date)
        LEFT JOIN ({MAX_DEVIATION_PROBE}) USING (vin, stat_date)),
    carried AS (
        SELECT *, (SELECT arg_max(pack_code, pt) FROM vehicle_info i WHERE i.vin = days.vin
                   AND pack_code IS NOT NULL AND pt <= strftime(stat_date, '%Y%m%d')) AS pack_code
        FROM days WHERE vin IN (SELECT vin FROM ({CROSS_SIGNAL_SUSPECTS})))
    SELECT carried.*, car_type, pkg_type, carried.pack_code = newest.pack_code AS still_fitted
    FROM carried LEFT JOIN ({LATEST_VEHICLE_INFO}) newest USING (vin)"""

SCREEN_RULE_OUTCOMES = f"""
    WITH labels AS (
        SELECT vin, max(fault_found) AS label FROM inspections
        WHERE inspected_on::DATE >= {SOC_RUN_DAY} GROUP BY vin),
    vehicles AS (
        SELECT vin, day_limit, count(*) FILTER (max_diff >= day_limit) AS days,
               max(max_diff) AS peak
        FROM ({SOC_DAYS}), range(1, 31) limits(day_limit)
        WHERE stat_date >= {SOC_RUN_DAY} - 43 GROUP BY ALL),
    rules AS (
        SELECT a.range::INT AS min_days, b.range::INT AS day_limit, c.range::INT AS peak_limit
        FROM range(1, 44) a, range(1, 31) b, range(1, 31) c
        WHERE b.range <= c.range AND EXISTS (FROM soc_history)),
    outcomes AS MATERIALIZED (
        SELECT rules.*, count(vin) AS suspects, count(*) FILTER (label = 1) AS confirmed,
               count(*) FILTER (label = 0) AS false_alarms
        FROM rules LEFT JOIN (FROM vehicles LEFT JOIN labels USING (vin)) v
          ON v.day_limit = rules.day_limit AND (days >= min_days OR peak >= peak_limit)
        GROUP BY ALL)
    SELECT *, (SELECT count(*) FROM labels WHERE label = 1) - confirmed AS missed, NOT EXISTS (
               FROM (SELECT DISTINCT suspects, confirmed FROM outcomes) other
               WHERE other.confirmed > o.confirmed AND other.suspects <= o.suspects
                  OR other.confirmed = o.confirmed AND other.suspects < o.suspects) AS efficient
    FROM outcomes o"""
