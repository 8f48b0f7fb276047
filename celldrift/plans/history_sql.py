"""DuckDB SQL equivalents of the history jobs."""

from celldrift.plans.daily_sql import (
    SOC_FEATURE_DAILY,
    TEMP_FEATURE_DAILY,
    resting_raw_frames_sql,
)
from celldrift.plans.drift_sql import first_critical_day_sql, trend_sql
from celldrift.plans.shared_sql import (
    PROBE_ARRAY,
    SOC_DAYS,
    SOC_VALUES,
    TEMPERATURE_DAYS,
    zero_if_noise,
)

SOC_HISTORY_MERGE = f"""
    WITH fresh AS MATERIALIZED (
        SELECT *, strftime(stat_date, '%Y%m%d') AS pt FROM ({SOC_FEATURE_DAILY}))
    SELECT * EXCLUDE (max_diff) FROM ({SOC_DAYS}) stored
    WHERE NOT EXISTS (
        SELECT 1 FROM fresh
        WHERE fresh.pt = stored.pt AND fresh.car_type IS NOT DISTINCT FROM stored.car_type)
    UNION ALL SELECT * FROM fresh"""

TEMP_HISTORY_MERGE = f"""
    WITH later_probes AS (
        SELECT vin, stat_date, list(mean ORDER BY probe) AS more_probes
        FROM (SELECT vin, stat_date, probe, avg(temp_units[probe] - middle) AS mean
              FROM (SELECT *, unnest(range(33, probes + 1)) AS probe FROM ({resting_raw_frames_sql(0)}))
              GROUP BY ALL)
        GROUP BY ALL),
    fresh AS MATERIALIZED (
        SELECT *, strftime(stat_date, '%Y%m%d') AS pt
        FROM ({TEMP_FEATURE_DAILY}) LEFT JOIN later_probes USING (vin, stat_date))
    SELECT * FROM fresh UNION ALL BY NAME
    SELECT * EXCLUDE (max_diff) FROM ({TEMPERATURE_DAYS}) WHERE pt NOT IN (SELECT pt FROM fresh)"""

RETAIN_LAST_PARTITIONS = """
    SELECT pt, row_number() OVER (ORDER BY pt DESC) <= 90 AS kept, count(*) AS row_count,
           count(DISTINCT vin) AS vehicles
    FROM soc_history GROUP BY pt"""

CELL_CSV_EXPORT = f"""
    SELECT vin, stat_date, start_mileage, end_mileage, num, car_type,
           [delta_soc[i] FOR i IN range(1, width + 1)] AS cell_values
    FROM (SELECT *, greatest(max(len(delta_soc)) OVER (), 1) AS width FROM ({SOC_DAYS}))"""

OUTLIER_CELLS = f"""
    WITH cell_values AS MATERIALIZED ({SOC_VALUES}),
    chosen AS (
        SELECT vin, cell, if(max(v) > 5, 'over_limit', 'largest_mean') AS reason
        FROM cell_values GROUP BY vin, cell
        QUALIFY max(v) > 5 OR max(max(v)) OVER (PARTITION BY vin) <= 5
            AND row_number() OVER (PARTITION BY vin ORDER BY round(sum(abs(v)), 9) DESC, cell) = 1)
    SELECT vin, cell, stat_date, start_mileage, v AS deviation, reason
    FROM cell_values JOIN chosen USING (vin, cell)"""

SMOOTHED_CELL_SERIES = f"""
    SELECT vin, cell, stat_date, end_mileage, v AS deviation,
           avg(v) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smoothed,
           v - lag(v) OVER w AS change_1, v - lag(v, 2) OVER w AS change_2
    FROM ({SOC_VALUES}) WINDOW w AS (PARTITION BY vin, cell ORDER BY stat_date)"""

LINEAR_TREND = f"""
    SELECT vin, cell, point_count, slope, {zero_if_noise("intercept", "1e-12")} AS intercept,
           origin + {first_critical_day_sql("last_x", "last_x + 89")} AS date30
    FROM (SELECT vin, cell, count(*) AS point_count, min(stat_date) AS origin, max(x) AS last_x,
                 {trend_sql("smoothed", "x")}
          FROM (SELECT *, stat_date - min(stat_date) OVER (PARTITION BY vin, cell) AS x
                FROM ({SMOOTHED_CELL_SERIES}))
          GROUP BY vin, cell)"""

PROBE_VALUES = f"""
    SELECT vin, stat_date, generate_subscripts({PROBE_ARRAY}, 1)::INT AS probe,
           unnest({PROBE_ARRAY}) AS deviation
    FROM ({TEMPERATURE_DAYS}) WHERE max_diff IS NOT NULL"""

MAX_DEVIATION_PROBE = f"""
    WITH worst AS (
        SELECT DISTINCT ON (vin, stat_date) * FROM ({PROBE_VALUES})
        ORDER BY vin, stat_date, abs(deviation) DESC NULLS LAST, probe)
    SELECT vin, stat_date, probe, deviation,
           row_number() OVER (PARTITION BY vin, probe, island ORDER BY stat_date)::INT AS streak
    FROM (SELECT *, row_number() OVER (PARTITION BY vin ORDER BY stat_date)
                    - row_number() OVER (PARTITION BY vin, probe ORDER BY stat_date) AS island
          FROM worst)"""
