"""DuckDB reference queries for the resistance jobs."""

from celldrift.plans.daily_sql import daily_arrays_sql
from celldrift.plans.ingest_sql import JSON_FRAMES
from celldrift.plans.shared_sql import (
    CODED_CAPACITY,
    LATEST_VEHICLE_INFO,
    PLAUSIBLE_PROBES,
    SOC_VALUES,
    in_model_range,
    zero_if_noise,
    valid_timestamp_sql,
)

_STEPS = f"""
    WITH decoded AS MATERIALIZED (
        SELECT *, {valid_timestamp_sql("sending_time")} AS sent FROM ({JSON_FRAMES})),
    fresh AS (
        SELECT *, sent::DATE AS stat_date, epoch(sent)::BIGINT AS epoch_s FROM decoded
        WHERE sent IS NOT NULL AND total_voltage != 0 AND len(vol_units) = cells
          AND list_count(vol_units) = cells AND list_unique(vol_units) > 1 AND {PLAUSIBLE_PROBES}
        QUALIFY rowkey = min(rowkey) OVER (
            PARTITION BY vin, bir, total_current, vol_units, motor_voltage)),
    steps AS (
        SELECT fresh.*, declare_type, {CODED_CAPACITY} AS capacity_ah,
               lead(rowkey) OVER in_order AS next_rowkey,
               lead(vol_units) OVER in_order AS next_units,
               round(abs(lead(total_current) OVER in_order - total_current), 1) AS step_a
        FROM fresh JOIN ({LATEST_VEHICLE_INFO}) USING (vin)
        WINDOW in_order AS (PARTITION BY vin, stat_date ORDER BY rowkey)
        QUALIFY step_a >= capacity_ah / 10)
    SELECT *, coalesce(epoch_s - lag(epoch_s) OVER (PARTITION BY vin, stat_date ORDER BY rowkey)
                       >= 11, false) AS is_break
    FROM steps"""

CURRENT_STEP_FRAMES = f"""
    SELECT rowkey, vin, stat_date, epoch_s, next_rowkey, step_a, capacity_ah FROM ({_STEPS})"""

RESISTANCE_DAY_COVERAGE = f"""
    SELECT vin, stat_date, count(*) AS step_count, count(*) FILTER (is_break) AS break_count,
           step_count - break_count AS run_frames, break_count >= 100 AS qualifies_by_breaks,
           run_frames >= 100 AS qualifies_by_frames
    FROM ({_STEPS}) GROUP BY vin, stat_date"""

VOLTAGE_DELTAS = "[next_units[i] - vol_units[i] FOR i IN range(1, len(vol_units) + 1)]"


def _resistance_frames_sql(count_filter: str, sign_filter: str = "true") -> str:
    return f"""
        SELECT *, EXISTS (
                   SELECT 1 FROM model_ranges r WHERE r.declare_type = m.declare_type
                   AND kind = 'resistance' AND {in_model_range("median_res")}) AS in_range
        FROM (SELECT *, [abs(change) / step_a FOR change IN changes] AS resistance,
                     list_median(resistance) AS median_res
              FROM (SELECT *, {VOLTAGE_DELTAS} AS changes FROM ({_STEPS})
                    QUALIFY count(*) FILTER ({count_filter}) OVER (PARTITION BY vin, stat_date) >= 100)
              WHERE NOT is_break AND cells <= 118 AND len(next_units) = cells
                AND step_a > 0 AND NOT list_contains(changes, 0) AND ({sign_filter})) m"""


def _cell_deviations_sql(frames_query: str) -> str:
    return f"""
        SELECT *, res - median_res AS deviation
        FROM (SELECT rowkey, vin, stat_date, mileage, median_res,
                     generate_subscripts(resistance, 1)::INT AS cell, unnest(resistance) AS res
              FROM ({frames_query}) WHERE in_range)"""


INTERNAL_RESISTANCE = f"""
    SELECT rowkey, vin, stat_date, resistance, median_res, in_range
    FROM ({_resistance_frames_sql("is_break")})"""

CELL_DEVIATIONS = _cell_deviations_sql(_resistance_frames_sql("is_break"))

RESISTANCE_FEATURE_DAILY = daily_arrays_sql(
    CELL_DEVIATIONS, "median(deviation)", "delta_res"
)

RESISTANCE_FEATURE_SAME_SIGN = f"""
    SELECT vin, stat_date, cell, count(*) AS num, {zero_if_noise("median(res)")} AS median_resistance,
           {zero_if_noise("median(deviation)")} AS median_deviation
    FROM ({_cell_deviations_sql(_resistance_frames_sql("NOT is_break", "list_min(changes) > 0 OR list_max(changes) < 0"))})
    GROUP BY vin, stat_date, cell"""

RESISTANCE_CAR_FILTER = f"""
    WITH features AS MATERIALIZED (
        SELECT *, list_max(delta_res) AS max_diff,
               list_position(delta_res, max_diff)::INT AS max_cell
        FROM ({RESISTANCE_FEATURE_DAILY})),
    run AS (
        SELECT least(count(*), greatest(2, ceil(count(*) / 100)))::INT AS needed,
               list(last_day ORDER BY last_day DESC)[needed] + 1 AS run_day
        FROM (SELECT max(stat_date) AS last_day FROM features GROUP BY vin)),
    days AS (SELECT * FROM features WHERE stat_date < (SELECT run_day + 43 FROM run))
    SELECT *, (SELECT strftime(run_day, '%Y%m%d') FROM run) AS pt FROM days
    WHERE vin IN (
        SELECT vin FROM days WHERE stat_date >= (SELECT run_day - 43 FROM run) GROUP BY vin
        HAVING count(*) FILTER (max_diff >= 0.1) >= 3 OR max(max_diff) >= 0.2)"""

WEAK_CELL_EVIDENCE = f"""
    WITH days AS MATERIALIZED ({RESISTANCE_FEATURE_DAILY}),
    leaders AS (
        SELECT vin, cell, avg(deviation) AS excess
        FROM (SELECT vin, generate_subscripts(delta_res, 1)::INT AS cell,
                     unnest(delta_res) AS deviation FROM days)
        GROUP BY vin, cell QUALIFY excess >= max(excess) OVER (PARTITION BY vin) - 1e-9),
    peaks AS MATERIALIZED (SELECT vin, cell, max(v) AS peak FROM ({SOC_VALUES}) GROUP BY ALL)
    SELECT r.vin, (SELECT count(*) FROM days WHERE days.vin = r.vin) AS res_days,
           r.cell AS res_cell, r.excess AS res_excess, s.cell AS soc_cell, s.peak AS soc_peak,
           own.peak AS res_cell_soc_peak, coalesce(own.peak > 5, false) AS confirmed
    FROM (SELECT DISTINCT ON (vin) * FROM leaders ORDER BY vin, cell) r
    LEFT JOIN (SELECT DISTINCT ON (vin) * FROM peaks ORDER BY vin, peak DESC, cell) s
      ON s.vin = r.vin
    LEFT JOIN peaks own ON own.vin = r.vin AND own.cell = r.cell"""
