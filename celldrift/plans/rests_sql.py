"""DuckDB reference queries for the rest period and trip jobs."""

from celldrift.plans.quality_sql import CELL_LIMITS, numbered_runs_sql
from celldrift.plans.shared_sql import (
    PLAUSIBLE_PROBES,
    TIMED_FRAMES,
    forall_sql,
    median_sql,
    zero_if_noise,
)
from celldrift.plans.voltages_sql import CELL_SOC

IS_MONITORED = "declare_type IN (SELECT declare_type FROM pack_models WHERE monitored)"


def resting_frames_sql(model_filter: str = "true") -> str:
    """Build a query for the clean parked frames of the models matching ``model_filter``."""
    return f"""
        SELECT * FROM (
            SELECT * FROM ({TIMED_FRAMES})
            WHERE {model_filter} AND delay_days = 0 AND charging_status = 3 AND total_voltage != 0
              AND total_current BETWEEN -2 AND 2
            QUALIFY rowkey = min(rowkey) OVER (
                PARTITION BY vin, pt, bir, total_current, vol_units, motor_voltage, mileage))
        WHERE cells >= 95 AND probes >= 8 AND len(vol_units) = cells
          AND list_count(vol_units) = cells AND {PLAUSIBLE_PROBES}
          AND min_vofcells >= 0.5 AND max_vofcells <= 4.95"""


def settled_frames_sql(frames_with_limits: str) -> str:
    """Build a query for frames between ``low_mv`` and ``high_mv`` in runs of over 30 seconds."""
    valid_frames = f"""
        SELECT * FROM ({frames_with_limits})
        WHERE {forall_sql("vol_units", "x BETWEEN low_mv AND high_mv")} AND list_unique(vol_units) > 1
          AND min_vofcells >= low_mv / 1000 AND max_vofcells <= high_mv / 1000"""
    return f"""
        SELECT * FROM ({numbered_runs_sql(valid_frames)})
        WINDOW whole_run AS (PARTITION BY vin, stat_date, run)
        QUALIFY max(epoch_s) OVER whole_run - min(epoch_s) OVER whole_run > 30"""


SETTLED_FRAMES = settled_frames_sql(
    f"SELECT *, {CELL_LIMITS} FROM ({resting_frames_sql()}) LEFT JOIN pack_models USING (declare_type)"
)

PSEUDO_STATIC_FRAMES = f"""
    SELECT rowkey, vin, declare_type, stat_date, epoch_s, {median_sql("vol_units")} AS median_mv,
           list_max(vol_units) - list_min(vol_units) AS spread_mv
    FROM ({resting_frames_sql()})"""

STATIC_SEGMENTS = f"""
    SELECT vin, stat_date,
           row_number() OVER (PARTITION BY vin, stat_date ORDER BY min(rowkey))::INT AS rest_no,
           min(rowkey) AS first_rowkey, max(rowkey) AS last_rowkey, count(*) AS frame_count,
           max(epoch_s) - min(epoch_s) AS duration_s
    FROM ({SETTLED_FRAMES}) GROUP BY vin, stat_date, run"""

_TRIPS = f"""
    WITH rests AS MATERIALIZED ({STATIC_SEGMENTS}),
    spans AS (
        SELECT a.vin, a.stat_date, a.rest_no, f.rowkey, f.total_current, f.declare_type,
               lead(f.epoch_s) OVER (PARTITION BY a.vin, a.stat_date, a.rest_no ORDER BY f.rowkey)
                   - f.epoch_s AS held
        FROM rests a
        JOIN rests b ON a.vin = b.vin AND a.stat_date = b.stat_date AND b.rest_no = a.rest_no + 1
        JOIN ({TIMED_FRAMES}) f ON f.vin = a.vin AND f.stat_date = a.stat_date
         AND f.rowkey BETWEEN a.last_rowkey AND b.first_rowkey AND f.total_current IS NOT NULL),
    trips AS (
        SELECT vin, stat_date, rest_no, {zero_if_noise("sum(total_current * held) / 3600")} AS amp_hours,
               sum(held)::BIGINT AS span_s, max(held) AS longest_gap_s,
               first(declare_type ORDER BY rowkey) AS declare_type,
               min(rowkey) AS from_rowkey, max(rowkey) AS to_rowkey
        FROM spans GROUP BY vin, stat_date, rest_no)
    SELECT trips.*, coalesce(amp_hours / nullif(capacity_ah, 0), 0) AS capacity_share
    FROM trips LEFT JOIN pack_models USING (declare_type)"""

AMP_HOURS_BETWEEN_RESTS = (
    f"SELECT * EXCLUDE (declare_type, from_rowkey, to_rowkey) FROM ({_TRIPS})"
)

SOC_SHIFT = f"""
    WITH counted AS MATERIALIZED ({_TRIPS}),
    charges AS MATERIALIZED (
        SELECT rowkey, generate_subscripts(vol_units, 1)::INT AS cell, unnest({CELL_SOC}) AS charge
        FROM (SELECT DISTINCT * FROM frames
              WHERE rowkey IN (SELECT unnest([from_rowkey, to_rowkey]) FROM counted))
        JOIN ocv_curves USING (declare_type))
    SELECT vin, stat_date, rest_no, a.cell, a.charge AS start_soc,
           a.charge - 100 * capacity_share AS carried_soc, b.charge AS measured_soc
    FROM counted JOIN charges a ON a.rowkey = from_rowkey
                 JOIN charges b ON b.rowkey = to_rowkey AND b.cell = a.cell"""

CELL_CAPACITY = f"""
    WITH counted AS MATERIALIZED ({_TRIPS}),
    nudged AS (
        SELECT DISTINCT rowkey, declare_type, nudge, [mv + nudge FOR mv IN vol_units] AS vol_units
        FROM frames, range(-1, 2) nudges(nudge)
        WHERE rowkey IN (SELECT unnest([from_rowkey, to_rowkey]) FROM counted)),
    charges AS MATERIALIZED (
        SELECT rowkey, cell,
               if(count(DISTINCT charge) = 3 AND max(charge) - min(charge) <= 1 + 1e-9,
                  median(charge), NULL) AS charge
        FROM (SELECT rowkey, generate_subscripts(vol_units, 1)::INT AS cell,
                     unnest({CELL_SOC}) AS charge
              FROM nudged JOIN ocv_curves USING (declare_type))
        GROUP BY rowkey, cell),
    swings AS (
        SELECT vin, a.cell, a.charge - b.charge AS swing, median(swing) OVER trip AS middle,
               if(2 * count(swing) OVER trip > count(*) OVER trip AND abs(middle) >= 3
                  AND swing IS NOT NULL, middle, NULL) AS pack_swing
        FROM counted JOIN charges a ON a.rowkey = from_rowkey
                     JOIN charges b ON b.rowkey = to_rowkey AND b.cell = a.cell
        WINDOW trip AS (PARTITION BY vin, stat_date, rest_no))
    SELECT vin, cell, trips, cycled_percent,
           if(status = 'estimated', ratio, NULL) AS relative_capacity, status
    FROM (SELECT vin, cell, count(pack_swing) AS trips,
                 coalesce(sum(abs(pack_swing)), 0) AS cycled_percent,
                 sum(pack_swing ** 2) / nullif(sum(pack_swing * swing), 0) AS ratio,
                 CASE WHEN trips < 2 OR cycled_percent < 15 THEN 'too_little_evidence'
                      WHEN abs(ratio - 1) <= 0.4 THEN 'estimated' ELSE 'inconsistent' END AS status
          FROM swings GROUP BY vin, cell)"""

# Isotonic regression by the max-min formula: the fit at point i is the maximum over start <= i of
# the minimum over end >= i of the weighted mean on the interval [start, end].
OCV_CURVE_FIT = f"""
    WITH points AS MATERIALIZED (
        SELECT declare_type, floor({median_sql("vol_units")})::INT AS median_mv,
               count(*) AS frame_count, sum(soc) AS total
        FROM ({SETTLED_FRAMES}) WHERE declare_type IS NOT NULL AND soc BETWEEN 0 AND 100
        GROUP BY ALL),
    stretches AS (
        SELECT a.declare_type, a.median_mv AS start_mv, b.median_mv,
               sum(b.total) OVER growing / sum(b.frame_count) OVER growing AS mean
        FROM points a JOIN points b
          ON a.declare_type = b.declare_type AND a.median_mv <= b.median_mv
        WINDOW growing AS (PARTITION BY a.declare_type, a.median_mv ORDER BY b.median_mv)),
    lowest AS (
        SELECT *,
               min(mean) OVER (PARTITION BY declare_type, start_mv ORDER BY median_mv DESC) AS low
        FROM stretches)
    SELECT declare_type, median_mv, frame_count, total / frame_count AS mean_soc,
           max(low) AS fitted_soc
    FROM points JOIN lowest USING (declare_type, median_mv) GROUP BY ALL"""
