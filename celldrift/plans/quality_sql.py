"""DuckDB reference queries for the data quality jobs."""

from celldrift.plans.shared_sql import PROBES_IN_RANGE, TIMED_FRAMES, forall_sql

CELL_LIMITS = """
    CASE chemistry WHEN 'LFP' THEN 1500 ELSE 2500 END AS low_mv,
    CASE chemistry WHEN 'LFP' THEN 3700 ELSE 4400 END AS high_mv"""

FRAMES_BY_DAY = f"""
    SELECT pt, car_type, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeats,
           count(*) FILTER (delay_days = 0) AS on_time, count(*) FILTER (delay_days > 0) AS late,
           count(*) FILTER (delay_days < 0) AS ahead, count(*) FILTER (sent IS NULL) AS invalid,
           count(DISTINCT vin) FILTER (delay_days = 0) AS vehicles
    FROM ({TIMED_FRAMES})
    JOIN (SELECT rowkey, count(*) AS copies FROM frames GROUP BY rowkey) USING (rowkey)
    GROUP BY pt, car_type"""

VALID_FRAMES = f"""
    SELECT rowkey, vin, pt, CASE
        WHEN sent IS NULL THEN 'time'
        WHEN (total_voltage != 0) IS NOT TRUE THEN 'pack_voltage'
        WHEN (len(vol_units) = cells) IS NOT TRUE THEN 'cell_count'
        WHEN (len(temp_units) = probes) IS NOT TRUE THEN 'probe_count'
        WHEN NOT {forall_sql("vol_units", "x BETWEEN low_mv AND high_mv")} THEN 'cell_range'
        WHEN list_unique(vol_units) < 2 THEN 'cells_equal'
        WHEN NOT {PROBES_IN_RANGE} THEN 'probe_range'
        WHEN list_unique(temp_units[2:]) < 2 THEN 'probes_equal' END AS reason
    FROM (SELECT *, {CELL_LIMITS}
          FROM ({TIMED_FRAMES}) LEFT JOIN pack_models USING (declare_type))"""

DEDUP_SLEEPING_FRAMES = """
    SELECT min(rowkey) AS rowkey, vin, pt, first(sending_time ORDER BY f.rowkey) AS sending_time,
           count(*) - 1 AS dropped, max(rowkey) AS last_rowkey
    FROM (SELECT DISTINCT * FROM frames) f
    GROUP BY vin, pt, bir, total_current, vol_units, motor_voltage, mileage"""


def numbered_runs_sql(frames_query: str) -> str:
    """Return SQL that adds each frame's preceding time gap (``pause``) and ``run`` number."""
    return f"""
        SELECT *, count(*) FILTER (pause >= 11) OVER (PARTITION BY vin, stat_date ORDER BY rowkey)
                  AS run
        FROM (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY vin, stat_date ORDER BY rowkey)
                        AS pause
              FROM ({frames_query}))"""


GAP_SEGMENTS = f"""
    SELECT vin, stat_date, run::INT AS segment_no, min(rowkey) AS first_rowkey,
           max(rowkey) AS last_rowkey, count(*) AS frame_count,
           max(epoch_s) - min(epoch_s) AS duration_s, first(pause ORDER BY rowkey) AS gap_before_s
    FROM ({numbered_runs_sql(TIMED_FRAMES + " WHERE sent IS NOT NULL")})
    GROUP BY vin, stat_date, run"""
