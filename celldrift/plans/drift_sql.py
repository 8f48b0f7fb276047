"""DuckDB SQL for each step of the cell drift diagnosis."""

from celldrift.plans.shared_sql import (
    LATEST_VEHICLE_INFO,
    SOC_DAYS,
    SOC_RUN_DAY,
    SOC_VALUES,
    SUSPECT_CONDITION,
    round_half_up,
    zero_if_noise,
)


def slope_sql(y: str, x: str, over: str = "") -> str:
    """Return SQL for the least-squares slope, zeroing floating-point noise; null for one point."""
    slope = zero_if_noise(f"regr_slope({y}, {x}) {over}", "1e-12")
    return f"(CASE WHEN count(*) {over} > 1 THEN {slope} END)"


def trend_sql(y: str, x: str) -> str:
    """Return SQL for a linear fit's ``slope`` and ``intercept``; the slope is 0 for one point."""
    return f"coalesce({slope_sql(y, x)}, 0) AS slope, avg({y}) - slope * avg({x}) AS intercept"


def first_critical_day_sql(first: str, last: str) -> str:
    """Return SQL that scans an inclusive range for the first day the trend is at least 30."""
    return f"[n FOR n IN range({first}, {last} + 1) IF intercept + slope * n >= 30 - 1e-9][1]::INT"


SUSPECT_VINS = f"""
    SELECT vin FROM ({SOC_DAYS}) WHERE stat_date >= {SOC_RUN_DAY} - 43
    GROUP BY vin HAVING {SUSPECT_CONDITION}"""

RECENT_ACTIVITY = f"""
    SELECT vin, min(stat_date) AS start_date, max(stat_date) AS end_date,
           last(end_mileage ORDER BY stat_date) AS end_mileage
    FROM ({SOC_DAYS}) WHERE stat_date >= {SOC_RUN_DAY} - 43 GROUP BY vin"""

BAD_CELLS = f"""
    SELECT vin, cell, count(*) AS days_over, min(stat_date) AS first_over, max(v) AS peak,
           count(*) OVER (PARTITION BY vin) >= 5 AS pack_wide
    FROM ({SOC_VALUES})
    WHERE v > 5 AND stat_date >= {SOC_RUN_DAY} - 43 AND vin IN ({SUSPECT_VINS})
    GROUP BY vin, cell"""

PACK_INCONSISTENCY = f"""
    SELECT vin, bad_count, bad_cell_list, start_date, end_date, end_mileage,
           car_type, pkg_type, declare_type
    FROM (SELECT vin, count(*)::INT AS bad_count, list(cell ORDER BY cell) AS bad_cell_list
          FROM ({BAD_CELLS}) WHERE pack_wide GROUP BY vin)
    JOIN ({RECENT_ACTIVITY}) USING (vin) LEFT JOIN ({LATEST_VEHICLE_INFO}) USING (vin)"""

_POINTS = f"""
    SELECT *, sum(CASE WHEN gap > 15 THEN 1 ELSE coalesce(gap, 0) END)
                  OVER (PARTITION BY vin, cell ORDER BY stat_date)::INT AS d
    FROM (SELECT vin, cell, stat_date, v, end_mileage, {SOC_RUN_DAY} - stat_date AS age,
                 row_number() OVER in_order AS n, stat_date - lag(stat_date) OVER in_order AS gap
          FROM ({SOC_VALUES}) JOIN ({BAD_CELLS}) USING (vin, cell) WHERE NOT pack_wide
          WINDOW in_order AS (PARTITION BY vin, cell ORDER BY stat_date))"""

_LEVELS = f"""
    SELECT vin, cell, level,
           CASE level WHEN 3 THEN first_critical WHEN 2 THEN {SOC_RUN_DAY} + crossing END AS date30,
           CASE level WHEN -1 THEN 0 ELSE peak END AS max_soc
    FROM (SELECT *, {first_critical_day_sql("last_x", "last_x + 89")} AS crossing,
                 CASE WHEN dropped THEN 4 WHEN peak >= 30 THEN 3
                      WHEN peak >= 10 THEN if(crossing IS NULL, 1, 2)
                      WHEN peak >= 5 THEN 0 ELSE -1 END AS level
          FROM (SELECT vin, cell, bool_or(dropped) AS dropped, max(v) FILTER (age <= 8) AS peak,
                       min(stat_date) FILTER (age <= 8 AND v >= 30) AS first_critical,
                       max(-age) AS last_x, {trend_sql("smooth", "-age")}
                FROM (SELECT *, avg(v) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smooth,
                             v - lag(v) OVER w <= -4 OR v - lag(v, 2) OVER w <= -4 AS dropped
                      FROM points WHERE age <= 43
                      WINDOW w AS (PARTITION BY vin, cell ORDER BY stat_date))
                GROUP BY vin, cell))"""

_BREAKS = f"""
    SELECT b.vin, b.cell, b.stat_date AS day_after, a.stat_date AS day_before,
           b.gap::INT AS gap_days, a.end_mileage AS mileage_before,
           avg(p.v) FILTER (p.n BETWEEN a.n - 2 AND a.n) AS before_mean,
           avg(p.v) FILTER (p.n >= b.n) AS after_mean,
           CASE WHEN a.n > 1 THEN {zero_if_noise("regr_slope(p.v, -p.age) FILTER (p.n <= a.n)", "1e-12")}
           END AS slope_before,
           CASE WHEN a.n = 1 THEN before_mean < 3 AND after_mean > 5
                ELSE round(slope_before, 12) < 0.05 AND before_mean <= 5
                     AND after_mean - before_mean > 2 END AS degraded
    FROM points b
    JOIN points a ON a.vin = b.vin AND a.cell = b.cell AND a.n = b.n - 1
    JOIN points p ON p.vin = b.vin AND p.cell = b.cell AND p.n BETWEEN a.n - 5 AND b.n + 2
    WHERE b.gap > 15
    GROUP BY b.vin, b.cell, b.stat_date, a.stat_date, b.gap, a.end_mileage, a.n"""

_WINDOWED_POINTS = """
    SELECT *, 1 AS track, d // 30 AS window_no FROM points
    UNION ALL SELECT *, 2, (d - 15) // 30 FROM points WHERE d >= 15"""

_WINDOWS = f"""
    SELECT * EXCLUDE (previous),
           CASE WHEN previous != 0 THEN abs(slope / previous)
                WHEN previous = 0 AND slope != 0 THEN 'infinity'::DOUBLE END AS quotient,
           window_no = 0 AND min_value < 3 AND max_value - min_value > 1.5 AS early
    FROM (SELECT *, lag(slope) OVER (PARTITION BY vin, cell, track ORDER BY window_no) AS previous
          FROM (SELECT vin, cell, track, window_no, min(stat_date) AS first_day,
                       max(stat_date) AS last_day, count(*) AS point_count, min(v) AS min_value,
                       max(v) AS max_value, {slope_sql("v", "d")} AS slope
                FROM placed GROUP BY vin, cell, track, window_no
                QUALIFY count(*) OVER (PARTITION BY vin, cell, window_no) = 2))"""

_CHOSEN_POINTS = f"""
    SELECT *, max(end_mileage) OVER prefix AS prefix_mileage,
           abs(round({slope_sql("v", "d", "OVER prefix")}, 12)) <= 0.03 AS flat
    FROM placed JOIN (
        SELECT DISTINCT ON (vin, cell) vin, cell, track, window_no FROM slope_windows
        WHERE early OR round(slope, 12) > 0.05
        ORDER BY vin, cell, early DESC, quotient::FLOAT DESC NULLS LAST, track, window_no
    ) USING (vin, cell, track, window_no)
    WINDOW prefix AS (PARTITION BY vin, cell ORDER BY stat_date)"""

_INFLECTIONS = """
    SELECT DISTINCT ON (vin, cell) vin, cell, inflection_type, bad_day, bad_mileage FROM (
        SELECT vin, cell, 1 AS rule, 0 AS place, '有数据时已劣化' AS inflection_type,
               stat_date AS bad_day, end_mileage AS bad_mileage
        FROM points QUALIFY n = 1 AND min(v) OVER (PARTITION BY vin, cell) >= 5
        UNION ALL SELECT vin, cell, 2, epoch(day_before), '时间中断处劣化', day_before, mileage_before
        FROM breaks WHERE degraded
        UNION ALL SELECT vin, cell, 3, -n, '基于斜率识别拐点', stat_date, prefix_mileage
        FROM chosen_points WHERE flat
        UNION ALL SELECT vin, cell, 4, n, '基于斜率识别拐点', stat_date, end_mileage FROM chosen_points
        UNION ALL SELECT vin, cell, 5, n, '获取到的数据内未识别到拐点', stat_date, end_mileage
        FROM points SEMI JOIN slope_windows USING (vin, cell)
        UNION ALL SELECT vin, cell, 6, n, '只有一个窗口', stat_date, end_mileage FROM points)
    ORDER BY vin, cell, rule, place"""

_MILEAGE_PAIRS = f"""
    WITH ordered AS (
        SELECT vin, cell, v, {round_half_up("end_mileage", 1)} AS km,
               row_number() OVER (PARTITION BY vin, cell ORDER BY end_mileage, stat_date) AS place
        FROM points WHERE end_mileage IS NOT NULL)
    SELECT * FROM ordered
    UNION ALL SELECT vin, cell, 0, 0, 0 FROM ordered WHERE place = 1 AND v >= 3"""

_RISES = """
    SELECT vin, cell, greatest(max(rise) FILTER (km < 50), 0) AS rise_50,
           greatest(max(rise) FILTER (km < 500), 0) AS rise_500,
           (rise_50 > 3)::INT AS judge_3, (rise_500 > 10)::INT AS judge_4
    FROM (SELECT DISTINCT vin, cell FROM points)
    LEFT JOIN (SELECT a.vin, a.cell, b.v - a.v AS rise, abs(b.km - a.km) AS km
               FROM driven a JOIN driven b
                 ON a.vin = b.vin AND a.cell = b.cell AND a.place < b.place
    ) USING (vin, cell)
    GROUP BY vin, cell"""

_RISK_FLAGS = """
    SELECT *, judge_1 + judge_2 + judge_3 + judge_4 + judge_5 > 0 AS high_risk FROM (
        SELECT vin, cell, ((peak > 20) IS TRUE)::INT AS judge_1,
               ((peak > 15 AND bad_mileage < 3000) IS TRUE)::INT AS judge_2, judge_3, judge_4,
               ((bad_mileage < 3000 AND rise > 0 AND (km = 0 OR rise / km * 100 > 0.3))
                IS TRUE)::INT AS judge_5
        FROM inflections JOIN rises USING (vin, cell)
        LEFT JOIN (SELECT vin, cell, max(v) AS peak FROM points WHERE age <= 8 GROUP BY ALL)
            USING (vin, cell)
        LEFT JOIN (SELECT vin, cell, max(v) - first(v ORDER BY end_mileage, stat_date) AS rise,
                          first(end_mileage ORDER BY v DESC, end_mileage) - min(end_mileage) AS km
                   FROM points JOIN inflections USING (vin, cell)
                   WHERE stat_date >= bad_day AND end_mileage IS NOT NULL GROUP BY vin, cell)
            USING (vin, cell))"""

# Shared WITH clause that defines a CTE for each diagnosis step.
DIAGNOSIS_CTES = f"""
    WITH points AS MATERIALIZED ({_POINTS}), levels AS ({_LEVELS}), breaks AS ({_BREAKS}),
         placed AS ({_WINDOWED_POINTS}), slope_windows AS ({_WINDOWS}), chosen_points AS ({_CHOSEN_POINTS}),
         inflections AS ({_INFLECTIONS}), driven AS ({_MILEAGE_PAIRS}), rises AS ({_RISES}),
         judges AS ({_RISK_FLAGS})"""

SOC_LEVELS = f"{DIAGNOSIS_CTES} SELECT * FROM levels"

TIME_BREAK_POINTS = f"{DIAGNOSIS_CTES} SELECT * FROM breaks"

SLOPE_WINDOWS = f"{DIAGNOSIS_CTES} SELECT * FROM slope_windows"

SOC_INFLECTION = f"{DIAGNOSIS_CTES} SELECT * FROM inflections"

MILEAGE_WINDOW_RISE = f"{DIAGNOSIS_CTES} SELECT * FROM rises"

SOC_JUDGES = f"{DIAGNOSIS_CTES} SELECT * FROM judges"
