"""DuckDB reference queries for the daily feature jobs."""

from celldrift.plans.ingest_sql import PARSED_RAW_FRAMES
from celldrift.plans.rests_sql import (
    IS_MONITORED,
    SETTLED_FRAMES,
    resting_frames_sql,
    settled_frames_sql,
)
from celldrift.plans.shared_sql import (
    PLAUSIBLE_PROBES,
    forall_sql,
    median_sql,
    zero_if_noise,
)
from celldrift.plans.voltages_sql import CELL_SOC, SOC_RANGE_FILTER, VOL_RANGE_FILTER


def daily_arrays_sql(
    cells: str, aggregate: str, alias: str, keys: str = "vin, stat_date"
) -> str:
    """Build a query that aggregates one row per ``rowkey`` and ``cell`` into daily arrays."""
    return f"""
        SELECT {keys}, first(start_mileage ORDER BY cell) AS start_mileage,
               first(end_mileage ORDER BY cell) AS end_mileage, max(num) AS num,
               list(result ORDER BY cell) AS {alias}
        FROM (SELECT {keys}, cell, {aggregate} AS result, count(*) AS num,
                     first(coalesce(mileage, 0) ORDER BY rowkey) AS start_mileage,
                     last(coalesce(mileage, 0) ORDER BY rowkey) AS end_mileage
              FROM ({cells}) GROUP BY {keys}, cell)
        GROUP BY {keys}"""


def _cell_socs_sql(frames: str) -> str:
    return f"""
        SELECT rowkey, vin, stat_date, car_type, mileage, middle,
               generate_subscripts(charges, 1)::INT AS cell, unnest(charges) AS charge
        FROM (SELECT *, list_median(charges) AS middle
              FROM (SELECT *, {CELL_SOC} AS charges
                    FROM ({frames}) JOIN ocv_curves USING (declare_type)))"""


_MEAN_ABS_DEVIATION = "avg(abs(charge - middle))"

_MONITORED_FRAMES = settled_frames_sql(
    f"SELECT *, 2500 AS low_mv, 4400 AS high_mv FROM ({resting_frames_sql(IS_MONITORED)})"
)

_SOC_DAYS = daily_arrays_sql(
    _cell_socs_sql(_MONITORED_FRAMES),
    _MEAN_ABS_DEVIATION,
    "delta_soc",
    "vin, stat_date, car_type",
)

SOC_FEATURE_DAILY = f"SELECT * EXCLUDE (car_type), car_type FROM ({_SOC_DAYS})"

_STEEP_LFP_FRAMES = f"""
    SELECT * FROM ({SETTLED_FRAMES})
    WHERE chemistry = 'LFP' AND rowkey IN (SELECT rowkey FROM ({SOC_RANGE_FILTER}))
      AND rowkey IN (SELECT rowkey FROM ({VOL_RANGE_FILTER}) WHERE usable)"""

LFP_SOC_FEATURE_DAILY = daily_arrays_sql(
    _cell_socs_sql(_STEEP_LFP_FRAMES), _MEAN_ABS_DEVIATION, "delta_soc"
)

SOC_DEVIATION_SIGNS = f"""
    SELECT vin, cell, count(*) FILTER (d < 0) AS below_count,
           count(*) FILTER (d = 0) AS equal_count,
           count(*) FILTER (d > 0) AS above_count, {zero_if_noise("avg(d)")} AS mean_deviation
    FROM (SELECT *, CASE WHEN middle = 0 THEN 0 ELSE {zero_if_noise("charge - middle")} END AS d
          FROM ({_cell_socs_sql(SETTLED_FRAMES)}))
    GROUP BY vin, cell"""


def resting_raw_frames_sql(max_delay_days: int) -> str:
    """Build a query for the temperature features' raw frames, with the median as ``middle``."""
    return f"""
        SELECT *, {median_sql("temp_units")} AS middle FROM (
            SELECT * FROM ({PARSED_RAW_FRAMES})
            WHERE delay_days BETWEEN 0 AND {max_delay_days} AND charging_status = 3
              AND total_voltage != 0 AND total_current BETWEEN 9980 AND 10020
              AND min_vofcells >= 2500 AND max_vofcells <= 4400
            QUALIFY rowkey = min(rowkey) OVER (
                PARTITION BY vin, stat_date, bir, total_current, vol_units, motor_voltage, mileage))
        WHERE cells >= 95 AND probes >= 8 AND len(vol_units) = cells AND {PLAUSIBLE_PROBES}
          AND {forall_sql("vol_units", "x BETWEEN 2500 AND 4400")} AND list_unique(vol_units) > 1"""


_PROBE_MEANS = ", ".join(
    f"avg(temp_units[{n}] - middle) AS avg{n}" for n in range(1, 33)
)

TEMP_FEATURE_DAILY = f"""
    SELECT vin, stat_date, first(mileage ORDER BY rowkey) / 10 AS start_mileage,
           last(mileage ORDER BY rowkey) / 10 AS end_mileage, count(*) AS num, {_PROBE_MEANS}
    FROM ({resting_raw_frames_sql(0)}) GROUP BY vin, stat_date"""
