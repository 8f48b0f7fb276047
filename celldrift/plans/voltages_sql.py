"""DuckDB reference queries for the frame-level voltage jobs."""

from celldrift.plans.shared_sql import (
    PROBES_IN_RANGE,
    forall_sql,
    median_sql,
    in_model_range,
)

_SOC_AT_X = """
    CASE WHEN x / 1000 <= volts[1] THEN socs[1]
         WHEN x / 1000 >= volts[-1] THEN socs[-1]
         ELSE [socs[k] + (socs[k + 1] - socs[k]) * (x / 1000 - volts[k]) / (volts[k + 1] - volts[k])
               FOR k IN range(1, len(volts)) IF volts[k] <= x / 1000 AND x / 1000 < volts[k + 1]][1]
    END"""

CELL_SOC = f"list_transform(vol_units, lambda x: {_SOC_AT_X})"

CURVE_LOOKUP = f"""
    SELECT *, list_median(cell_soc) AS median_soc FROM (
        SELECT rowkey, vin, volts IS NOT NULL AS has_curve,
               CASE WHEN volts IS NOT NULL THEN {CELL_SOC}
                    ELSE [CASE WHEN x IS NOT NULL THEN 999 END FOR x IN vol_units] END AS cell_soc
        FROM (SELECT DISTINCT * FROM frames) LEFT JOIN ocv_curves USING (declare_type)
        WHERE list_count(vol_units) > 0)"""

SOC_RANGE_FILTER = f"""
    SELECT rowkey, vin, f.declare_type, soc, min(r.lo) FILTER ({in_model_range("soc")}) AS window_lo
    FROM frames f LEFT JOIN model_ranges r ON r.declare_type = f.declare_type AND r.kind = 'soc'
    GROUP BY ALL HAVING count(r.lo) = 0 OR window_lo IS NOT NULL"""

VOL_RANGE_FILTER = f"""
    SELECT *, cells_outside = 0 AS usable FROM (
        SELECT rowkey, vin, declare_type, bands IS NOT NULL AS has_bands,
               CASE WHEN bands IS NULL THEN 0 ELSE len(list_filter(vol_units,
                    lambda x: len(list_filter(bands, lambda r: {in_model_range("x")})) = 0))
               END::INT AS cells_outside
        FROM (SELECT DISTINCT * FROM frames WHERE vol_units IS NOT NULL)
        LEFT JOIN (SELECT declare_type, list(m) AS bands FROM model_ranges m
                   WHERE kind = 'voltage' GROUP BY declare_type) USING (declare_type))"""

PLAUSIBLE_CELLS = forall_sql("vol_units", "x BETWEEN 1500 AND 4400")

CURRENT_BAND_PROFILE = f"""
    SELECT vin,
           CASE WHEN total_current < 0 THEN -1 WHEN total_current >= 50 THEN 5
                ELSE floor(total_current / 10) END::INT AS band,
           count(*) AS frame_count,
           avg(list_max(vol_units)::BIGINT - list_min(vol_units)) FILTER ({PLAUSIBLE_CELLS})
               AS mean_spread_mv,
           avg(floor({median_sql("temp_units")}) - 40) FILTER ({PROBES_IN_RANGE}) AS mean_temp_c
    FROM (SELECT DISTINCT * FROM frames) WHERE total_current IS NOT NULL GROUP BY ALL"""
