"""DuckDB SQL equivalents of the vehicle register jobs."""

from celldrift.plans.shared_sql import (
    CODED_CAPACITY,
    LOAD_DAY,
    LATEST_VEHICLE_INFO,
    SOC_DAYS,
)

LATEST_SNAPSHOT = f"""
    SELECT vin, car_type, declare_type, pkg_type, pack_code, province, city, located_on
    FROM ({LATEST_VEHICLE_INFO})
    LEFT JOIN (SELECT DISTINCT ON (vin) vin, province, city, {LOAD_DAY} AS located_on
               FROM vehicle_locations WHERE province IS NOT NULL
               ORDER BY vin, pt DESC) USING (vin)"""

PACK_CELL_COUNT = f"""
    WITH coded AS (
        SELECT vin, pkg_type, {CODED_CAPACITY} AS coded_ah,
               string_split_regex(string_split(pkg_type, 'P')[-1], '[Ss]')[1] AS count_text,
               CASE WHEN count_text = '' THEN 0
                    WHEN regexp_full_match(count_text, '[0-9]{{1,9}}')
                    THEN try_cast(count_text AS INT)
               END AS coded_cells
        FROM ({LATEST_VEHICLE_INFO}))
    SELECT vin, pkg_type, coded_cells, coded_ah, count(cells) AS frame_count,
           CASE WHEN coded_cells IS NOT NULL THEN count(*) FILTER (cells != coded_cells)
           END AS mismatch_count
    FROM coded LEFT JOIN (SELECT DISTINCT rowkey, vin, cells FROM frames) USING (vin)
    GROUP BY vin, pkg_type, coded_cells, coded_ah"""

PACK_SWAP_HISTORY = f"""
    WITH sightings AS (
        SELECT *, row_number() OVER (PARTITION BY vin ORDER BY seen)
                  - row_number() OVER (PARTITION BY vin, pack_code ORDER BY seen) AS island
        FROM (SELECT DISTINCT vin, pack_code, {LOAD_DAY} AS seen FROM vehicle_info
              WHERE pack_code IS NOT NULL)),
    periods AS (
        SELECT vin, min(seen) AS valid_from,
               lead(min(seen)) OVER (PARTITION BY vin ORDER BY min(seen)) AS valid_to,
               pack_code, count(*) AS snapshot_count
        FROM sightings GROUP BY vin, pack_code, island)
    SELECT p.*, count(max_diff) AS feature_days, max(max_diff) AS peak
    FROM periods p LEFT JOIN ({SOC_DAYS}) h
      ON h.vin = p.vin AND stat_date >= valid_from AND stat_date < coalesce(valid_to, 'infinity')
    GROUP BY ALL"""
