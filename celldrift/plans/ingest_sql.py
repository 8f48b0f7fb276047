"""DuckDB SQL equivalents of the ingestion jobs."""

from celldrift.plans.shared_sql import (
    LOAD_DAY,
    LATEST_VEHICLE_INFO,
    TIMED_FRAMES,
    valid_timestamp_sql,
)


def _json_value_sql(path: str, sql_type: str, json_types: str) -> str:
    value = f"try_cast(json_extract_string(doc, {path}) AS {sql_type})"
    return f"(CASE WHEN json_type(doc, {path}) IN ({json_types}) THEN {value} END)"


def _json_string_sql(path: str) -> str:
    return _json_value_sql(path, "VARCHAR", "'VARCHAR'")


def _json_int_sql(path: str) -> str:
    return _json_value_sql(path, "INT", "'BIGINT', 'UBIGINT'")


def _json_double_sql(path: str) -> str:
    return _json_value_sql(path, "DOUBLE", "'BIGINT', 'UBIGINT', 'DOUBLE'")


def _json_double_array_sql(path: str) -> str:
    is_numeric_array = (
        f"regexp_full_match(json_extract(doc, {path}), '\\[([-+.,0-9eE]|null)*\\]')"
    )
    return f"(CASE WHEN {is_numeric_array} THEN try_cast(json_extract(doc, {path}) AS DOUBLE[]) END)"


def _subsystem_columns_sql(index: str) -> str:
    voltage_path = f"'$.pbpv_data[' || {index} || ']'"
    temperature_path = f"'$.pbpt_data[' || {index} || ']'"
    return f"""
        {_json_int_sql(voltage_path + " || '.cells'")} AS cells,
        {_json_double_array_sql(voltage_path + " || '.units'")} AS vol_units,
        CASE WHEN json_type(doc, {temperature_path}) = 'OBJECT' THEN coalesce(
            {_json_int_sql(temperature_path + " || '.totalPBProbes'")}, {_json_int_sql("'$.totalPBProbes'")})
        END AS probes,
        {_json_double_array_sql(temperature_path + " || '.units'")} AS temp_units"""


def _parse_digits_sql(column: str) -> str:
    return f"(CASE WHEN regexp_full_match({column}, '[0-9]{{1,9}}') THEN try_cast({column} AS INT) END)"


_DOCUMENTS = """
    SELECT rowkey, CASE WHEN json_type(try_cast(json_text AS JSON)) = 'OBJECT'
                        THEN try_cast(json_text AS JSON) END AS doc
    FROM frame_records"""

ROWKEY_SCAN = f"""
    WITH requests AS MATERIALIZED (
        SELECT request_id, upper(vin) AS vin,
               epoch({valid_timestamp_sql("start_time")})::BIGINT AS start_s,
               epoch({valid_timestamp_sql("stop_time")})::BIGINT AS stop_s
        FROM scan_requests WHERE start_s >= 0 AND stop_s > start_s)
    SELECT request_id, rowkey, vin, json_text
    FROM requests JOIN frame_records
      ON rowkey >= reverse(vin) || to_base(start_s, 36)
     AND rowkey < reverse(vin) || to_base(stop_s, 36)"""

JSON_FRAMES = f"""
    SELECT rowkey, doc IS NOT NULL AS readable,
           {_json_string_sql("'$.Vin'")} AS vin,
           {_json_string_sql("'$.sendingTime'")} AS sending_time,
           {_json_double_sql("'$.bir'")} AS bir,
           {_json_double_sql("'$.total_current'")} / 10 - 1000 AS total_current,
           {_json_double_sql("'$.total_voltage'")} / 10 AS total_voltage,
           {_json_int_sql("'$.mileage'")} / 10 AS mileage,
           {_json_int_sql("'$.charging_status'")} AS charging_status,
           {_json_int_sql("'$.SOC'")} AS soc,
           {_json_double_sql("'$.driveMotorData.dataList[0].drivingMotorVoltage'")} AS motor_voltage,
           {_subsystem_columns_sql("0")}
    FROM ({_DOCUMENTS})"""

UNNEST_PACKS = f"""
    WITH entries AS (
        SELECT *, unnest(range(least(coalesce(json_array_length(doc, '$.pbpv_data'), 0),
                                     coalesce(json_array_length(doc, '$.pbpt_data'), 0))::INT)) AS i
        FROM ({_DOCUMENTS}))
    SELECT *, coalesce(len(vol_units) = cells AND len(temp_units) = probes, false) AS sizes_match
    FROM (SELECT rowkey, (i + 1)::INT AS sub_system, {_json_string_sql("'$.Vin'")} AS vin, {_subsystem_columns_sql("i")}
          FROM entries)"""

PARSED_RAW_FRAMES = f"""
    SELECT * REPLACE (
               {_parse_digits_sql("bir")} AS bir, {_parse_digits_sql("total_current")} AS total_current,
               {_parse_digits_sql("total_voltage")} AS total_voltage, {_parse_digits_sql("mileage")} AS mileage,
               {_parse_digits_sql("charging_status")} AS charging_status),
           sent::DATE AS stat_date, epoch(sent)::BIGINT AS epoch_s,
           {LOAD_DAY} - sent::DATE AS delay_days
    FROM (SELECT DISTINCT *, {valid_timestamp_sql("sending_time")} AS sent FROM raw_frames)"""

CURATE_FRAMES = f"""
    SELECT rowkey, vin, stat_date, epoch_s, bir, total_current / 10 - 1000 AS total_current,
           total_voltage / 10 AS total_voltage, mileage / 10 AS mileage, charging_status,
           max_vofcells / 1000 AS max_vofcells, min_vofcells / 1000 AS min_vofcells,
           vol_units::DOUBLE[] AS vol_units, temp_units::DOUBLE[] AS temp_units,
           car_type, pkg_type, declare_type, f.pt
    FROM ({PARSED_RAW_FRAMES}) f JOIN ({LATEST_VEHICLE_INFO}) USING (vin)
    WHERE sent IS NOT NULL AND pkg_type IS NOT NULL"""

LATE_FRAME_BACKFILL = f"""
    SELECT stat_date, count(*) AS frame_count, count(*) FILTER (delay_days > 0) AS late_count,
           count(DISTINCT vin) FILTER (delay_days > 0) AS late_vehicles,
           max(delay_days)::INT AS max_delay_days
    FROM ({TIMED_FRAMES}) WHERE delay_days BETWEEN 0 AND 7 GROUP BY stat_date"""
