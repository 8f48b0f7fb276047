"""Input table schemas. Declaring them avoids schema inference from the Parquet footers."""

from __future__ import annotations

PROBE_COLUMN_COUNT = 32
PROBE_COLUMNS = tuple(f"avg{probe}" for probe in range(1, PROBE_COLUMN_COUNT + 1))

_DAILY_FEATURE_FIELDS = """
    vin string, stat_date string, start_mileage double, end_mileage double, num bigint"""

TABLE_SCHEMAS = {
    "frames": """
        rowkey string, vin string, sending_time string,
        bir double, total_current double, total_voltage double, mileage double,
        charging_status int, motor_voltage string,
        cells int, vol_units array<int>, probes int, temp_units array<smallint>,
        max_vofcells double, min_vofcells double, soc int,
        car_type string, pkg_type string, declare_type string, pt string""",
    "raw_frames": """
        rowkey string, vin string, sending_time string,
        bir string, total_current string, total_voltage string, mileage string,
        charging_status string, motor_voltage string,
        cells int, vol_units array<int>, probes int, temp_units array<smallint>,
        max_vofcells int, min_vofcells int, pt string""",
    "frame_records": "rowkey string, json_text string",
    "soc_history": f"{_DAILY_FEATURE_FIELDS}, delta_soc array<double>, car_type string, pt string",
    "temp_history": ", ".join(
        [
            _DAILY_FEATURE_FIELDS,
            *(f"{name} double" for name in PROBE_COLUMNS),
            "pt string",
        ]
    ),
    "vehicle_info": """
        vin string, car_type string, declare_type string, pkg_type string, pack_code string,
        pt string""",
    "vehicle_locations": "vin string, province string, city string, pt string",
    "scan_requests": "request_id bigint, vin string, start_time string, stop_time string",
    "inspections": "inspection_id bigint, vin string, inspected_on string, fault_found int",
    "pack_models": "declare_type string, chemistry string, capacity_ah double, monitored boolean",
    "ocv_curves": "declare_type string, volts array<double>, socs array<double>",
    "model_ranges": """
        declare_type string, kind string, lo double, hi double, lo_incl boolean,
        hi_incl boolean""",
}

_VOLTAGE_ENTRY_TYPE = "struct<units: array<double>, cells: int>"
_TEMPERATURE_ENTRY_TYPE = "struct<units: array<double>, totalPBProbes: int>"
_MOTOR_ENTRY_TYPE = "struct<drivingMotorVoltage: double>"

# The JSON fields that jobs read from a row-store record, in protocol units. String fields are
# declared as variant because the string type would accept any JSON value and mask type mismatches.
RECORD_FIELDS = f"""
    Vin: variant, sendingTime: variant, bir: double, total_current: double, total_voltage: double,
    mileage: int, charging_status: int, totalPBProbes: int, SOC: int,
    pbpv_data: array<{_VOLTAGE_ENTRY_TYPE}>, pbpt_data: array<{_TEMPERATURE_ENTRY_TYPE}>,
    driveMotorData: struct<dataList: array<{_MOTOR_ENTRY_TYPE}>>"""

# Arrays of structs in a record: output column name -> (JSON path, element type).
RECORD_LISTS = {
    "voltage_entries": ("pbpv_data", _VOLTAGE_ENTRY_TYPE),
    "probe_entries": ("pbpt_data", _TEMPERATURE_ENTRY_TYPE),
    "motor_entries": ("driveMotorData.dataList", _MOTOR_ENTRY_TYPE),
}
