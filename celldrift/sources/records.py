"""Parse and decode JSON records from the row store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, expr, lit, posexplode

from celldrift.functions.arrays import with_optimizer_barrier, has_expected_length
from celldrift.functions.units import to_amperes, from_tenths
from celldrift.sources.schemas import RECORD_FIELDS, RECORD_LISTS

# ``from_json`` ignores trailing content and returns partial results for truncated input. To detect
# both, the text is wrapped in an array and followed by a sentinel element: it is a single complete
# value if and only if the sentinel parses intact. The sentinel field name is random, so the input
# cannot spoof that element or reopen the array.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"
_ENVELOPE_START = f'{{"{_SENTINEL_FIELD}":['
_ENVELOPE_END = f',{{"{_SENTINEL_FIELD}":true}}]}}'
_ENVELOPE_SCHEMA = f"{_SENTINEL_FIELD} array<struct<{RECORD_FIELDS}, {_SENTINEL_FIELD}: boolean>>, flawed string"
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'flawed')"""


def _string_field_sql(field: str) -> str:
    return f"if(schema_of_variant(record.{field}) = 'STRING', string(record.{field}), NULL)"


def _array_with_fallback_sql(path: str, element_type: str) -> str:
    """Build SQL for an array in ``record``, parsing per element if a bad one nulled the array."""
    raw_elements = (
        f"from_json(get_json_object(flawed_text, '$.{path}'), 'array<string>')"
    )
    parsed_element = f"from_json(if(text LIKE '{{%', text, NULL), '{element_type}', {_STRICT_JSON_OPTIONS})"
    return (
        f"coalesce(record.{path}, transform({raw_elements}, text -> {parsed_element}))"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse ``json_text`` into ``record`` and extract ``vin``, ``sending_time`` and the arrays.

    The array columns are defined in ``RECORD_LISTS``. ``record`` is null unless the text is a single
    complete JSON object. A field with the wrong type becomes null without affecting other fields.
    """
    wrapped_json = f"concat('{_ENVELOPE_START}', json_text, '{_ENVELOPE_END}')"
    envelope = expr(
        f"from_json({wrapped_json}, '{_ENVELOPE_SCHEMA}', {_STRICT_JSON_OPTIONS})"
    )
    # Type mismatches and syntax errors are both flagged as corrupt, so recheck the few flagged rows.
    is_well_formed = "(flawed IS NULL OR json_object_keys(json_text) IS NOT NULL)"
    is_complete = f"get({_SENTINEL_FIELD}, 1).{_SENTINEL_FIELD} AND {is_well_formed}"
    # The last optimizer barrier contains lambdas and so runs interpreted, without codegen.
    # Expressions needed for every row are therefore computed before it.
    arrays_sql = ", ".join(
        f"{_array_with_fallback_sql(*spec)} AS {name}"
        for name, spec in RECORD_LISTS.items()
    )
    return (
        records.select("*", with_optimizer_barrier(envelope))
        .selectExpr(
            *records.columns,
            "flawed",
            f"if({is_complete}, get({_SENTINEL_FIELD}, 0), NULL) AS record",
        )
        .selectExpr(
            "*",
            f"{_string_field_sql('Vin')} AS vin",
            f"{_string_field_sql('sendingTime')} AS sending_time",
            "if(flawed IS NULL OR record IS NULL, NULL, json_text) AS flawed_text",
        )
        .select(
            *records.columns,
            with_optimizer_barrier(
                expr(f"struct(record, vin, sending_time, {arrays_sql})")
            ),
        )
    )


def _sub_system_columns(voltage_entry: str, temperature_entry: str) -> list[str]:
    probe_count = f"coalesce({temperature_entry}.totalPBProbes, record.totalPBProbes)"
    return [
        f"{voltage_entry}.cells AS cells",
        f"{voltage_entry}.units AS vol_units",
        f"if({temperature_entry} IS NULL, NULL, {probe_count}) AS probes",
        f"{temperature_entry}.units AS temp_units",
    ]


def decode_frames(records: DataFrame) -> DataFrame:
    """Add ``readable`` and the frame columns, in engineering units, for the first sub-system."""
    converted_columns = {
        "total_current": to_amperes(col("record.total_current")),
        "total_voltage": from_tenths(col("record.total_voltage")),
        "mileage": from_tenths(col("record.mileage")),
    }
    parsed_df = parse_records(records).withColumns(converted_columns)
    return parsed_df.selectExpr(
        *records.columns,
        "record IS NOT NULL AS readable",
        "vin",
        "sending_time",
        "record.bir",
        *converted_columns,
        "record.charging_status",
        "record.SOC AS soc",
        "get(motor_entries, 0).drivingMotorVoltage AS motor_voltage",
        *_sub_system_columns("get(voltage_entries, 0)", "get(probe_entries, 0)"),
    )


def decode_sub_systems(records: DataFrame) -> DataFrame:
    """Return one row per battery sub-system, pairing voltage and temperature entries by index."""
    exploded_df = (
        parse_records(records)
        .select("*", posexplode("voltage_entries").alias("index", "voltages"))
        .filter(col("index") < array_size("probe_entries"))
    )
    sizes_match = has_expected_length("vol_units", "cells") & has_expected_length(
        "temp_units", "probes"
    )
    return exploded_df.selectExpr(
        "rowkey",
        "index + 1 AS sub_system",
        "vin",
        *_sub_system_columns("voltages", "get(probe_entries, index)"),
    ).withColumn("sizes_match", coalesce(sizes_match, lit(False)))
