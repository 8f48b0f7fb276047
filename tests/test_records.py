"""Tests for decoding and selecting row-store records."""

import pytest

from celldrift.operators.rowscan import select_records
from celldrift.sources.records import decode_frames
from celldrift.sources.tables import read_table
from tests import rows
from tests.compare import collect_sorted

# Synthetic payloads that are not exactly one well-formed JSON object.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "5",
    '[{"SOC": 4}]',
    '{"SOC": 4',
    '{"SOC": 4} trailing',
    '{"SOC": 4},{"SOC": 5}',
    '{"SOC": 4}]}',
    '{"SOC":4}],"x":[1',
    '{"SOC":4}],"closed":true} junk',
    '{"SOC":4},{"Vin":"forged"}]}',
    '{"SOC":4},{"seal":true}]}',
    '{"SOC": 4, "longitude": NaN}',
    '{"SOC": 4, "unused": [1 2]}',
    "{'SOC': 4}",
    '{"SOC": 4, "bir": NaN}',
    '{"pbpv_data": [{"units": [1 2]}], "SOC": 4}',
]


def decode_json_texts(spark, payloads, *columns):
    records_df = spark.createDataFrame(
        list(enumerate(payloads)), "rowkey int, json_text string"
    )
    return [
        row[1:] for row in collect_sorted(decode_frames(records_df), "rowkey", *columns)
    ]


def test_malformed_record_decodes_to_nulls(spark):
    frames = decode_json_texts(spark, INVALID_JSON_OBJECTS, "readable", "soc")
    assert frames == [(False, None)] * len(INVALID_JSON_OBJECTS)


def test_type_mismatch_does_not_affect_other_fields(spark):
    payloads = [
        '{"Vin": 7, "SOC": "n/a", "pbpv_data": [{"units": [1, "x"], "cells": 2}], "mileage": 15}',
        ' {"vin": "lower", "SOC": 4, "pbpv_data": {"cells": 2}, "mileage": 1.5}\n',
        "{}",
    ]
    assert decode_json_texts(
        spark, payloads, "readable", "vin", "soc", "vol_units", "cells", "mileage"
    ) == [
        (True, None, None, None, 2, 1.5),
        (True, None, 4, None, None, None),
        (True, None, None, None, None, None),
    ]


def test_invalid_array_element_does_not_affect_other_elements(spark):
    motor_json = '"driveMotorData": {"dataList": [{"drivingMotorVoltage": 7}, "x"]}'
    payloads = [
        f'{{"pbpv_data": [{{"units": [1, 2], "cells": 2}}, 5], {motor_json}, "SOC": 4}}',
        '{"totalPBProbes": 3, "pbpt_data": [5, {"units": [1]}], "SOC": 4}',
    ]
    assert decode_json_texts(
        spark, payloads, "vol_units", "cells", "probes", "motor_voltage", "soc"
    ) == [
        ([1, 2], 2, None, 7, 4),
        (None, None, None, None, 4),
    ]


def test_arrays_are_not_recovered_from_malformed_record(spark):
    # Synthetic payloads with complete arrays but trailing characters after the JSON object.
    payloads = [
        f'{{"pbpv_data": [{{"units": [1], "cells": 1}}{extra}]}} x'
        for extra in ("", ", 5")
    ]
    assert (
        decode_json_texts(spark, payloads, "vol_units", "cells") == [(None, None)] * 2
    )


def test_probe_count_falls_back_to_top_level_only_when_entry_exists(spark):
    payloads = [
        '{"totalPBProbes": 3, "pbpt_data": [{}]}',
        '{"totalPBProbes": 3, "pbpt_data": []}',
    ]
    assert decode_json_texts(spark, payloads, "probes") == [(3,), (None,)]


@pytest.mark.parametrize(
    ("vins", "expected"),
    [
        (None, "AB"),
        (["a", "A"], "A"),
        ([], ""),
        (["b", "B", *map(str, range(100))], "B"),
    ],
    ids=["all", "few", "none", "many"],
)
def test_selection_includes_start_and_excludes_stop(spark, tmp_path, vins, expected):
    records = [
        rows.as_record(rows.make_frame(vin, second))
        for vin in "AB"
        for second in range(4)
    ]
    records_df = read_table(
        spark, rows.write_tables(tmp_path, frame_records=records), "frame_records"
    )
    selected_df = select_records(
        records_df, vins, "2025-07-01 12:00:01", "2025-07-01 12:00:03"
    )
    expected_rowkeys = [
        (rows.make_frame(vin, second)["rowkey"],)
        for vin in expected
        for second in (1, 2)
    ]
    assert collect_sorted(selected_df, "rowkey") == expected_rowkeys


def test_vin_filter_treats_special_characters_as_literals(spark):
    # Synthetic VINs containing SQL metacharacters.
    vins = ["A'B", "A\\B", "}X{$", "Ü%", "' OR ''='"]
    rowkeys = [(f"{vin[::-1]}T1X5A9",) for vin in vins]
    records_df = spark.createDataFrame([*rowkeys, ("BAT1X5A9",)], "rowkey string")
    assert collect_sorted(select_records(records_df, vins)) == sorted(rowkeys)
