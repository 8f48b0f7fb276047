"""Tests for the column functions on hand-computed values."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from celldrift.functions import (
    arrays,
    lines,
    messages,
    packs,
    ranges,
    rowkeys,
    times,
    units,
)
from celldrift.operators.curves import with_cell_socs_or_unknown
from celldrift.sources.tables import read_table
from tests import rows
from tests.compare import collect_sorted, same_value


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input to its expected output.

    The expression is either a Column referencing ``x`` or a function applied to that column.
    """

    def assert_cases(expr, data_type: str, cases: list[tuple]) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"x {data_type}"
        )
        result_col = expr(col("x")) if callable(expr) else expr
        actual = [row[0] for row in input_df.select(result_col).collect()]
        assert same_value(actual, [expected for _, expected in cases]), actual

    return assert_cases


def test_all_between_is_inclusive_and_rejects_nulls(check):
    cases = [([2500, 4400], True), ([2499, 3000], False), ([], True)]
    cases += [([3000, None], False), ([None], False), (None, False)]
    check(arrays.all_between("x", 2500, 4400), "array<int>", cases)


def test_has_no_nulls_distinguishes_null_from_zero(check):
    check(
        arrays.has_no_nulls("x"),
        "array<double>",
        [([0.0, None], False), ([0.0, 1.0], True)],
    )


def test_non_constant_check_ignores_first_element(check):
    cases = [([9, 5, 5], False), ([9, 5, 6], True), ([9], False), ([], False)]
    check(arrays.is_non_constant_after_first("x"), "array<smallint>", cases)


def test_median_skips_nulls_and_does_not_overflow(check):
    cases = [([10, 1, 2], 2.0), ([10, 4, None, 1, 2], 3.0), ([32767, 32767], 32767.0)]
    check(
        arrays.median,
        "array<smallint>",
        [*cases, ([], None), ([None], None), (None, None)],
    )
    check(arrays.whole_median, "array<int>", [([1, 2], 1), ([-1, -2], -1)])


def test_argmax_returns_first_position_on_ties(check):
    cases = [([None, -3.0, 3.0], 2), ([None], None)]
    check(
        lambda x: arrays.argmax_position(arrays.abs_values(x)), "array<double>", cases
    )


def test_timestamp_parsing_requires_exact_format_and_valid_values(check):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-07-01 24:00:00",
        "2025-07-01 10:00:60",
        "2025-07-01",
    ]
    invalid += [
        "2025-07-01T10:00:00",
        " 2025-07-01 10:00:00",
        "2025-07-01 10:00:00\n",
        "",
        None,
    ]
    # The first timestamp falls in a daylight saving gap in the session time zone.
    valid = [("2025-09-07 00:30:00", 1757205000), ("1969-12-31 23:59:59", -1)]
    check(times.epoch_seconds, "string", valid + [(text, None) for text in invalid])
    check(
        times.day_of,
        "string",
        [("2024-02-29 23:59:59", date(2024, 2, 29)), (invalid[0], None)],
    )


def test_dates_are_accepted_in_partition_and_iso_formats():
    assert times.as_date("20250701") == times.as_date("2025-07-01") == date(2025, 7, 1)
    assert times.as_partition("2025-07-01") == "20250701"
    with pytest.raises(ValueError):
        times.as_date("2025-13-01")


def test_protocol_integers_are_one_to_nine_digits(check):
    invalid = ["", "FFFF", "NULL", "-1", "+1", " 1", "1\n", "1.0", "1234567890", None]
    check(
        units.protocol_integer,
        "string",
        [("007", 7), *((text, None) for text in invalid)],
    )


def test_parses_cell_count_and_capacity_from_pack_type(check):
    counts = [
        ("X_92Ah_4P117S", 117),
        ("XP_1P28s", 28),
        ("X_2PS", 0),
        ("12", 12),
        ("TBD", None),
    ]
    check(packs.coded_cell_count, "string", [*counts, (None, None)])
    capacities = [
        ("X_G2_168Ah_9Ah", 168.0),
        ("168Ah", None),
        ("X_168AH", None),
        (None, None),
    ]
    check(packs.coded_capacity_ah, "string", capacities)


def test_voltage_flags_preserve_first_occurrence_order(check):
    cases = [
        ([2500, 2400], [1]),
        ([2500, 3000], [1, 0]),
        ([4500], [2]),
        ([3000, 2500], [0, 1]),
    ]
    check(lambda x: packs.voltage_flags(x, 2500, 4500), "array<int>", cases)


def test_current_bands(check):
    cases = [(-0.1, -1), (-0.0, 0), (19.9, 1), (50.0, 5), (1e300, 5), (None, None)]
    check(packs.current_band, "double", cases)


def test_range_check_respects_inclusive_and_exclusive_bounds(check):
    bands = F.expr(
        "array(named_struct('lo', 1D, 'hi', 3D, 'lo_incl', false, 'hi_incl', true))"
    )
    check(
        lambda x: ranges.count_out_of_range(x, bands),
        "array<int>",
        [([1, 2, 3, None], 2), ([], 0)],
    )


def test_rowkey_layout(check):
    cases = [(1700000000, "CBAS44WE8"), (0, "CBA0"), (-1, None)]
    check(lambda x: rowkeys.rowkey(lit("abC"), x), "bigint", cases)


def test_finds_first_integer_day_in_range_where_line_reaches_threshold(check):
    cases = [((1.0, 20.0), 10), ((0.1, 29.0), 10), ((0.0, 30.0), 5), ((-1.0, 40.0), 5)]
    cases += [
        ((1.0, -64.0), 94),
        ((1.0, -64.5), None),
        ((0.0, 29.0), None),
        ((1e-300, 0.0), None),
    ]
    check(
        lambda x: lines.first_day_reaching(x, 30.0, lit(5), lit(94)),
        "struct<slope: double, intercept: double>",
        cases,
    )


def test_numbers_in_messages_are_rounded_half_up(check):
    cases = [(12.0, "12.0"), (12.5, "12.5"), (12.125, "12.13"), (1.005, "1.01")]
    cases += [(1e7, "10000000.0"), (69.32499999999999, "69.33"), (69.324999, "69.32")]
    check(messages.two_places, "double", cases)


def test_ocv_interpolation_matches_curve_points_and_clamps_out_of_range(
    spark, tmp_path
):
    cell_voltages = [-5, 3300, 3400, 3500, None, 3800, 4100, 2**31 - 1]
    frames = [
        rows.make_frame("A", 0, vol_units=cell_voltages),
        rows.make_frame("B", 0, vol_units=[3500, None], declare_type="Unlisted"),
    ]
    input_dir = rows.write_tables(tmp_path, frames=frames, ocv_curves=rows.OCV_CURVES)
    soc_df = with_cell_socs_or_unknown(
        read_table(spark, input_dir, "frames"),
        read_table(spark, input_dir, "ocv_curves"),
    )
    assert same_value(
        collect_sorted(soc_df, "vin", "has_curve", "cell_soc"),
        [("A", True, [0, 0, 0, 15, None, 70, 100, 100]), ("B", False, [999, None])],
    )
