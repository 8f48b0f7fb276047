"""Test that approximate jobs stay within their error bounds against exact counts and ranks."""

import math
from bisect import bisect_left, bisect_right

from celldrift.plans import quality, resistance, voltages
from celldrift.plans.resistance_sql import CELL_DEVIATIONS
from celldrift.plans.shared_sql import LOAD_DAY, median_sql
from celldrift.plans.voltages_sql import PLAUSIBLE_CELLS
from tests.compare import run_sql


def pair_rows_by_key(result_df, exact_table, *keys):
    """Pair each result row with the exact row for its key. Both inputs must have the same keys."""
    expected_by_key = {
        tuple(row[key] for key in keys): row for row in exact_table.to_pylist()
    }
    pairs = [
        (row, expected_by_key.pop(tuple(row[key] for key in keys)))
        for row in result_df.collect()
    ]
    assert pairs and not expected_by_key
    return pairs


def test_active_vehicle_counts_are_within_five_percent(spark, data_dir):
    exact_table = run_sql(
        data_dir,
        f"""WITH seen AS (SELECT *, {LOAD_DAY} AS day FROM frames)
            SELECT pt, car_type, count(*) AS row_count, count(DISTINCT vin) AS vehicles_day,
                   (SELECT count(DISTINCT vin) FROM seen b WHERE b.day BETWEEN a.day - 42 AND a.day
                    AND b.car_type IS NOT DISTINCT FROM a.car_type) AS vehicles_43d
            FROM seen a GROUP BY pt, day, car_type""",
    )
    result_df = quality.approx_active_vehicles(spark, data_dir)
    for row, expected in pair_rows_by_key(result_df, exact_table, "pt", "car_type"):
        assert row.row_count == expected["row_count"]
        for name in ("vehicles_day", "vehicles_43d"):
            assert abs(row[name] - expected[name]) <= 0.05 * expected[name]


def test_voltage_quantiles_are_observed_values_with_correct_rank(spark, data_dir):
    exact_table = run_sql(
        data_dir,
        f"""SELECT declare_type, charging_status, list(reading ORDER BY reading) AS readings
            FROM (SELECT *, unnest(vol_units) - middle AS reading
                  FROM (SELECT DISTINCT *, {median_sql("vol_units")} AS middle
                        FROM frames WHERE {PLAUSIBLE_CELLS}))
            GROUP BY ALL""",
    )
    result_df = voltages.approx_cell_voltage_quantiles(spark, data_dir)
    for row, expected in pair_rows_by_key(
        result_df, exact_table, "declare_type", "charging_status"
    ):
        readings = expected["readings"]
        assert (row.readings, row.min_mv, row.max_mv) == (
            len(readings),
            readings[0],
            readings[-1],
        )
        for name, quantile in voltages.TAIL_QUANTILES.items():
            rank = quantile * len(readings)
            assert (
                bisect_left(readings, row[name])
                < rank
                <= bisect_right(readings, row[name])
            )


def test_resistance_medians_are_within_one_percent_rank_error(spark, data_dir):
    exact_table = run_sql(
        data_dir,
        f"""SELECT vin, cell, list(deviation ORDER BY deviation) AS deviations
            FROM ({CELL_DEVIATIONS}) GROUP BY ALL""",
    )
    result_df = resistance.approx_resistance_medians(spark, data_dir)
    for row, expected in pair_rows_by_key(result_df, exact_table, "vin", "cell"):
        deviations = expected["deviations"]
        assert row.num == len(deviations)
        lower_bound = deviations[max(math.floor(0.49 * row.num), 1) - 1]
        upper_bound = deviations[min(math.ceil(0.51 * row.num) + 1, row.num) - 1]
        assert lower_bound - 1e-9 <= row.median_deviation <= upper_bound + 1e-9
