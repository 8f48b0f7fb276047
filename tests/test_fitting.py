"""Tests that compare the iterative fits with brute-force reference implementations."""

import statistics
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celldrift.functions import solvers
from celldrift.plans import drift
from celldrift.plans.drift_sql import BAD_CELLS
from celldrift.plans.shared_sql import SOC_DAYS, SOC_VALUES
from tests.compare import collect_sorted, run_sql, same_value


def drifting_series(data_dir):
    """Yield the key, dates, day offsets from the first date and values of each drifting cell."""
    points_by_cell = defaultdict(list)
    query = f"SELECT * FROM ({SOC_VALUES}) JOIN ({BAD_CELLS}) USING (vin, cell) ORDER BY ALL"
    for row in run_sql(data_dir, query).to_pylist():
        points_by_cell[row["vin"], row["cell"]].append((row["stat_date"], row["v"]))
    for cell_key, series in sorted(points_by_cell.items()):
        dates, values = zip(*series)
        day_offsets = np.array([(day - dates[0]).days for day in dates], float)
        yield cell_key, dates, day_offsets, np.array(values)


def huber_loss(residuals):
    magnitude = np.abs(residuals)
    return np.where(magnitude <= 0.5, magnitude**2 / 2, magnitude / 2 - 0.125).sum(
        axis=-1
    )


def min_huber_loss(x, y):
    """Return the minimum Huber loss of a linear fit.

    The loss is convex, so refine a grid of slopes and find each intercept by bisection.
    """
    slope_low = -np.ptp(y) - 1
    slope_high = np.ptp(y) + 1
    for _ in range(11):
        slopes = np.linspace(slope_low, slope_high, 21)
        detrended = y - slopes[:, None] * x
        lower = detrended.min(axis=1)
        upper = detrended.max(axis=1)
        for _ in range(40):
            midpoint = (lower + upper) / 2
            too_low = np.clip(detrended - midpoint[:, None], -0.5, 0.5).sum(axis=1) > 0
            lower = np.where(too_low, midpoint, lower)
            upper = np.where(too_low, upper, midpoint)
        losses = huber_loss(detrended - lower[:, None])
        best = losses.argmin()
        slope_low = slopes[max(best - 1, 0)]
        slope_high = slopes[min(best + 1, 20)]
    return losses.min()


def squared_residuals(x, y):
    return ((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum()


def brute_force_breakpoints(x, y):
    costs = {
        split: squared_residuals(x[:split], y[:split])
        + squared_residuals(x[split:], y[split:])
        for split in range(5, len(x) - 4)
    }
    if not costs:
        return []
    split = min(
        split for split, cost in costs.items() if cost <= min(costs.values()) + 1e-9
    )
    if squared_residuals(x, y) - costs[split] <= 2:
        return []
    right_splits = [
        split + offset for offset in brute_force_breakpoints(x[split:], y[split:])
    ]
    return [*brute_force_breakpoints(x[:split], y[:split]), split, *right_splits]


def test_robust_trends_minimize_huber_loss(spark, data_dir):
    fits = collect_sorted(drift.robust_cell_trend(spark, data_dir))
    assert fits
    for fit, (cell_key, _, x, y) in zip(fits, drifting_series(data_dir), strict=True):
        slope, intercept, loss = fit[3:]
        assert fit[:3] == (*cell_key, len(x))
        assert loss == pytest.approx(huber_loss(y - slope * x - intercept), abs=1e-9)
        assert loss <= min_huber_loss(x, y) * 1.001 + 1e-6
        assert len(x) > 1 or (slope, intercept) == (0.0, y[0])


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(0, 200), st.integers(0, 6400), min_size=1, max_size=12)
)
def test_huber_fit_converges_on_scattered_points(points):
    x = np.array(list(points), float)
    y = np.array(list(points.values())) / 64
    [(_, _, loss)] = solvers.fit_huber_lines(x, y, np.zeros(len(x), int), 0.5, 5e-4)
    assert loss <= min_huber_loss(x, y) * 1.001 + 1e-6


def test_degradation_phases_match_brute_force_segmentation(spark, data_dir):
    expected = []
    for cell_key, dates, x, y in drifting_series(data_dir):
        for phase_no, (start, stop) in enumerate(
            pairwise([0, *brute_force_breakpoints(x, y), len(x)]), 1
        ):
            segment = slice(start, stop)
            slope = (
                np.polyfit(x[segment], y[segment], 1)[0] if stop - start > 1 else 0.0
            )
            span = (dates[start], dates[stop - 1], stop - start)
            expected.append((*cell_key, phase_no, *span, y[segment].mean(), slope))
    assert any(row[2] > 1 for row in expected)
    assert same_value(
        collect_sorted(drift.degradation_phases(spark, data_dir)), expected
    )


def test_sigma_clipping_matches_per_day_reference_loop(spark, data_dir):
    expected = []
    for day in run_sql(data_dir, SOC_DAYS).to_pylist():
        inliers = {
            n: value
            for n, value in enumerate(day["delta_soc"] or [], 1)
            if value is not None
        }
        outliers_by_pass = []
        while inliers:
            mean, stddev = statistics.fmean(inliers.values()), statistics.pstdev(
                inliers.values()
            )
            outliers = [
                n for n, value in inliers.items() if value - mean > max(3 * stddev, 0.5)
            ]
            if not outliers:
                break
            outliers_by_pass.append({n: inliers.pop(n) for n in outliers})
        expected += [
            (day["vin"], day["stat_date"], cell, value, pass_no, mean)
            for pass_no, outliers in enumerate(outliers_by_pass, 1)
            for cell, value in outliers.items()
        ]
    assert any(row[4] > 1 for row in expected)
    assert same_value(
        collect_sorted(drift.sigma_clipped_cells(spark, data_dir)), sorted(expected)
    )


def test_value_at_exactly_three_sigma_is_not_clipped():
    values = np.array([0.3] * 9 + [7.0])
    passes, _ = solvers.sigma_clip(values, np.zeros(10, int), 1, sigmas=3.0, margin=0.5)
    assert not passes.any()
