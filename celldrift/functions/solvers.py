"""NumPy implementations of iterative algorithms that cannot be written as column expressions.

Each runs inside a task on bounded input: a pack's cells, a cell's daily series, or a curve's
millivolt values. Spark handles all the surrounding filtering, grouping and aggregation.
"""

from __future__ import annotations

import numpy as np


def sigma_clip(
    values: np.ndarray,
    group: np.ndarray,
    group_count: int,
    sigmas: float,
    margin: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Iteratively remove high outliers from each group by one-sided sigma clipping.

    An outlier exceeds its group's mean by more than both ``sigmas`` standard deviations and
    ``margin``. Returns the iteration that removed each value (0 if retained) and each group's
    final mean.
    """
    removal_iteration = np.zeros(len(values), dtype=np.int32)
    group_mean = np.zeros(group_count)
    index = np.arange(len(values))
    iteration = 0
    while len(index):
        iteration += 1
        count = np.bincount(group, minlength=group_count)
        np.divide(
            np.bincount(group, values, group_count),
            count,
            out=group_mean,
            where=count > 0,
        )
        deviation = values - group_mean[group]
        variance = np.bincount(group, deviation**2, group_count) / np.maximum(count, 1)
        # The tolerance stops rounding error from removing a value exactly on the threshold.
        is_outlier = deviation > np.maximum(sigmas * np.sqrt(variance), margin)[
            group
        ] * (1 + 1e-12)
        removal_iteration[index[is_outlier]] = iteration
        has_outliers = np.bincount(group[is_outlier], minlength=group_count) > 0
        active = has_outliers[group] & ~is_outlier
        values = values[active]
        group = group[active]
        index = index[active]
    return removal_iteration, group_mean


def _fit_weighted_lines(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, series: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    total_weight = np.bincount(series, weight)
    mean_x = np.bincount(series, weight * x) / total_weight
    mean_y = np.bincount(series, weight * y) / total_weight
    dx = x - mean_x[series]
    ss_xx = np.bincount(series, weight * dx**2)
    ss_xy = np.bincount(series, weight * dx * (y - mean_y[series]))
    slope = np.divide(ss_xy, ss_xx, out=np.zeros_like(ss_xx), where=ss_xx > 0)
    return slope, mean_y - slope * mean_x


def fit_huber_lines(
    x: np.ndarray, y: np.ndarray, series: np.ndarray, delta: float, tolerance: float
) -> np.ndarray:
    """Fit a Huber regression to series 0, 1, 2... and return ``(slope, intercept, loss)`` rows.

    Runs iteratively reweighted least squares on all series at once. A series converges when the
    relative duality gap shows that its loss is within ``tolerance`` of the minimum.
    """
    pending = np.arange(series.max(initial=-1) + 1)
    fits = np.full((len(pending), 3), np.inf)
    weight = np.ones(len(x))
    while len(pending):
        slope, intercept = _fit_weighted_lines(x, y, weight, series)
        residual = y - slope[series] * x - intercept[series]
        dual = np.clip(residual, -delta, delta)
        loss = np.bincount(series, dual * (residual - dual / 2))

        # Any dual vector in [-delta, delta] orthogonal to all lines gives a lower bound on the loss.
        dual_slope, dual_intercept = _fit_weighted_lines(
            x, dual, np.ones(len(x)), series
        )
        dual -= dual_slope[series] * x + dual_intercept[series]
        max_abs_dual = np.full(len(pending), delta)
        np.maximum.at(max_abs_dual, series, np.abs(dual))
        dual *= (delta / max_abs_dual)[series]
        lower_bound = np.bincount(series, dual * (residual - dual / 2))

        # A loss that stops decreasing has reached the limit of floating-point precision.
        active = (loss - lower_bound > tolerance * lower_bound + 1e-9) & (
            loss < fits[pending, 2]
        )
        fits[pending] = np.column_stack([slope, intercept, loss])
        point_mask = active[series]
        weight = delta / np.maximum(np.abs(residual[point_mask]), delta)
        x = x[point_mask]
        y = y[point_mask]
        series = (np.cumsum(active) - 1)[series[point_mask]]
        pending = pending[active]
    return fits


def _prefix_costs(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the residual sum of squares of a least-squares fit to each prefix of the points."""
    x, y, count = x - x[0], y - y[0], np.arange(1, len(x) + 1)
    sum_x, sum_y = np.cumsum(x), np.cumsum(y)
    ss_xx = np.cumsum(x * x) - sum_x**2 / count
    ss_xy = np.cumsum(x * y) - sum_x * sum_y / count
    ss_yy = np.cumsum(y * y) - sum_y**2 / count
    return ss_yy - np.divide(ss_xy**2, ss_xx, out=np.zeros(len(x)), where=ss_xx > 0)


def find_segment_starts(
    x: np.ndarray, y: np.ndarray, min_points: int, min_gain: float
) -> list[int]:
    """Return the start index of each linear segment found by binary segmentation."""
    starts, stack = [], [(0, len(x))]
    while stack:
        start, stop = stack.pop()
        splits = np.arange(min_points, stop - start - min_points + 1)
        if len(splits):
            left_costs = _prefix_costs(x[start:stop], y[start:stop])
            right_costs = _prefix_costs(x[start:stop][::-1], y[start:stop][::-1])[::-1]
            costs = left_costs[splits - 1] + right_costs[splits]
            best = np.argmax(costs <= costs.min() + 1e-9)
            if left_costs[-1] - costs[best] > min_gain:
                split = start + int(splits[best])
                stack += [(split, stop), (start, split)]
                continue
        starts.append(start)
    return starts


def fit_isotonic(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the best non-decreasing fit to ``totals / counts`` by pooling adjacent violators."""
    pools: list[tuple[float, float, int]] = []
    for total, count in zip(totals.tolist(), counts.tolist()):
        width = 1
        while pools and pools[-1][0] * count > total * pools[-1][1]:
            prev_total, prev_count, prev_width = pools.pop()
            total += prev_total
            count += prev_count
            width += prev_width
        pools.append((total, count, width))
    return np.repeat(
        [total / count for total, count, _ in pools], [pool[2] for pool in pools]
    )
