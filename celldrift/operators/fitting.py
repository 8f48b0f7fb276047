"""Iterative fits: sigma clipping within a pack, robust and piecewise trends, and voltage curves."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    count,
    datediff,
    expr,
    inline,
    size,
    transform,
)

from celldrift.functions import arrays, solvers
from celldrift.functions.lines import SLOPE_EPSILON, snap_to_zero, fit_line
from celldrift.operators.series import CELL_KEYS

# Serialize the solvers with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(solvers)

_CLIPPED_SCHEMA = "vin string, stat_date date, cell int, deviation double, round_no int, core_mean double"


def find_sigma_clipped_cells(
    history: DataFrame, num_sigmas: float, margin: float
) -> DataFrame:
    """Return the outlier cells found by iterative sigma clipping, per vehicle-day.

    Clipping runs map-side; only the few clipped cells are shuffled, for deduplication.
    """

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations = batch["delta_soc"]
            elements = deviations.flatten()
            valid_indices = (
                elements.is_valid().to_numpy(zero_copy_only=False).nonzero()[0]
            )
            values = elements.drop_null().to_numpy()
            row_indices = pc.list_parent_indices(deviations).to_numpy()[valid_indices]
            clip_rounds, core_mean = solvers.sigma_clip(
                values, row_indices, len(batch), num_sigmas, margin
            )
            is_clipped = clip_rounds > 0
            row_indices = row_indices[is_clipped]
            offsets = deviations.offsets.to_numpy()
            yield pa.record_batch(
                {
                    "vin": batch["vin"].take(row_indices),
                    "stat_date": batch["stat_date"].take(row_indices),
                    "cell": (
                        valid_indices[is_clipped]
                        - offsets[row_indices]
                        + offsets[0]
                        + 1
                    ).astype("int32"),
                    "deviation": values[is_clipped],
                    "round_no": clip_rounds[is_clipped],
                    "core_mean": core_mean[row_indices],
                }
            )

    candidates = history.filter(arrays.value_range("delta_soc") > margin)
    return (
        candidates.select("vin", "stat_date", "delta_soc")
        .mapInArrow(clip_batches, _CLIPPED_SCHEMA)
        .distinct()
    )


def _day_offsets() -> Column:
    origin = expr("points[0].stat_date")
    return transform(
        "points.stat_date", lambda day: datediff(day, origin).cast("double")
    )


def fit_huber_trends(series: DataFrame, delta: float, tolerance: float) -> DataFrame:
    """Fit a Huber regression per cell, penalizing residuals beyond ``delta`` linearly."""

    @arrow_udf("slope double, intercept double, loss double")
    def fit(days: pa.Array, values: pa.Array) -> pa.Array:
        x = days.flatten().to_numpy()
        y = values.flatten().to_numpy()
        fits = solvers.fit_huber_lines(
            x, y, pc.list_parent_indices(days).to_numpy(), delta, tolerance
        )
        return pa.StructArray.from_arrays(list(fits.T), ["slope", "intercept", "loss"])

    point_count = size("points").cast("bigint").alias("point_count")
    fitted = series.withColumn("fit", fit(_day_offsets(), "points.value"))
    return fitted.select(*CELL_KEYS, point_count, "fit.*")


def fit_piecewise_trends(
    series: DataFrame, min_points: int, min_gain: float
) -> DataFrame:
    """Fit a piecewise linear trend to each cell's history and return one row per segment.

    A segment is split if both sides keep at least ``min_points`` and the sum of squared residuals
    drops by more than ``min_gain``.
    """

    @arrow_udf("array<int>")
    def find_starts(days: pa.Array, values: pa.Array) -> pa.Array:
        starts = [
            solvers.find_segment_starts(
                x.values.to_numpy(), y.values.to_numpy(), min_points, min_gain
            )
            for x, y in zip(days, values)
        ]
        return pa.array(starts, pa.list_(pa.int32()))

    points = (
        series.withColumn("starts", find_starts(_day_offsets(), "points.value"))
        .withColumn(
            "first_days", expr("transform(starts, start -> points[start].stat_date)")
        )
        .select(*CELL_KEYS, "first_days", inline("points"))
        .withColumn(
            "phase_no", expr("size(filter(first_days, day -> day <= stat_date))")
        )
        .withColumn("day", expr("datediff(stat_date, first_days[phase_no - 1])"))
    )
    return points.groupBy(*CELL_KEYS, "phase_no").agg(
        F.min("stat_date").alias("first_day"),
        F.max("stat_date").alias("last_day"),
        count("*").alias("point_count"),
        avg("value").alias("mean_value"),
        snap_to_zero(fit_line("day", "value")["slope"], SLOPE_EPSILON).alias("slope"),
    )


def fit_ocv_curves(settled_frames: DataFrame) -> DataFrame:
    """Fit an isotonic regression of ``soc`` on the median cell voltage for each vehicle model.

    Frames are pre-aggregated by integer mV, so each model has at most a few thousand points.
    """

    def fit(curve: pa.Table) -> pa.Table:
        curve = curve.sort_by("median_mv")
        totals = curve["soc_total"].to_numpy()
        counts = curve["frame_count"].to_numpy()
        return curve.append_column(
            "fitted_soc", pa.array(solvers.fit_isotonic(totals, counts))
        )

    median_mv = arrays.whole_median("vol_units").alias("median_mv")
    points = (
        settled_frames.filter("declare_type IS NOT NULL AND soc BETWEEN 0 AND 100")
        .groupBy("declare_type", median_mv)
        .agg(count("*").alias("frame_count"), F.sum("soc").alias("soc_total"))
    )
    return (
        points.groupBy("declare_type")
        .applyInArrow(fit, f"{points.schema.toDDL()}, fitted_soc double")
        .selectExpr(
            "declare_type",
            "median_mv",
            "frame_count",
            "soc_total / frame_count AS mean_soc",
            "fitted_soc",
        )
    )
