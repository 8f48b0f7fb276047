"""Daily features: each cell's or probe's deviation from the pack median, per vehicle-day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    transform,
    when,
)

from celldrift.functions import arrays
from celldrift.functions.lines import snap_to_zero
from celldrift.operators.positions import (
    aggregate_by_cell,
    aggregate_by_position,
    concat_blocks,
    split_into_blocks,
)
from celldrift.operators.slices import VEHICLE_DAY_KEYS


def aggregate_daily_feature(
    frames: DataFrame,
    array_column: str,
    block_aggregate: Column,
    keys: Sequence[str] = VEHICLE_DAY_KEYS,
) -> DataFrame:
    """Aggregate the per-frame arrays in ``array_column`` into one array per day, block by block.

    Also returns the mileage at the first and last ``frame_no`` (0 if null) and the frame count.
    """
    summary_exprs = {
        "start_mileage": "min_by(coalesce(mileage, 0D), frame_no)",
        "end_mileage": "max_by(coalesce(mileage, 0D), frame_no)",
        "num": "count(*)",
    }
    blocks = (
        split_into_blocks(frames, array_column)
        .groupBy(*keys, "offset")
        .agg(
            *(
                expr(f"{aggregate} AS {name}")
                for name, aggregate in summary_exprs.items()
            ),
            block_aggregate.alias(array_column),
        )
    )
    # Every frame contributes to the first block, so that block's summary covers the whole day.
    return blocks.groupBy(*keys).agg(
        *(expr(f"min_by({name}, offset) AS {name}") for name in summary_exprs),
        concat_blocks(array_column).alias(array_column),
    )


def compute_soc_features(
    frames: DataFrame, keys: Sequence[str] = VEHICLE_DAY_KEYS
) -> DataFrame:
    """Compute ``delta_soc``, each cell's mean absolute deviation from the median ``cell_soc``."""
    with_median = frames.withColumn("median_soc", arrays.median("cell_soc"))
    means = aggregate_by_position("cell_soc", "avg(abs({0} - median_soc))")
    daily_features = aggregate_daily_feature(with_median, "cell_soc", means, keys)
    return daily_features.withColumnRenamed("cell_soc", "delta_soc")


def count_soc_deviation_signs(frames: DataFrame) -> DataFrame:
    """Count the frames with ``cell_soc`` below, at and above the median, per vehicle and cell.

    A median of 0 is the clamped end of the curve, where deviations are meaningless and count as 0.
    """

    def compute_deviations(median: Column) -> Column:
        zeros = array_repeat(lit(0.0), array_size("cell_soc"))
        differences = transform("cell_soc", lambda soc: snap_to_zero(soc - median))
        return when(median == 0, zeros).otherwise(differences)

    cell_stats = aggregate_by_cell(
        frames.withColumn(
            "signed",
            arrays.evaluate_once(arrays.median("cell_soc"), compute_deviations),
        ),
        ["vin"],
        "signed",
        net_sign="sum(signum({0}))",
        unequal="sum(abs(signum({0})))",
        total="sum({0})",
    )
    return cell_stats.select(
        "vin",
        "cell",
        expr("bigint((unequal - net_sign) / 2) AS below_count"),
        expr("bigint(num - unequal) AS equal_count"),
        expr("bigint((unequal + net_sign) / 2) AS above_count"),
        snap_to_zero(expr("total / num")).alias("mean_deviation"),
    )


def _with_probe_deviations(frames: DataFrame) -> DataFrame:
    return frames.withColumn("deviations", arrays.deviations_from_median("temp_units"))


def compute_temperature_features(
    frames: DataFrame, num_probe_columns: int, all_probes: bool = False
) -> DataFrame:
    """Compute ``avg1`` to ``avgN``, each probe's mean signed deviation from the median probe.

    With ``all_probes``, probes beyond ``num_probe_columns`` are returned in the ``more_probes``
    array. They are averaged the same way, in blocks of ``num_probe_columns``.
    """
    deviations = _with_probe_deviations(frames)
    summary_exprs = {
        "start_mileage": min_by("mileage", "rowkey"),
        "end_mileage": max_by("mileage", "rowkey"),
        "num": count("*"),
    }
    summary_columns = [column.alias(name) for name, column in summary_exprs.items()]
    if not all_probes:
        means = (
            expr(f"avg(get(deviations, {i})) AS avg{i + 1}")
            for i in range(num_probe_columns)
        )
        return deviations.groupBy(*VEHICLE_DAY_KEYS).agg(*summary_columns, *means)

    means = ", ".join(
        f"avg(get(deviations, offset + {i}))" for i in range(num_probe_columns)
    )
    offsets = sequence(lit(0), size("deviations") - 1, lit(num_probe_columns))
    extra_probes_sql = f"slice(means, {num_probe_columns + 1}, size(means))"
    return (
        deviations.withColumn("offset", explode(offsets))
        .groupBy(*VEHICLE_DAY_KEYS, "offset")
        .agg(
            *summary_columns,
            expr(f"slice(array({means}), 1, max(size(deviations)) - offset) AS means"),
        )
        .groupBy(*VEHICLE_DAY_KEYS)
        .agg(
            *(min_by(name, "offset").alias(name) for name in summary_exprs),
            concat_blocks("means").alias("means"),
        )
        .selectExpr(
            *VEHICLE_DAY_KEYS,
            *summary_exprs,
            *arrays.element_columns_sql("means", "avg", num_probe_columns),
            f"if(size(means) > {num_probe_columns}, {extra_probes_sql}, NULL) AS more_probes",
        )
    )


def compute_probe_features(frames: DataFrame) -> DataFrame:
    """Return the :func:`compute_temperature_features` means as one row per probe, for any probe count."""
    deviations = _with_probe_deviations(frames)
    probe_stats = aggregate_by_cell(
        deviations, VEHICLE_DAY_KEYS, "deviations", mean_deviation="avg({0})"
    )
    return probe_stats.withColumnRenamed("cell", "probe")
