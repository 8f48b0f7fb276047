"""Fleet-wide reports: baselines, rankings and evaluation of the warning rules."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    grouping,
    inline,
    isnotnull,
    lit,
    negative,
    posexplode,
    row_number,
    struct,
    when,
)

from celldrift.functions.times import Day
from celldrift.operators import suspects
from celldrift.operators.dedup import deduplicate_days
from celldrift.operators.joins import lookup_join
from celldrift.operators.notices import get_warned_vehicles
from celldrift.operators.quantiles import compute_exact_quantiles
from celldrift.operators.register import get_latest_snapshot, get_locations_on_day
from celldrift.rules import DriftRules, SuspectRule
from celldrift.sources.tables import (
    history_before,
    read_history,
    read_vehicle_info,
    read_table,
)

__all__ = [
    "deviation_by_mileage",
    "worst_cells_per_model",
    "car_filter_backtest",
    "cross_signal_suspects",
    "regional_warning_rates",
    "warning_hit_rate",
]

BASELINE_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

GRADE_BY_SEVERITY = {3: "high", 2: "medium", 1: "low", 0: "none"}


def deviation_by_mileage(
    spark: SparkSession, data_dir: str, band_km: int = 10_000
) -> DataFrame:
    """Compute exact quantiles of the daily maximum cell deviation by car type and mileage band.

    These are the baseline for deciding whether an individual vehicle is an outlier.
    """
    mileage_band = (floor(col("end_mileage") / band_km) * band_km).alias("band_km")
    vehicle_days = (
        suspects.with_soc_peak(read_table(spark, data_dir, "soc_history"))
        .filter("max_diff IS NOT NULL AND end_mileage > 0")
        .select(
            "vin",
            "stat_date",
            "max_diff",
            struct("car_type", mileage_band).alias("cohort"),
        )
        .distinct()
    )
    cohort_stats = vehicle_days.groupBy("cohort").agg(
        count("*").alias("vehicle_days"),
        count_distinct("vin").alias("vehicles"),
        expr("count_if(max_diff >= 5) / count(*) AS share_over_5"),
    )
    quantiles = compute_exact_quantiles(
        vehicle_days, "cohort", "max_diff", BASELINE_QUANTILES
    )
    return cohort_stats.join(quantiles, "cohort").select(
        "cohort.*", "vehicle_days", "vehicles", *BASELINE_QUANTILES, "share_over_5"
    )


def worst_cells_per_model(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    places: int = 20,
    rule: SuspectRule = SuspectRule(),
) -> DataFrame:
    """Rank each pack type's cells by peak deviation over the lookback window, for its supplier.

    Returns the top ``places`` cells per pack type. The top N cells always belong to the top N
    vehicles, so only those vehicles are exploded into cell rows.
    """

    def get_top_n(df: DataFrame, *tiebreak_cols: str) -> DataFrame:
        rank_window = Window.partitionBy("pkg_type").orderBy(
            desc("peak"), *tiebreak_cols
        )
        ranked = df.withColumn("place", row_number().over(rank_window))
        return ranked.filter(col("place") <= places)

    history, day = read_history(spark, data_dir, "soc_history", run_day)
    recent_history = suspects.filter_lookback_window(history, day, rule)
    pack_types = get_latest_snapshot(read_vehicle_info(spark, data_dir), "pkg_type")
    peaks = (
        suspects.with_soc_peak(recent_history)
        .groupBy("vin")
        .agg(F.max("max_diff").alias("peak"))
    )
    top_vehicles = get_top_n(peaks.join(pack_types, "vin").dropna(), "vin").select(
        "vin", "pkg_type"
    )

    first_peak = F.min(struct(negative("value"), "stat_date"))
    cell_stats = (
        deduplicate_days(lookup_join(recent_history, top_vehicles, "vin"))
        .select(
            "pkg_type",
            "vin",
            "stat_date",
            posexplode("delta_soc").alias("index", "value"),
        )
        .filter(isnotnull("value"))
        .groupBy("pkg_type", "vin", (col("index") + 1).alias("cell"))
        .agg(
            F.max("value").alias("peak"),
            first_peak["stat_date"].alias("peak_day"),
            avg("value").alias("mean_deviation"),
        )
    )
    return get_top_n(cell_stats, "vin", "cell").select(
        "pkg_type", "place", "vin", "cell", "peak", "peak_day", "mean_deviation"
    )


def car_filter_backtest(
    spark: SparkSession, data_dir: str, rule: SuspectRule = SuspectRule()
) -> DataFrame:
    """Replay each Monday's screening to show when vehicles were first flagged and for how long."""
    history, last_run_day = read_history(spark, data_dir, "soc_history")
    return suspects.compute_weekly_screens(
        suspects.with_soc_peak(history), last_run_day, rule
    )


def cross_signal_suspects(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    rule: SuspectRule = SuspectRule(),
) -> DataFrame:
    """List the vehicles flagged by state-of-charge screening, temperature screening or both.

    ``shared_days`` counts the days on which both signals were high, which suggests a common cause.
    """
    signals = {
        "soc": suspects.with_soc_peak(read_table(spark, data_dir, "soc_history")),
        "temp": suspects.with_temperature_peak(
            read_table(spark, data_dir, "temp_history")
        ),
    }
    soc, temp = (
        history.select("vin", "pt", col("max_diff").alias(signal))
        for signal, history in signals.items()
    )
    combined = soc.unionByName(temp, allowMissingColumns=True)
    daily_peaks = (
        suspects.filter_lookback_window(*history_before(combined, run_day), rule)
        .groupBy("vin", "pt")
        .agg(F.max("soc").alias("soc"), F.max("temp").alias("temp"))
    )
    soc_high, temp_high = (col(signal) >= rule.warn_limit for signal in signals)
    vehicle_stats = daily_peaks.groupBy("vin").agg(
        count_if(soc_high).alias("soc_days"),
        F.max("soc").alias("soc_peak"),
        count_if(temp_high).alias("temp_days"),
        F.max("temp").alias("temp_peak"),
        count_if(soc_high & temp_high).alias("shared_days"),
    )
    is_soc_suspect, is_temp_suspect = (
        suspects.is_suspect(col(f"{signal}_days"), col(f"{signal}_peak"), rule)
        for signal in signals
    )
    flagged_by = (
        when(is_soc_suspect & is_temp_suspect, "both")
        .when(is_soc_suspect, "soc")
        .otherwise("temp")
    )
    return vehicle_stats.filter(is_soc_suspect | is_temp_suspect).select(
        "vin", flagged_by.alias("signals"), *vehicle_stats.columns[1:]
    )


def regional_warning_rates(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Compute the share of vehicles with warnings by province and car type, with subtotals.

    ``grain`` distinguishes subtotal rows from groups whose province or car type is null.
    """
    history, day = read_history(spark, data_dir, "soc_history", run_day)
    locations = get_locations_on_day(
        read_table(spark, data_dir, "vehicle_locations"), day - timedelta(days=1)
    )
    fleet = (
        get_latest_snapshot(read_vehicle_info(spark, data_dir), "car_type")
        .join(locations, "vin", "left")
        .join(get_warned_vehicles(history, day, rules), "vin", "left")
    )
    grain = (
        when(grouping("province") == 1, "fleet")
        .when(grouping("car_type") == 1, "province")
        .otherwise("province_type")
    )
    counts = fleet.rollup("province", "car_type").agg(
        grain.alias("grain"),
        count("*").alias("vehicles"),
        count("severity").alias("warned"),
        count_if(col("severity") == max(GRADE_BY_SEVERITY)).alias("high_risk"),
    )
    warned_share = expr("warned / vehicles AS warned_share")
    return counts.select(
        "grain", "province", "car_type", "vehicles", "warned", "high_risk", warned_share
    )


def warning_hit_rate(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Evaluate each warning grade against workshop inspections on or after the run day.

    ``hit_rate`` is the share of the grade's inspected vehicles that were faulty. ``fault_share`` is
    the grade's share of all faulty vehicles; for grade ``none``, this is the false negative rate.
    """
    history, day = read_history(spark, data_dir, "soc_history", run_day)
    inspection_results = (
        read_table(spark, data_dir, "inspections")
        .filter((col("inspected_on") >= day.isoformat()) & isnotnull("fault_found"))
        .groupBy("vin")
        .agg((F.max("fault_found") == 1).alias("is_faulty"))
        .join(get_warned_vehicles(history, day, rules), "vin", "left")
        .fillna({"severity": 0})
    )

    def aggregate_grade(severity: int, grade: str) -> Column:
        matches_grade = col("severity") == severity
        return struct(
            lit(grade).alias("grade"),
            count_if(matches_grade).alias("inspected"),
            count_if(matches_grade & col("is_faulty")).alias("faulty"),
        )

    totals = inspection_results.agg(
        count_if("is_faulty").alias("all_faulty"),
        array(*(aggregate_grade(*pair) for pair in GRADE_BY_SEVERITY.items())).alias(
            "grades"
        ),
    )
    return (
        totals.select("all_faulty", inline("grades"))
        .filter("inspected > 0")
        .selectExpr(
            "grade",
            "inspected",
            "faulty",
            "faulty / inspected AS hit_rate",
            "try_divide(faulty, all_faulty) AS fault_share",
        )
    )
