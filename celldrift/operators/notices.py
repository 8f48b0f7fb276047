"""Format findings to match the schema and messages of the service desk's warning tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, isnotnull, lit, when

from celldrift.functions import messages
from celldrift.functions.times import RunDay
from celldrift.operators.grading import RISK_FLAG_COLUMNS, RECOVERED, grade_cells
from celldrift.operators.register import MODEL_COLUMNS, with_model_columns
from celldrift.operators.series import get_drifting_points
from celldrift.operators.suspects import summarize_recent_activity
from celldrift.rules import DriftRules, TemperatureRules

WARNING_COLUMNS = (
    "vin",
    "warn_level",
    "longitude",
    "latitude",
    "start_time",
    "end_time",
    "abnormal_units",
    "suggestion",
    "mileage",
    "fault_details",
    "warn_kind",
    *MODEL_COLUMNS,
)

DETAIL_COLUMNS = (
    "vin",
    "abnormal_units",
    "level",
    "warn_level",
    "start_time",
    "end_time",
    "suggestion",
    "mileage",
    "fault_details",
    "warn_location",
    *RISK_FLAG_COLUMNS,
    "inflection_type",
    "bad_day",
    "bad_mileage",
    "warn_kind",
    *MODEL_COLUMNS,
)


def _format_warnings(df: DataFrame, **columns: Column) -> DataFrame:
    default_coordinates = dict.fromkeys(
        ["longitude", "latitude"], lit(messages.MISSING_VALUE_TEXT)
    )
    return df.withColumns({**default_coordinates, **columns}).select(*WARNING_COLUMNS)


def build_pack_warnings(alarms: DataFrame) -> DataFrame:
    """Build one warning per pack alarm. ``alarms`` must include the mileage and model columns."""
    details = when(col("alarm") == "under", messages.PACK_UNDER_VOLTAGE)
    return _format_warnings(
        alarms,
        warn_level=lit("3"),
        start_time=col("stat_date"),
        end_time=col("stat_date"),
        abnormal_units=lit("PACK"),
        suggestion=lit(messages.REPLACE_MODULE_NOW),
        fault_details=details.otherwise(messages.PACK_OVER_VOLTAGE),
        warn_kind=lit(messages.CELL_KIND),
    )


def assess_cells(history: DataFrame, run_day: RunDay, rules: DriftRules) -> DataFrame:
    """Grade the individual cells of the run day's suspect vehicles and add ``warn_level``."""
    peak = col("max_soc")
    warn_level = (
        when(col("high_risk"), messages.HIGH)
        .when(peak >= rules.peak_limit, messages.MEDIUM)
        .when(peak >= rules.warn_limit, messages.LOW)
    )
    points = get_drifting_points(history, run_day, rules)
    return grade_cells(points, run_day, rules).withColumn("warn_level", warn_level)


def filter_unrecovered_cells(cells: DataFrame) -> DataFrame:
    """Keep the assessed cells that have not recovered, which are reported to the service desk."""
    return cells.filter(col("level") != RECOVERED)


def get_warned_vehicles(
    history: DataFrame, run_day: RunDay, rules: DriftRules
) -> DataFrame:
    """Return each vehicle that has a warning, with the maximum ``severity`` of its cells."""
    cells = filter_unrecovered_cells(assess_cells(history, run_day, rules))
    return cells.groupBy("vin").agg(
        F.max(messages.severity(col("warn_level"))).alias("severity")
    )


def build_cell_findings(
    history: DataFrame, vehicle_info: DataFrame, run_day: RunDay, rules: DriftRules
) -> DataFrame:
    """Enrich the assessed cells with messages and the vehicle's recent dates, mileage and model."""
    peak = col("max_soc")

    def choose_by_risk(high_risk_text: Column, default_text: Column) -> Column:
        return when(col("high_risk"), high_risk_text).when(
            isnotnull("warn_level"), default_text
        )

    vehicles = with_model_columns(
        summarize_recent_activity(history, run_day, rules), vehicle_info
    )
    return (
        assess_cells(history, run_day, rules)
        .join(vehicles, "vin", "left")
        .withColumns(
            {
                "abnormal_units": messages.unit_label(col("cell")),
                "start_time": col("start_date"),
                "end_time": col("end_date"),
                "mileage": F.round("end_mileage", 1),
                "suggestion": choose_by_risk(
                    lit(messages.REPAIR_NOW), lit(messages.ASK_SUPPLIER)
                ),
                "fault_details": choose_by_risk(
                    messages.format_message(messages.SOC_WORSENING_TEMPLATE, peak),
                    messages.format_message(messages.SOC_OUTLIER_TEMPLATE, peak),
                ),
                "warn_kind": lit(messages.CELL_KIND),
            }
        )
    )


def build_cell_warnings(findings: DataFrame) -> DataFrame:
    """Build one warning per finding for a cell that has not recovered."""
    return _format_warnings(filter_unrecovered_cells(findings))


def build_cell_warning_details(findings: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one detail row per finding, with its risk flags, inflection and vehicle location."""
    joined_df = findings.join(locations, "vin", "left")
    return joined_df.withColumn("warn_location", concat("province", "city")).select(
        *DETAIL_COLUMNS
    )


def build_temperature_warnings(
    trends: DataFrame, vehicle_info: DataFrame, run_day: RunDay, rules: TemperatureRules
) -> DataFrame:
    """Build one warning per flagged, registered vehicle whose deviation is still over the limit."""
    deviation = col("end_temp")
    is_nearly_critical = (
        messages.two_places(deviation).cast("double") >= rules.nearly_critical
    )
    is_forecast_critical = col("date30") > run_day

    def choose_by_urgency(
        now: Column | str, by_date: Column | str, soon: Column | str
    ) -> Column:
        return (
            when(is_nearly_critical, now)
            .when(is_forecast_critical, by_date)
            .otherwise(soon)
        )

    flagged_trends = trends.filter((col("probe") != 0) & (deviation > rules.peak_limit))
    return _format_warnings(
        with_model_columns(flagged_trends, vehicle_info, "inner"),
        warn_level=choose_by_urgency("3", "2", "1"),
        start_time=col("start_date"),
        end_time=col("end_date"),
        abnormal_units=messages.unit_label(col("probe")),
        suggestion=choose_by_urgency(
            messages.REPLACE_MODULE_NOW,
            messages.REPLACE_MODULE_BY_DATE,
            messages.REPLACE_MODULE_SOON,
        ),
        mileage=lit(messages.MISSING_VALUE_TEXT),
        fault_details=choose_by_urgency(
            messages.format_message(messages.TEMPERATURE_REACHED_TEMPLATE, deviation),
            messages.format_message(
                messages.TEMPERATURE_FORECAST_TEMPLATE,
                deviation,
                expr("string(date30)"),
            ),
            messages.format_message(messages.TEMPERATURE_WORSENING_TEMPLATE, deviation),
        ),
        warn_kind=lit(messages.TEMPERATURE_KIND),
    )
