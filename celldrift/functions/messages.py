"""Codes and message templates for the service desk's warning tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_string, lit, regexp_replace, when

# warn_kind values: cell consistency and temperature difference.
CELL_KIND = "18"
TEMPERATURE_KIND = "48"

# Placeholder for missing values in the tables' string columns.
MISSING_VALUE_TEXT = "None"

# warn_level values for state-of-charge warnings: high, medium, low.
HIGH, MEDIUM, LOW = "高", "中", "低"

# suggestion values.
REPAIR_NOW = "请立即维修"
ASK_SUPPLIER = "请联系供应商确认"
REPLACE_MODULE_NOW = "更换模组，请立刻维修"
REPLACE_MODULE_BY_DATE = "更换模组，请在预测日期前维修"
REPLACE_MODULE_SOON = "更换模组，请及时维修"

# fault_details values; those containing %s are templates for ``format_message``.
PACK_UNDER_VOLTAGE = "整包欠压"
PACK_OVER_VOLTAGE = "整包过压"
SOC_WORSENING_TEMPLATE = "单体ΔSOC趋劣, 最近7天Max(ΔSOC)=%s%%"
SOC_OUTLIER_TEMPLATE = "单体ΔSOC离群, 最近7天Max(ΔSOC)=%s%%"
TEMPERATURE_REACHED_TEMPLATE = "当前温度偏差=%s℃, 近期已达到30℃"
TEMPERATURE_FORECAST_TEMPLATE = "当前温度偏差=%s℃, 预计于%s达到30℃"
TEMPERATURE_WORSENING_TEMPLATE = "当前温度偏差=%s℃, 有恶化迹象"

# inflection_type values.
DEGRADED_FROM_START = "有数据时已劣化"
DEGRADED_DURING_GAP = "时间中断处劣化"
SINGLE_WINDOW = "只有一个窗口"
NO_INFLECTION = "获取到的数据内未识别到拐点"
INFLECTION_FOUND_BY_SLOPE = "基于斜率识别拐点"


def unit_label(number: Column) -> Column:
    """Return the label of a cell or probe, e.g. ``U17``."""
    return concat(lit("U"), number.cast("string"))


def two_places(value: Column) -> Column:
    """Round half up to two decimal places and format as e.g. 12.0, 12.5 or 12.34."""
    # Cast to nine decimals first so a mean of exactly 12.345 rounds up in any summation order.
    rounded = F.round(value.try_cast("decimal(38,9)"), 2)
    return regexp_replace(rounded.cast("string"), "0$", "")


def format_message(template: str, number: Column, *args: Column) -> Column:
    """Format the template with ``number`` and any ``args``; return null if ``number`` is null."""
    return when(number.isNotNull(), format_string(template, two_places(number), *args))


def severity(warn_level: Column) -> Column:
    """Map a numeric or high/medium/low warn_level to a severity of 3, 2 or 1."""
    return (
        when(warn_level.isin("3", HIGH), 3)
        .when(warn_level.isin("2", MEDIUM), 2)
        .when(warn_level.isin("1", LOW), 1)
    )
