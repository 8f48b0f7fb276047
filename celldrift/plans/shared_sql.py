"""DuckDB SQL fragments shared by the reference queries of several jobs.

The queries favour the most direct implementation of each rule, such as self-joins and day-by-day
searches, so that they validate the Spark jobs using an independent method.
"""

from celldrift.sources.schemas import PROBE_COLUMNS


def valid_timestamp_sql(text_expr: str) -> str:
    """Build SQL that strictly parses a yyyy-MM-dd HH:mm:ss timestamp, yielding NULL if invalid."""
    parsed = f"try_strptime({text_expr}, '%Y-%m-%d %H:%M:%S')"
    is_valid = f"strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text_expr} AND {text_expr} >= '0001'"
    return f"(CASE WHEN {is_valid} THEN {parsed} END)"


def forall_sql(values: str, condition: str) -> str:
    """Build a predicate that checks ``condition`` for every element ``x`` of a non-null list."""
    return f"(len(list_filter({values}, lambda x: {condition})) = len({values}))"


def median_sql(values: str) -> str:
    """Build SQL for the median of a list's non-null elements."""
    return f"list_median({values}::DOUBLE[])"


def zero_if_noise(value: str, epsilon: str = "1e-9") -> str:
    """Build SQL that replaces the value with 0 if its magnitude is below ``epsilon``."""
    return f"(CASE WHEN abs({value}) < {epsilon} THEN 0 ELSE {value} END)::DOUBLE"


def in_model_range(value: str) -> str:
    """Build a predicate that checks the value against the bounds of ``model_ranges`` row ``r``."""
    return f"""(({value} > r.lo OR r.lo_incl AND {value} = r.lo)
        AND ({value} < r.hi OR r.hi_incl AND {value} = r.hi))"""


def round_half_up(value: str, scale: int) -> str:
    """Build SQL that rounds a double half up, based on its decimal string representation."""
    return f"round({value}::VARCHAR::DECIMAL(38, 18), {scale})"


def round_deviation(value: str) -> str:
    """Build SQL that rounds a deviation as reported in warnings.

    Floating-point noise is removed first, then the value is rounded half up to two decimal places.
    """
    return f"round({round_half_up(value, 9)}, 2)::DOUBLE"


LOAD_DAY = "strptime(pt, '%Y%m%d')::DATE"

CODED_CAPACITY = "try_cast(regexp_extract(pkg_type, '_([0-9]+)Ah', 1) AS DOUBLE)"

PROBES_IN_RANGE = forall_sql("temp_units", "x BETWEEN 1 AND 125")

PLAUSIBLE_PROBES = f"len(temp_units) = probes AND {PROBES_IN_RANGE} AND list_unique(temp_units[2:]) > 1"

TIMED_FRAMES = f"""
    SELECT *, sent::DATE AS stat_date, epoch(sent)::BIGINT AS epoch_s,
           {LOAD_DAY} - sent::DATE AS delay_days
    FROM (SELECT DISTINCT *, {valid_timestamp_sql("sending_time")} AS sent FROM frames)"""

LATEST_VEHICLE_INFO = """
    SELECT DISTINCT * FROM vehicle_info WHERE pt = (SELECT max(pt) FROM vehicle_info)"""

SOC_RUN_DAY = "(SELECT max(stat_date)::DATE + 1 FROM soc_history)"

TEMPERATURE_RUN_DAY = "(SELECT max(stat_date)::DATE + 1 FROM temp_history)"

SOC_DAYS = """
    SELECT DISTINCT * REPLACE (stat_date::DATE AS stat_date), list_max(delta_soc) AS max_diff
    FROM soc_history"""

SOC_VALUES = f"""
    SELECT * FROM (
        SELECT vin, stat_date, start_mileage, end_mileage,
               generate_subscripts(delta_soc, 1)::INT AS cell, unnest(delta_soc) AS v
        FROM ({SOC_DAYS}))
    WHERE v IS NOT NULL"""

PROBE_ARRAY = f"[{', '.join(PROBE_COLUMNS)}]"

TEMPERATURE_DAYS = f"""
    SELECT DISTINCT * REPLACE (stat_date::DATE AS stat_date),
           list_max(list_transform({PROBE_ARRAY}, lambda x: abs(x))) AS max_diff
    FROM temp_history"""

SUSPECT_CONDITION = "(count(*) FILTER (max_diff >= 5) >= 3 OR max(max_diff) >= 10)"
