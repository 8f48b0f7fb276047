"""DuckDB reference queries for replaying and comparing weekly runs."""

from celldrift.plans.shared_sql import SOC_RUN_DAY, TEMPERATURE_RUN_DAY
from celldrift.plans.weekly_sql import SOC_WARNINGS, TEMP_WARNINGS

_RUN_DAYS = {"soc": SOC_RUN_DAY, "temp": TEMPERATURE_RUN_DAY}


def as_of_sql(query: str, signal: str, run_day: str) -> str:
    """Rewrite a weekly query to run as of ``run_day``, using only history before that day."""
    return f"""
        WITH that_run AS MATERIALIZED (SELECT {run_day} AS its_day),
        seen AS MATERIALIZED (
            SELECT * FROM {signal}_history WHERE stat_date::DATE < (FROM that_run))
        SELECT * FROM (
            WITH {signal}_history AS (FROM seen)
            SELECT * FROM ({query.replace(_RUN_DAYS[signal], "(FROM that_run)")}))"""


def _changes(warnings_query: str, signal: str, ascending_levels: str) -> str:
    severity_delta = f"instr('{ascending_levels}', b.warn_level) - instr('{ascending_levels}', a.warn_level)"
    return f"""
        SELECT '{signal}' AS source, {_RUN_DAYS[signal]} AS run_day, vin, abnormal_units,
               CASE WHEN a.warn_level IS NULL THEN 'new' WHEN b.warn_level IS NULL THEN 'cleared'
                    ELSE ['eased', 'unchanged', 'escalated'][sign({severity_delta}) + 2] END AS change,
               a.warn_level AS previous_level, b.warn_level AS current_level,
               coalesce(b.suggestion, a.suggestion) AS suggestion,
               coalesce(b.fault_details, a.fault_details) AS fault_details
        FROM ({as_of_sql(warnings_query, signal, f"{_RUN_DAYS[signal]} - 7")}) a
        FULL JOIN ({warnings_query}) b USING (vin, abnormal_units)"""


WARNING_CHANGES = f"""
    {_changes(SOC_WARNINGS, "soc", "低中高")} UNION ALL {_changes(TEMP_WARNINGS, "temp", "123")}"""
