"""Thresholds for all jobs. The defaults are the current business rules."""

from __future__ import annotations

from dataclasses import dataclass

NOT_CHARGING = 3

# Probes report °C + 40; readings outside -39 to 85 °C are sensor faults.
PROBE_OFFSET = 40
PROBE_RANGE = (1, 125)

# Frames are sent every 10 s, so a gap of 11 s or more indicates a missing frame.
FRAME_GAP_S = 11


@dataclass(frozen=True)
class CellLimits:
    """Valid cell voltage range and under/overvoltage alarm thresholds for one chemistry, in mV."""

    low_mv: int
    high_mv: int
    under_mv: int
    over_mv: int


NCM = CellLimits(low_mv=2500, high_mv=4400, under_mv=2500, over_mv=4500)
LFP = CellLimits(low_mv=1500, high_mv=3700, under_mv=2000, over_mv=3700)

# Valid voltage range covering both chemistries.
ANY_CELL_RANGE_MV = (LFP.low_mv, NCM.high_mv)


@dataclass(frozen=True)
class RestRules:
    """Criteria for detecting frames of a complete pack at rest and grouping them into periods."""

    min_cells: int = 95
    min_probes: int = 8
    max_current_a: float = 2.0
    lowest_reported_v: float = 0.5
    highest_reported_v: float = 4.95
    gap_s: int = FRAME_GAP_S
    longer_than_s: int = 30


@dataclass(frozen=True)
class CapacityRules:
    """Criteria for the readings, trips and minimum data used to estimate cell capacity.

    Swings are in percent SOC. An estimate that differs from the pack's capacity by more than
    ``max_gap`` is treated as a measurement error.
    """

    min_mv_per_percent: float = 2.0
    min_swing: float = 3.0
    min_trips: int = 2
    min_cycled: float = 15.0
    max_gap: float = 0.4


@dataclass(frozen=True)
class AlarmRule:
    """Minimum count and share of under- or overvoltage frames per vehicle-day to raise an alarm."""

    min_frames: int = 10
    min_share: float = 0.5


@dataclass(frozen=True)
class StepRules:
    """Criteria for the current steps used to estimate resistance.

    ``qualify_by`` selects the count that must reach ``min_count`` per vehicle-day:
    ``break_count`` (steps after a gap) or ``run_frames`` (the remaining steps, which the
    estimate uses). ``same_sign`` also requires all cell voltages to change in the same direction.
    """

    gap_s: int = FRAME_GAP_S
    qualify_by: str = "break_count"
    min_count: int = 100
    max_cells: int = 118
    same_sign: bool = False


@dataclass(frozen=True)
class SuspectRule:
    """A vehicle is suspect after ``warn_days`` days at ``warn_limit`` or one at ``peak_limit``."""

    look_back_days: int = 43
    warn_limit: float = 5.0
    warn_days: int = 3
    peak_limit: float = 10.0


@dataclass(frozen=True)
class DriftRules(SuspectRule):
    """Thresholds for grading the cells of suspect vehicles. Deviations are in percent SOC.

    A cell is drifting once its deviation exceeds ``warn_limit``.
    """

    # This many drifting cells indicate a pack-level fault rather than individual cell faults.
    pack_wide_cells: int = 5

    # Level classification.
    recent_days: int = 8
    recovery_drop: float = 4.0
    critical: float = 30.0
    horizon_days: int = 89

    # Degradation during a data gap.
    break_days: int = 15
    healthy_below: float = 3.0
    break_rise: float = 2.0

    # Slopes are per day.
    window_days: int = 30
    early_rise: float = 1.5
    rising_slope: float = 0.05
    flat_slope: float = 0.03

    # Risk rules. Stricter thresholds apply to cells that degraded before ``young_km``.
    risky_above: float = 20.0
    young_km: float = 3000.0
    young_risky_above: float = 15.0
    young_rise_per_100_km: float = 0.3
    short_km: int = 50
    short_rise: float = 3.0
    long_km: int = 500
    long_rise: float = 10.0


@dataclass(frozen=True)
class TemperatureRules(SuspectRule):
    """Thresholds for grading the probe deviations of suspect vehicles, in °C."""

    critical: float = 30.0
    nearly_critical: float = 29.0
    horizon_days: int = 89
