"""Modelling parameters for an analysis."""

from dataclasses import dataclass
from datetime import UTC, datetime

# The built-in queries split the school year into historical and new data at this timestamp.
DEFAULT_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Settings:
    """Thresholds and weights for targets, recommendations and forecasts.

    Attributes:
        target_step: Marks added to a student's total to set their next target.
        frequency_weights: (frequency code, weight) pairs used to compute study priority.
            Unlisted codes use the code itself as the weight.
        min_peers: Minimum number of students in a score band for their mean to be used as the baseline.
        lone_student_scale: Divisor applied to the band's anchor to get the fallback baseline below `min_peers`.
        floor_totals: Whether to round fractional totals down when assigning score bands.
            If false, students with fractional totals count as peers but get no recommendations.
        min_point_gap: Minimum rounded gap for a knowledge point to be recommended.
        easy_above: A problem is easy if its mean score rate is strictly above this threshold.
        untested_rate: Default score rate that the forecast uses when a topic's rate is missing.
        trailing_margin: Shortfall relative to the class, as a fraction of the available marks,
            required for a student to be flagged.
    """

    target_step: float = 5.0
    frequency_weights: tuple[tuple[int, int], ...] = ((2, 10), (3, 50), (4, 250))
    min_peers: int = 2
    lone_student_scale: float = 150.0
    floor_totals: bool = False
    min_point_gap: float = 0.04
    easy_above: float = 0.7
    untested_rate: float = 1.0
    trailing_margin: float = 0.1


DEFAULTS = Settings()
