"""Numeric helpers whose results do not depend on floating-point summation order.

Rounding determines which recommendations are generated, so a value within `TOLERANCE` of zero, a
threshold or a rounding boundary is treated as equal to it.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-9

Operand = Column | str | float


def _to_column(value: Operand) -> Column:
    return F.col(value) if isinstance(value, str) else F.lit(value)


def _add_signed_tolerance(value: Operand) -> Column:
    value = _to_column(value)
    return value + F.signum(value) * TOLERANCE


def snap_to_zero(value: Operand, tolerance: float = TOLERANCE) -> Column:
    """Replace values within `tolerance` of 0 with exactly 0."""
    value = _to_column(value)
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def safe_divide(numerator: Operand, denominator: Operand) -> Column:
    """Return `numerator / denominator`, or null if the denominator is null or 0."""
    denominator = _to_column(denominator)
    return F.when(F.abs(denominator) > TOLERANCE, _to_column(numerator) / denominator)


def exceeds(value: Operand, threshold: Operand) -> Column:
    """Check whether `value` exceeds `threshold` by more than `TOLERANCE`."""
    return _to_column(value) - _to_column(threshold) > TOLERANCE


def round_to_step(value: Operand, steps_per_unit: int) -> Column:
    """Round to the nearest multiple of `1 / steps_per_unit`, with ties away from zero. Never returns -0."""
    return F.rint(_add_signed_tolerance(value) * steps_per_unit) / steps_per_unit + 0.0


def round_half_up(value: Operand, decimals: int) -> Column:
    """Round to the given number of decimal places, with ties away from zero."""
    return round_to_step(value, 10**decimals)


def whole_percent(rate: Operand) -> Column:
    """Convert a rate to an integer percentage, truncating toward zero: 0.29 becomes 29 and 0.0889 becomes 8."""
    return (_add_signed_tolerance(rate) * 100).try_cast("int")


def array_sum(
    values: Column | str, transform: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Sum `transform` over an array, skipping nulls like SQL SUM. Returns null if there are no non-null terms."""
    return F.aggregate(
        values,
        F.lit(None).cast("double"),
        lambda acc, x: F.coalesce(F.coalesce(acc, F.lit(0.0)) + transform(x), acc),
    )


def clamp(value: Operand, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp the value to `[low, high]`, preserving nulls."""
    value = _to_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)
