"""Arithmetic with the rounding, null and precision rules that the reports rely on."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

_DECIMAL_NUMBER = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half up in floating point: 1.005 (slightly less in binary) gives 1.0 at 2 decimals."""
    scale = float(10**decimals)
    shifted = value * scale + 0.5
    return (shifted - F.pmod(shifted, F.lit(1.0))) / scale


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 for null inputs or division by zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(value: Column, total: Column) -> Column:
    """Return `value` as a percentage of `total`, or 0 for null inputs or a zero total."""
    return ratio_or_zero(value * 100.0, total)


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding down even for negative dividends."""
    return truncating_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over rows matching the optional `condition`, returning 0 instead of null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def indicator(condition: Column) -> Column:
    """Return 1 if `condition` is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def try_parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, or return null. Unlike a cast, reject `NaN` or `1f` as doubles."""
    if isinstance(data_type, DoubleType):
        return finite_or_null(
            F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast(data_type))
        )
    return text.try_cast(data_type)


def split_for_exact_sum(value: Column) -> list[Column]:
    """Split a score into three addends: a multiple of 2^32, a multiple of 2^-10, and a residual.

    Sums of the first two are exact below 2^85 and 2^43 respectively, and residual sums are tiny, so
    a running sum can add and subtract scores without drift. Payment amounts have no such bound.
    """
    high_part = F.rint(value / 2.0**32) * 2.0**32
    remainder = value - high_part
    mid_part = F.rint(remainder * 1024.0) / 1024.0
    return [high_part, mid_part, remainder - mid_part]
