"""Column expressions for percent changes, trend directions and trend colours."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    least,
    lit,
    log10,
    raise_error,
    signum,
    try_divide,
    when,
)

from tickloom.functions.columns import ColumnOrName, as_column

CHANGE_TYPE = "decimal(5,2)"
CHANGE_OVERFLOW_THRESHOLD = 1000.0
SIGNIFICANT_DIGITS = 15

# Dashboard (font, background) colours for each trend direction.
UP_COLORS = ("#188038", "#E6F4EA")
DOWN_COLORS = ("#D93025", "#FCE8E6")
FLAT_COLORS = ("#5F6368", "#F1F3F4")


def raw_pct_change(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the unrounded percent change, or null if the base is zero."""
    return try_divide(as_column(current) - as_column(base), base) * 100


def pct_change(
    current: ColumnOrName, base: ColumnOrName, strict: bool = False
) -> Column:
    """Return the percent change as `decimal(5,2)`.

    The double is first rounded to 15 significant digits and then half away from zero, so 160 to 183 gives
    14.38 although the floating-point result is 14.374999999999998. A zero base or an absolute change above
    999.99 returns null, or raises an error if `strict` is set.
    """
    hundredths = _round_to_hundredths(raw_pct_change(current, base))
    change = (hundredths.cast("decimal(6,0)") * expr("0.01")).try_cast(CHANGE_TYPE)
    if not strict:
        return change
    is_invalid = (
        change.isNull() & as_column(current).isNotNull() & as_column(base).isNotNull()
    )
    return when(
        is_invalid, raise_error("percent change has a zero base or is too large")
    ).otherwise(change)


def trend_direction(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return `up`, `down` or `flat` from the sign of the rounded percent change, regardless of its magnitude."""
    return _select_by_sign(
        _round_to_hundredths(raw_pct_change(current, base)), "up", "down", "flat"
    )


def trend_colors(change: ColumnOrName, prefix: str) -> dict[str, Column]:
    """Return `<prefix>_font_color` and `<prefix>_bg_color` columns for a rounded change, treating null as flat."""
    palettes = zip(("font", "bg"), UP_COLORS, DOWN_COLORS, FLAT_COLORS, strict=True)
    return {
        f"{prefix}_{part}_color": _select_by_sign(as_column(change), *colors)
        for part, *colors in palettes
    }


def _select_by_sign(
    value: Column, positive: str, negative: str, default: str
) -> Column:
    return when(value > 0, positive).when(value < 0, negative).otherwise(default)


def _round_to_hundredths(value: Column) -> Column:
    """Round `value` to an integer number of hundredths, capping its magnitude at `CHANGE_OVERFLOW_THRESHOLD`.

    Rounding to 15 significant digits first only affects values just below a midpoint. To avoid per-row string
    formatting, round up if the value is below the midpoint by less than half a unit in its 15th digit.
    """
    magnitude = least(F.abs(value), lit(CHANGE_OVERFLOW_THRESHOLD))
    floor_hundredths = floor(magnitude * 100)
    midpoint_200ths = floor_hundredths * 2 + 1
    # 200 = 128 + 64 + 8: scaling by powers of two and these cancelling subtractions are exact in floating point.
    shortfall_200ths = (
        midpoint_200ths - magnitude * 128 - magnitude * 64 - magnitude * 8
    )
    last_digit_unit = F.pow(
        10.0, floor(log10(midpoint_200ths / 200)) - (SIGNIFICANT_DIGITS - 1)
    )
    should_round_up = shortfall_200ths <= 100 * last_digit_unit
    return signum(value).cast("int") * (floor_hundredths + should_round_up.cast("int"))
