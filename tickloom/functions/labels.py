"""Column expressions that format display labels and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    greatest,
    left,
    lit,
    regexp_replace,
    repeat,
    replace,
    substr,
    substring_index,
    translate,
    when,
)

from tickloom.functions.clock import floor_second, to_wall_clock
from tickloom.functions.columns import ColumnOrName, as_column


def snapshot_name(loaded_at: ColumnOrName) -> Column:
    """The name of a load second's snapshot, like `exchange_rate_2024-01-31_23:00:05.parquet`."""
    timestamp_str = to_wall_clock(floor_second(loaded_at), "UTC").cast("string")
    return concat(
        lit("exchange_rate_"), translate(timestamp_str, " ", "_"), lit(".parquet")
    )


def format_plain_number(number: ColumnOrName) -> Column:
    """Format a number as its shortest round-trip string, with at least one decimal place and no exponent."""
    number = as_column(number).cast("double")
    magnitude = F.abs(number)
    candidates = [
        format_string(f"%.{precision - 1}e", magnitude) for precision in (15, 16, 17)
    ]
    scientific = coalesce(
        *[when(text.try_cast("double") == magnitude, text) for text in candidates]
    )
    exponent = substring_index(scientific, "e", -1).cast("int")
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    padded = concat(repeat(lit("0"), -exponent), digits, repeat(lit("0"), exponent))
    integer_length = greatest(exponent, lit(0)) + 1
    fraction = regexp_replace(substr(padded, integer_length + 1), "(?<=.)0+$", "")
    return concat(
        when(number < 0, "-").otherwise(""),
        left(padded, integer_length),
        lit("."),
        fraction,
    )


def format_labels(
    price: ColumnOrName,
    currency: ColumnOrName,
    hour_change: ColumnOrName,
    day_change: ColumnOrName,
    color: ColumnOrName,
) -> dict[str, Column]:
    """Format the fields of a report message. A null numeric input produces a null label."""
    return {
        "color": replace(color, lit("#")),
        "price_now": concat(lit("$ "), format_plain_number(price), lit(" "), currency),
        "hour_change": _format_percent(hour_change),
        "day_change": _format_percent(day_change),
    }


def _format_percent(change: ColumnOrName) -> Column:
    """Format a percent change. It has at most five digits, so the string cast never uses scientific notation."""
    return concat(as_column(change).cast("double").cast("string"), lit(" %"))
