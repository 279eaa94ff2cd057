"""Data quality checks: named row predicates with a severity, and helpers to list, count and quarantine failures."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tickloom.functions.clock import hour_in_zone, hours_between

PASS, WARN, ERROR = "pass", "warn", "error"


@dataclass(frozen=True)
class Check:
    """A row-level check. A row fails if `fails` evaluates to true; null counts as a pass."""

    name: str
    fails: Column
    severity: str = ERROR

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"check {self.name}: severity is {WARN!r} or {ERROR!r}, not {self.severity!r}"
            )


def checks_from_config(entries: Iterable[Mapping[str, str]]) -> list[Check]:
    """Build checks from config entries like `{"name": "crossed", "fails": "bid > ask", "severity": "warn"}`."""
    return [
        Check(entry["name"], expr(entry["fails"]), entry.get("severity", ERROR))
        for entry in entries
    ]


def not_null(column: str) -> Check:
    """Require the column to be non-null."""
    return Check(f"{column}_not_null", col(column).isNull())


def non_negative(column: str) -> Check:
    """Require the column to be null or non-negative."""
    return Check("non_negative", col(column) < 0)


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Require the column to be null or an exact match for one of `values`."""
    return Check(f"accepted_{column}", ~col(column).isin(*values))


def hour_gap() -> Check:
    """Warn if a card's current and previous bars are not exactly one hour apart."""
    return Check(
        "hour_gap",
        hours_between("prev_hr_price_timestamp", "current_price_timestamp") != 1,
        WARN,
    )


def anchor_hour(column: str, hour: int, zone: str) -> Check:
    """Warn if a market local timestamp is outside the given hour of the day in `zone`."""
    return Check("anchor_hour", hour_in_zone(column, zone) != hour, WARN)


def find_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per input row and failed check, with `check_name` and `severity`, in a single pass."""
    violations = [
        when(
            check.fails,
            struct(
                lit(check.name).alias("check_name"),
                lit(check.severity).alias("severity"),
            ),
        )
        for check in checks
    ]
    return df.filter(_fails_any(checks)).select(
        "*", inline(array_compact(array(*violations)))
    )


def split_valid_invalid(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows, which pass every check, and invalid rows, whose `reason` lists the failed checks."""
    is_invalid = _fails_any(checks)
    reason = concat_ws(",", *[when(check.fails, check.name) for check in checks])
    return df.filter(~is_invalid.eqNullSafe(True)), df.filter(is_invalid).withColumn(
        "reason", reason
    )


def summarize_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count`, `failure_count` and `status` per group and check in a single aggregation."""

    def summarize_check(check: Check) -> Column:
        failure_count = count_if(check.fails)
        return struct(
            lit(check.name).alias("check_name"),
            count("*").alias("row_count"),
            failure_count.alias("failure_count"),
            when(failure_count > 0, check.severity).otherwise(PASS).alias("status"),
        )

    summaries = df.groupBy(*by).agg(
        array(*map(summarize_check, checks)).alias("verdicts")
    )
    return summaries.select(*by, inline("verdicts"))


def _fails_any(checks: Sequence[Check]) -> Column:
    any_failed = lit(False)
    for check in checks:
        any_failed |= check.fails
    return any_failed
