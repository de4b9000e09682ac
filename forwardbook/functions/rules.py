"""Business rules shared by all jobs: calendar logic, header validation and open bookings."""

import calendar
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    trunc,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

# Number of departure months covered by the forward position, including the current month.
HORIZON_MONTHS = 24
# Financial years run from August to July.
FINANCIAL_YEAR_START_MONTH = 8
# Snapshots are retained for this many days up to the run date, and for the same period in each prior year.
RETENTION_DAYS = 30
PRIOR_YEARS = 5
# Default as-of date for reports. Reports never read the system clock.
REPORT_DATE = date(2026, 4, 24)


def years_before(day: date, years: int) -> date:
    """Return the same calendar day ``years`` years earlier. 29 February falls back to the 28th in non-leap years."""
    year = day.year - years
    return date(year, day.month, min(day.day, calendar.monthrange(year, day.month)[1]))


def same_day_across_years(day: date, prior_years: int = PRIOR_YEARS) -> list[date]:
    """Return ``day`` and the same day in each prior year, newest first."""
    return [years_before(day, years) for years in range(prior_years + 1)]


def end_of_day(day: date) -> datetime:
    """Return the exclusive end of a UTC day, which is 00:00 on the next day."""
    return datetime.combine(day + timedelta(days=1), time.min, UTC)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def financial_year_start(day: Column) -> Column:
    """Return the first day of the financial year containing ``day``."""
    start_year = F.year(add_months(day, 1 - FINANCIAL_YEAR_START_MONTH))
    return make_date(start_year, lit(FINANCIAL_YEAR_START_MONTH), lit(1))


def financial_year(day: Column) -> Column:
    """Return the financial year label: 2025-07-31 is in '2024-2025' and 2025-08-01 in '2025-2026'."""
    start_year = F.year(add_months(day, 1 - FINANCIAL_YEAR_START_MONTH))
    return concat(start_year.cast("string"), lit("-"), (start_year + 1).cast("string"))


def relative_month(day: Column, reference_date: Column) -> Column:
    """Return the calendar month index of ``day``, counting the month of ``reference_date`` as 1.

    For a departure date relative to a snapshot date, this is the relative departure month (``rdm``), which
    aligns the years in year-on-year comparisons.
    """
    return (
        (F.year(day) - F.year(reference_date)) * 12
        + month(day)
        - month(reference_date)
        + 1
    )


def retention_windows(
    run_date: date, days: int, prior_years: int
) -> list[tuple[date, date]]:
    """Return each year's retention window as (start, end). Both bounds are inclusive, so 30 days covers 31 dates."""
    if days < 0 or prior_years < 0:
        raise ValueError(
            f"Retention cannot be negative: {days} days, {prior_years} years"
        )
    return [
        (end - timedelta(days=days), end)
        for end in same_day_across_years(run_date, prior_years)
    ]


def is_retained(
    snapshot_date: Column, run_date: date, days: int, prior_years: int
) -> Column:
    """Check whether a snapshot date falls within any retention window."""
    in_window = lit(False)
    for start, end in retention_windows(run_date, days, prior_years):
        in_window |= snapshot_date.between(start, end)
    return in_window


def is_valid_header() -> Column:
    """Check that a header row has a positive key, a booking date and a null or non-negative value.

    Equivalent to ``header_reject_reason().isNull()``, in a form that supports Parquet predicate pushdown.
    """
    value = col("booking_value")
    return (
        (col("enquiry_no") > 0)
        & col("booking_date").isNotNull()
        & (value.isNull() | (value >= 0))
    )


def header_reject_reason() -> Column:
    """Return the first reject reason for a header row, or null if the row is valid.

    'unconverted' is not an error: the row is an enquiry that has not become a booking yet.
    """
    return (
        when(col("enquiry_no").isNull() | (col("enquiry_no") <= 0), "bad_key")
        .when(col("booking_date").isNull(), "unconverted")
        .when(col("booking_value") < 0, "negative_value")
    )


def is_cancellation() -> Column:
    """Check for a cancellation, which sources send as a header with zero or null value and passenger count."""
    return (zeroifnull("booking_value") == 0) & (zeroifnull("no_of_pax") == 0)


def is_applicable_header() -> Column:
    """Check whether a valid header can be applied. A booking with no departure date fails and makes no changes."""
    return is_cancellation() | col("departure_date").isNotNull()


def is_open(as_of_date: Column) -> Column:
    """Check whether a booking is in the forward position as of a date: booked, not departed, and within the horizon."""
    horizon_end = add_months(trunc(as_of_date, "month"), HORIZON_MONTHS)
    departure = col("departure_date")
    return (
        (col("booking_date") <= as_of_date)
        & (departure >= as_of_date)
        & (departure < horizon_end)
    )


def variance_pct(current: Column, prior: Column) -> Column:
    """Return the percentage change from ``prior`` to ``current``, or null if ``prior`` is 0.

    The difference is computed exactly, then cast to double for the division, because decimal division rounds.
    """
    return try_divide((current - prior).cast("double"), prior.cast("double")) * 100
