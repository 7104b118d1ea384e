"""Column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def normalize_gender(gender: Column) -> Column:
    """Any case of m/male gives Male and f/female gives Female, without trimming;
    NULL or blank gives Unknown; any other spelling is kept as it is."""
    low = F.lower(gender)
    return (
        F.when(low.isin("m", "male"), F.lit("Male"))
        .when(low.isin("f", "female"), F.lit("Female"))
        .when(gender.isNull() | (F.trim(gender) == ""), F.lit("Unknown"))
        .otherwise(gender)
    )


def present_flag(ts: Column) -> Column:
    """1 when the timestamp is present, else 0."""
    return ts.isNotNull().cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def round_half_even(x: Column, digits: int) -> Column:
    """Round to `digits` places, halves to even, on the scaled value (as pandas does)."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def month_diff(later: Column, earlier: Column) -> Column:
    """Whole calendar months between two month-start dates."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")
