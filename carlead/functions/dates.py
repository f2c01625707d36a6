"""Date columns: load-partition dates, shifts and day differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def partition_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The load day of a row from its text partition columns.

    The parts are read as integers, so ``2024``/``03``/``07`` and
    ``2024``/``3``/``7`` name the same day. Text that is not a valid date gives
    NULL instead of failing the job.
    """
    return F.try_make_timestamp_ntz(
        F.col(year).try_cast("int"),
        F.col(month).try_cast("int"),
        F.col(day).try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    ).cast("date")


def shift_days(day: Column | str, days: int) -> Column:
    """``day`` plus ``days`` calendar days, as a date."""
    return F.date_add(F.col(day) if isinstance(day, str) else day, days)


def warranty_days(end: str = "constructor_warranty_end_date", snapshot: str = "date_snapshot") -> Column:
    """Whole days of warranty left at the snapshot; negative once ended, NULL without an end."""
    return F.datediff(F.col(end), F.col(snapshot))


def vehicle_age_days(
    snapshot: str = "date_snapshot",
    circulation: str = "vehicle_first_circulation_date",
    model_year: str = "vehicle_year",
) -> Column:
    """Age in days at the snapshot, or 365 days per model year when the circulation date is missing."""
    fallback = (F.year(F.col(snapshot)) - F.col(model_year)) * F.lit(365)
    return F.coalesce(F.datediff(F.col(snapshot), F.col(circulation)), fallback)
