"""Calendar rules: age in calendar years, age bands and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the reports, as (upper bound exclusive, label); the rest is '75+'.
AGE_BANDS = ((18, "Under 18"), (35, "18-34"), (55, "35-54"), (75, "55-74"))
OLDEST_BAND = "75+"


def calendar_years(later: Column, birth: Column) -> Column:
    """Year of the later date minus year of birth, ignoring months and days.

    2000-12-31 to 2018-01-01 gives 18.  NULL when either date is NULL.
    """
    return F.year(later) - F.year(birth)


def age_band(years: Column) -> Column:
    """Band an age; a NULL age falls through to '75+' and a negative one is 'Under 18'."""
    out = None
    for upper, label in AGE_BANDS:
        out = F.when(years < upper, label) if out is None else out.when(years < upper, label)
    return out.otherwise(OLDEST_BAND)


def month_label(ts: Column) -> Column:
    """The month of a date or wall-clock timestamp as 'yyyy-MM'; NULL stays NULL.

    Built from the calendar fields, so no session time zone is involved.
    """
    return F.concat(F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(F.month(ts).cast("string"), 2, "0"))


def wall_clock_minutes(start: Column, stop: Column) -> Column:
    """stop - start in minutes (double) between two wall-clock timestamps, ignoring time zones.

    Days between the calendar dates plus the difference of the times of day, so a span
    across a daylight-saving change in the session's zone is not stretched or shrunk.
    """
    def seconds_of_day(ts: Column) -> Column:
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts).cast("double")

    days = F.datediff(F.to_date(stop), F.to_date(start)).cast("double")
    return days * 1440.0 + (seconds_of_day(stop) - seconds_of_day(start)) / 60.0
