"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start_date(year: Column, week_num: Column) -> Column:
    """Monday that starts week ``week_num`` of ``year``.

    Weeks start on Monday; week 1 begins on the year's first Monday and
    week 0 is the run of days before it, dated January 1.  Week numbers
    outside 0-53, or a NULL year or week, give NULL.  These are not ISO weeks.
    """
    valid_year = year.between(1, 9999)
    jan1 = F.when(valid_year, F.make_date(year, F.lit(1), F.lit(1)))
    # weekday(): Monday = 0 ... Sunday = 6
    to_first_monday = (F.lit(7) - F.weekday(jan1)) % 7
    return (
        F.when(week_num == 0, jan1)
        .when(week_num.between(1, 53), F.date_add(jan1, to_first_monday + (week_num - 1) * 7))
    )


def calendar_week(year: Column, week_num: Column) -> Column:
    """Monday of the calendar week that holds :func:`week_start_date`.

    The days before a year's first Monday join the week that began in December.
    """
    return F.trunc(week_start_date(year, week_num), "week")


WEEK_START_SQL = (
    "CASE WHEN {w} = 0 THEN make_date({y}, 1, 1) "
    "WHEN {w} BETWEEN 1 AND 53 THEN CAST(make_date({y}, 1, 1) "
    "+ CAST((8 - isodow(make_date({y}, 1, 1))) % 7 + 7 * ({w} - 1) AS INTEGER) AS DATE) END"
)
