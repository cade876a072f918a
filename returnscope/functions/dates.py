"""Date expressions for seasons, weekdays, ages and US federal holidays."""

from calendar import MONDAY, SATURDAY, SUNDAY, THURSDAY
from datetime import MAXYEAR, date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from returnscope.functions.columns import quoted

# Default date range of the holiday calendar.
CALENDAR_START = date(2017, 1, 1)
CALENDAR_END = date(2024, 12, 31)

# Federal holidays on a fixed date: (month, day, first year).
_FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, 1870),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, 1870),
    "Veterans Day": (11, 11, 1938),
    "Christmas Day": (12, 25, 1870),
}

# Federal holidays on a fixed weekday: (month, earliest possible day, weekday, first year).
_WEEKDAY_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, 15, MONDAY, 1986),
    "Washington's Birthday": (2, 15, MONDAY, 1971),
    "Memorial Day": (5, 25, MONDAY, 1971),
    "Labor Day": (9, 1, MONDAY, 1894),
    "Columbus Day": (10, 8, MONDAY, 1971),
    "Thanksgiving Day": (11, 22, THURSDAY, 1942),
}

_WEEKEND_SHIFT = {SATURDAY: -1, SUNDAY: 1}
_NULL_DATE_SORT_KEY = 2**31 - 1


def observed_holidays(
    start: date = CALENDAR_START, end: date = CALENDAR_END
) -> list[date]:
    """Return the sorted observed federal holidays from ``start`` to ``end``, inclusive."""
    holidays = []
    # The following New Year's Day can be observed on the last day of the range.
    for year in range(start.year, min(end.year + 1, MAXYEAR) + 1):
        for month, day, first_year in _FIXED_HOLIDAYS.values():
            if year >= first_year:
                holiday = date(year, month, day)
                holidays.append(
                    holiday + timedelta(_WEEKEND_SHIFT.get(holiday.weekday(), 0))
                )
        for month, day, weekday, first_year in _WEEKDAY_HOLIDAYS.values():
            if year >= first_year:
                earliest = date(year, month, day)
                holidays.append(
                    earliest + timedelta((weekday - earliest.weekday()) % 7)
                )
    return sorted(day for day in holidays if start <= day <= end)


def holiday_flag(
    column: str, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> Column:
    """Return 1 if the date is an observed holiday between ``start`` and ``end``, else 0."""
    date_literals = ", ".join(f"DATE '{day}'" for day in observed_holidays(start, end))
    return F.expr(f"IF({quoted(column)} IN ({date_literals or 'NULL'}), 1, 0)")


def season(day: Column) -> Column:
    """Return the northern hemisphere meteorological season. Null dates map to winter."""
    season_index = F.floor(F.month(day) / 3)
    return (
        F.when(season_index == 1, "Spring")
        .when(season_index == 2, "Summer")
        .when(season_index == 3, "Fall")
        .otherwise("Winter")
    )


def weekday_name(day: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(day, "EEEE")


def completed_years(birth: Column, day: Column) -> Column:
    """Return the age on ``day``. A 29 February birthday falls on 1 March in non-leap years."""

    def to_yyyymmdd(date_col: Column) -> Column:
        return (
            F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
        )

    return F.floor((to_yyyymmdd(day) - to_yyyymmdd(birth)) / 10_000).cast("int")


def date_sort_key(day: Column) -> Column:
    """Return an integer key that sorts dates chronologically, with nulls last."""
    return F.coalesce(F.unix_date(day), F.lit(_NULL_DATE_SORT_KEY))
