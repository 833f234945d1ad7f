"""Calendar periods, identified by pandas frequency aliases."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_sub,
    date_trunc,
    month,
    pmod,
    to_date,
    trunc,
    weekday,
    year,
)

_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
_WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")
_MONTHS_PER_UNIT = {"Y": 12, "A": 12, "Q": 3}
_TIME_UNITS = {
    "h": "hour",
    "H": "hour",
    "min": "minute",
    "T": "minute",
    "s": "second",
    "S": "second",
}


def period_start(timestamp: str | Column, period: str) -> Column:
    """Truncate ``timestamp`` to the start of its period. Returns a date, or a timestamp for sub-daily periods.

    ``period`` is ``Y`` (or ``A``), ``Q``, ``M``, ``W``, ``D``, ``h``, ``min`` or ``s``. Years, quarters and weeks
    accept an anchor suffix for their last month or weekday: ``Y-MAR`` runs from April to March, and ``W-WED`` from
    Thursday to Wednesday. The default anchors are December and Sunday.
    """
    if period in _TIME_UNITS:
        return date_trunc(_TIME_UNITS[period], timestamp)
    date = to_date(timestamp)
    if period == "D":
        return date
    if period == "M":
        return trunc(date, "month")
    unit, separator, anchor = period.partition("-")
    if unit == "W" and (anchor in _WEEKDAYS or not separator):
        first_weekday = _WEEKDAYS.index(anchor or "SUN") + 1
        return date_sub(date, pmod(weekday(date) - first_weekday, 7))
    if unit in _MONTHS_PER_UNIT and (anchor in _MONTHS or not separator):
        first_month = _MONTHS.index(anchor or "DEC") + 2
        return add_months(
            trunc(date, "month"),
            -pmod(month(date) - first_month, _MONTHS_PER_UNIT[unit]),
        )
    raise ValueError(f"unknown period {period!r}")


def sale_year() -> Column:
    return year("date_of_transfer").alias("sale_year")
