"""Period bucketing as native column expressions.

A period is identified by its first day (``period_start``). Besides the start and a
text label, every frequency has an integer *period index* that grows by one per period;
recency, horizons and trailing windows are differences of that index, so calendar
arithmetic lives in one place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statecast.settings import check_freq

# A Monday, origin of the week index.
_MONDAY = "1970-01-05"


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_label(start: Column) -> Column:
    return F.date_format(start, "yyyy-MM")


def bimonth_start(d: Column) -> Column:
    """First day of Jan, Mar, May, Jul, Sep or Nov of the two-month block holding ``d``."""
    m = F.month(d)
    return F.make_date(F.year(d), m - F.pmod(m - 1, F.lit(2)), F.lit(1))


def bimonth_label(start: Column) -> Column:
    """``yyyy-Bn``, n = 1 for Jan-Feb up to 6 for Nov-Dec."""
    n = F.floor((F.month(start) - 1) / 2).cast("int") + 1
    return F.concat(F.date_format(start, "yyyy"), F.lit("-B"), n.cast("string"))


def week_start(d: Column) -> Column:
    """Monday on or before ``d``."""
    return F.trunc(d, "week")


def biweek_start(d: Column, anchor: Column) -> Column:
    """Start of the 14-day block counted from ``anchor``, whatever weekday that is."""
    return F.date_sub(d, F.pmod(F.datediff(d, anchor), F.lit(14)).cast("int"))


def day_label(start: Column) -> Column:
    return F.date_format(start, "yyyy-MM-dd")


def period_start(d: Column, freq: str, anchor: Column | None = None) -> Column:
    check_freq(freq)
    if freq == "M":
        return month_start(d)
    if freq == "2M":
        return bimonth_start(d)
    if freq == "W":
        return week_start(d)
    if anchor is None:
        raise ValueError("two-week periods need the anchor date")
    return biweek_start(d, anchor)


def period_label(start: Column, freq: str) -> Column:
    check_freq(freq)
    if freq == "M":
        return month_label(start)
    if freq == "2M":
        return bimonth_label(start)
    return day_label(start)


def period_index(start: Column, freq: str, anchor: Column | None = None) -> Column:
    """Integer position of a period start; consecutive periods differ by one."""
    check_freq(freq)
    if freq in ("M", "2M"):
        months = F.year(start) * 12 + F.month(start) - 1
        return months if freq == "M" else F.floor(months / 2).cast("int")
    if freq == "W":
        return F.floor(F.datediff(start, F.lit(_MONDAY).cast("date")) / 7).cast("int")
    if anchor is None:
        raise ValueError("two-week periods need the anchor date")
    return F.floor(F.datediff(start, anchor) / 14).cast("int")


def periods_between(later: Column, earlier: Column, freq: str) -> Column:
    """Whole periods from ``earlier`` to ``later`` (both period starts).

    Months: calendar month difference; two months: that, halved; weeks and two weeks:
    days divided by 7 or 14. Null when either side is null.
    """
    check_freq(freq)
    if freq in ("M", "2M"):
        months = (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
        return months if freq == "M" else F.floor(months / 2).cast("int")
    days = F.datediff(later, earlier)
    return F.floor(days / (7 if freq == "W" else 14)).cast("int")


def shift_periods(start: Column, n, freq: str) -> Column:
    """Start of the period ``n`` periods after ``start``."""
    check_freq(freq)
    n = n if isinstance(n, Column) else F.lit(n)
    if freq == "M":
        return F.add_months(start, n)
    if freq == "2M":
        return F.add_months(start, n * 2)
    return F.date_add(start, n * (7 if freq == "W" else 14))
