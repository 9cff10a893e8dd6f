"""Period labels, period ends, spreadsheet day serials and release tags.

All are column expressions, evaluated inside whole-stage code generation.
Malformed labels give null instead of raising, so validation jobs can route
them to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly periods are written YYYY-MM; quarterly ones YYYY-Qn on input and
# YYYYQn for presentation.
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
QUARTER_PATTERN = r"^[0-9]{4}-Q[1-4]$"
QUARTER_LABEL_PATTERN = r"^[0-9]{4}Q[1-4]$"

# Spreadsheet day serials count days after this date (the 1900 date system).
SERIAL_EPOCH = "1899-12-30"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_month(label: Column | str) -> Column:
    return F.coalesce(_c(label).rlike(MONTH_PATTERN), F.lit(False))


def is_quarter(label: Column | str) -> Column:
    return F.coalesce(_c(label).rlike(QUARTER_PATTERN), F.lit(False))


def month_start(label: Column | str) -> Column:
    """First day of a ``YYYY-MM`` month, null if the label is not one."""
    c = _c(label)
    return F.when(is_month(c), F.make_date(F.substring(c, 1, 4).cast("int"),
                                           F.substring(c, 6, 2).cast("int"), F.lit(1)))


def month_end(label: Column | str) -> Column:
    """Last day of a ``YYYY-MM`` month (29 February in leap years)."""
    return F.last_day(month_start(label))


def month_index(label: Column | str) -> Column:
    """Months since year 0 of a ``YYYY-MM`` label, for calendar-exact range frames."""
    c = _c(label)
    return F.when(is_month(c), F.substring(c, 1, 4).cast("int") * 12
                  + F.substring(c, 6, 2).cast("int") - 1)


def quarter_label(period: Column | str) -> Column:
    """``YYYY-Qn`` to the presentation form ``YYYYQn``; null for other text."""
    c = _c(period)
    return F.when(is_quarter(c), F.concat(F.substring(c, 1, 4), F.lit("Q"), F.substring(c, 7, 1)))


def quarter_label_end(label: Column | str) -> Column:
    """Last day of the quarter written ``YYYYQn``."""
    c = _c(label)
    return F.when(c.rlike(QUARTER_LABEL_PATTERN),
                  F.last_day(F.make_date(F.substring(c, 1, 4).cast("int"),
                                         F.substring(c, 6, 1).cast("int") * 3, F.lit(1))))


def quarter_end_of_period(period: Column | str) -> Column:
    """Last day of the quarter written ``YYYY-Qn``."""
    return quarter_label_end(quarter_label(period))


def quarter_index(period: Column | str) -> Column:
    """Quarters since year 0 of a ``YYYY-Qn`` period."""
    c = _c(period)
    return F.when(is_quarter(c), F.substring(c, 1, 4).cast("int") * 4
                  + F.substring(c, 7, 1).cast("int") - 1)


def quarter_of_date(date: Column | str) -> Column:
    """``YYYYQn`` of a date."""
    d = _c(date)
    return F.when(d.isNotNull(), F.concat(F.year(d).cast("string"), F.lit("Q"),
                                          F.quarter(d).cast("string")))


def quarter_end_of_date(date: Column | str) -> Column:
    d = _c(date)
    return F.last_day(F.make_date(F.year(d), F.quarter(d) * 3, F.lit(1)))


def serial_to_date(serial: Column | str) -> Column:
    """A spreadsheet day serial (days after 1899-12-30) as a date."""
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), _c(serial).cast("int"))


def period_label(freq: Column | str, period: Column | str) -> Column:
    """Presentation label of an observation period: ``YYYY-MM`` or ``YYYYQn``."""
    f, p = _c(freq), _c(period)
    return (F.when((f == "M") & is_month(p), p)
            .when((f == "Q") & is_quarter(p), quarter_label(p)))


def period_end(freq: Column | str, period: Column | str) -> Column:
    f, p = _c(freq), _c(period)
    return (F.when((f == "M") & is_month(p), month_end(p))
            .when((f == "Q") & is_quarter(p), quarter_end_of_period(p)))


def _tag(date: Column) -> Column:
    # Lower-case English month abbreviation, a hyphen and the year: nov-2024.
    return F.lower(F.date_format(date, "MMM-yyyy"))


def monthly_release_tag(as_of: Column | str) -> Column:
    """Tag of the monthly release two months before ``as_of``."""
    return _tag(F.add_months(_c(as_of), -2))


def quarterly_release_tag(as_of: Column | str) -> Column:
    """Six months back, that date's calendar quarter, tagged by its last month."""
    return _tag(F.add_months(F.trunc(F.add_months(_c(as_of), -6), "quarter"), 2))


def monthly_release_quarter(as_of: Column | str) -> Column:
    """Last calendar quarter ending in or before the month two months before ``as_of``."""
    m = F.add_months(_c(as_of), -2)
    # The quarter ends in or before month m: step back to the previous quarter
    # unless m is itself a quarter's last month.
    q_end_month = F.when(F.month(m) % 3 == 0, F.trunc(m, "month")).otherwise(
        F.add_months(F.trunc(m, "quarter"), -1))
    return quarter_of_date(q_end_month)


def quarterly_release_quarter(as_of: Column | str) -> Column:
    """The quarter containing the day six months before ``as_of``."""
    return quarter_of_date(F.add_months(_c(as_of), -6))
