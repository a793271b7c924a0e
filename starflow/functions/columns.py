"""Column expressions shared by the layers and reports.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; there is no Python UDF on any hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_case(c: ColumnOrName) -> Column:
    """Upper-case only: no trimming and no accent folding."""
    return F.upper(col(c))


def line_total(price: ColumnOrName = "price", freight: ColumnOrName = "freight_value") -> Column:
    """Line total of an item: price plus freight (NULL if either is NULL)."""
    return col(price) + col(freight)


def grams_to_kg(grams: ColumnOrName) -> Column:
    """True division by 1000, giving a DOUBLE."""
    return col(grams) / F.lit(1000)


def volume_cm3(length: ColumnOrName, height: ColumnOrName, width: ColumnOrName) -> Column:
    """Box volume from three sides, each cast to BIGINT first; NULL if any side is NULL."""
    return (col(length).cast("bigint") * col(height).cast("bigint")
            * col(width).cast("bigint"))


# Rating bands of a review score: the first bound the score exceeds names the
# band; anything else, a NULL score included, is the lowest band.
SCORE_BANDS = ((4, "Excellent"), (3, "Good"), (2, "Average"), (1, "Poor"))
LOWEST_BAND = "Very Poor"


def score_band(score: ColumnOrName) -> Column:
    expr = None
    for bound, label in SCORE_BANDS:
        cond = col(score) > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(LOWEST_BAND))


def date_key(ts: ColumnOrName) -> Column:
    """Calendar day as an integer such as 20230101."""
    return F.date_format(col(ts), "yyyyMMdd").cast("int")


def weekday_name(ts: ColumnOrName) -> Column:
    """English three-letter weekday name such as 'Sun'."""
    return F.date_format(col(ts), "E")


def iso_week(ts: ColumnOrName) -> Column:
    """ISO-8601 week number; 2023-01-01 falls in week 52."""
    return F.weekofyear(col(ts))


def days_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Exact difference of two timestamps in days (seconds / 86,400) as a DOUBLE."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(86_400_000_000.0)


def hours_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Exact difference of two timestamps in hours (seconds / 3,600) as a DOUBLE."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(3_600_000_000.0)


def month_start(ts: ColumnOrName) -> Column:
    """First day of the timestamp's calendar month, as a DATE."""
    return F.trunc(F.to_date(col(ts)), "month")


# Accepted e-mail form: local part of ASCII letters, digits or ._%+-, an '@',
# a host of ASCII letters, digits, dots or hyphens, a dot, a top-level domain
# of two or more ASCII letters; one final line feed is tolerated.
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?\z"


def email_valid(email: ColumnOrName) -> Column:
    """True when the whole text is a well-formed address; NULL gives false."""
    return F.coalesce(col(email).rlike(EMAIL_PATTERN), F.lit(False))
