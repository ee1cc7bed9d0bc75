"""Date parsing, validation and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One or two digit month and day, exactly two year digits, nothing else.
MDY_PATTERN = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\\z"
# Two-digit years up to this value are 20xx, later ones 19xx.
PIVOT_YY = 68


def mdy_parts(text: Column) -> Column:
    """Struct ``(well_formed, month, day, year, date)`` of an ``M/D/YY`` text.

    ``date`` is NULL unless the text is well formed and names a real day of
    the proleptic Gregorian calendar.
    """
    ok = F.coalesce(text.rlike(MDY_PATTERN), F.lit(False))
    month = F.when(ok, F.regexp_extract(text, MDY_PATTERN, 1).cast("int"))
    day = F.when(ok, F.regexp_extract(text, MDY_PATTERN, 2).cast("int"))
    yy = F.when(ok, F.regexp_extract(text, MDY_PATTERN, 3).cast("int"))
    year = F.when(yy <= PIVOT_YY, yy + 2000).otherwise(yy + 1900)
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    date = F.when(ok & month.between(1, 12), F.try_to_date(iso, "yyyy-MM-dd"))
    return F.struct(ok.alias("well_formed"), month.alias("month"), day.alias("day"),
                    year.alias("year"), date.alias("date"))


def parse_mdy(text: Column) -> Column:
    """The date of a strict ``M/D/YY`` text, or NULL."""
    return mdy_parts(text)["date"]


def thanksgiving(year: Column) -> Column:
    """The fourth Thursday of November: the first Thursday after 21 November."""
    return F.next_day(F.make_date(year, F.lit(11), F.lit(21)), "Thu")


def calendar_labels(df: DataFrame, date_col: str) -> DataFrame:
    """Add weekday (Sunday 0), weekday name, a long label and the holiday flag."""
    d = F.col(date_col)
    holiday = thanksgiving(F.year(d))
    return df.select(
        "*",
        (F.dayofweek(d) - 1).cast("int").alias("weekday"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.date_format(d, "EEEE, MMMM d, yyyy").alias("long_label"),
        holiday.alias("thanksgiving"),
        (d == holiday).alias("is_thanksgiving"))
