"""Calendar parts and flags of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.keys import date_key


def calendar_columns(day: Column) -> list[Column]:
    """The date dimension's columns for one date, in table order."""
    return [
        date_key(day).alias("date_key"),
        day.alias("date"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMM").alias("month_name"),
        F.weekofyear(day).alias("week"),
        F.weekofyear(day).alias("week_of_year"),
        F.dayofmonth(day).alias("day"),
        F.dayofyear(day).alias("day_of_year"),
        F.date_format(day, "EEE").alias("day_of_week"),
        F.dayofweek(day).alias("day_of_week_num"),
        F.dayofweek(day).isin(1, 7).alias("is_weekend"),
        (F.dayofmonth(day) == 1).alias("is_month_start"),
        (day == F.last_day(day)).alias("is_month_end"),
        ((F.dayofmonth(day) == 1) & F.month(day).isin(1, 4, 7, 10)).alias("is_quarter_start"),
        ((day == F.last_day(day)) & F.month(day).isin(3, 6, 9, 12)).alias("is_quarter_end"),
    ]
