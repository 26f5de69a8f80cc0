"""The month calendar of the period dimension, generated from a holiday table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwright.functions.values import month_key


def month_edges(holidays: DataFrame, first_month: str, last_month: str, country: str) -> DataFrame:
    """Month edges: quarter, year-to-date and year-to-go parents, neighbours and working days.

    Month Y-M sits under 'YYYYQn', 'YYYY_YTD', 'YYYY_YTG', every 'YYYY-KK_YTD' with
    K >= M and every 'YYYY-KK_YTG' with K <= M. Working days are Monday to Friday
    less the country's public holidays. The calendar is generated as a range, and
    the holiday list (a few hundred dates) is broadcast.
    """
    spark = holidays.sparkSession
    start, end = f"{first_month}-01", f"{last_month}-01"
    months = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 month"))).alias("first")
    )
    off = F.broadcast(
        holidays.filter(F.col("country") == country).select(F.col("holiday_date").alias("day")).distinct()
    )
    days = months.select("first", F.explode(F.sequence("first", F.last_day("first"))).alias("day"))
    weekdays = days.filter(F.dayofweek("day").between(2, 6)).join(off, "day", "left_anti")
    working = weekdays.groupBy("first").agg(F.count(F.lit(1)).cast("double").alias("working_days"))
    m = F.month("first")
    y = F.year("first")
    label = month_key(F.col("first"))
    year_text = F.date_format("first", "yyyy")
    ytd = F.transform(F.sequence(m, F.lit(12)), lambda k: F.format_string("%s-%02d_YTD", year_text, k))
    ytg = F.transform(F.sequence(F.lit(1), m), lambda k: F.format_string("%s-%02d_YTG", year_text, k))
    parents = F.concat(
        F.array(
            F.format_string("%sQ%d", year_text, F.quarter("first")),
            F.concat(year_text, F.lit("_YTD")),
            F.concat(year_text, F.lit("_YTG")),
        ),
        ytd,
        ytg,
    )
    rows = months.join(working, "first", "left").select(
        F.explode(parents).alias("parent"),
        label.alias("child"),
        month_key(F.add_months("first", -1)).alias("previous_month"),
        month_key(F.add_months("first", 1)).alias("next_month"),
        ((y - 1900) * 12 + m).cast("int").alias("month_value"),
        F.coalesce(F.col("working_days"), F.lit(0.0)).alias("working_days"),
    )
    return rows
