"""Latest value per key and as-of lookups against a small time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def highest_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per ``key`` with the highest non-null ``value`` (a defined rule for duplicates)."""
    return df.where(F.col(value).isNotNull()).groupBy(key).agg(F.max(value).alias(value))


def values_by_day(series: DataFrame, time: str, value: str) -> DataFrame:
    """One row per day from the first to the last day of a series with at most one row per hour:
    ``(day, by_hour, carried)``, where ``by_hour`` holds the latest value of that day at or before
    each of its 24 hours (null before the day's first) and ``carried`` the last one before the day.

    The calendar bounds the result (3.7 million days in all years that dates can hold), not the
    facts; the window runs over the series alone. ``time`` is a time without zone, and so is
    every step here: no session setting shifts it.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.hour(time).alias("hour"), F.col(value).alias("value"))))
    days = series.groupBy(F.to_date(time).alias("first_day")).agg(entries.alias("entries"))
    days = days.select("first_day", F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.try_element_at(
        F.filter("entries", lambda e: e["hour"] <= h), F.lit(-1))["value"]).alias("own"),
        F.element_at("entries", -1)["value"].alias("latest"))
    in_order = Window.orderBy("first_day")
    following = F.date_sub(F.lead("first_day").over(in_order), 1)
    spans = days.select("*", F.lag("latest").over(in_order).alias("before"),
                        F.greatest("first_day", following).alias("until"))
    own_day = F.col("day") == F.col("first_day")
    return (spans.withColumn("day", F.explode(F.sequence("first_day", "until")))
            .select("day", F.when(own_day, F.col("own")).alias("by_hour"),
                    F.when(own_day, F.col("before")).otherwise(F.col("latest")).alias("carried")))


def with_value_in_force(facts: DataFrame, series: DataFrame, time: str, value: str, name: str) -> DataFrame:
    """``facts`` with ``name``: the series value latest at or before each fact's ``time``, null
    before the first. Facts join one row per day; later facts take the last value of all."""
    days = values_by_day(series, time, value)
    last_day = series.select(F.to_date(F.max(time))).scalar()
    last = series.select(F.max_by(value, time)).scalar()
    day = F.to_date(time)
    joined = facts.withColumn("day", day).join(days, "day", "left")
    own = F.coalesce(F.get("by_hour", F.hour(time)), F.col("carried"))
    return joined.withColumn(name, F.when(F.col("day") > last_day, last).otherwise(own)).drop("day", "by_hour", "carried")
