"""Daily weather station records bound for a relational table.

The target table has columns ``state_id varchar(30) not null, date varchar(30), tmin int,
tmax int, snow varchar(30), snwd int, prcp int``. Rows the target would refuse are routed to a
quarantine with the reason instead of failing the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.sources.tables import read_table

COLUMNS = ["state_id", "date", "tmin", "tmax", "snow", "snwd", "prcp"]
TEXT_COLUMNS = ["state_id", "date", "snow"]
MAX_TEXT = 30
TARGET_DDL = ("state_id VARCHAR(30) NOT NULL, date VARCHAR(30), tmin INT, tmax INT, "
              "snow VARCHAR(30), snwd INT, prcp INT")


def _reason() -> F.Column:
    too_long = None
    for c in TEXT_COLUMNS:
        one = F.coalesce(F.char_length(F.col(c)) > MAX_TEXT, F.lit(False))
        too_long = one if too_long is None else too_long | one
    return (F.when(F.col("state_id").isNull(), F.lit("null_state_id"))
            .when(too_long, F.lit("too_long")))


def fitting_rows(weather: DataFrame) -> DataFrame:
    """Rows the target accepts: state_id present and no text over 30 characters."""
    return weather.where(_reason().isNull()).select(*COLUMNS)


def rejected_rows(weather: DataFrame) -> DataFrame:
    """Rows the target would refuse, with reason 'null_state_id' or 'too_long'."""
    return (weather.select(_reason().alias("reason"), *COLUMNS)
            .where(F.col("reason").isNotNull()))


def monthly_summary(weather: DataFrame) -> DataFrame:
    """Per station and month ('yyyy-MM' of a 'yyyyMMdd' date): days reported, lowest minimum
    and highest maximum temperature, total precipitation, and days whose minimum exceeds the
    maximum (a data-quality signal). Rows without a station or an 8-digit date are skipped."""
    dated = weather.where(F.col("state_id").isNotNull()
                          & F.coalesce(F.regexp_like(F.col("date"), F.lit(r"^[0-9]{8}$")),
                                       F.lit(False)))
    month = F.concat_ws("-", F.substring("date", 1, 4), F.substring("date", 5, 2))
    return dated.groupBy("state_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.min("tmin").alias("min_tmin"),
        F.max("tmax").alias("max_tmax"),
        F.coalesce(F.sum("prcp"), F.lit(0)).cast("long").alias("prcp"),
        F.count(F.when(F.col("tmin") > F.col("tmax"), 1)).alias("inverted"))


def weather_monthly_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_summary(read_table(spark, tables, "weather"))


def weather_export_rejects_job(spark: SparkSession, tables: str) -> DataFrame:
    return rejected_rows(read_table(spark, tables, "weather"))


def export_weather(weather: DataFrame, url: str, table: str, properties: dict[str, str],
                   quarantine_path: str, writers: int = 2) -> None:
    """Append the fitting rows to the relational ``table`` and write the refused rows, with
    their reason, to ``quarantine_path``."""
    from feedworks.sources.jdbc import export_append

    rejected_rows(weather).write.mode("overwrite").parquet(quarantine_path)
    export_append(fitting_rows(weather), url, table, properties, writers)
