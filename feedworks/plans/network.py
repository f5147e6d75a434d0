"""Flights as a network: connections and their failures, the weight of airports, and forecasts of
arrival delays."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedworks.session import cut_lineage, run_folder
from feedworks.sources.tables import read_table

SHORTEST_CHANGE, LONGEST_CHANGE = 30, 120
_DATE = ["year", "month", "day_of_month", "carrier"]


def _minute_of_day(hhmm: str) -> F.Column:
    """Minute of the day of an 'hhmm' number, null if it is no clock time."""
    minute = F.col(hhmm) % 100
    return F.when(F.col(hhmm).between(0, 2359) & (minute < 60), F.expr(f"{hhmm} div 100") * 60 + minute)


def missed_connections(flights: DataFrame) -> DataFrame:
    """Per airport, the same-day connections that a carrier's schedule offers and those missed.

    A connection leaves 30 to 120 minutes after the first flight is due in, and not back to where
    that came from. It is missed if either flight lacks its delay or under 30 minutes are left.
    Repeated rows count once. Flights alike in all that matters are joined as one row with a
    count, on half-hour slots, so that hardly any pair outside the time limits is formed.
    """
    timed = flights.distinct().select(
        *_DATE, "origin", "dest", "arr_delay", "dep_delay", _minute_of_day("crs_dep_time").alias("leaves"),
        _minute_of_day("crs_arr_time").alias("due")).where(
        "month is not null and day_of_month is not null and due >= leaves")
    arriving = timed.groupBy(*_DATE, F.col("dest").alias("airport"), F.col("origin").alias("came_from"),
                             "due", "arr_delay").agg(F.count(F.lit(1)).alias("n_in")).withColumn(
        "slot", F.explode(F.expr(f"sequence((due + {SHORTEST_CHANGE}) div 30, (due + {LONGEST_CHANGE}) div 30)")))
    leaving = timed.groupBy(*_DATE, F.col("origin").alias("airport"), F.col("dest").alias("goes_to"),
                            "leaves", "dep_delay").agg(F.count(F.lit(1)).alias("n_out")).withColumn(
        "slot", F.expr("leaves div 30"))
    gap, pairs = F.col("leaves") - F.col("due"), F.col("n_in") * F.col("n_out")
    kept = gap - F.col("arr_delay") + F.col("dep_delay") >= SHORTEST_CHANGE
    return (arriving.join(leaving, [*_DATE, "airport", "slot"])
            .where(gap.between(SHORTEST_CHANGE, LONGEST_CHANGE) & (F.col("goes_to") != F.col("came_from")))
            .groupBy("airport").agg(F.sum(pairs).alias("connections"),
                                    F.sum(F.when(kept, 0).otherwise(pairs)).alias("missed")))


def airport_rank(flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Weight of every airport: a flight passes on a share of the weight of the airport it leaves.

    ``damping`` of all weight moves along the flights that were not cancelled, in proportion to
    their number; the rest, and what airports without departures hold, is spread evenly. Weights
    sum to 1, each within the relative ``tolerance`` of the exact solution. After the first
    aggregate only one row per route is left; steps repeat until the bound on the error is met.
    """
    routes = flights.where(F.col("cancelled") == 0).groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("origin"))
    routes = cut_lineage(routes.select("origin", "dest", share.alias("share")))
    airports = routes.select(F.explode(F.array("origin", "dest")).alias("airport")).distinct()
    n = airports.count()
    ranks = cut_lineage(airports.select("airport", F.lit(1 / max(n, 1)).alias("rank")))
    # The sum of all errors is at most the last change times damping / (1 - damping), and no
    # weight is below (1 - damping) / n.
    change, enough = float(n > 0), tolerance * (1 - damping) ** 2 / damping / max(n, 1)
    while change > enough:
        passed = ranks.join(routes, F.col("airport") == F.col("origin")).groupBy(F.col("dest").alias("airport")).agg(
            (damping * F.sum(F.col("rank") * F.col("share"))).alias("passed"))
        moved = cut_lineage(ranks.join(passed, "airport", "left").select(
            "airport", F.col("rank").alias("old"), F.coalesce("passed", F.lit(0.0)).alias("passed")))
        spread = (1 - moved.agg(F.sum("passed")).first()[0]) / n
        ranks = moved.select("airport", (F.col("passed") + spread).alias("rank"))
        change = moved.agg(F.sum(F.abs(F.col("passed") + spread - F.col("old")))).first()[0]
    return ranks


_NUMBERS = ["dep_delay", "taxi_out", "distance", "crs_dep_time", "crs_elapsed"]
_FORECAST = ["month", "day_of_month", "carrier", "flight_num", "origin", "dest", "crs_dep_time",
             "dep_delay", "arr_delay"]


def _at_take_off(flights: DataFrame) -> DataFrame:
    """``flights`` with what is known at take-off as numbers; a missing one is 0 and marked."""
    return flights.withColumns({f"known_{c}": F.coalesce(F.col(c), F.lit(0)).cast("double") for c in _NUMBERS}
                               | {f"lacks_{c}": F.col(c).isNull().cast("double") for c in _NUMBERS})


def arrival_delay_forecast(flights: DataFrame, model_folder: str, last_month: int = 9) -> DataFrame:
    """Expected arrival delay of each flight after ``last_month`` that has left.

    A linear model over delay at departure, taxi time, distance, schedule and carrier is learned from
    the earlier months and stored in ``model_folder`` (a Spark ML pipeline). Without flights to
    learn from, nothing is stored and the delay at departure is the forecast.
    """
    prepared = _at_take_off(flights)
    learning = prepared.where((F.col("month") <= last_month) & F.col("arr_delay").isNotNull())
    wanted = prepared.where((F.col("month") > last_month) & F.col("dep_delay").isNotNull())
    if learning.isEmpty():
        return wanted.select(*_FORECAST, F.col("dep_delay").cast("double").alias("forecast"))
    inputs = [f"{kind}_{c}" for c in _NUMBERS for kind in ("known", "lacks")]
    model = Pipeline(stages=[
        StringIndexer(inputCol="carrier", outputCol="carrier_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="carrier_index", outputCol="carrier_flags", handleInvalid="keep"),
        VectorAssembler(inputCols=[*inputs, "carrier_flags"], outputCol="features"),
        LinearRegression(labelCol="arr_delay", predictionCol="forecast", regParam=1e-3)]).fit(learning)
    model.write().overwrite().save(model_folder)
    return model.transform(wanted).select(*_FORECAST, "forecast")


# ---------------------------------------------------------------------------------- jobs

def missed_connections_job(spark: SparkSession, tables: str) -> DataFrame:
    return missed_connections(read_table(spark, tables, "flights"))


def airport_rank_job(spark: SparkSession, tables: str) -> DataFrame:
    return airport_rank(read_table(spark, tables, "flights"))


def arrival_delay_forecast_job(spark: SparkSession, tables: str) -> DataFrame:
    return arrival_delay_forecast(read_table(spark, tables, "flights"), run_folder(spark, "arrival_delay_model"))
