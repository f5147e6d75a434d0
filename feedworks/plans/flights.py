"""Flight on-time records: carrier, airport, route, cancellation and delay reports.

``flights`` is the fact table; ``airports`` (iata, city, ...) and ``carriers`` (code,
description) are small lookups. Every report aggregates the facts first and joins a lookup to
the aggregate, so the join sees one row per code instead of one per flight. Lookup joins are
left to the planner, which broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.topk import top_k
from feedworks.sources.tables import read_table

SUMMER = (6, 7, 8)
FLIGHT_COLUMNS = [
    "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "arr_time",
    "crs_arr_time", "carrier", "flight_num", "tail_num", "actual_elapsed", "crs_elapsed",
    "air_time", "arr_delay", "dep_delay", "origin", "dest", "distance", "taxi_in", "taxi_out",
    "cancelled", "cancellation_code", "diverted", "carrier_delay", "weather_delay", "nas_delay",
    "security_delay", "late_aircraft_delay"]
DELAY_CAUSES = ["carrier_delay", "weather_delay", "nas_delay", "security_delay",
                "late_aircraft_delay"]


def _count(col: str | None = None) -> F.Column:
    return F.count(F.lit(1) if col is None else F.col(col))


def flights_per_carrier(flights: DataFrame) -> DataFrame:
    """Rows per carrier code, cancelled and repeated rows included."""
    return flights.groupBy("carrier").agg(_count().alias("n"))


def flights_per_carrier_name(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Non-null flight numbers per carrier description; codes sharing a description merge."""
    per_code = flights.groupBy("carrier").agg(_count("flight_num").alias("n"))
    return (per_code.join(carriers, per_code.carrier == carriers.code, "inner")
            .groupBy("description").agg(F.sum("n").alias("n")))


def city_flights_in_month(flights: DataFrame, airports: DataFrame, month: int = 6,
                          city: str = "New York") -> DataFrame:
    """Flights of ``month`` leaving from or arriving in ``city`` (exact text): one row ``n``.

    Both ends must be known airports. A flight within the city counts once.
    """
    o = airports.select(F.col("iata").alias("_o"), F.col("city").alias("_oc"))
    d = airports.select(F.col("iata").alias("_d"), F.col("city").alias("_dc"))
    legs = (flights.where(F.col("month") == month).select("origin", "dest", "flight_num")
            .join(o, F.col("origin") == F.col("_o"), "inner")
            .join(d, F.col("dest") == F.col("_d"), "inner")
            .where((F.col("_oc") == city) | (F.col("_dc") == city)))
    return legs.agg(_count("flight_num").alias("n"))


def _summer_ends(flights: DataFrame) -> DataFrame:
    """Per airport code seen in summer: departures and arrivals with a flight number, and
    whether it appears as origin or dest at all. One scan and one aggregate for both ends."""
    ends = F.explode(F.array(
        F.struct(F.col("origin").alias("airport"), F.lit(True).alias("dep")),
        F.struct(F.col("dest").alias("airport"), F.lit(False).alias("dep"))))
    rows = (flights.where(F.col("month").isin(*SUMMER))
            .select(ends.alias("_e"), F.col("flight_num").isNotNull().alias("_has"))
            .select("_e.airport", "_e.dep", "_has"))
    return rows.groupBy("airport").agg(
        F.count(F.when(F.col("dep") & F.col("_has"), 1)).alias("departures"),
        F.count(F.when(~F.col("dep") & F.col("_has"), 1)).alias("arrivals"),
        F.max(F.col("dep")).alias("_as_origin"),
        F.max(~F.col("dep")).alias("_as_dest"))


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Summer departures, arrivals and their total for every code seen as origin or dest."""
    ends = _summer_ends(flights)
    return ends.select("airport", "departures", "arrivals",
                       (F.col("departures") + F.col("arrivals")).alias("total"))


def busiest_airports(flights: DataFrame, k: int = 5, distinct_union: bool = True) -> DataFrame:
    """The ``k`` airports with most summer departures plus arrivals, ties by code.

    With ``distinct_union=True`` the departure and arrival lists are united as
    ``(airport, count)`` pairs with duplicates removed, so an airport with equal departures
    and arrivals counts that number once. ``False`` counts both in full.
    """
    ends = _summer_ends(flights)
    as_origin = F.col("_as_origin")
    as_dest = F.col("_as_dest")
    dep = F.when(as_origin, F.col("departures")).otherwise(F.lit(0))
    arr = F.when(as_dest, F.col("arrivals")).otherwise(F.lit(0))
    if distinct_union:
        same = as_origin & as_dest & (F.col("departures") == F.col("arrivals"))
        n = dep + arr - F.when(same, F.col("departures")).otherwise(F.lit(0))
    else:
        n = dep + arr
    scored = ends.select("airport", n.cast("long").alias("n"))
    return top_k(scored, k, [F.col("n").desc(), F.col("airport").asc()])


def top_carrier(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """The known carrier with most non-null flight numbers, with its description (no count)."""
    per_code = flights.groupBy("carrier").agg(_count("flight_num").alias("n"))
    known = per_code.join(carriers, per_code.carrier == carriers.code, "inner")
    return top_k(known, 1, [F.col("n").desc(), F.col("carrier").asc()]) \
        .select("carrier", "description")


def _origin_cities(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``(carrier, cities)`` over flights whose origin is a known airport: sorted distinct
    non-null city names. Distinct (carrier, origin) pairs are formed before the lookup join, and
    the lists are bounded by the airport lookup."""
    pairs = flights.select("carrier", "origin").distinct()
    joined = pairs.join(airports.select("iata", "city"), pairs.origin == airports.iata, "inner")
    return joined.groupBy("carrier").agg(F.sort_array(F.collect_set("city")).alias("cities"))


def carrier_cancellations(flights: DataFrame, airports: DataFrame,
                          keep_carrier: bool = False) -> DataFrame:
    """Carriers with more than one cancelled flight, the count and their origin cities.

    By default the carrier is reported from the city side of the final left join, so a carrier
    none of whose cancelled flights left a known airport shows as null with null cities;
    ``keep_carrier=True`` always reports the code. Rows are ordered by count, descending.
    """
    cancelled = flights.where(F.col("cancelled") == 1).select("carrier", "flight_num", "origin")
    counts = (cancelled.groupBy("carrier").agg(_count("flight_num").alias("n"))
              .where(F.col("n") > 1))
    cities = _origin_cities(cancelled, airports).withColumnRenamed("carrier", "_city_carrier")
    joined = counts.join(cities, counts.carrier == cities._city_carrier, "left")
    carrier = F.col("carrier") if keep_carrier else F.col("_city_carrier")
    return joined.select(carrier.alias("carrier"), "n", "cities").orderBy(F.col("n").desc())


def cancellations_by_code(flights: DataFrame) -> DataFrame:
    """Cancelled flights per carrier and cancellation code."""
    return (flights.where(F.col("cancelled") == 1)
            .groupBy("carrier", "cancellation_code").agg(_count().alias("n")))


def monthly_carrier_traffic(flights: DataFrame) -> DataFrame:
    """Rows per carrier and month, with cancelled and diverted counts."""
    return flights.groupBy("carrier", "month").agg(
        _count().alias("n"),
        F.count(F.when(F.col("cancelled") == 1, 1)).alias("cancelled"),
        F.count(F.when(F.col("diverted") == 1, 1)).alias("diverted"))


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest ordered (origin, dest) pairs, ties by origin then dest."""
    routes = flights.groupBy("origin", "dest").agg(_count().alias("n"))
    return top_k(routes, k, [F.col("n").desc(), F.col("origin").asc(), F.col("dest").asc()])


def carrier_delay_causes(flights: DataFrame) -> DataFrame:
    """Delay minutes per carrier by cause, and flights arriving 15+ minutes late."""
    return flights.groupBy("carrier").agg(
        F.count(F.when(F.col("arr_delay") >= 15, 1)).alias("delayed_flights"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in DELAY_CAUSES])


def arrival_delay_by_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Mean arrival delay per destination, with the destination's city (null if unknown)."""
    per_dest = (flights.where(F.col("arr_delay").isNotNull()).groupBy("dest")
                .agg(_count().alias("n"), F.avg("arr_delay").alias("avg_delay")))
    cities = airports.select(F.col("iata"), F.col("city"))
    return (per_dest.join(cities, per_dest.dest == cities.iata, "left")
            .select("dest", "city", "n", "avg_delay"))


def delay_quantiles_approx(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per carrier.

    ``percentile_approx`` keeps a bounded summary per group (rank error about n / accuracy)
    that merges map-side, so a carrier with a third of all flights costs no more memory.
    """
    q = F.percentile_approx("arr_delay", [0.5, 0.9], accuracy)
    return (flights.where(F.col("arr_delay").isNotNull()).groupBy("carrier")
            .agg(_count().alias("n"), q.alias("_q"))
            .select("carrier", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def flights_unknown_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Origin and destination codes missing from the airport lookup, with their row counts."""
    ends = F.explode(F.array(
        F.struct(F.col("origin").alias("code"), F.lit("origin").alias("role")),
        F.struct(F.col("dest").alias("code"), F.lit("dest").alias("role"))))
    counts = (flights.select(ends.alias("_e")).select("_e.code", "_e.role")
              .groupBy("code", "role").agg(_count().alias("n")))
    return counts.join(airports.select("iata"), counts.code == airports.iata, "left_anti")


def carrier_origin_cities(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Sorted distinct departure cities per carrier over all flights with a known origin."""
    cities = _origin_cities(flights, airports)
    return cities.select("carrier", F.size("cities").alias("n_cities"), "cities")


def carrier_on_time_rate(flights: DataFrame, threshold: int = 15) -> DataFrame:
    """Per carrier and month (null month its own group): completed flights with a recorded
    arrival delay, how many arrived less than ``threshold`` minutes late, and that share."""
    done = flights.where((F.col("cancelled") == 0) & (F.col("diverted") == 0)
                         & F.col("arr_delay").isNotNull())
    counts = done.groupBy("carrier", "month").agg(
        _count().alias("flights"),
        F.count(F.when(F.col("arr_delay") < threshold, 1)).alias("on_time"))
    return counts.withColumn("on_time_share", F.col("on_time") / F.col("flights"))


def preview(df: DataFrame, k: int = 5) -> DataFrame:
    """Any ``k`` rows of a table, for inspection."""
    return df.limit(k)


# ---------------------------------------------------------------------------------- jobs

def _f(spark, tables):
    return read_table(spark, tables, "flights")


def _a(spark, tables):
    return read_table(spark, tables, "airports")


def _c(spark, tables):
    return read_table(spark, tables, "carriers")


def flights_per_carrier_job(spark: SparkSession, tables: str) -> DataFrame:
    return flights_per_carrier(_f(spark, tables))


def flights_per_carrier_name_job(spark: SparkSession, tables: str) -> DataFrame:
    return flights_per_carrier_name(_f(spark, tables), _c(spark, tables))


def city_flights_in_month_job(spark: SparkSession, tables: str) -> DataFrame:
    return city_flights_in_month(_f(spark, tables), _a(spark, tables))


def busiest_airports_job(spark: SparkSession, tables: str) -> DataFrame:
    return busiest_airports(_f(spark, tables))


def busiest_airports_true_total_job(spark: SparkSession, tables: str) -> DataFrame:
    return busiest_airports(_f(spark, tables), distinct_union=False)


def airport_traffic_job(spark: SparkSession, tables: str) -> DataFrame:
    return airport_traffic(_f(spark, tables))


def top_carrier_job(spark: SparkSession, tables: str) -> DataFrame:
    return top_carrier(_f(spark, tables), _c(spark, tables))


def carrier_cancellations_job(spark: SparkSession, tables: str) -> DataFrame:
    return carrier_cancellations(_f(spark, tables), _a(spark, tables))


def carrier_cancellations_keep_carrier_job(spark: SparkSession, tables: str) -> DataFrame:
    return carrier_cancellations(_f(spark, tables), _a(spark, tables), keep_carrier=True)


def cancellations_by_code_job(spark: SparkSession, tables: str) -> DataFrame:
    return cancellations_by_code(_f(spark, tables))


def monthly_carrier_traffic_job(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_carrier_traffic(_f(spark, tables))


def top_routes_job(spark: SparkSession, tables: str) -> DataFrame:
    return top_routes(_f(spark, tables))


def carrier_delay_causes_job(spark: SparkSession, tables: str) -> DataFrame:
    return carrier_delay_causes(_f(spark, tables))


def arrival_delay_by_airport_job(spark: SparkSession, tables: str) -> DataFrame:
    return arrival_delay_by_airport(_f(spark, tables), _a(spark, tables))


def delay_quantiles_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    return delay_quantiles_approx(_f(spark, tables))


def flights_unknown_airports_job(spark: SparkSession, tables: str) -> DataFrame:
    return flights_unknown_airports(_f(spark, tables), _a(spark, tables))


def carrier_origin_cities_job(spark: SparkSession, tables: str) -> DataFrame:
    return carrier_origin_cities(_f(spark, tables), _a(spark, tables))


def carrier_on_time_rate_job(spark: SparkSession, tables: str) -> DataFrame:
    return carrier_on_time_rate(_f(spark, tables))


def table_preview_job(spark: SparkSession, tables: str) -> DataFrame:
    return preview(_f(spark, tables).select(*FLIGHT_COLUMNS), 5)
