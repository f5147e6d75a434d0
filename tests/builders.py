"""Small made-up inputs for the tests, in the layouts of the input tables."""

from __future__ import annotations

BID_LINES = "file_name string, line_no long, line string"
RATES = "valid_from string, currency_name string, currency_code string, rate double"
MOTELS = "line string"
FLIGHTS = ("year int, month int, carrier string, flight_num string, origin string, dest string, "
           "cancelled int, diverted int, arr_delay int")
AIRPORTS = "iata string, airport string, city string, state string, country string"
MESSAGES = "topic string, shard int, position long, key string, value string"


def bid_lines(spark, *lines, file_name="bids-20160101-p000.txt"):
    return spark.createDataFrame([(file_name, i + 1, l) for i, l in enumerate(lines)], BID_LINES)


def rates(spark, *rows):
    return spark.createDataFrame(list(rows), RATES)


def motels(spark, *lines):
    return spark.createDataFrame([(l,) for l in lines], MOTELS)


def bid(motel, date, us="", mx="", ca="", hu="1.00"):
    """A good bid line with the given US, MX and CA prices; other markets filled in."""
    fields = [motel, date, hu, "0.5", "0.5", us, mx, "0.5", ca] + ["0.5"] * 9
    return ",".join(fields)


def flights(spark, *rows):
    return spark.createDataFrame(list(rows), FLIGHTS)


def airports(spark, *rows):
    return spark.createDataFrame(list(rows), AIRPORTS)
