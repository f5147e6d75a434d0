"""Motel bid feed: error counts, currency conversion and the best bid per motel and hour.

Input layouts (all plain text, comma-separated, no quoting):

* bid lines   -- ``motel_id,bid_date,HU,UK,NL,US,MX,AU,CA,CN,KR,BE,I,JP,IN,HN,GY,DE`` with USD
  prices, ragged; an error record is ``motel_id,bid_date,ERROR_<CODE>``.
* motel lines -- ``motel_id,motel_name,country,url,comment``; the comment holds commas.
* rates       -- ``valid_from,currency_name,currency_code,rate`` (USD to that currency).

Dates are ``HH-dd-MM-yyyy`` hour stamps and print as ``yyyy-MM-dd HH:mm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.dates import hour_text, month_text, parse_hour
from feedworks.functions.fields import field, split_fields, starts_with
from feedworks.functions.numbers import finite_double, has_text, round_half_up
from feedworks.operators.asof import highest_per_key, with_value_in_force
from feedworks.operators.best import best_of_columns
from feedworks.operators.diff import net_difference
from feedworks.session import run_folder
from feedworks.sources.tables import read_table

# Price fields of a bid line, in file order after motel_id and bid_date.
PRICE_FIELDS = ["HU", "UK", "NL", "US", "MX", "AU", "CA", "CN", "KR", "BE", "I", "JP", "IN",
                "HN", "GY", "DE"]
# Markets reported, in output order (fields 5, 6 and 8 of a bid line, counting from 0).
MARKETS = ["US", "MX", "CA"]
# Preference among markets whose converted prices tie.
MARKET_PREFERENCE = ["US", "CA", "MX"]
ERROR_PREFIX = "ERROR_"
DEFAULT_RATE = 0.87
TARGET_CURRENCY = "EUR"


# ---------------------------------------------------------------------------------- parsing

def _fields(bid_lines: DataFrame) -> DataFrame:
    return bid_lines.withColumn("_f", split_fields("line"))


def parsed_bids(bid_lines: DataFrame) -> DataFrame:
    """Every bid line as named text fields (repeats kept, nothing trimmed or folded).

    ``n_fields`` counts comma-separated fields; a field past the end of the line is null and
    fields beyond the eighteenth are ignored. Error records keep their code in ``hu``.
    This is the layout every other bid transform reads, whether it comes from text or from a
    stored Parquet table.
    """
    f = F.col("_f")
    named = [field(f, 0).alias("motel_id"), field(f, 1).alias("bid_date")]
    named += [field(f, 2 + i).alias(name.lower()) for i, name in enumerate(PRICE_FIELDS)]
    where = [c for c in ("file_name", "line_no") if c in bid_lines.columns]
    return _fields(bid_lines).select(*where, F.size(f).alias("n_fields"), *named)


def is_error(parsed: DataFrame) -> F.Column:
    """Error records: the third field starts with 'ERROR_' (case-sensitive)."""
    return starts_with(parsed["hu"], ERROR_PREFIX)


def split_errors(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, errors)``: the bid records routed on the case-sensitive 'ERROR_' prefix."""
    error = is_error(parsed)
    return parsed.where(~error), parsed.where(error)


def motel_names(motel_lines: DataFrame) -> DataFrame:
    """Distinct motel lines split at their first four commas; the comment keeps the rest."""
    f = F.col("_f")
    return (motel_lines.select("line").distinct()
            .select(split_fields("line", limit=5).alias("_f"))
            .select(*[field(f, i).alias(n) for i, n in
                      enumerate(["motel_id", "motel_name", "country", "url", "comment"])]))


def motel_directory(motels: DataFrame) -> DataFrame:
    """Distinct ``(motel_id, motel_name)`` pairs; a motel with two names has two rows.

    Accepts raw motel lines (a ``line`` column) or parsed motels (:func:`motel_names`).
    """
    if "line" in motels.columns:
        f = split_fields("line", limit=5)
        motels = motels.select(field(f, 0).alias("motel_id"), field(f, 1).alias("motel_name"))
    return motels.select("motel_id", "motel_name").distinct()


def bid_error_counts(parsed: DataFrame) -> DataFrame:
    """Error records per raw ``bid_date`` text and error code (repeats counted)."""
    return (parsed.where(is_error(parsed))
            .groupBy("bid_date", F.col("hu").alias("error"))
            .agg(F.count(F.lit(1)).alias("n")))


def bid_markets_long(parsed: DataFrame) -> DataFrame:
    """Three rows per good line (any date): the raw US, MX and CA price text."""
    wide = parsed.where(~is_error(parsed)).select(
        "motel_id", "bid_date", *[F.col(m.lower()).alias(m) for m in MARKETS])
    return wide.unpivot(["motel_id", "bid_date"], list(MARKETS), "losa", "price_text")


def good_bids(parsed: DataFrame) -> DataFrame:
    """Good lines: ``motel_id``, raw ``bid_date``, ``hour`` and the US, MX and CA prices as
    finite doubles (null when missing or unreadable). One row per good line.

    A line whose date is not a real hour keeps a null ``hour`` and null prices, so it drops out
    of every later step (no price, no best bid). It is not filtered here: the optimizer would
    push that filter into the scan and parse every date twice.
    """
    hour = parse_hour(F.col("bid_date"))
    return parsed.where(~is_error(parsed)).select(
        "motel_id", "bid_date", hour.alias("hour"),
        *[F.when(hour.isNotNull(), finite_double(F.col(m.lower()))).alias(m) for m in MARKETS])


def bid_quarantine(parsed: DataFrame) -> DataFrame:
    """Good lines the conversion cannot use, with the reason.

    ``invalid_date`` (losa null) when the date is not a real hour; otherwise ``invalid_price``
    for each of US, MX and CA whose field holds text that is not a finite number. Empty and
    missing prices are not quarantined. One pass: each line yields an array of its reasons.
    """
    date = F.col("bid_date")
    bad_date = F.array(F.struct(F.lit("invalid_date").alias("reason"),
                                F.lit(None).cast("string").alias("losa"), date.alias("value")))
    prices = F.array(*[F.struct(F.lit("invalid_price").alias("reason"), F.lit(m).alias("losa"),
                                F.col(m.lower()).alias("value")) for m in MARKETS])
    bad_prices = F.filter(prices, lambda p: has_text(p["value"])
                          & finite_double(p["value"]).isNull())
    reasons = F.when(parse_hour(date).isNull(), bad_date).otherwise(bad_prices)
    return (parsed.where(~is_error(parsed))
            .select("file_name", "line_no", "motel_id", F.explode(reasons).alias("_q"))
            .select("file_name", "line_no", "motel_id", "_q.reason", "_q.losa", "_q.value"))


def split_clean_and_quarantine(parsed: DataFrame, rates: DataFrame, folder: str) -> None:
    """Write the converted bids to ``folder/clean`` and the quarantined lines beside them in
    ``folder/quarantine`` (both Parquet)."""
    bids_in_eur(parsed, rates).write.mode("overwrite").parquet(f"{folder}/clean")
    bid_quarantine(parsed).write.mode("overwrite").parquet(f"{folder}/quarantine")


# ---------------------------------------------------------------------------------- rates

def _target_rates(rates: DataFrame) -> DataFrame:
    """Rates of the target currency: code equal to EUR ignoring case, untrimmed, rate set."""
    return rates.where((F.upper(F.col("currency_code")) == TARGET_CURRENCY)
                       & F.col("rate").isNotNull())


def exchange_rates_eur(rates: DataFrame) -> DataFrame:
    """One EUR rate per raw ``valid_from`` text; the highest when several rows share it."""
    return highest_per_key(_target_rates(rates).select("valid_from", "rate"), "valid_from", "rate")


def hourly_rate_series(rates: DataFrame) -> DataFrame:
    """``(hour, rate)``: EUR rates whose ``valid_from`` is a real hour, highest per hour."""
    return highest_per_key(
        _target_rates(rates).select(parse_hour(F.col("valid_from")).alias("hour"), "rate")
        .where(F.col("hour").isNotNull()), "hour", "rate")


def _rate_columns(joined: DataFrame) -> DataFrame:
    return (joined.withColumn("rate_found", F.col("_rate").isNotNull())
            .withColumn("rate", F.coalesce(F.col("_rate"), F.lit(DEFAULT_RATE))).drop("_rate"))


def with_exact_rate(bids: DataFrame, eur: DataFrame) -> DataFrame:
    """Attach ``rate`` and ``rate_found`` from a prepared lookup ``(valid_from, rate)`` holding
    one row per ``valid_from`` (:func:`exchange_rates_eur`), matched on the raw date text."""
    lookup = eur.select(F.col("valid_from").alias("bid_date"), F.col("rate").alias("_rate"))
    return _rate_columns(bids.join(lookup, "bid_date", "left"))


def _with_rate(bids: DataFrame, rates: DataFrame, match: str) -> DataFrame:
    """Attach ``rate`` (and ``rate_found``) to good bid lines; one rate lookup per line."""
    if match == "exact":
        return with_exact_rate(bids, exchange_rates_eur(rates))
    if match == "asof":
        return _rate_columns(with_value_in_force(bids, hourly_rate_series(rates), "hour", "rate", "_rate"))
    raise ValueError("match must be 'exact' or 'asof'")


def _converted(bids: DataFrame) -> DataFrame:
    return bids.select("motel_id", "bid_date", "hour", "rate_found",
                       *[round_half_up(F.col(m) * F.col("rate"), 3).alias(m) for m in MARKETS])


def converted_wide(parsed: DataFrame, rates: DataFrame, match: str = "exact") -> DataFrame:
    """Good bid lines with US, MX and CA converted to EUR and rounded (still one row per line)."""
    return _converted(_with_rate(good_bids(parsed), rates, match))


def _long(wide: DataFrame, ids: list[str]) -> DataFrame:
    return wide.unpivot(ids, list(MARKETS), "losa", "price").where(F.col("price").isNotNull())


def bids_in_eur_detail(parsed: DataFrame, rates: DataFrame, match: str = "exact") -> DataFrame:
    """One row per good line and valid market: motel_id, raw bid_date, hour, losa, price and
    whether a rate was found (else the default applied)."""
    return _long(converted_wide(parsed, rates, match),
                 ["motel_id", "bid_date", "hour", "rate_found"])


def bids_in_eur(parsed: DataFrame, rates: DataFrame, match: str = "exact") -> DataFrame:
    """Clean bids in EUR: ``(motel_id, bid_date 'yyyy-MM-dd HH:mm', losa, price)``.

    ``match='exact'`` uses the rate whose ``valid_from`` text equals the bid's date text;
    ``match='asof'`` the rate in force at the bid's hour. Missing rates fall back to 0.87.
    Repeated lines give repeated rows.
    """
    d = bids_in_eur_detail(parsed, rates, match)
    return d.select("motel_id", hour_text(F.col("hour")).alias("bid_date"), "losa", "price")


# ---------------------------------------------------------------------------------- best bids

def best_bids(parsed: DataFrame, motels: DataFrame, rates: DataFrame,
              ties: str = "first", match: str = "exact") -> DataFrame:
    """Highest EUR bid per motel and hour among US, MX and CA, with the motel's name.

    ``ties='first'`` keeps one market per motel and hour, preferring US, then CA, then MX;
    ``ties='all'`` keeps every market reaching the top price. The best is found before the
    motel join: one hash aggregate of three maxima per (motel, hour), then a join with the
    distinct (motel_id, motel_name) pairs, which a motel with two names doubles.
    """
    return best_of_converted(converted_wide(parsed, rates, match), motel_directory(motels), ties)


def best_bids_from_lookups(parsed: DataFrame, names: DataFrame, eur: DataFrame,
                           ties: str = "first") -> DataFrame:
    """:func:`best_bids` (exact-hour rates) with prepared lookups: ``names`` holds distinct
    ``(motel_id, motel_name)`` pairs (:func:`motel_directory`) and ``eur`` one rate per
    ``valid_from`` (:func:`exchange_rates_eur`). For many small runs against the same lookups."""
    return best_of_converted(_converted(with_exact_rate(good_bids(parsed), eur)), names, ties)


def best_of_converted(wide: DataFrame, names: DataFrame, ties: str = "first") -> DataFrame:
    """Best market per motel and hour of converted wide rows, joined to motel names."""
    best = best_of_columns(wide, ["motel_id", "hour"], MARKET_PREFERENCE,
                           label="losa", value="price", ties=ties)
    return (best.join(names, "motel_id", "inner")
            .select("motel_id", "motel_name", hour_text(F.col("hour")).alias("bid_date"),
                    "losa", "price"))


def best_market_share(best: DataFrame) -> DataFrame:
    """How often each market wins, over the rows of :func:`best_bids`."""
    counts = best.groupBy("losa").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over one row per market (three at most).
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("losa", "n", (F.col("n") / total).alias("share"))


def bids_unknown_motel(parsed: DataFrame, rates: DataFrame, motels: DataFrame) -> DataFrame:
    """Motel ids of clean bids that no motel line carries, with their bid counts."""
    known = motel_directory(motels).select("motel_id")
    counts = bids_in_eur_detail(parsed, rates).groupBy("motel_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(known, "motel_id", "left_anti")


def rate_coverage(parsed: DataFrame, rates: DataFrame) -> DataFrame:
    """Converted bids per month and how many fell back to the default rate."""
    d = bids_in_eur_detail(parsed, rates)
    return (d.groupBy(month_text(F.col("hour")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(~F.col("rate_found"), 1)).alias("n_default")))


def market_price_stats(parsed: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly EUR price statistics per market.

    Prices carry three decimals, so they are summed as decimals and divided once: the result does
    not depend on how rows are partitioned or summed. Prices beyond 25 digits are summed as doubles.
    """
    d = bids_in_eur_detail(parsed, rates).withColumn("exact", F.col("price").try_cast("decimal(28,3)"))
    stats = (d.groupBy("losa", month_text(F.col("hour")).alias("month"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("exact").alias("exact"),
                  F.sum(F.when(F.col("exact").isNull(), F.col("price"))).alias("huge"),
                  F.min("price").alias("min_price"), F.max("price").alias("max_price")))
    return stats.select("losa", "month", "n",
                        ((F.coalesce(F.col("exact").cast("double"), F.lit(0.0)) + F.coalesce("huge", F.lit(0.0)))
                         / F.col("n")).alias("avg_price"),
                        "min_price", "max_price")


def bid_rate_diff(parsed: DataFrame, rates: DataFrame) -> DataFrame:
    """Bids converted at the exact-hour rate against the rate in force, as a multiset
    difference ('left' = exact, 'right' = in force).

    Both rates are attached to the same scan of the bids. A line and market whose two prices
    agree contributes the same row to both sides and cancels, so only disagreeing prices are
    tagged (+1 at the exact price, -1 at the price in force) and netted per row.
    """
    exact = _with_rate(good_bids(parsed), rates, "exact").withColumnRenamed("rate", "_exact") \
        .drop("rate_found")
    both = _with_rate(exact, rates, "asof").withColumnRenamed("rate", "_asof").drop("rate_found")
    prices = both.select(
        "motel_id", "hour",
        F.explode(F.array(*[F.struct(F.lit(m).alias("losa"),
                                     round_half_up(F.col(m) * F.col("_exact"), 3).alias("a"),
                                     round_half_up(F.col(m) * F.col("_asof"), 3).alias("b"))
                            for m in MARKETS])).alias("_m"))
    differing = prices.where(F.col("_m.a").isNotNull() & (F.col("_m.a") != F.col("_m.b")))
    signed = differing.select(
        "motel_id", hour_text(F.col("hour")).alias("bid_date"), F.col("_m.losa").alias("losa"),
        F.explode(F.array(F.struct(F.col("_m.a").alias("price"), F.lit(1).alias("d")),
                          F.struct(F.col("_m.b").alias("price"), F.lit(-1).alias("d"))))
        .alias("_s"))
    rows = signed.select("motel_id", "bid_date", "losa", "_s.price", "_s.d")
    return net_difference(rows, ["motel_id", "bid_date", "losa", "price"], "d")


def late_bid_lines(parsed: DataFrame) -> DataFrame:
    """Per bid file with late lines: all its lines, the lines whose hour falls on a day before
    the file's day (filed late), and the largest lateness in days. The file's day is the
    ``yyyyMMdd`` in its name; lines without a real hour are never late."""
    file_day = F.try_to_date(F.regexp_extract(F.col("file_name"), r"([0-9]{8})", 1), "yyyyMMdd")
    days_late = F.datediff(file_day, F.to_date(parse_hour(F.col("bid_date"))))
    return (parsed.select("file_name", days_late.alias("_late"))
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("_late") > 0, 1)).alias("late"),
                 F.max(F.when(F.col("_late") > 0, F.col("_late"))).alias("max_days_late"))
            .where(F.col("late") > 0))


# ---------------------------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, tables: str):
    return (parsed_bids(read_table(spark, tables, "bid_lines")),
            read_table(spark, tables, "motel_lines"), read_table(spark, tables, "exchange_rates"))


def best_bids_job(spark: SparkSession, tables: str) -> DataFrame:
    bids, motels, rates = _inputs(spark, tables)
    return best_bids(bids, motels, rates)


def bid_error_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return bid_error_counts(parsed_bids(read_table(spark, tables, "bid_lines")))


def exchange_rates_eur_job(spark: SparkSession, tables: str) -> DataFrame:
    return exchange_rates_eur(read_table(spark, tables, "exchange_rates"))


def bids_in_eur_job(spark: SparkSession, tables: str) -> DataFrame:
    bids, _, rates = _inputs(spark, tables)
    return bids_in_eur(bids, rates, "exact")


def bids_in_eur_asof_job(spark: SparkSession, tables: str) -> DataFrame:
    bids, _, rates = _inputs(spark, tables)
    return bids_in_eur(bids, rates, "asof")


def parsed_bids_job(spark: SparkSession, tables: str) -> DataFrame:
    return parsed_bids(read_table(spark, tables, "bid_lines"))


def motel_names_job(spark: SparkSession, tables: str) -> DataFrame:
    return motel_names(read_table(spark, tables, "motel_lines"))


def bid_markets_long_job(spark: SparkSession, tables: str) -> DataFrame:
    return bid_markets_long(parsed_bids(read_table(spark, tables, "bid_lines")))


def bid_quarantine_job(spark: SparkSession, tables: str) -> DataFrame:
    bids, _, rates = _inputs(spark, tables)
    folder = run_folder(spark, "bid_quarantine")
    split_clean_and_quarantine(bids, rates, folder)
    return spark.read.parquet(f"{folder}/quarantine")


def bids_unknown_motel_job(spark: SparkSession, tables: str) -> DataFrame:
    bids, motels, rates = _inputs(spark, tables)
    return bids_unknown_motel(bids, rates, motels)


def best_market_share_job(spark: SparkSession, tables: str) -> DataFrame:
    return best_market_share(best_bids_job(spark, tables))


def rate_coverage_job(spark: SparkSession, tables: str) -> DataFrame:
    bids, _, rates = _inputs(spark, tables)
    return rate_coverage(bids, rates)


def market_price_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    bids, _, rates = _inputs(spark, tables)
    return market_price_stats(bids, rates)


def late_bid_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    return late_bid_lines(parsed_bids(read_table(spark, tables, "bid_lines")))


def bid_rate_diff_job(spark: SparkSession, tables: str) -> DataFrame:
    bids, _, rates = _inputs(spark, tables)
    return bid_rate_diff(bids, rates)
