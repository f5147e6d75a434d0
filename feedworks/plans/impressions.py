"""Ad-exchange impression log: user agents, per-city reports, visitors and advertisers.

``impressions`` is the fact table; ``cities`` (city_id, city) is a small lookup whose names
may repeat across ids. Reports aggregate on ``city_id`` first and join names to the aggregate,
then merge ids that share a name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.dates import compact_day_text
from feedworks.functions.numbers import plain_long
from feedworks.functions.user_agents import (DIMENSIONS, UNKNOWN, has_agent, register_user_agent_function,
                                             with_user_agent)
from feedworks.operators.best import rank_winners
from feedworks.operators.frequent import approx_heavy_hitters
from feedworks.operators.topk import ranked_line, top_frequent, top_k
from feedworks.session import cut_lineage, run_folder
from feedworks.sources.stored import drop_table, materialize
from feedworks.sources.tables import read_table


def impression_user_agents(impressions: DataFrame) -> DataFrame:
    """Every impression with a classifiable agent: city_id and its three labels."""
    return with_user_agent(impressions.select("city_id", "user_agent")) \
        .select("city_id", "browser", "os", "device")


def _named_cities(cities: DataFrame) -> DataFrame:
    return cities.where(F.col("city").isNotNull()).select("city_id", "city")


def label_counts_by_id(impressions: DataFrame) -> DataFrame:
    """Impressions per (city_id, browser, os, device): the facts reduced before any join."""
    return (impression_user_agents(impressions)
            .groupBy("city_id", *DIMENSIONS).agg(F.count(F.lit(1)).alias("n")))


def city_agent_counts(impressions: DataFrame, cities: DataFrame) -> DataFrame:
    """Impressions per city name for each browser, os and device label, in long form:
    ``(city, dimension, value, n)``. Ids without a city row or with a null name drop out."""
    return city_counts(label_counts_by_id(impressions), cities)


def city_counts(by_id: DataFrame, cities: DataFrame) -> DataFrame:
    """Counts per city name and label from those of :func:`label_counts_by_id`."""
    named = by_id.join(_named_cities(cities), "city_id", "inner")
    long = named.select("city", "n", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS]))
        .alias("_d"))
    return (long.groupBy("city", F.col("_d.dimension").alias("dimension"),
                         F.col("_d.value").alias("value"))
            .agg(F.sum("n").alias("n")))


def city_agent_counts_stored(spark: SparkSession, impressions: DataFrame, cities: DataFrame,
                             folder: str) -> DataFrame:
    """:func:`city_agent_counts` by way of three stored count tables, one per dimension.

    The counts per (city, label) are saved as session tables, combined into the long result
    (written under ``folder``), and the three tables are dropped after use. The impressions are
    scanned once: their counts per (city, browser, os, device), a small table, are saved first
    and the three tables are derived from it.
    """
    named = cut_lineage(
        label_counts_by_id(impressions).join(_named_cities(cities), "city_id", "inner"))
    run = uuid.uuid4().hex[:8]
    stored = {}
    try:
        for d in DIMENSIONS:
            counts = named.groupBy("city", F.col(d).alias("value")).agg(F.sum("n").alias("n"))
            stored[d] = (f"city_{d}_counts_{run}", materialize(counts, f"city_{d}_counts_{run}"))
        long = None
        for d, (_, table) in stored.items():
            part = table.select("city", F.lit(d).alias("dimension"), "value", "n")
            long = part if long is None else long.unionByName(part)
        long.write.mode("overwrite").parquet(folder)
    finally:
        for name, _ in stored.values():
            drop_table(spark, name)
    return spark.read.parquet(folder)


def label_counts(impressions: DataFrame, cities: DataFrame, dimension: str) -> DataFrame:
    """Impressions per (city, label) of one dimension: 'browser', 'os' or 'device'."""
    per_id = (impression_user_agents(impressions).groupBy("city_id", dimension)
              .agg(F.count(F.lit(1)).alias("n")))
    return (per_id.join(_named_cities(cities), "city_id", "inner")
            .groupBy("city", F.col(dimension).alias("value")).agg(F.sum("n").alias("n")))


def top_label_per_city(counts: DataFrame, dimension: str) -> DataFrame:
    """``(city, <dimension>)`` for every label tied for the highest count in its city.

    ``counts`` is :func:`city_agent_counts` (long form) or :func:`label_counts` for that
    dimension.
    """
    one = counts.where(F.col("dimension") == dimension) if "dimension" in counts.columns \
        else counts
    return rank_winners(one, ["city"], "n").select("city", F.col("value").alias(dimension))


def user_agent_catalog(impressions: DataFrame) -> DataFrame:
    """Each distinct classifiable agent with its labels and row count (classified after the
    aggregation, once per distinct agent)."""
    agents = (impressions.where(has_agent(F.col("user_agent")))
              .groupBy("user_agent").agg(F.count(F.lit(1)).alias("n")))
    return with_user_agent(agents).select("user_agent", *DIMENSIONS, "n")


def visitor_device_mix(impressions: DataFrame) -> DataFrame:
    """Visitors per combination of device types, with their impressions and clicks.

    ``devices`` joins the types of a visitor's rows, such as 'COMPUTER+MOBILE'. Copies of a row
    (equal ``bid_id``) count once; unknown visitors and rows without an agent are left out.
    """
    spark = impressions.sparkSession
    register_user_agent_function(spark)
    rows = spark.sql("""SELECT i.bid_id, i.visitor_id, i.log_type, l.device
                        FROM {impressions} i, LATERAL user_agent_labels(i.user_agent) l
                        WHERE i.visitor_id <> 'null'""", impressions=impressions)
    visitors = rows.dropDuplicates(["bid_id"]).groupBy("visitor_id").agg(
        F.collect_set("device").alias("devices"), F.count(F.when(F.col("log_type") == 1, 1)).alias("impressions"),
        F.count(F.when(F.col("log_type") == 2, 1)).alias("clicks"))
    return visitors.groupBy(F.array_join(F.sort_array("devices"), "+").alias("devices")).agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))


def unknown_user_agents(impressions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent agents with an unrecognised browser, ties by agent."""
    catalog = user_agent_catalog(impressions).where(F.col("browser") == UNKNOWN)
    return top_k(catalog.select("user_agent", "n"), k,
                 [F.col("n").desc(), F.col("user_agent").asc()])


def top_visitor_ids(impressions: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent visitor ids (exact text; 'null' is an id), ties by id."""
    return top_frequent(impressions.select("visitor_id"), "visitor_id", n)


def write_ranked_ids(top: DataFrame, path: str) -> None:
    """Write the ids of a ranked result on one line, in rank order, a tab after each."""
    ranked_line(top, "visitor_id").coalesce(1).write.mode("overwrite").text(path)


def impressions_unknown_city(impressions: DataFrame, cities: DataFrame) -> DataFrame:
    """Rows per city_id (null included) that the city lookup lacks."""
    counts = impressions.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(cities.select("city_id"), "city_id", "left_anti")


def distinct_visitors_per_city(impressions: DataFrame, cities: DataFrame) -> DataFrame:
    """Exact distinct visitors and impressions per city name.

    Rows are first reduced to one per (city_id, visitor_id), then renamed to city names and
    reduced again per (city, visitor_id), so a hot visitor or city is combined map-side.
    """
    pairs = impressions.groupBy("city_id", "visitor_id").agg(F.count(F.lit(1)).alias("n"))
    named = pairs.join(_named_cities(cities), "city_id", "inner")
    per_visitor = named.groupBy("city", "visitor_id").agg(F.sum("n").alias("n"))
    return per_visitor.groupBy("city").agg(F.count(F.lit(1)).alias("visitors"),
                                           F.sum("n").alias("impressions"))


def distinct_visitors_per_city_approx(impressions: DataFrame, cities: DataFrame,
                                      lg_k: int = 14) -> DataFrame:
    """Approximate distinct visitors per city name from mergeable HLL sketches.

    One sketch per city_id (combined map-side), merged across ids that share a name. Memory
    per group is fixed by ``lg_k`` (2^lg_k registers, about 0.8% standard error at 14).
    """
    per_id = impressions.groupBy("city_id").agg(
        F.hll_sketch_agg("visitor_id", lg_k).alias("_s"), F.count(F.lit(1)).alias("n"))
    named = per_id.join(_named_cities(cities), "city_id", "inner")
    return (named.groupBy("city").agg(F.hll_union_agg("_s").alias("_s"),
                                      F.sum("n").alias("impressions"))
            .select("city", F.hll_sketch_estimate("_s").alias("visitors_approx"),
                    "impressions"))


def top_visitor_ids_approx(impressions: DataFrame, n: int = 100) -> DataFrame:
    """Approximate heavy hitters among visitor ids with bounded memory per task."""
    return approx_heavy_hitters(impressions.select("visitor_id"), "visitor_id", n)


def _event_day(ts: F.Column) -> F.Column:
    return compact_day_text(F.substring(ts, 1, 8))


def advertiser_daily_spend(impressions: DataFrame) -> DataFrame:
    """Impressions won (log_type 1) and the amount paid per advertiser and event day."""
    won = impressions.where(F.col("log_type") == 1)
    return (won.groupBy("advertiser_id", _event_day(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.coalesce(F.sum(plain_long(F.col("paying_price"))),
                            F.lit(0).cast("long")).alias("spend")))


def advertiser_click_rate(impressions: DataFrame) -> DataFrame:
    """Impressions, clicks and conversions per advertiser, with click and conversion rates."""
    counts = impressions.groupBy("advertiser_id").agg(
        F.count(F.when(F.col("log_type") == 1, 1)).alias("impressions"),
        F.count(F.when(F.col("log_type") == 2, 1)).alias("clicks"),
        F.count(F.when(F.col("log_type") == 3, 1)).alias("conversions"))
    return counts.select(
        "*",
        F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")).alias("ctr"),
        F.when(F.col("clicks") > 0, F.col("conversions") / F.col("clicks")).alias("cvr"))


def file_day(source_file: F.Column) -> F.Column:
    """'yyyyMMdd' of a daily file named like 'imp.yyyyMMdd.txt'."""
    return F.regexp_extract(source_file, r"([0-9]{8})", 1)


def late_impressions(impressions: DataFrame) -> DataFrame:
    """Per daily file with late rows: all rows and the rows whose event day is another day."""
    late = F.substring(F.col("timestamp"), 1, 8) != file_day(F.col("source_file"))
    return (impressions.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late"))
            .where(F.col("late") > 0))


def duplicate_impressions(impressions: DataFrame) -> DataFrame:
    """Bid ids found in more than one row, with their counts."""
    return (impressions.groupBy("bid_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


# ---------------------------------------------------------------------------------- jobs

def _i(spark, tables):
    return read_table(spark, tables, "impressions")


def _c(spark, tables):
    return read_table(spark, tables, "cities")


def impression_user_agents_job(spark: SparkSession, tables: str) -> DataFrame:
    return impression_user_agents(_i(spark, tables))


def city_agent_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return city_agent_counts_stored(spark, _i(spark, tables), _c(spark, tables),
                                    run_folder(spark, "city_agent_counts"))


def top_browser_per_city_job(spark: SparkSession, tables: str) -> DataFrame:
    counts = label_counts(_i(spark, tables), _c(spark, tables), "browser")
    return top_label_per_city(counts, "browser")


def top_os_per_city_job(spark: SparkSession, tables: str) -> DataFrame:
    counts = label_counts(_i(spark, tables), _c(spark, tables), "os")
    return top_label_per_city(counts, "os")


def top_device_per_city_job(spark: SparkSession, tables: str) -> DataFrame:
    counts = label_counts(_i(spark, tables), _c(spark, tables), "device")
    return top_label_per_city(counts, "device")


def user_agent_catalog_job(spark: SparkSession, tables: str) -> DataFrame:
    return user_agent_catalog(_i(spark, tables))


def visitor_device_mix_job(spark: SparkSession, tables: str) -> DataFrame:
    return visitor_device_mix(_i(spark, tables))


def unknown_user_agents_job(spark: SparkSession, tables: str) -> DataFrame:
    return unknown_user_agents(_i(spark, tables))


def top_visitor_ids_job(spark: SparkSession, tables: str) -> DataFrame:
    # The N rows are saved once, then both written as a line and returned.
    top = cut_lineage(top_visitor_ids(_i(spark, tables)))
    write_ranked_ids(top, run_folder(spark, "top_visitor_ids"))
    return top


def impressions_unknown_city_job(spark: SparkSession, tables: str) -> DataFrame:
    return impressions_unknown_city(_i(spark, tables), _c(spark, tables))


def distinct_visitors_per_city_job(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_visitors_per_city(_i(spark, tables), _c(spark, tables))


def distinct_visitors_per_city_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_visitors_per_city_approx(_i(spark, tables), _c(spark, tables))


def top_visitor_ids_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    return top_visitor_ids_approx(_i(spark, tables))


def advertiser_daily_spend_job(spark: SparkSession, tables: str) -> DataFrame:
    return advertiser_daily_spend(_i(spark, tables))


def advertiser_click_rate_job(spark: SparkSession, tables: str) -> DataFrame:
    return advertiser_click_rate(_i(spark, tables))


def late_impressions_job(spark: SparkSession, tables: str) -> DataFrame:
    return late_impressions(_i(spark, tables))


def duplicate_impressions_job(spark: SparkSession, tables: str) -> DataFrame:
    return duplicate_impressions(_i(spark, tables))
