"""What impressions cost at auction, and what other bids would have bought.

Rows that share a ``bid_id`` are copies and count once. ``paying_price`` is the price that had to be
beaten; rows where it is no plain 64-bit integer are left out where prices are summed or learned.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedworks.functions.numbers import floor_div, plain_long
from feedworks.operators.running import exact_sum
from feedworks.session import cut_lineage, run_folder
from feedworks.sources.tables import read_table

PRICE_BLOCK = 1024
FIRST_FORECAST_DAY = "20140613"


def _won(impressions: DataFrame, *columns: str) -> DataFrame:
    """Impressions that were served, one row per bid, with the price as a number."""
    return impressions.where("log_type = 1").select("bid_id", "paying_price", *columns).distinct().withColumn(
        "price", plain_long(F.col("paying_price")))


def bid_landscape(impressions: DataFrame) -> DataFrame:
    """Per advertiser and price paid, how many of its impressions a bid of that price wins, and their cost.

    Prices are counted first, then summed upwards within blocks of ``PRICE_BLOCK`` prices and over
    the blocks before, so no task orders all prices of an advertiser. A cost beyond 64 bits is null.
    """
    prices = (_won(impressions, "advertiser_id").where("price is not null").groupBy("advertiser_id", "price")
              .agg(F.count(F.lit(1)).alias("n"), exact_sum("price").alias("cost"))
              .withColumn("block", floor_div("price", PRICE_BLOCK)))
    prices = cut_lineage(prices)
    before = Window.partitionBy("advertiser_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = prices.groupBy("advertiser_id", "block").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost")).select(
        F.col("advertiser_id").alias("owner"), F.col("block").alias("of_block"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "cost")])
    upwards = Window.partitionBy("advertiser_id", "block").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    same_block = F.col("advertiser_id").eqNullSafe(F.col("owner")) & (F.col("block") == F.col("of_block"))
    return (prices.withColumns({c: F.sum(c).over(upwards) for c in ("n", "cost")}).join(blocks, same_block).select(
        "advertiser_id", "price", (F.col("n") + F.col("n_before")).alias("impressions"),
        (F.col("cost") + F.col("cost_before")).try_cast("long").alias("spend")))


_KINDS = ["hour", "region_id", "city_id", "ad_exchange", "domain", "slot_width", "slot_height", "slot_visibility",
          "slot_format", "advertiser_id", "lacks_floor"]


def clearing_price_forecast(impressions: DataFrame, model_folder: str, first_day: str = FIRST_FORECAST_DAY) -> DataFrame:
    """Expected price of every impression from ``first_day`` (yyyyMMdd) on.

    A linear model over the slot's floor price and what kind of slot, site, place and hour it is gets
    learned from the days before and stored in ``model_folder`` (a Spark ML pipeline). Kinds are
    hashed, so there is no dictionary to gather and unseen or null ones are fine; the penalty keeps
    rare kinds near the average. Forecasts stay within the prices learned from. Without any, nothing
    is stored and the forecast is the floor price.
    """
    floor = F.coalesce(F.col("slot_floor_price"), F.lit(0)).cast("double")
    rows = _won(impressions, "timestamp", "slot_floor_price", *[c for c in _KINDS if c not in ("hour", "lacks_floor")])
    rows = rows.withColumns({"floor": floor, "lacks_floor": F.coalesce(F.col("slot_floor_price") <= 0, F.lit(True)),
                             "hour": F.substring("timestamp", 9, 2)})
    learning = cut_lineage(rows.where((F.col("timestamp") < first_day) & F.col("price").isNotNull()))
    wanted = rows.where(F.col("timestamp") >= first_day)
    lowest, highest = learning.agg(F.min("price"), F.max("price")).first()
    if lowest is None:
        return wanted.select("bid_id", "paying_price", F.col("floor").alias("forecast"))
    model = Pipeline(stages=[
        FeatureHasher(inputCols=_KINDS, categoricalCols=_KINDS, outputCol="kinds", numFeatures=1024),
        VectorAssembler(inputCols=["floor", "kinds"], outputCol="features"),
        LinearRegression(labelCol="price", predictionCol="expected", solver="normal", standardization=False,
                         regParam=0.01)]).fit(learning)
    model.write().overwrite().save(model_folder)
    within = F.greatest(F.least("expected", F.lit(float(highest))), F.lit(float(lowest)))
    return model.transform(wanted).select("bid_id", "paying_price", F.round(within, 6).alias("forecast"))


# ---------------------------------------------------------------------------------- jobs

def bid_landscape_job(spark: SparkSession, tables: str) -> DataFrame:
    return bid_landscape(read_table(spark, tables, "impressions"))


def clearing_price_forecast_job(spark: SparkSession, tables: str) -> DataFrame:
    return clearing_price_forecast(read_table(spark, tables, "impressions"), run_folder(spark, "clearing_price_model"))
