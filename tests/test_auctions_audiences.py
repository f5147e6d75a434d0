"""Bid landscapes, price forecasts and sites with common visitors."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from feedworks.plans import auctions, audiences
from feedworks.plans.sql import statement
from feedworks.session import run_folder

from .support import assert_same_bag, duck, duck_rows, spark_rows

JOBS = {"bid_landscape": auctions.bid_landscape_job, "similar_sites": audiences.similar_sites_job}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_sql(spark, request, name, scale):
    tables = request.getfixturevalue(scale)
    assert_same_bag(spark_rows(JOBS[name](spark, tables)), duck_rows(duck(tables), statement(name)))


def test_landscape_of_huge_negative_and_unreadable_prices(spark):
    huge = 2**63 - 1
    rows = [("a", 1, None, "7"), ("b", 1, None, "07"), ("b", 1, None, "07"), ("c", 1, None, "5000"), ("d", 2, None, "1"),
            ("e", 1, 3, str(huge)), ("f", 1, 3, str(huge)), ("g", 1, 3, "-2"), ("h", 1, 3, "1.5"), ("i", 1, 3, "7\n")]
    df = spark.createDataFrame(rows, "bid_id string, log_type int, advertiser_id int, paying_price string")
    assert set(map(tuple, auctions.bid_landscape(df).collect())) == {
        (None, 7, 2, 14), (None, 5000, 3, 5014), (3, -2, 1, -2), (3, huge, 3, None)}
    assert auctions.bid_landscape(df.limit(0)).count() == 0


def test_busy_visitors_count_like_others(spark, sf01):
    impressions = spark.read.parquet(f"{sf01}/impressions.parquet")
    expected = duck_rows(duck(sf01), statement("similar_sites"))
    assert_same_bag(spark_rows(audiences.similar_sites(impressions, busy_sites=3)), expected)


def test_price_forecast_beats_the_mean_and_uses_only_what_a_bidder_knows(spark, sf01):
    impressions = spark.read.parquet(f"{sf01}/impressions.parquet")
    folder = run_folder(spark, "price-model")
    got = {r.bid_id: r for r in auctions.clearing_price_forecast(impressions, folder).collect()}
    served = impressions.where("log_type = 1").dropDuplicates(["bid_id"])
    later = F.col("timestamp") >= auctions.FIRST_FORECAST_DAY
    assert set(got) == {r.bid_id for r in served.where(later).collect()}
    mean = served.where(~later).agg(F.avg(F.col("paying_price").cast("double"))).first()[0]
    error, plain = (math.sqrt(sum((float(r.paying_price) - guess(r)) ** 2 for r in got.values()) / len(got))
                    for guess in (lambda r: r.forecast, lambda r: mean))
    assert error <= 0.8 * plain
    assert PipelineModel.load(folder).stages

    hidden = impressions.withColumns({c: F.when(~later, F.col(c)) for c in ("paying_price", "bidding_price", "creative_id")})
    blind = {r.bid_id: r.forecast for r in auctions.clearing_price_forecast(hidden, run_folder(spark, "price-model")).collect()}
    assert blind == {k: r.forecast for k, r in got.items()}


def test_price_forecast_of_unseen_and_missing_values(spark, sf01):
    impressions = spark.read.parquet(f"{sf01}/impressions.parquet")
    later = F.col("timestamp") >= auctions.FIRST_FORECAST_DAY
    emptied = impressions.withColumns({
        c: F.when(~later, F.col(c)) for c in ("slot_floor_price", "region_id", "city_id", "slot_format")}).withColumn(
        "domain", F.when(later, "new").otherwise(F.col("domain")))
    rows = auctions.clearing_price_forecast(emptied, run_folder(spark, "price-model")).collect()
    assert rows and all(math.isfinite(r.forecast) for r in rows)
    unlearned = auctions.clearing_price_forecast(impressions.where(later), run_folder(spark, "price-model")).collect()
    assert len(unlearned) == len(rows) and all(math.isfinite(r.forecast) for r in unlearned)
