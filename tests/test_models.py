"""Laws of the model jobs: they have no SQL answer, so check invariants instead."""

import numpy as np
import pytest
from quarry.plans import cars


def test_car_price_tuned_rows(spark, sf001):
    row = cars.car_price_tuned(spark, sf001).first()
    priced = cars.with_parsed_price(spark.read.parquet(f"{sf001}/car_listings.parquet")) \
        .where("price is not null").select("listing_id").distinct().count()
    assert row.train_rows + row.test_rows == priced
    assert 0.18 * priced <= row.test_rows <= 0.22 * priced
    assert row.reg_param in (0.0, 0.5, 1.0) and row.elastic_net_param in (0.0, 0.5, 1.0)


def test_house_tuned_share_on_odd_rows(spark, odd):
    from quarry.plans import homes
    row = homes.house_price_tuned(spark, odd).first()
    total = spark.read.parquet(f"{odd}/homes.parquet").count()
    assert row.train_rows + row.test_rows == total
    assert 0.18 * total <= row.test_rows <= 0.22 * total


def test_auc_of_billions_of_rows(spark):
    from quarry.ml import metrics

    counts = spark.createDataFrame([(0.1, 1 << 32, 3 << 32), (0.9, 3 << 32, 1 << 32)], "score double, pos long, neg long")
    assert metrics.auc_of_counts(counts).first().auc == (9 + 0.5 * 6) / 16
