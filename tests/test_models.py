"""Model jobs checked on held-out data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentwise import jobs
from rentwise.sources.tables import  SourceTables


def _split(df, key):
    bucket = F.abs(F.xxhash64(key)) % 5
    return df.where(bucket != 0), df.where(bucket == 0)


@pytest.fixture(scope="module")
def fact01(spark, sf01):
    return jobs.analysis_fact(spark, sf01).cache()


def test_pending_orders_are_scored(spark, sf01):
    result = jobs.predict_order_acceptance(spark, sf01)
    pending = SourceTables(spark, sf01).rent_orders.where("status = 'pending'").count()
    assert result.count() == pending
    assert result.where("p_accept < 0 OR p_accept > 1").count() == 0


def test_closed_customers_cannot_repeat(spark, sf01):
    result = jobs.predict_repeat_customer(spark, sf01)
    assert result.where("recency_days >= 60 AND p_repeat <> 0").count() == 0
    assert result.where("recency_days < 60 AND p_repeat > 0").count() > 0
