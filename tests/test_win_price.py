import datetime as dt
import math
from statistics import median

import pytest
from pyspark.sql import functions as F

from adpulse.operators.win_price import bids, forecast_win_prices
from adpulse.plans import audience
from adpulse.sources import tables
from tests.helpers import ad_rows


def errors(forecasts, rows):
    """The mean absolute errors of the forecasts and of the median price, over later won bids."""
    learned = [r.price for r in rows if r.price is not None and r.day <= dt.date(2026, 3, 6)]
    later = [r for r in rows if r.price is not None and r.day > dt.date(2026, 3, 6)]
    mean = lambda values: sum(values) / len(values)
    return mean([abs(forecasts[r.sessionid] - r.price) for r in later]), mean([abs(median(learned) - r.price) for r in later])


def test_forecasts_of_later_days_beat_the_median(spark, medium_dir):
    rows = bids(tables.ad_events(spark, medium_dir)).collect()
    forecasts = {r.sessionid: r.expected_price for r in audience.win_price_forecast(spark, medium_dir).collect()}
    assert forecasts.keys() == {r.sessionid for r in rows if r.day > dt.date(2026, 3, 6)}
    assert all(math.isfinite(p) and p >= 0 for p in forecasts.values())
    error, by_median = errors(forecasts, rows)
    assert error <= 0.6 * by_median


def test_a_few_wild_prices_do_not_move_the_forecast(spark, medium_dir):
    rows = bids(tables.ad_events(spark, medium_dir))
    learned, asked = (rows.where(F.col("day") < "2026-03-07"), rows.where(F.col("day") >= "2026-03-07"))
    wild = learned.withColumn("price", F.when(F.crc32(F.col("sessionid").cast("binary")) % 50 == 0, F.lit(1e7)).otherwise(F.col("price")))
    forecasts = {r.sessionid: r.expected_price for r in forecast_win_prices(wild, asked).collect()}
    error, by_median = errors(forecasts, rows.collect())
    assert error <= 0.7 * by_median


def test_odd_bids(spark):
    row = {"requestmode": 1, "isbid": 1, "requestdate": "2026-03-02 10:00:00"}
    events = ad_rows(spark, [
        {**row, "sessionid": "a", "iswin": 1, "winprice": 9.0, "requestdate": "2026-03-02 11:00:00"},
        {**row, "sessionid": "a", "iswin": 0, "winprice": None}, {**row, "sessionid": "a", "iswin": 1, "winprice": 5.0},
        {**row, "sessionid": "b", "iswin": 1, "winprice": float("inf")}, {**row, "sessionid": "c", "requestdate": "yesterday"},
        *[{**row, "sessionid": f"d{i}", "bidprice": p} for i, p in enumerate([None, -1.0, float("nan"), float("inf"), 1e300])]])
    rows = bids(events)
    assert {r.sessionid: r.price for r in rows.collect()} == {"a": 5.0, "b": None, **{f"d{i}": None for i in range(5)}}
    none = forecast_win_prices(rows.limit(0), rows).collect()
    assert len(none) == 7 and all(r.expected_price == 0 for r in none)
    many = ad_rows(spark, [{**row, "sessionid": f"{i}", "iswin": 1, "winprice": 1.0 + i, "bidprice": 2.0 + 2 * i} for i in range(30)])
    assert all(0 <= r.expected_price <= 30 for r in forecast_win_prices(bids(many), rows).collect())
