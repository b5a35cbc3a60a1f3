"""What a winning bid will cost, learned from past auctions with Spark ML.

The winning price is some share of the bid, so both are taken as logarithms.
The Huber loss keeps single odd prices from moving the forecast.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.numbers import amount, flag, parse_log_timestamp

# Prices known when bidding.
_KNOWN = ["bidprice", "initbidprice", "bidfloor"]


def bids(events: DataFrame) -> DataFrame:
    """One row per session that bid: its first bid request by requestdate, then by winprice (NULL last).

    price is the winning price of a won bid, and NULL for the others.
    """
    day = F.to_date(parse_log_timestamp(F.col("requestdate")))
    order = ["requestdate", F.col("winprice").isNull().alias("unpriced"), "winprice", "iswin", *_KNOWN]
    first = (
        events.where((flag("requestmode") == 1) & (flag("isbid") == 1) & day.isNotNull())
        .groupBy("sessionid").agg(F.min(F.struct(*order)).alias("bid"))
        .select("sessionid", "bid.*")
    )
    won = (flag("iswin") == 1) & (amount("winprice") > 0) & ~F.isnan("winprice") & (F.col("winprice") < float("inf"))
    return first.select("sessionid", day.alias("day"), F.when(won, F.col("winprice")).alias("price"), *_KNOWN)


def _usable(price: str, highest: float) -> Column:
    """The logarithm of a price between 0 and the highest one learned from."""
    value = F.nanvl(amount(price), F.lit(0.0))
    return F.log1p(F.least(F.greatest(value, F.lit(0.0)), F.lit(highest)))


def forecast_win_prices(learned: DataFrame, asked: DataFrame) -> DataFrame:
    """sessionid and expected_price for each row of asked, a forecast of its price if won.

    Both have the columns of bids(). Prices beyond those learned from are read
    as the highest of these, and no forecast is higher than the highest price
    paid. Without any won bid to learn from, forecasts are 0.
    """
    learned = learned.where(F.col("price").isNotNull())
    finite = lambda c: F.when(~F.isnan(c) & (F.abs(c) < float("inf")), F.col(c))
    most = learned.agg(F.max("price").alias("price"), *[F.coalesce(F.max(finite(c)), F.lit(0.0)).alias(c) for c in _KNOWN]).first()
    if most["price"] is None:
        return asked.select("sessionid", F.lit(0.0).alias("expected_price"))

    features = VectorAssembler(inputCols=[f"log_{c}" for c in _KNOWN], outputCol="features")

    def described(df: DataFrame) -> DataFrame:
        return features.transform(df.withColumns({f"log_{c}": _usable(c, max(0.0, most[c])) for c in _KNOWN}))

    fit = LinearRegression(loss="huber", labelCol="label", maxIter=100, regParam=1e-3)
    model = fit.fit(described(learned).withColumn("label", F.log("price")))
    price = F.least(F.exp("prediction"), F.lit(most["price"]))
    return model.transform(described(asked)).select("sessionid", price.alias("expected_price"))
