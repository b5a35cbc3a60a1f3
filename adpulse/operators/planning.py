"""Planning campaigns: what bids win, which apps add reach, and what sets an advertiser's audience apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.identity import is_known_user, user_id
from adpulse.functions.numbers import flag
from adpulse.functions.text import not_blank
from adpulse.operators.tagging import all_tags
from adpulse.session import broadcast_if_small, cut_lineage


def _running_sum(prices: DataFrame, value: Column, name: str, rising: bool) -> DataFrame:
    """prices with the sum of value over each row and those of its slot type at lower (or higher) prices.

    Each part holds one range of prices, so sums within the parts and over
    whole parts are enough, and no task needs all prices of a slot type.
    """
    way = F.asc if rising else F.desc
    before = Window.partitionBy("adspacetype").orderBy(way("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = prices.groupBy("adspacetype", "part").agg(F.sum(value).alias("_sum")).select(
        "adspacetype", "part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("adspacetype", "part").orderBy(way("price")).rowsBetween(Window.unboundedPreceding, 0)
    summed = prices.withColumn("_within", F.sum(value).over(within)).join(
        broadcast_if_small(parts.withColumnsRenamed({"adspacetype": "_type", "part": "_part"})),
        F.col("adspacetype").eqNullSafe(F.col("_type")) & (F.col("part") == F.col("_part")),
    )
    return summed.withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within", "_type", "_part")


def bid_landscape(events: DataFrame) -> DataFrame:
    """adspacetype, price, wins, auctions and win_share: the share of auctions that a bid of this price would win.

    A won auction tells the least bid that wins it. A lost one only tells that
    more than the bid was needed, so the share is a Kaplan-Meier estimate:
    auctions counts those not yet decided at lower prices. Auctions whose price
    is NULL, not finite or not above 0 are left out.
    """
    won = flag("iswin") == 1
    auctions = events.where((flag("iseffective") == 1) & (flag("isbilling") == 1) & (flag("isbid") == 1)).select(
        "adspacetype", won.alias("won"), F.when(won, F.col("winprice")).otherwise(F.col("bidprice")).alias("price")
    )
    # NaN is above every number in Spark, so the upper bound leaves it out too.
    usable = auctions.where((F.col("price") > 0) & (F.col("price") < float("inf")))
    prices = cut_lineage(
        usable.groupBy("adspacetype", "price")
        .agg(F.count_if("won").alias("wins"), F.count(F.lit(1)).alias("decided"))
        .repartitionByRange("adspacetype", "price")
        .withColumn("part", F.spark_partition_id())
    )
    counted = cut_lineage(_running_sum(prices, F.col("decided"), "auctions", rising=False).where(F.col("wins") > 0))
    # Only the highest price can win all that is left; it has no logarithm and needs none.
    lost = F.when(F.col("wins") < F.col("auctions"), F.log1p(-F.col("wins") / F.col("auctions"))).otherwise(F.lit(0.0))
    share = F.when(F.col("wins") == F.col("auctions"), F.lit(1.0)).otherwise(-F.expm1("log_lost"))
    return _running_sum(counted, lost, "log_lost", rising=True).select(
        "adspacetype", "price", "wins", "auctions", share.alias("win_share")
    )


def app_mix_for_reach(events: DataFrame, most: int = 10) -> DataFrame:
    """rank, appid, users, new_users and total_users of up to `most` apps, chosen one after another.

    Each choice is the app that reaches the most users whom no earlier one
    reaches; ties go to the smaller appid. Users are first counted by the set
    of apps that reach them, so a choice needs only one sum over these counts.
    """
    spark = events.sparkSession
    reached = events.select(user_id().alias("user_id"), "appid").where(
        is_known_user(F.col("user_id")) & not_blank(F.col("appid"))
    )
    sets = cut_lineage(
        reached.groupBy("user_id").agg(F.array_sort(F.collect_set("appid")).alias("apps"))
        .groupBy("apps").agg(F.count(F.lit(1)).alias("users"))
    )
    per_app = lambda left: left.select(F.explode("apps").alias("appid"), "users").groupBy("appid").agg(F.sum("users").alias("users"))
    chosen: list[tuple[int, str, int, int]] = []
    left, total = sets, 0
    while len(chosen) < most:
        best = per_app(left).orderBy(F.desc("users"), "appid").first()
        if best is None:
            break
        total += best["users"]
        chosen.append((len(chosen) + 1, best["appid"], best["users"], total))
        left = left.where(~F.array_contains("apps", F.lit(best["appid"])))
    choices = spark.createDataFrame(chosen, "rank int, appid string, new_users long, total_users long")
    return per_app(sets).join(F.broadcast(choices), "appid").select("rank", "appid", "users", "new_users", "total_users")


def advertiser_audience_index(tagged: DataFrame) -> DataFrame:
    """advertisersid, tag, users, share and affinity: how common each tag is among an advertiser's clicking users.

    tagged has user_id, the eight tag lists and `clicked`, the advertiser whose
    ad the row clicks, or NULL. affinity is 100 where the tag is as common as
    among all users. Users without an id are left out.
    """
    fact = lambda tag, clicked: F.struct(tag.cast("string").alias("tag"), clicked.cast("int").alias("clicked"))
    nothing = F.lit(None)
    facts = F.concat(F.transform(all_tags(), lambda t: fact(t["tag"], nothing)), F.array(fact(nothing, F.col("clicked"))))
    known = cut_lineage(
        tagged.where(is_known_user(F.col("user_id"))).select("user_id", F.inline(F.array_distinct(facts))).distinct()
    )
    carried = known.where(F.col("tag").isNotNull()).select("user_id", "tag")
    audiences = known.where(F.col("clicked").isNotNull()).select("user_id", F.col("clicked").alias("advertisersid"))
    everyone = known.select("user_id").distinct().count()
    sizes = audiences.groupBy("advertisersid").agg(F.count(F.lit(1)).alias("audience"))
    carriers = carried.groupBy("tag").agg(F.count(F.lit(1)).alias("carriers"))
    counts = carried.join(audiences, "user_id").groupBy("advertisersid", "tag").agg(F.count(F.lit(1)).alias("users"))
    share = F.col("users") / F.col("audience")
    return (
        counts.join(broadcast_if_small(sizes), "advertisersid")
        .join(broadcast_if_small(carriers), "tag")
        .select("advertisersid", "tag", "users", share.alias("share"),
                (100 * share / (F.col("carriers") / F.lit(everyone))).alias("affinity"))
    )
