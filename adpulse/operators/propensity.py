"""Click propensity of effective impressions, learned with Spark ML.

One impression per session (its first effective impression row by
requestdate); the label is whether the session logged a click. Features are
the impression row's own fields, hashed into a sparse vector, and a logistic
regression is fitted on the training days and applied to the scoring days.
Training and scoring are distributed Spark ML stages; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.numbers import flag, parse_log_timestamp

# Impression fields that carry click signal on held-out days: the ad-slot
# code and name, the connection type, the device type and the hour of the
# event. Wider sets (device model, app) over-fit the smaller samples and lost
# AUC on later days.
CATEGORICAL = ["adspacetype", "adspacetypename", "networkmannername", "devicetype"]
REG_PARAM = 0.05


def impressions(events: DataFrame) -> DataFrame:
    """One row per session with an effective impression: the features of its
    first such row, its event time and the click label.

    Repeated rows change neither, and equal times are ordered by the features."""
    rm = flag("requestmode")
    first = (
        events.where((rm == 2) & (flag("iseffective") == 1))
        .groupBy("sessionid")
        .agg(F.min(F.struct("requestdate", *CATEGORICAL)).alias("imp"))
    )
    clicked = events.groupBy("sessionid").agg(F.max(rm == 3).alias("clicked"))
    return (
        first.join(clicked, "sessionid")
        .select("sessionid", "imp.*", F.col("clicked").cast("double").alias("label"))
        .withColumn("event_time", parse_log_timestamp(F.col("requestdate")))
    )


def _features(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.coalesce(F.hour("event_time").cast("string"), F.lit("")).alias("f_hour"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"c_{c}") for c in CATEGORICAL],
    )


def fit_and_score(train: DataFrame, score: DataFrame, num_features: int = 1 << 12) -> DataFrame:
    """Fit on train impressions, return (sessionid, p_click) for score impressions."""
    cats = ["f_hour", *[f"c_{c}" for c in CATEGORICAL]]
    hasher = FeatureHasher(inputCols=cats, outputCol="features", numFeatures=num_features, categoricalCols=cats)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=REG_PARAM, maxIter=100)
    model = Pipeline(stages=[hasher, lr]).fit(_features(train))
    scored = model.transform(_features(score))
    return scored.select("sessionid", vector_to_array("probability")[1].alias("p_click"))


def click_propensity(events: DataFrame, train_days: tuple[str, str], score_days: tuple[str, str]) -> DataFrame:
    """Train on impressions dated within train_days, score those within score_days (inclusive)."""
    imps = impressions(events).withColumn("day", F.to_date("event_time"))
    train = imps.where(F.col("day").between(F.lit(train_days[0]).cast("date"), F.lit(train_days[1]).cast("date")))
    score = imps.where(F.col("day").between(F.lit(score_days[0]).cast("date"), F.lit(score_days[1]).cast("date")))
    return fit_and_score(train, score)
