"""Models learned from the clickstream with Spark's ML library.

Features are aggregated per user, pair or item and hour first; the library's
estimators then train on those rows where they lie.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.behavior import BUY, CART, FAV, VIEW, is_view
from tidemark.functions.time import DAY_S, HOUR_S, in_valid_range
from tidemark.plans.clickstream import known_rows
from tidemark.sources.tables import user_behavior

SEGMENTS = 5
SEED = 17


def _count(behavior: str) -> Column:
    return F.count(F.when(F.col("behavior") == behavior, F.lit(1)))


# ------------------------------------------------------------------ segments

def user_segments(rows: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Each user's events of each kind and the segment (from 0) of users with a like mix.

    The mix is the share of each behaviour and, on a log scale, the number of events.
    """
    mix = {"views": VIEW, "carts": CART, "favs": FAV, "buys": BUY}
    users = rows.groupBy("user_id").agg(*[_count(b).alias(name) for name, b in mix.items()])
    events = sum((F.col(name) for name in mix), F.lit(0))
    shares = users.select("*", *[(F.col(name) / events).alias(f"_{name}") for name in mix],
                          F.log1p(events).alias("_events"))
    steps = [VectorAssembler(inputCols=[f"_{name}" for name in mix] + ["_events"], outputCol="_mix"),
             StandardScaler(inputCol="_mix", outputCol="_scaled", withMean=True),
             KMeans(featuresCol="_scaled", predictionCol="segment", k=segments, seed=SEED)]
    return Pipeline(stages=steps).fit(shares).transform(shares).select("user_id", *mix, "segment")


def user_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users clustered by their mix of views, carts, favourites and purchases."""
    return user_segments(known_rows(spark, tables_dir))


# ---------------------------------------------------------------- propensity

TOUCHES = ["_views", "_cart", "_fav", "_age", "_item_rate"]


def pair_touches(rows: DataFrame, until: int) -> DataFrame:
    """What each user did with each item before ``until``, for pairs without a purchase yet."""
    before = rows.where(F.col("timestamp") < until)
    items = before.groupBy("item_id").agg((_count(BUY) / F.count(F.lit(1))).alias("_item_rate"))
    pairs = before.groupBy("user_id", "item_id").agg(
        F.log1p(_count(VIEW)).alias("_views"), F.least(_count(CART), F.lit(1)).alias("_cart"),
        F.least(_count(FAV), F.lit(1)).alias("_fav"), _count(BUY).alias("_buys"),
        F.log1p((F.lit(until) - F.max("timestamp")) / HOUR_S).alias("_age"))
    return pairs.where(F.col("_buys") == 0).join(items, "item_id").select("user_id", "item_id", *TOUCHES)


def buy_propensity(rows: DataFrame, until: int, horizon_s: int = DAY_S) -> DataFrame:
    """Open pairs at ``until`` with the chance of a purchase within ``horizon_s``.

    Learned from the pairs that were open one horizon earlier and what became of them.
    """
    cut = until - horizon_s
    bought = rows.where((F.col("behavior") == BUY) & (F.col("timestamp") >= cut) & (F.col("timestamp") < until)).select(
        "user_id", "item_id", F.lit(1.0).alias("label")).distinct()
    past = pair_touches(rows, cut).join(bought, ["user_id", "item_id"], "left").fillna(0.0, ["label"])
    steps = [VectorAssembler(inputCols=TOUCHES, outputCol="features"), LogisticRegression(regParam=1e-4)]
    # The estimator goes over its rows several times, and each time would shuffle the table anew.
    past = past.select(*TOUCHES, "label").persist()
    try:
        model = Pipeline(stages=steps).fit(past)
    finally:
        past.unpersist()
    scored = model.transform(pair_touches(rows, until))
    # Without a purchase to learn from, the model knows one class only.
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return scored.select("user_id", "item_id", chance.alias("score"))


def buy_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that a user buys, within a day, an item they have viewed, carted or favoured."""
    rows = known_rows(spark, tables_dir)
    last = rows.agg(F.max("timestamp")).first()[0]
    if last is None:
        return rows.select("user_id", "item_id", F.lit(0.0).alias("score"))
    return buy_propensity(rows, last + 1)


# ------------------------------------------------------------------ forecast

HOT_VIEWS = 200
LAGS = ["_day", "_two_days", "_level"]


def forecast_views(rows: DataFrame, until_hour: int, hours: int = 24, hot_views: int = HOT_VIEWS) -> DataFrame:
    """Views of each hot item in the ``hours`` (24 at most) from ``until_hour`` (hours since 1970).

    A linear model over all hot items' hours, from the views one and two days
    before the hour and the item's mean over the 24 hours that ended a day before it.
    """
    hour = F.floor(F.col("timestamp") / HOUR_S).alias("hour")
    hourly = rows.where(F.col("timestamp") < until_hour * HOUR_S).groupBy("item_id", hour).agg(
        F.count(F.lit(1)).alias("views"))
    hot = hourly.groupBy("item_id").agg(F.sum("views").alias("all"), F.min("hour").alias("first")).where(
        F.col("all") >= hot_views)
    grid = hot.select("item_id", F.explode(F.sequence("first", F.lit(until_hour + hours - 1).cast("long"))).alias("hour"))
    by_item = Window.partitionBy("item_id").orderBy("hour")
    history = grid.join(hourly, ["item_id", "hour"], "left").fillna(0, ["views"]).select(
        "item_id", "hour", F.col("views").cast("double").alias("views"),
        F.lag("views", 24).over(by_item).alias("_day"), F.lag("views", 48).over(by_item).alias("_two_days"),
        F.avg("views").over(by_item.rowsBetween(-47, -24)).alias("_level")).where(F.col("_two_days").isNotNull())
    steps = [VectorAssembler(inputCols=LAGS, outputCol="features"), LinearRegression(labelCol="views", regParam=0.01)]
    past = history.where(F.col("hour") < until_hour)
    if past.isEmpty():
        return history.select("item_id", F.col("hour").alias("window_end"), "views").limit(0)
    coming = Pipeline(stages=steps).fit(past).transform(history.where(F.col("hour") >= until_hour))
    return coming.select("item_id", ((F.col("hour") + 1) * HOUR_S * 1000).alias("window_end"),
                         F.greatest("prediction", F.lit(0.0)).alias("views"))


def view_forecast_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views expected for each hot item in each of the 24 hours after the last one seen."""
    views = user_behavior(spark, tables_dir).where(in_valid_range("timestamp") & is_view())
    last = views.agg(F.max("timestamp")).first()[0]
    return forecast_views(views, (last or 0) // HOUR_S + 1)
