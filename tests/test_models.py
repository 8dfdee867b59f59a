"""Learned models against simple baselines, on a last day that they did not see."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tidemark.functions.behavior import is_view
from tidemark.functions.time import DAY_S, HOUR_S, window_end_ms
from tidemark.plans import models
from tidemark.plans.clickstream import known_rows

END = 1_773_100_800


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return known_rows(spark, sf001).where(F.col("timestamp") < END).persist()


def test_segments_explain_the_mix(spark, rows):
    users = models.user_segments(rows).withColumn("share", F.col("views") / (
        F.col("views") + F.col("carts") + F.col("favs") + F.col("buys"))).persist()
    assert users.count() == rows.select("user_id").distinct().count()
    within = users.groupBy("segment").agg((F.var_pop("share") * F.count("*")).alias("s")).agg(F.sum("s")).first()[0]
    whole = users.agg(F.var_pop("share") * F.count("*")).first()[0]
    assert within < whole / 2


def test_propensity_ranks_coming_purchases(spark, rows):
    scored = models.buy_propensity(rows, END - DAY_S)
    bought = rows.where((F.col("behavior") == "buy") & (F.col("timestamp") >= END - DAY_S)).select(
        "user_id", "item_id", F.lit(1.0).alias("label")).distinct()
    judged = scored.join(bought, ["user_id", "item_id"], "left").fillna(0.0, ["label"])
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(judged) > 0.7


def test_propensity_reads_its_training_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(rows):
        for batch in rows:
            read.add(len(batch))
            yield batch

    made = spark.range(600).select(
        (F.col("id") % 40).alias("user_id"), (F.col("id") % 7).alias("item_id"),
        F.when(F.col("id") % 9 == 0, "buy").otherwise("pv").alias("behavior"), (F.col("id") * 600).alias("timestamp"))
    models.buy_propensity(made.mapInPandas(count, made.schema), 600 * 600)
    # Once for the pairs, once for the items and once for the purchases.
    assert 0 < read.value <= 3 * 600


def test_forecast_beats_the_day_before(spark, rows):
    views = rows.where(is_view())
    seen = views.groupBy("item_id", window_end_ms("timestamp", HOUR_S).alias("window_end")).agg(
        F.count("*").alias("seen"))
    before = seen.select("item_id", (F.col("window_end") + DAY_S * 1000).alias("window_end"), F.col("seen").alias("before"))
    keys = ["item_id", "window_end"]
    both = models.forecast_views(views, (END - DAY_S) // HOUR_S).join(seen, keys, "left").join(before, keys, "left").fillna(0)
    error = both.agg(F.avg((F.col("views") - F.col("seen")) ** 2), F.avg((F.col("before") - F.col("seen")) ** 2)).first()
    assert error[0] < error[1]


def test_no_rows_give_no_results(spark, rows):
    none = rows.limit(0)
    assert models.forecast_views(none, 10).count() == 0
