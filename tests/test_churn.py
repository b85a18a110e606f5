"""Churn scores: whole, usable and blind to what comes after the cutoff."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from featurekiln.functions.scalar import ntz
from featurekiln.plans import churn
from featurekiln.sources import read_table


def test_scores_tell_later_churn(spark, data_root):
    root = f"{data_root}/sf0.1"
    scores = churn.run_churn_scores(spark, root).cache()
    assert scores.count() == scores.select("customer_id").distinct().count() == read_table(spark, root, "shoppers").count()
    assert scores.where("churn_probability BETWEEN 0 AND 1").count() == scores.count()
    later = read_table(spark, root, "churn_spine").where(
        (F.col("event_timestamp") >= ntz(churn.DEFAULT_CUTOFF)) & F.col("churned").isNotNull())
    judged = later.join(scores, "customer_id").withColumn("label", F.col("churned").cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(judged) >= 0.58


def test_later_rows_dont_count(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    for name in ("shoppers", "transactions", "pushed_features", "churn_spine"):
        rows = read_table(spark, root, name)
        early = rows if name == "shoppers" else rows.where(F.col("event_timestamp") <= ntz(churn.DEFAULT_CUTOFF))
        early.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    all_rows, early_rows = ({r.customer_id: r.churn_probability for r in churn.run_churn_scores(spark, r).collect()}
                            for r in (root, str(tmp_path)))
    assert all_rows == early_rows
