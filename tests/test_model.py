"""Classification report arithmetic on made-up predictions."""

from __future__ import annotations

import pytest

from featurekiln.plans.model import classification_report


def test_report_matches_hand_counts(spark):
    # made-up labels and predictions: 6 negatives (1 false alarm), 4 positives (1 missed)
    rows = [(0, 0)] * 5 + [(0, 1)] + [(1, 1)] * 3 + [(1, 0)]
    out = {r.label: r for r in classification_report(
        spark.createDataFrame(rows, "is_fraud long, prediction long")).collect()}
    assert out["0"].precision == pytest.approx(5 / 6) and out["0"].recall == pytest.approx(5 / 6)
    assert out["1"].precision == pytest.approx(3 / 4) and out["1"].support == 4
    assert out["accuracy"].f1_score == pytest.approx(0.8) and out["accuracy"].support == 10
    assert out["macro avg"].recall == pytest.approx((5 / 6 + 3 / 4) / 2)
    assert out["weighted avg"].precision == pytest.approx((5 / 6 * 6 + 3 / 4 * 4) / 10)


def test_no_predicted_positives_gives_zero(spark):
    out = {r.label: r for r in classification_report(
        spark.createDataFrame([(0, 0), (1, 0)], "is_fraud long, prediction long")).collect()}
    assert out["1"].precision == 0.0 and out["1"].f1_score == 0.0


def test_model_learns_the_account_age_signal(spark, sf, tmp_path):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    from featurekiln.functions.scalar import whole_days
    from featurekiln.plans import model as M
    from featurekiln.plans.customer import run_customer_features
    from featurekiln.sources import read_table

    # A written snapshot leaves the session with an object that can't be sent to tasks; scoring must not need it.
    run_customer_features(spark, sf, store=str(tmp_path / "features"))
    saved = M.fit_fraud_model(spark, sf, str(tmp_path / "model"))
    scored = M.held_out(saved).withColumn("label", F.col("is_fraud").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability_1", labelCol="label").evaluate(scored)
    assert auc >= 0.65

    ranked = {r.feature: r for r in M.importances(saved.model).collect()}
    assert abs(sum(r.importance for r in ranked.values()) - 1.0) < 1e-9
    assert ranked["account_age_days"].rank <= 3

    reqs = (read_table(spark, sf, "lookup_requests")
            .where((F.col("service") == "fraud_detection") & F.col("customer_id").isNotNull())
            .select("request_id", "customer_id", "requested_at"))
    inputs = M.point_in_time_inputs(reqs, read_table(spark, sf, "pushed_features"), read_table(spark, sf, "shoppers"),
                                    read_table(spark, sf, "transactions"), time_col="requested_at")
    probs = M.score(saved.model, M.assemble(inputs, saved.codes)).join(
        read_table(spark, sf, "shoppers").select("customer_id", "signup_date"), "customer_id", "left")
    recent = whole_days(F.col("signup_date"), F.col("requested_at")) <= 90
    means = {r.recent: r.p for r in probs.groupBy(F.coalesce(recent, F.lit(False)).alias("recent"))
             .agg(F.avg("probability_1").alias("p")).collect()}
    assert means[True] > means[False]
