"""Churn model: a random forest over both customer views, and every customer's chance of leaving.

Each labelled observation is used with the features that its customer had then.  Scoring asks the same retrieval
for all customers at the cutoff, so both see features in the same way and nothing from after the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.functions.scalar import nan_to_null, ntz
from featurekiln.plans.definitions import CUSTOMER_PROFILE_VIEW, CUSTOMER_TRANSACTION_VIEW
from featurekiln.plans.retrieval import churn_training_set, profile_snapshots

DEFAULT_CUTOFF = "2026-03-16 00:00:00"
FIRST_SNAPSHOT = "2026-01-05 00:00:00"
NAMES = ("customer_segment", "preferred_category")
NUMBERS = tuple(f for f in (*CUSTOMER_TRANSACTION_VIEW.features, *CUSTOMER_PROFILE_VIEW.features) if f not in NAMES)
TREES, MAX_DEPTH, MIN_ROWS_PER_LEAF, SEED = 100, 6, 20, 42


def _inputs(rows: DataFrame) -> DataFrame:
    """Missing numbers become -1, which no feature takes; names, which may be empty or missing, get a prefix."""
    return rows.withColumns(
        {c: F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(-1.0)) for c in NUMBERS}
        | {c: F.coalesce(F.concat(F.lit("is "), F.col(c)), F.lit("missing")) for c in NAMES})


def train(observations: DataFrame, path: str, seed: int = SEED) -> PipelineModel:
    """Fit on rows with a ``churned`` label, save under ``path`` and return the model as saved."""
    steps = [StringIndexer(inputCols=list(NAMES), outputCols=[f"{c}_code" for c in NAMES], handleInvalid="keep",
                           stringOrderType="alphabetAsc"),
             OneHotEncoder(inputCols=[f"{c}_code" for c in NAMES], outputCols=[f"{c}_flags" for c in NAMES]),
             VectorAssembler(inputCols=[*NUMBERS, *[f"{c}_flags" for c in NAMES]], outputCol="inputs"),
             RandomForestClassifier(featuresCol="inputs", labelCol="churned", numTrees=TREES, maxDepth=MAX_DEPTH,
                                    minInstancesPerNode=MIN_ROWS_PER_LEAF, seed=seed)]
    # Dealt and ordered by key, so the forest's samples don't depend on earlier steps.
    rows = (_inputs(observations.where("churned IS NOT NULL")).repartition("spine_id").sortWithinPartitions("spine_id"))
    Pipeline(stages=steps).fit(rows).write().overwrite().save(path)
    return PipelineModel.load(path)


def churn_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``customer_id`` and the probability that each row's customer leaves."""
    scored = model.transform(_inputs(rows))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def run_churn_scores(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF, store: str | None = None) -> DataFrame:
    """Train on observations before ``cutoff``, save the model, and score every customer as of ``cutoff``."""
    from featurekiln.session import scratch_path
    from featurekiln.sources import read_table, write_table

    base = store or scratch_path(spark, "churn_model")
    shoppers, history = read_table(spark, root, "shoppers"), read_table(spark, root, "pushed_features")
    snapshots = write_table(profile_snapshots(read_table(spark, root, "transactions"), shoppers, FIRST_SNAPSHOT, cutoff,
                                              dt.timedelta(days=7)), f"{base}/profile_snapshots")
    before = read_table(spark, root, "churn_spine").where(F.col("event_timestamp") < ntz(cutoff))
    model = train(churn_training_set(before, history, snapshots), f"{base}/model")
    everyone = shoppers.select(F.monotonically_increasing_id().alias("spine_id"), "customer_id",
                               ntz(cutoff).alias("event_timestamp"), F.lit(None).cast("long").alias("churned"))
    # Ids are drawn once: both views are looked up by them.
    everyone = write_table(everyone, f"{base}/customers")
    return churn_probability(model, churn_training_set(everyone, history, snapshots))
