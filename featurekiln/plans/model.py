"""Fraud model: point-in-time feature matrix, stratified split, random forest.

Features are retrieved as of each labelled row's own time (no leakage), the
segment is coded in sorted order, missing numbers become 0, and an MLlib
random forest is trained on the training split.  The fitted pipeline is saved
with its feature list and segment encoding, which scoring reuses so serving
codes values exactly as training did.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekiln.functions.scalar import whole_days
from featurekiln.operators.ranking import stratified_split
from featurekiln.plans.retrieval import LOOKUP_COLUMNS, lifetime_totals, point_in_time_join, side_by_side

# Model inputs, in vector order.
MODEL_FEATURES: tuple[str, ...] = (
    "total_transactions_30d", "total_spend_30d", "avg_transaction_amount_30d",
    "max_transaction_amount_30d", "std_transaction_amount_30d", "unique_merchants_30d",
    "lifetime_value", "account_age_days", "segment_code",
)
STORED = MODEL_FEATURES[:6]
NO_SEGMENT = "unknown"
SEED = 42
TREES = 100
MAX_DEPTH = 5
MIN_ROWS_PER_LEAF = 10


def point_in_time_inputs(rows: DataFrame, history: DataFrame, shoppers: DataFrame,
                         transactions: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """Stored features (1-day limit), lifetime spend, account age and segment at each row's time.

    ``request_id`` must be unique in ``rows``.
    """
    spine = rows.withColumnRenamed(time_col, "event_timestamp")
    keys = spine.select(*LOOKUP_COLUMNS)
    found = [point_in_time_join(keys, history, features=STORED).select("request_id", *STORED),
             lifetime_totals(keys, transactions).select("request_id", "lifetime_value")]
    prof = shoppers.select("customer_id", "signup_date", F.col("segment").alias("segment_value"))
    out = side_by_side(spine, found).join(prof, "customer_id", "left")
    return (out.withColumn("account_age_days", whole_days(F.col("signup_date"), F.col("event_timestamp")))
            .withColumn("segment_value", F.coalesce("segment_value", F.lit(NO_SEGMENT)))
            .drop("signup_date").withColumnRenamed("event_timestamp", time_col))


def segments_of(rows: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The distinct segments of the customers in ``rows``."""
    known = shoppers.select("customer_id", F.col("segment").alias("segment_value"))
    return (rows.select("customer_id").distinct().join(known, "customer_id", "left")
            .select(F.coalesce("segment_value", F.lit(NO_SEGMENT)).alias("segment_value")).distinct())


def segment_codes(segments: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Codes 0, 1, ... for distinct segments, in ascending code-point order.

    Segments with a code in ``known`` keep it; the others get the next free codes.
    """
    first = 0
    if known is not None:
        segments = segments.join(known, "segment_value", "left_anti")
        first = (known.agg(F.max("segment_code")).first()[0] + 1) if not known.isEmpty() else 0
    # One task numbers them all: they are names of customer groups, a handful.
    place = F.row_number().over(Window.orderBy("segment_value")) - 1
    coded = segments.select("segment_value", (F.lit(first) + place).cast("long").alias("segment_code"))
    return coded if known is None else known.unionByName(coded)


def assemble(inputs: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach segment codes and the nine-value array; ``codes`` should hold every segment of ``inputs``."""
    coded = inputs.join(codes, "segment_value", "left")
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in MODEL_FEATURES]
    return coded.withColumn("features", F.array(*values))


def labelled_rows(spine: DataFrame) -> DataFrame:
    return spine.where(F.col("is_fraud").isNotNull())


def feature_matrix(spine: DataFrame, history: DataFrame, shoppers: DataFrame,
                   transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(request_id, is_fraud, features) for labelled rows, and the segment encoding used."""
    rows = labelled_rows(spine).select(*LOOKUP_COLUMNS, "is_fraud")
    codes = segment_codes(segments_of(rows, shoppers))
    return assemble(point_in_time_inputs(rows, history, shoppers, transactions), codes), codes


@dataclass
class FraudModel:
    """A saved forest, its segment codes and the folder that holds both."""

    model: RandomForestClassificationModel
    codes: DataFrame
    path: str


def train(matrix: DataFrame, seed: int = SEED) -> tuple[RandomForestClassificationModel, DataFrame, DataFrame]:
    """Split 80/20 per class and fit the forest on the training rows."""
    split = stratified_split(matrix.select("request_id", "is_fraud"), "is_fraud", "request_id", seed)
    data = matrix.join(split.select("request_id", "split"), "request_id").withColumn(
        "vec", array_to_vector("features")).withColumn("label", F.col("is_fraud").cast("double"))
    rf = RandomForestClassifier(featuresCol="vec", labelCol="label", numTrees=TREES, maxDepth=MAX_DEPTH,
                                seed=seed, featureSubsetStrategy="sqrt", minInstancesPerNode=MIN_ROWS_PER_LEAF)
    # Partitioned on the key and sorted, so the forest's per-partition bagging does not depend on how the
    # upstream plan happened to be partitioned.
    partitions = int(matrix.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (data.where(F.col("split") == "train")
            .repartition(partitions, "request_id").sortWithinPartitions("request_id"))
    model = rf.fit(rows)
    return model, data.where(F.col("split") == "test"), data.where(F.col("split") == "train")


def score(model: RandomForestClassificationModel, rows: DataFrame) -> DataFrame:
    out = model.transform(rows.withColumn("vec", array_to_vector("features")))
    p = vector_to_array(F.col("probability"))[1]
    return out.withColumn("probability_1", p).withColumn(
        "prediction_1", F.when(F.col("probability_1") >= 0.5, F.lit(1)).otherwise(F.lit(0)).cast("long"))


def save(model: RandomForestClassificationModel, codes: DataFrame, path: str) -> None:
    """Save the forest plus its feature list and segment encoding."""
    model.write().overwrite().save(f"{path}/forest")
    codes.write.mode("overwrite").parquet(f"{path}/segment_codes")
    spark = codes.sparkSession
    spark.createDataFrame([(i, c) for i, c in enumerate(MODEL_FEATURES)], "position int, feature string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/features")


def load(spark: SparkSession, path: str) -> FraudModel:
    stored = [r.feature for r in spark.read.parquet(f"{path}/features").orderBy("position").collect()]
    if tuple(stored) != MODEL_FEATURES:
        raise ValueError(f"saved model expects features {stored}")
    return FraudModel(RandomForestClassificationModel.load(f"{path}/forest"),
                      spark.read.parquet(f"{path}/segment_codes"), path)


def classification_report(predictions: DataFrame, label: str = "is_fraud",
                          prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages."""
    y, p = F.col(label), F.col(prediction)
    agg = predictions.agg(
        *[F.count_if((y == c) & (p == c)).alias(f"tp{c}") for c in (0, 1)],
        *[F.count_if(p == c).alias(f"pp{c}") for c in (0, 1)],
        *[F.count_if(y == c).alias(f"s{c}") for c in (0, 1)],
        F.count(F.lit(1)).alias("n"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))

    def f1(pr, rc):
        return F.coalesce(F.try_divide(F.lit(2.0) * pr * rc, pr + rc), F.lit(0.0))

    pr = {c: ratio(f"tp{c}", f"pp{c}") for c in (0, 1)}
    rc = {c: ratio(f"tp{c}", f"s{c}") for c in (0, 1)}
    f = {c: f1(pr[c], rc[c]) for c in (0, 1)}
    acc = F.coalesce(F.try_divide((F.col("tp0") + F.col("tp1")).cast("double"), F.col("n").cast("double")),
                     F.lit(0.0))
    n = F.col("n").cast("double")

    def weighted(m):
        return F.coalesce(F.try_divide(m[0] * F.col("s0") + m[1] * F.col("s1"), n), F.lit(0.0))

    def row(name, a, b, c, d):
        return F.struct(F.lit(name).alias("label"), a.alias("precision"), b.alias("recall"),
                        c.alias("f1_score"), d.cast("long").alias("support"))

    rows = F.array(
        row("0", pr[0], rc[0], f[0], F.col("s0")),
        row("1", pr[1], rc[1], f[1], F.col("s1")),
        row("accuracy", acc, acc, acc, F.col("n")),
        row("macro avg", (pr[0] + pr[1]) / 2, (rc[0] + rc[1]) / 2, (f[0] + f[1]) / 2, F.col("n")),
        row("weighted avg", weighted(pr), weighted(rc), weighted(f), F.col("n")),
    )
    return agg.select(F.inline(rows))


def importances(model: RandomForestClassificationModel) -> DataFrame:
    """One row per input feature with its importance and rank (ties by name)."""
    spark = SparkSession.getActiveSession()
    values = model.featureImportances.toArray().tolist()
    df = spark.createDataFrame([(f, float(v)) for f, v in zip(MODEL_FEATURES, values)],
                               "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


# ------------------------------------------------------------------ jobs
def _tables(spark, root):
    from featurekiln.sources import read_table

    return {t: read_table(spark, root, t) for t in
            ("fraud_spine", "pushed_features", "shoppers", "transactions", "lookup_requests")}


def fit_fraud_model(spark, root: str, store: str | None = None) -> FraudModel:
    """Train on the labelled spine, and save the model with its held-out rows.

    The model is read back from its folder: a freshly fitted forest holds on to the session that trained it,
    which can't be sent to the tasks that score.
    """
    from featurekiln.session import scratch_path

    t = _tables(spark, root)
    matrix, codes = feature_matrix(t["fraud_spine"], t["pushed_features"], t["shoppers"], t["transactions"])
    matrix = matrix.persist()
    try:
        model, test, _ = train(matrix)
        path = store or scratch_path(spark, "fraud_model")
        save(model, codes, path)
        test.drop("vec").write.mode("overwrite").parquet(f"{path}/test_rows")
    finally:
        matrix.unpersist()
    return load(spark, path)


def run_feature_matrix(spark, root: str) -> DataFrame:
    t = _tables(spark, root)
    matrix, _ = feature_matrix(t["fraud_spine"], t["pushed_features"], t["shoppers"], t["transactions"])
    return matrix.select("request_id", "is_fraud", "features")


def saved_model(spark, root: str, path: str | None = None) -> FraudModel:
    """The model saved at ``path``; without a path, one trained now."""
    return load(spark, path) if path else fit_fraud_model(spark, root)


def held_out(saved: FraudModel) -> DataFrame:
    """The scored rows that were held out when the model was trained."""
    return score(saved.model, saved.codes.sparkSession.read.parquet(f"{saved.path}/test_rows"))


def run_fraud_model_training(spark, root: str, store: str | None = None) -> DataFrame:
    """Train and save the model; returns its scores of the held-out rows."""
    return held_out(fit_fraud_model(spark, root, store)).select(
        "request_id", "is_fraud", F.col("prediction_1").alias("prediction"),
        F.col("probability_1").alias("probability"))


def run_fraud_model_evaluation(spark, root: str, path: str | None = None) -> DataFrame:
    """Report on the rows held out when the model was trained."""
    return classification_report(held_out(saved_model(spark, root, path))
                                 .withColumn("prediction", F.col("prediction_1")))


def run_feature_importance(spark, root: str, path: str | None = None) -> DataFrame:
    return importances(saved_model(spark, root, path).model)


def run_fraud_model_scoring(spark, root: str, path: str | None = None) -> DataFrame:
    """Score fraud lookup requests with the saved model and its segment encoding."""
    saved = saved_model(spark, root, path)
    t = _tables(spark, root)
    reqs = (t["lookup_requests"].where((F.col("service") == "fraud_detection") & F.col("customer_id").isNotNull())
            .select("request_id", "customer_id", "requested_at"))
    inputs = point_in_time_inputs(reqs, t["pushed_features"], t["shoppers"], t["transactions"],
                                  time_col="requested_at")
    codes = segment_codes(segments_of(reqs, t["shoppers"]), saved.codes)
    return score(saved.model, assemble(inputs, codes)).select(
        "request_id", F.col("probability_1").alias("probability"), F.col("prediction_1").alias("prediction"))
