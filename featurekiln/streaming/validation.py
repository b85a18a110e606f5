"""Validate the raw transaction stream with the raw suite, accumulating counts.

Row rules are additive: each batch writes its per-rule checked and unexpected
counts under its own ``batch_id`` partition.  Uniqueness needs every id seen
so far, so each batch also writes its per-id counts; the report sums the
partial counts and counts ids seen more than once across all batches.
Replayed batches overwrite their own partitions, so the report does not depend
on batching or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.operators.validation import run_suite
from featurekiln.plans.quality import ALLOWED_CATEGORIES, raw_transaction_rules
from featurekiln.sources.sinks import overwrite_partitions
from featurekiln.streaming.source import read_stream, run_until_caught_up, stream_path


def _overwrite_partition(df: DataFrame, path: str) -> None:
    overwrite_partitions(df, path, "batch_id")


def streaming_transaction_validation(stream: DataFrame, base: str, checkpoint: str,
                                     categories=ALLOWED_CATEGORIES) -> None:
    rules = [r for r in raw_transaction_rules(categories) if r.kind not in ("exists", "unique")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = run_suite(batch, rules).select("rule", "column_name", "position", "checked_rows",
                                                 "unexpected_rows")
        _overwrite_partition(partial.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{base}/partials")
        if "transaction_id" not in batch.columns:
            return
        ids = (batch.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
               .agg(F.count(F.lit(1)).alias("n")))
        _overwrite_partition(ids.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{base}/ids")

    run_until_caught_up(stream, handle, checkpoint)


def validation_report(spark: SparkSession, base: str, columns: list[str],
                      categories=ALLOWED_CATEGORIES) -> DataFrame:
    """The raw suite report from accumulated partial counts; rules on a missing column fail unchecked."""
    all_rules = raw_transaction_rules(categories)
    position = {(r.kind, r.column): i for i, r in enumerate(all_rules)}
    exists = [(r.kind, r.column, 0, 0 if r.column in columns else 1, position[(r.kind, r.column)])
              for r in all_rules if r.kind == "exists"]
    exists_df = spark.createDataFrame(exists, "rule string, column_name string, checked_rows long, "
                                              "unexpected_rows long, position int")
    partials = (spark.read.parquet(f"{base}/partials").groupBy("rule", "column_name", "position")
                .agg(F.sum("checked_rows").alias("checked_rows"), F.sum("unexpected_rows").alias("unexpected_rows")))
    if "transaction_id" in columns:
        ids = spark.read.parquet(f"{base}/ids").groupBy("transaction_id").agg(F.sum("n").alias("n"))
        repeats = ids.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("checked_rows"),
                          F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("unexpected_rows"))
    else:
        repeats = spark.range(1).select(F.lit(0).alias("checked_rows"), F.lit(None).cast("long").alias("unexpected_rows"))
    unique = repeats.select(F.lit("unique").alias("rule"), F.lit("transaction_id").alias("column_name"),
                "checked_rows", "unexpected_rows", F.lit(position[("unique", "transaction_id")]).alias("position"))
    report = exists_df.unionByName(partials.select(*exists_df.columns)).unionByName(unique)
    return report.orderBy("position").select(
        "rule", "column_name", F.col("checked_rows").cast("long").alias("checked_rows"),
        F.col("unexpected_rows").cast("long").alias("unexpected_rows"),
        F.when(F.col("checked_rows") > 0, F.lit(100.0) * F.col("unexpected_rows") / F.col("checked_rows"))
        .alias("unexpected_percent"),
        F.coalesce(F.col("unexpected_rows") == 0, F.lit(False)).alias("success"))


def run_streaming_transaction_validation(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    from featurekiln.session import scratch_path

    base = store or scratch_path(spark, "stream_validation")
    stream = read_stream(spark, stream_path(root, "transactions"), "transactions", partial=True)
    streaming_transaction_validation(stream, base, f"{base}/_checkpoint")
    return validation_report(spark, base, stream.columns)
