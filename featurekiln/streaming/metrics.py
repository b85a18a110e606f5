"""Hourly request metrics from the serving log read as a stream.

Retried log lines are exact copies sharing a ``log_id``; a stateful
``dropDuplicates`` keeps one copy, and a stateful aggregation per (hour,
endpoint, status) emits updated groups every batch.  Updated groups replace
their previous values in the result table, so rows arriving late for an hour
already reported simply update that hour.  State lives in the streaming
checkpoint, which lets a stopped query resume where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.functions.scalar import hour_start
from featurekiln.sources.sinks import VersionedTable
from featurekiln.streaming.source import read_stream, run_until_caught_up, stream_path

KEYS = ("hour", "endpoint", "status")


def hourly_metrics(log: DataFrame, duplicate_horizon: str | None = None) -> DataFrame:
    """Requests, errors and the slowest duration per (hour, endpoint, status).

    Without ``duplicate_horizon`` every ``log_id`` ever seen is remembered, so
    copies arriving any time later still count once.  With a horizon such as
    ``"1 hour"``, copies are assumed to arrive within it of each other and the
    deduplication state is kept bounded with a watermark on the log time.
    """
    if duplicate_horizon is None:
        requests = log.dropDuplicates(["log_id"])
    else:
        requests = (log.withColumn("_event_time", F.col("logged_at").cast("timestamp"))
                    .withWatermark("_event_time", duplicate_horizon)
                    .dropDuplicatesWithinWatermark(["log_id"]).drop("_event_time"))
    return requests.groupBy(hour_start(F.col("logged_at")).alias("hour"),
                            "endpoint", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("error_type").alias("errors"),
        F.max("duration_seconds").alias("max_duration_seconds"))


def request_metrics_stream(log_stream: DataFrame, table: VersionedTable, checkpoint: str,
                           duplicate_horizon: str | None = None) -> None:
    def handle(updated: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id}"
        if table.has_tag(tag):
            return
        # The batch of a stateful query is used twice below; persist it once.
        fresh = updated.persist()
        try:
            current = table.read()
            merged = fresh if current is None else (
                current.join(fresh.select(*KEYS), list(KEYS), "left_anti").unionByName(fresh))
            table.commit(merged, tag=tag)
        finally:
            fresh.unpersist()

    metrics = hourly_metrics(log_stream, duplicate_horizon)
    query = (metrics.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_request_metrics_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    from featurekiln.session import scratch_path

    base = store or scratch_path(spark, "request_metrics")
    table = VersionedTable(spark, f"{base}/metrics")
    request_metrics_stream(read_stream(spark, stream_path(root, "request_log"), "request_log"), table,
                           f"{base}/_checkpoint")
    return table.read()


__all__ = ["hourly_metrics", "request_metrics_stream", "run_request_metrics_stream", "run_until_caught_up"]
