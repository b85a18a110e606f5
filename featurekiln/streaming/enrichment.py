"""Enrich each arriving fraud-scoring request with stored and risk features.

Requests are read as a stream with a declared schema, and the request
columns are checked before the query starts.  Every micro-batch re-reads the
stored feature history, so features refreshed while the query runs are used
without a restart, then matches each request as of its own request time
(1-day limit), adds the segment and the four risk features, and writes the
result under its ``batch_id`` partition (a replay overwrites it).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.operators.asof import asof_join
from featurekiln.plans.definitions import REQUEST_FIELDS
from featurekiln.plans.on_demand import risk_columns
from featurekiln.sources.sinks import overwrite_partitions
from featurekiln.sources.tables import require_columns
from featurekiln.streaming.source import no_files, read_stream, run_until_caught_up, stream_path

STATS = ("total_transactions_30d", "avg_transaction_amount_30d", "std_transaction_amount_30d",
         "max_transaction_amount_30d")
OUTPUT = ("request_id", "customer_id", *REQUEST_FIELDS, *STATS, "customer_segment",
          "transaction_amount_zscore", "is_high_value_transaction", "amount_to_avg_ratio",
          "is_above_spend_pattern")


def history_slice(requests: DataFrame, history: DataFrame, ttl: dt.timedelta,
                  time_col: str = "requested_at") -> DataFrame:
    """Only the feature rows a batch of requests can match: from its earliest time minus ``ttl`` to its latest.

    The bounds come from one small aggregate over the batch and become literal
    filters that reach the Parquet scan, so a micro-batch reads a time slice of
    the history instead of all of it.
    """
    lo, hi = requests.agg(F.min(time_col), F.max(time_col)).first()
    if lo is None:
        return history.limit(0)
    lower = (lo - ttl).isoformat(sep=" ")
    return history.where((F.col("event_timestamp") >= F.lit(lower).cast("timestamp_ntz"))
                         & (F.col("event_timestamp") <= F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")))


def enrich_batch(requests: DataFrame, history: DataFrame, shoppers: DataFrame,
                 ttl: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    matched = asof_join(requests.select("request_id", "customer_id", "requested_at", *REQUEST_FIELDS),
                        history, ["customer_id"], spine_time="requested_at", columns=list(STATS), ttl=ttl,
                        feature_time_as=None)
    seg = shoppers.select("customer_id", F.col("segment").alias("customer_segment"))
    out = matched.join(seg, "customer_id", "left")
    return out.select("request_id", "customer_id", *REQUEST_FIELDS, *STATS, "customer_segment",
                      *risk_columns(F.col("transaction_amount"), F.col("avg_transaction_amount_30d"),
                                    F.col("std_transaction_amount_30d"), F.col("max_transaction_amount_30d")))


def live_fraud_enrichment(requests: DataFrame, load_history: Callable[[], DataFrame],
                          load_shoppers: Callable[[], DataFrame], output: str, checkpoint: str,
                          service: str = "fraud_detection", ttl: dt.timedelta = dt.timedelta(days=1)) -> None:
    require_columns(requests, ["request_id", "customer_id", "requested_at", *REQUEST_FIELDS], "request stream")
    wanted = requests.where(F.col("service") == F.lit(service)) if "service" in requests.columns else requests

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            enriched = enrich_batch(batch, history_slice(batch, load_history(), ttl), load_shoppers(), ttl)
            overwrite_partitions(enriched.withColumn("batch_id", F.lit(batch_id).cast("long")), output,
                                 "batch_id")
        finally:
            batch.unpersist()

    run_until_caught_up(wanted, handle, checkpoint)


def run_live_fraud_enrichment(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    from featurekiln.session import scratch_path
    from featurekiln.sources import read_table

    base = store or scratch_path(spark, "live_enrichment")
    live_fraud_enrichment(read_stream(spark, stream_path(root, "lookup_requests"), "lookup_requests"),
                          lambda: read_table(spark, root, "pushed_features"),
                          lambda: read_table(spark, root, "shoppers"),
                          f"{base}/enriched", f"{base}/_checkpoint")
    try:
        return spark.read.parquet(f"{base}/enriched").select(*OUTPUT)
    except AnalysisException as error:
        if not no_files(error):
            raise
        # No batch has written a row: no request matched the service.
        return spark.createDataFrame([], enrich_batch(
            read_table(spark, root, "lookup_requests").limit(0), read_table(spark, root, "pushed_features"),
            read_table(spark, root, "shoppers")).schema)
