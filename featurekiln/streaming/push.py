"""Push finished feature rows from a stream into the online (and offline) store.

The online store keeps one latest-value table per feature view; a push targets
one view and leaves the others untouched.  Each micro-batch merges its rows
into the view's table (newest event time, then creation time, wins; an older
late row never replaces a newer one), which rewrites only the buckets of its keys,
and commits a new version tagged with the batch id.  The offline history receives each batch under its own
``batch_id`` partition, which a replay overwrites instead of duplicating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.sources.sinks import VersionedTable, overwrite_partitions
from featurekiln.streaming.source import read_stream, run_until_caught_up, stream_path

VIEW = "customer_transaction_features"


def online_table(spark: SparkSession, online_root: str, view: str = VIEW) -> VersionedTable:
    return VersionedTable(spark, f"{online_root.rstrip('/')}/{view}")


def apply_to_online(batch: DataFrame, batch_id: int, table: VersionedTable, keys=("customer_id",)) -> None:
    """Merge one batch into a latest-value table exactly once."""
    tag = f"batch={batch_id}"
    head, done = table.state(tag)
    if done:
        return
    table.merge(batch, keys, tag=tag, head=head)


def append_to_history(batch: DataFrame, batch_id: int, history_path: str) -> None:
    """Write one batch into its (event date, batch id) partitions; a replay replaces them."""
    out = (batch.withColumn("event_date", F.to_date("event_timestamp"))
           .withColumn("batch_id", F.lit(batch_id).cast("long")))
    overwrite_partitions(out, history_path, "event_date", "batch_id")


def push_online(stream: DataFrame, online_root: str, checkpoint: str, view: str = VIEW) -> None:
    """Apply a stream of feature rows to one view of the online store."""
    spark = stream.sparkSession
    table = online_table(spark, online_root, view)
    run_until_caught_up(stream, lambda df, bid: apply_to_online(df, bid, table), checkpoint)


def push_online_offline(stream: DataFrame, online_root: str, history_path: str, checkpoint: str,
                        view: str = VIEW) -> None:
    """Apply each batch to the online view and append it exactly once to the history."""
    spark = stream.sparkSession
    table = online_table(spark, online_root, view)

    def handle(df: DataFrame, bid: int) -> None:
        df = df.persist()
        try:
            append_to_history(df, bid, history_path)
            apply_to_online(df, bid, table)
        finally:
            df.unpersist()

    run_until_caught_up(stream, handle, checkpoint)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.parquet(history_path).drop("event_date", "batch_id")


def run_push_online(spark, root: str, store: str | None = None) -> DataFrame:
    """Push every pushed feature row to the online store; return the view's latest values."""
    from featurekiln.session import scratch_path

    base = store or scratch_path(spark, "push_online")
    push_online(read_stream(spark, stream_path(root, "pushed_features"), "pushed_features"),
                f"{base}/online", f"{base}/_checkpoint")
    return online_table(spark, f"{base}/online").read()


def run_push_online_offline(spark, root: str, store: str | None = None) -> DataFrame:
    """Push to the online store and the history; return the history."""
    from featurekiln.session import scratch_path

    base = store or scratch_path(spark, "push_online_offline")
    push_online_offline(read_stream(spark, stream_path(root, "pushed_features"), "pushed_features"),
                        f"{base}/online", f"{base}/history", f"{base}/_checkpoint")
    return read_history(spark, f"{base}/history")
