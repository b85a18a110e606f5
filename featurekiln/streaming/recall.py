"""Enrich fraud-scoring requests while their features arrive as a stream too.

Requests and feature rows are two streams of one query.  Spark's streaming state keeps each customer's feature rows
of the last ``keep``, counted back from the customer's newest row, so no batch reads stored history.  A batch of
requests gets the rows that the state holds for its customers, together with the feature rows of the same batch, and
an as-of join picks each request's row among them.

Only the rows that are remembered pass through Python, once a customer and batch; matching stays in the as-of join,
which splits a busy customer's time over many tasks.  A request is answered in its own batch, from the features that
have arrived by then.  One that is older than its customer's newest feature row by more than ``keep`` minus the time to
live may find its row forgotten and gets no stored statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from featurekiln.functions.scalar import micros_between, ntz, to_micros
from featurekiln.plans.definitions import REQUEST_FIELDS
from featurekiln.sources.sinks import overwrite_partitions
from featurekiln.sources.tables import require_columns
from featurekiln.streaming.enrichment import OUTPUT, STATS, enrich_batch
from featurekiln.streaming.source import read_stream, run_until_caught_up, stream_path

TIMES = ("event_timestamp", "created_timestamp")
KEEP = dt.timedelta(days=2)
EPOCH = "1970-01-01"
ASKED = (0, 0, "")  # stands for a request among a customer's feature rows


def _micros(time: str) -> Column:
    """Microseconds since the epoch; a missing time counts as the epoch, before all others."""
    return F.coalesce(micros_between(ntz(EPOCH), F.col(time)), F.lit(0)).alias(time)


def _time(micros: str) -> Column:
    seconds = F.col(micros).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return (ntz(EPOCH) + F.make_dt_interval(secs=seconds)).alias(micros)


def remembered_rows(features: DataFrame, asked: DataFrame, keep: dt.timedelta = KEEP) -> DataFrame:
    """Feature rows of earlier batches for the customers in the stream ``asked(customer_id)``.

    ``features`` is a stream with ``customer_id``, the two time columns and a string ``row`` that holds the rest.
    """
    span = to_micros(keep)

    def remember(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = {*zip(*state.get)} if state.exists else set()
        rows, wanted = set(known), False
        for frame in frames:
            new = {*zip(*(frame[c].tolist() for c in (*TIMES, "row")))}
            wanted |= ASKED in new
            rows |= new - {ASKED}
            if rows:
                oldest = max(rows)[0] - span
                rows = {r for r in rows if r[0] >= oldest}
        if rows != known:
            state.update(tuple(map(list, zip(*sorted(rows)))))
        if wanted and known:
            yield pd.DataFrame([(key[0], *r) for r in known], columns=["customer_id", *TIMES, "row"])

    asked = asked.select("customer_id", *(F.lit(v).alias(c) for v, c in zip(ASKED, (*TIMES, "row"))))
    both = features.select("customer_id", *map(_micros, TIMES), "row").unionByName(asked).where("customer_id IS NOT NULL")
    found = both.groupBy("customer_id").applyInPandasWithState(
        remember, "customer_id string, event_timestamp long, created_timestamp long, row string",
        "event array<long>, created array<long>, row array<string>", "append", GroupStateTimeout.NoTimeout)
    return found.select("customer_id", *map(_time, TIMES), "row")


def enrich_from_streams(requests: DataFrame, features: DataFrame, load_shoppers: Callable[[], DataFrame], output: str,
                        checkpoint: str, service: str = "fraud_detection", ttl: dt.timedelta = dt.timedelta(days=1),
                        keep: dt.timedelta = KEEP) -> None:
    """Write each request of the stream ``requests`` with the newest row of the stream ``features`` as of its time."""
    require_columns(requests, ["request_id", "customer_id", "requested_at", *REQUEST_FIELDS], "request stream")
    if keep < ttl:
        raise ValueError("features must be kept for at least their time to live")
    wanted = requests.where(F.col("service") == F.lit(service)) if "service" in requests.columns else requests
    features = features.select("customer_id", *TIMES, *STATS).where("event_timestamp IS NOT NULL")
    packed = features.select("customer_id", *TIMES, F.to_json(F.struct(*STATS)).alias("row"))
    stats = features.select(*STATS).schema
    earlier = remembered_rows(packed, wanted, keep).withColumn("row", F.from_json("row", stats))
    rows = (wanted.select(F.struct("request_id", "customer_id", "requested_at", *REQUEST_FIELDS).alias("request"))
            .unionByName(features.select(F.struct("*").alias("feature")), allowMissingColumns=True)
            .unionByName(earlier.select(F.struct("customer_id", *TIMES, "row.*").alias("feature")), allowMissingColumns=True))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            enriched = enrich_batch(batch.where("request IS NOT NULL").select("request.*"),
                                    batch.where("feature IS NOT NULL").select("feature.*"), load_shoppers(), ttl)
            overwrite_partitions(enriched.withColumn("batch_id", F.lit(batch_id).cast("long")), output, "batch_id")
        finally:
            batch.unpersist()

    run_until_caught_up(rows, handle, checkpoint)


def run_streamed_fraud_enrichment(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every fraud request with the statistics, segment and risk features as of its time, both sides read as streams."""
    from featurekiln.session import scratch_path
    from featurekiln.sources import read_table

    base = store or scratch_path(spark, "streamed_enrichment")
    enrich_from_streams(read_stream(spark, stream_path(root, "lookup_requests"), "lookup_requests"),
                        read_stream(spark, stream_path(root, "pushed_features"), "pushed_features"),
                        lambda: read_table(spark, root, "shoppers"), f"{base}/enriched", f"{base}/_checkpoint")
    schema = enrich_batch(*(read_table(spark, root, t) for t in ("lookup_requests", "pushed_features", "shoppers"))).schema
    return spark.read.schema(schema).parquet(f"{base}/enriched").select(*OUTPUT)
