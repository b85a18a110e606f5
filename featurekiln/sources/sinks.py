"""Table sinks: date-partitioned snapshots and versioned latest-value tables.

Plain Parquet has no MERGE and a job must never overwrite the files it is
reading.  A :class:`VersionedTable` therefore writes every new state into a new
version directory and only then appends one row to a small commit log; readers
use the newest committed version.  A failed write leaves the previous version
readable, and a replayed batch finds its own commit and does nothing.  A merge
rewrites only the hash buckets of the keys it touches; the new version names, for
each bucket, the version that wrote it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.operators.latest import upsert_latest
from featurekiln.sources.tables import no_files


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and return a reader over the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it contains."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_snapshot(df: DataFrame, path: str, time_col: str = "event_timestamp",
                   partition_col: str = "snapshot_date", dates: list | None = None) -> DataFrame:
    """Write feature rows partitioned by the date of ``time_col``.

    Dynamic partition overwrite replaces only the dates present in ``df``; other
    snapshot dates of the history stay untouched.  Callers that know which
    dates they write pass ``dates`` so the rows are computed once, and a date
    that turns out to have no rows is replaced by an empty snapshot; otherwise
    the rows are persisted while their dates are collected.  Returns the
    written rows.
    """
    spark = df.sparkSession
    out = df.withColumn(partition_col, F.to_date(F.col(time_col)))
    cached, counted = None, None
    if dates is not None:
        dates = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)[:10]) for d in dates]
        counted = Observation()
        out = out.observe(counted, F.count(F.lit(1)).alias("rows"),
                          *[F.count_if(F.col(partition_col) == F.lit(d)).alias(str(d)) for d in dict.fromkeys(dates)])
    else:
        cached = out.persist(StorageLevel.MEMORY_AND_DISK)
        dates = [r[0] for r in cached.select(partition_col).distinct().collect()]
        out = cached
    try:
        overwrite_partitions(out, path, partition_col)
    finally:
        if cached is not None:
            cached.unpersist()
    if counted is not None:
        rows = counted.get
        for date in dates:
            if not rows.get(str(date)):
                spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(f"{path}/{partition_col}={date}")
    if not dates:
        return spark.createDataFrame([], df.schema)
    return spark.read.parquet(path).filter(F.col(partition_col).isin(dates)).drop(partition_col)


_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("tag", T.StringType(), True),
    T.StructField("mark", T.TimestampNTZType(), True),
    T.StructField("committed_at", T.TimestampNTZType(), True),
    # For a version in buckets: the version that wrote each bucket (-1 for an empty one), and the rows' schema.
    T.StructField("buckets", T.ArrayType(T.LongType()), True),
    T.StructField("row_schema", T.StringType(), True),
])
_BUCKET = "_bucket"
BUCKETS = 64


class VersionedTable:
    """A table stored as immutable versions plus an append-only commit log.

    ``tag`` identifies the unit of work that produced a version (a stream batch
    id, a run end), so a retried unit can detect that it already committed.
    ``mark`` carries a time watermark such as the end of a materialization run
    or an incremental checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self._made: set[tuple[int, int]] = set()

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v{version:012d}"

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if not no_files(error):
                raise
            return None

    def head(self) -> dict | None:
        """The newest commit as a dict, or None for an empty table."""
        log = self.commits()
        if log is None:
            return None
        rows = log.orderBy(F.col("version").desc()).limit(1).collect()
        return rows[0].asDict() if rows else None

    def state(self, tag: str | None = None) -> tuple[dict | None, bool]:
        """The newest commit and whether ``tag`` was committed, from one read of the log."""
        log = self.commits()
        if log is None:
            return None, False
        columns = _LOG_SCHEMA.fieldNames()
        rows = (log.select(*columns, (F.col("tag") == F.lit(tag)).alias("_hit"))
                .groupBy().agg(F.max(F.struct(*columns)).alias("head"), F.coalesce(F.bool_or("_hit"), F.lit(False)).alias("hit"))
                .collect())
        head = rows[0]["head"]
        return (head.asDict() if head is not None else None), bool(rows[0]["hit"])

    def has_tag(self, tag: str) -> bool:
        log = self.commits()
        return log is not None and log.filter(F.col("tag") == tag).limit(1).count() > 0

    def read(self, version: int | None = None) -> DataFrame | None:
        log = self.commits()
        if log is None:
            return None
        head = self.head() if version is None else log.where(F.col("version") == version).first()
        return self._rows(head)

    def _rows(self, head: dict | None, buckets: Sequence[int] | None = None) -> DataFrame | None:
        """The rows of a commit, or only those of some of its buckets."""
        if head is None:
            return None
        if head["buckets"] is None:
            return self.spark.read.parquet(self._version_path(head["version"]))
        schema = T.StructType.fromDDL(head["row_schema"])
        paths = [f"{self._version_path(v)}/{_BUCKET}={b}" for b, v in enumerate(head["buckets"])
                 if v >= 0 and (buckets is None or b in buckets)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, df: DataFrame, tag: str | None = None,
               mark: dt.datetime | None = None, head: dict | None = None) -> int:
        """Write ``df`` as the next version, then record the commit.

        ``head`` may pass the newest commit when the caller already read it.
        """
        head = self.head() if head is None else head
        version = 0 if head is None else head["version"] + 1
        df.write.mode("overwrite").parquet(self._version_path(version))
        self._record(version, tag, mark)
        return version

    def _record(self, version: int, tag: str | None, mark: dt.datetime | None, buckets: list[int] | None = None,
                row_schema: str | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(version, tag, mark, now, buckets, row_schema)], _LOG_SCHEMA).coalesce(1).write.mode(
            "append").parquet(self.log_path)

    def merge(self, batch: DataFrame, keys: Sequence[str], tag: str | None = None, mark: dt.datetime | None = None,
              head: dict | None = None, combine: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None,
              buckets: int = BUCKETS) -> int:
        """Merge ``batch`` into the table as its next version, rewriting only the buckets that its keys fall in.

        ``combine`` makes the new rows of these buckets from their present rows (None for a new table) and the
        batch; by default the newest row of each key stays.  ``buckets`` counts for a table that has none yet.
        """
        head = self.head() if head is None else head
        held = list(head["buckets"]) if head is not None and head["buckets"] is not None else None
        number = len(held) if held else buckets
        bucket = F.pmod(F.xxhash64(*keys), F.lit(number)).cast("int")
        if head is None or held:
            known = batch.dropna(subset=list(keys))
            touched = {r[0] for r in known.select(bucket).distinct().collect()}
        else:  # the last version is whole, so all of it moves to buckets
            touched = set(range(number))
        rows = (combine or (lambda current, new: upsert_latest(current, new, keys)))(self._rows(head, touched), batch)
        version = 0 if head is None else head["version"] + 1
        path = self._version_path(version)
        rows.withColumn(_BUCKET, bucket).repartition(_BUCKET).write.mode("overwrite").partitionBy(_BUCKET).parquet(path)
        written = {r[0] for r in self.spark.read.schema(f"{_BUCKET} int").parquet(path).distinct().collect()}
        now = [version if b in written else -1 if b in touched else v for b, v in enumerate(held or [-1] * number)]
        self._record(version, tag, mark, now, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema))
        self._made |= {(version, b) for b in written}
        self._clean(set(enumerate(now)) | set(enumerate(held or [])))
        return version

    def _clean(self, used: set[tuple[int, int]]) -> None:
        """Remove the buckets that this object wrote and that neither the newest version nor the one before uses."""
        for version, bucket in {(v, b) for v, b in self._made if (b, v) not in used}:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self._version_path(version)}/{_BUCKET}={bucket}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._made.discard((version, bucket))
