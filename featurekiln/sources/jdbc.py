"""Relational offline store: read a table in parallel key or time ranges.

``spark.read.jdbc`` with a partition column splits the scan into
``num_partitions`` range queries that run concurrently on executors (rows
with a null partition value land in the first range).  Bounds default to the
column's minimum and maximum, fetched with one aggregate query pushed to the
database.  Column types are cast to the declared schema, so the result is
interchangeable with the file-based reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.sources.tables import SCHEMAS


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """(min, max) of ``column``, computed by the database."""
    query = f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}'
    row = (spark.read.format("jdbc").option("url", url).option("query", query)
           .options(**properties).load().first())
    return row[0], row[1]


def read_ranges(spark: SparkSession, url: str, table: str, name: str, partition_column: str,
                num_partitions: int, properties: dict | None = None, lower=None, upper=None) -> DataFrame:
    """Read table ``table`` as the declared table ``name`` in ``num_partitions`` ranges."""
    props = dict(properties or {})
    if lower is None or upper is None:
        lo, hi = column_bounds(spark, url, table, partition_column, props)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None or upper is None:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    else:
        if isinstance(lower, dt.datetime):
            lower, upper = lower.isoformat(sep=" "), upper.isoformat(sep=" ")
        reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
                  .option("partitionColumn", f'"{partition_column}"').option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", num_partitions)
                  .options(**props))
    # Database timestamps arrive as session-zone instants; the cast back to naive
    # values assumes the JVM and session time zones agree (both UTC by default).
    raw = reader.load()
    schema: T.StructType = SCHEMAS[name]
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     mode: str = "overwrite") -> None:
    """Write ``df`` into a database table (NaN is stored as NULL: SQL doubles have no NaN)."""
    out = df.select(*[F.when(F.isnan(F.col(f.name)), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
                      if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
                      for f in df.schema.fields])
    out.write.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})) \
        .mode(mode).save()
