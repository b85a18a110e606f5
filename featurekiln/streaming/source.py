"""Streaming sources and a runner that drives a stream to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from featurekiln.sources.tables import SCHEMAS, no_files, stored_schema


def stream_path(root: str, name: str) -> str:
    """A glob that matches a table stored as one Parquet file or as a folder of files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None,
                partial: bool = False) -> DataFrame:
    """Stream the files at ``path`` with the declared schema of table ``name``.

    The columns of the files already there are checked before the stream
    starts, as :func:`~featurekiln.sources.tables.stored_schema` describes.
    """
    try:
        schema = stored_schema(spark, path, name, partial)
    except AnalysisException as error:
        if not no_files(error):
            raise
        schema = SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler``, then stop.

    The checkpoint records the files of every planned batch, so a restarted
    query replays an unfinished batch with the same input and then continues.
    """
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
