"""Parquet file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.sources import fs


FILES_PER_BATCH = 1000
"""Most files that one micro-batch reads; the others follow in the next. Each batch has costs of its own,
whatever it reads, so the files of a delivery come together."""


def parquet_stream(spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The Parquet files at ``source`` (a folder, or one file) as a stream.

    The schema is read once from the files present; a single file is
    watched through its folder with a file-name filter, since Spark's file
    source lists folders.
    """
    schema = spark.read.parquet(source).schema
    reader = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if fs.is_file(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)
