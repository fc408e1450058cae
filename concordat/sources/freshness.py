"""Freshness of input files: a run stops before it uses an export that was not made on the run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_times(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Distinct input files with their modification times → path, modified.

    The files are listed, not read, so a file without rows is listed too.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", F.col("modificationTime").alias("modified")).distinct()


def stale_inputs(files: DataFrame, run_date: str) -> DataFrame:
    """Files whose modification date (session time zone, whole date) is not ``run_date``.

    An empty result means the run may proceed.
    """
    return files.filter(F.to_date(F.col("modified")) != F.lit(run_date).cast("date"))
