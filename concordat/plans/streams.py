"""Streaming jobs over a snapshot folder: the table files are consumed as a stream to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concordat.session import scratch_path
from concordat.sources.snapshot import Snapshot
from concordat.streaming import office_stream, registry_stream


def registry_stream_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph WIAG links classified against lookup responses consumed as a stream."""
    run = scratch_path(spark, "registry-stream")
    stream = registry_stream.response_stream(spark, f"{data_dir}/registry_responses*.parquet")
    q = registry_stream.start_latest_responses(stream, f"{run}/log", f"{run}/checkpoint")
    q.awaitTermination()
    return registry_stream.classify_current(spark, f"{run}/log", Snapshot(spark, data_dir).fg_triples)


def office_stream_person_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person summaries and best groups maintained from the office export consumed as a stream."""
    run = scratch_path(spark, "office-stream")
    stream = office_stream.office_stream(spark, f"{data_dir}/wiag_offices*.parquet")
    q = office_stream.start_person_summaries(stream, f"{run}/log", f"{run}/checkpoint")
    q.awaitTermination()
    return office_stream.current_summaries(spark, f"{run}/log")
