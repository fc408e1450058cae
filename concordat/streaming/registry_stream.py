"""Lookup responses arriving as a stream keep the classification of graph WIAG links current.

The stream keeps, per requested ID, the latest response: ``max`` over (fetched_at, body) in
Spark's state store. That is order-insensitive, so an older response arriving late never replaces
a newer one and a repeated response changes nothing. Each micro-batch writes its updated keys to
a log folder of its own (``batch=<id>``, overwritten if the batch is replayed), so a restart from
the checkpoint neither loses nor repeats responses. The classification reads the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from concordat.operators import graph, reconcile
from concordat.sources.registry import latest_responses, parse_responses

RESPONSE_SCHEMA = T.StructType([
    T.StructField("requested_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])


def response_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stored responses (Parquet files under ``path``) read as a stream."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_latest_responses(stream: DataFrame, log_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream that maintains the latest response per requested ID in ``log_path``."""
    latest = stream.groupBy("requested_id").agg(F.max(F.struct("fetched_at", "body")).alias("latest"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select("requested_id", F.col("latest.fetched_at").alias("fetched_at"), F.col("latest.body").alias("body"))
         .write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}"))

    writer = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_responses(spark: SparkSession, log_path: str) -> DataFrame:
    """The latest response per requested ID over everything the stream has written."""
    log = spark.read.schema(RESPONSE_SCHEMA).parquet(log_path)
    return latest_responses(log.select("requested_id", "body", "fetched_at"))


def classify_current(spark: SparkSession, log_path: str, triples: DataFrame) -> DataFrame:
    """classify_graph_links over the responses received so far."""
    registry = parse_responses(current_responses(spark, log_path))
    return reconcile.classify_links(graph.person_links(triples), registry)
