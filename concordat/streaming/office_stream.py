"""Office export rows arriving as a stream keep each person's summary and best group current.

The stream's state is a plain aggregation: for each person and distinct office text the best position
seen, with its role group. A position only improves as rows arrive, so the order and the batches in which
they do make no difference, and neither do repeated rows. A person with very many offices is spread over
all tasks by text. Ranking the texts of a person is left to the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from concordat.operators.summaries import office_position, office_text, top_texts
from concordat.sources.exports import OFFICE_EXPORT_SCHEMA


def best_offices(offices: DataFrame) -> DataFrame:
    """Office rows → person_id, text, best (the position ``pos`` and group ``g`` of the first office with that text)."""
    best = F.min(F.struct(office_position().alias("pos"), F.col("role_group_en").alias("g")))
    named = offices.filter(F.col("person_id").isNotNull())
    return named.groupBy("person_id", office_text().alias("text")).agg(best.alias("best"))


def office_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Office export rows (Parquet files under ``path``) read as a stream."""
    reader = spark.readStream.schema(OFFICE_EXPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_person_summaries(stream: DataFrame, log_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream that maintains best positions; those that a batch touches go to ``log_path``.

    A batch that is repeated after a failure replaces what it wrote before.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")

    writer = best_offices(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_summaries(spark: SparkSession, log_path: str) -> DataFrame:
    """Each person's summary and best group after all batches written so far → person_id, summary_roles, best_role_group_en."""
    # The best position in the log is the latest, as positions only improve.
    texts = spark.read.parquet(log_path).groupBy("person_id", "text").agg(F.min("best").alias("best"))
    groups = texts.groupBy("person_id").agg(F.min("best")["g"].alias("best_role_group_en"))
    return top_texts(texts.select("person_id", "text", F.col("best.pos").alias("pos"))).join(groups, "person_id")
