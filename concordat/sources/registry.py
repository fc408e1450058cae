"""Stored answers of the WIAG ID lookup service, flattened to one row per requested ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordat.functions.text import last_segment


def latest_responses(responses: DataFrame) -> DataFrame:
    """Per requested ID the row with the latest fetch; on equal times the greatest body (nulls last).

    ``max`` over (fetched_at, body) is a partial aggregation: order-insensitive and unchanged by
    repeated rows, so it also merges incremental batches.
    """
    return responses.groupBy("requested_id").agg(
        F.max(F.struct("fetched_at", "body")).alias("latest")
    ).select("requested_id", F.col("latest.fetched_at").alias("fetched_at"), F.col("latest.body").alias("body"))


def parse_responses(latest: DataFrame) -> DataFrame:
    """Bodies → requested_id, current_id, linked_id, status.

    A body is readable when it is a JSON object whose ``persons`` is a non-empty array whose
    first element has a string ``wiagId``. ``linked_id`` is the last URL segment of that person's
    graph identifier ('' when the URL ends in '/'), null when the key is absent. Bodies are parsed
    into Spark's semi-structured variant type, so the JSON type of each field can be checked.
    """
    doc = F.try_parse_json(F.col("body"))
    wiag = F.try_variant_get(doc, "$.persons[0].wiagId", "variant")
    readable = (
        F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
        & F.coalesce(F.schema_of_variant(wiag) == "STRING", F.lit(False))
    )
    url = F.try_variant_get(doc, "$.persons[0].identifier.Factgrid", "string")
    return latest.select(
        "requested_id",
        F.when(readable, F.try_variant_get(doc, "$.persons[0].wiagId", "string")).alias("current_id"),
        F.when(readable, last_segment(url)).alias("linked_id"),
        F.when(readable, F.lit("resolved")).otherwise(F.lit("unresolved")).alias("status"),
    )


def flatten_registry(responses: DataFrame) -> DataFrame:
    """One row per distinct requested ID: current_id, linked_id and a readability status."""
    return parse_responses(latest_responses(responses))
