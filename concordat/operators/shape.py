"""Shared building blocks: group sizes without windows, size-checked broadcasts, global sequence numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concordat.session import shared_dir

# A lookup side is broadcast only when its measured row count is at most this.
BROADCAST_ROW_LIMIT = 2_000_000


def with_group_size(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Attach the number of rows sharing each key value (nulls form one group).

    The counts come from a partial aggregation joined back on the keys, not from a window: a key
    holding a third of all rows is pre-counted on every map task and, at the join, is either
    broadcast (few keys) or split by the adaptive skew-join handling. A window would sort that key's
    rows in one task.
    """
    alias = {k: f"__key_{i}" for i, k in enumerate(keys)}
    counts = df.groupBy(*[F.col(k).alias(alias[k]) for k in keys]).agg(F.count(F.lit(1)).alias(name))
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(alias[k]))
        cond = term if cond is None else cond & term
    return df.join(counts, cond, "inner").drop(*alias.values())


def measured(df: DataFrame) -> tuple[DataFrame, int]:
    """Write a table once as a reliable checkpoint in the shared folder and count it.

    The count bounds every table derived from it by filtering, projection or grouping. The
    checkpoint holds nothing on the heap, survives the loss of an executor and cuts the plan, so
    later joins read the files instead of recomputing the table.
    """
    shared_dir(df.sparkSession)
    kept = df.checkpoint(eager=True)
    return kept, kept.count()


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """Broadcast a lookup table only when it holds at most ``limit`` rows.

    ``rows`` is a proven upper bound on its row count (for instance the measured size of the
    table it was derived from); without one the table is persisted and counted first, so the
    measurement and the join read it once. Beyond the limit the table is returned unhinted and the
    join shuffles both sides.
    """
    if rows is None:
        df, rows = measured(df)
    return F.broadcast(df) if rows <= limit else df


def with_sequence(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... in a global order without moving them into one partition.

    The rows are range-partitioned and sorted, tagged with their partition and position, and
    checkpointed so that the tags are fixed. The per-partition counts (one row per partition)
    give each partition's offset.
    """
    shared_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__cnt"), F.min("__mono").alias("__first"))
        .withColumn("__offset", F.coalesce(F.sum("__cnt").over(before), F.lit(0)))
        .drop("__cnt")
    )
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(name, F.col("__offset") + F.col("__mono") - F.col("__first") + F.lit(1))
        .drop("__part", "__mono", "__first", "__offset")
    )


def deny(c: Column, values) -> Column:
    """True unless the value is in the deny-list; a null value is kept (never denied)."""
    return ~F.coalesce(c.isin(list(values)), F.lit(False))
