"""Shuffle a table reproducibly into shards of equal length, with DataFrame expressions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordat.operators.shape import with_sequence
from concordat.session import shared_dir

FEISTEL_ROUNDS = 6


def permuted(number: Column, side: int, seed: int) -> Column:
    """A permutation of the numbers below ``side * side``, as a Feistel network over their two digits to base ``side``.

    Each round adds a hash of the second digit to the first and swaps them, which can be undone; so no two numbers meet.
    """
    digits = F.struct(F.floor(number / side).alias("a"), (number % side).alias("b"))

    def mix(d: Column, turn: Column) -> Column:
        return F.struct(d["b"].alias("a"), F.pmod(d["a"] + F.pmod(F.xxhash64(F.lit(seed), turn, d["b"]), F.lit(side)), F.lit(side)).alias("b"))

    return F.aggregate(F.array(*map(F.lit, range(FEISTEL_ROUNDS))), digits, mix, lambda d: d["a"] * side + d["b"])


def longest_walk(spark: SparkSession, rows: int, side: int, seed: int) -> int:
    """How often a number that the permutation leads out of the table must be permuted again, at most.

    Fewer than ``2 * side`` numbers of the square lie beyond the table. Followed are those that a row can reach.
    """
    beyond = spark.range(rows, side * side)
    image = permuted(F.col("id"), side, seed).alias("id")
    outside, steps = beyond.join(beyond.select(image), "id", "left_anti").checkpoint(), 0
    while not outside.isEmpty():
        steps += 1
        outside = outside.select(image).where(F.col("id") >= rows).checkpoint()
    return steps


def shuffled_position(row: Column, rows: int, side: int, seed: int, walk: int) -> Column:
    """Where the row with a number below ``rows`` stands after the shuffle, as a number below ``rows`` again.

    The permutation covers a slightly larger square; a number that leaves the table is permuted again until it is back.
    """
    steps = F.sequence(F.lit(0), F.lit(walk))
    return F.aggregate(steps, row, lambda at, step: F.when((step > 0) & (at < rows), at).otherwise(permuted(at, side, seed)))


def assign_shards(table: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """Add ``position`` (0, 1, ... in shuffled order), ``shard`` and ``slot`` to every row.

    Rows are numbered in the order of the columns ``order`` (nulls first), and the shuffle depends on that number, the
    number of rows and the seed alone: files, partitions and retries don't matter. Position ``p`` is slot ``p // shards``
    of shard ``p % shards``, so shards differ by one row at most, slots have no gaps, and copies spread over all shards. Rows
    that are equal in ``order`` may swap places, so name enough columns to tell rows apart. An empty table stays
    empty; columns of the table named like a new one are replaced.
    """
    spark = table.sparkSession
    shared_dir(spark)
    base = table.drop("position", "shard", "slot").checkpoint()
    rows = base.count()
    side = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    walk = longest_walk(spark, rows, side, seed)
    # The last column spreads rows that are equal in all others over several tasks.
    numbered = with_sequence(base.withColumn("__tie", F.monotonically_increasing_id()), [*map(F.col, order), F.col("__tie")], "__row")
    placed = numbered.withColumn("position", shuffled_position(F.col("__row") - 1, rows, side, seed, walk))
    shard, slot = (F.col("position") % shards).cast("int"), F.floor(F.col("position") / shards)
    return placed.select(*base.columns, "position", shard.alias("shard"), slot.alias("slot"))


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write rows that have a shard as one folder of Parquet files for each shard, in the order of their slots.

    File names sort by slot too. A shard may be larger than a task: rows are cut by ranges of shard and slot.
    """
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
