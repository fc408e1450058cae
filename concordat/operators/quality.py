"""Data-quality audits and filters: null keys, repeated keys, scope lists, gates, counts, samples."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concordat.operators.shape import deny, with_group_size


def null_keys(df: DataFrame, key: str, one_per: str | None = None, order: str | None = None) -> DataFrame:
    """Rows whose ``key`` is SQL null ('' is a value). With ``one_per``, one row per value of that
    column: the one with the lowest ``order`` (a partial arg-min, no window)."""
    missing = df.filter(F.col(key).isNull())
    if one_per is None:
        return missing
    others = [c for c in missing.columns if c != one_per]
    best = missing.groupBy(one_per).agg(F.min(F.struct(order, *[c for c in others if c != order])).alias("__b"))
    return best.select(one_per, *[F.col(f"__b.{c}").alias(c) for c in others]).select(*df.columns)


def duplicate_keys(df: DataFrame, key: str, ignore: Iterable[str] = (), size_col: str = "n") -> DataFrame:
    """Every row whose ``key`` value occurs more than once (nulls form one group), less ignored
    values, with the number of rows sharing the value."""
    rows = df.filter(deny(F.col(key), ignore)) if ignore else df
    return with_group_size(rows, [key], size_col).filter(F.col(size_col) > 1)


def drop_ambiguous(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key occurs once and all rows of repeated keys (no survivor kept).

    → (kept, removed); removed is sorted by key for review.
    """
    sized = with_group_size(df, [key], "__n")
    kept = sized.filter(F.col("__n") == 1).drop("__n")
    removed = sized.filter(F.col("__n") > 1).drop("__n").orderBy(F.col(key).asc_nulls_last())
    return kept, removed


def apply_scope(df: DataFrame, include: dict[str, Iterable[str]] | None = None,
                exclude: dict[str, Iterable[str]] | None = None,
                exclude_prefix: dict[str, str] | None = None) -> DataFrame:
    """Allow-lists (value must be listed), deny-lists and protected prefixes.

    Deny-lists and prefixes keep rows whose tested value is null.
    """
    cond: Column = F.lit(True)
    for c, values in (include or {}).items():
        cond = cond & F.coalesce(F.col(c).isin(list(values)), F.lit(False))
    for c, values in (exclude or {}).items():
        cond = cond & deny(F.col(c), values)
    for c, prefix in (exclude_prefix or {}).items():
        cond = cond & ~F.coalesce(F.col(c).startswith(prefix), F.lit(False))
    return df.filter(cond)


def unknown_references(df: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Rows whose ``key`` value is absent from the dimension (a null key counts as unknown)."""
    dim_key = dim_key or key
    names = dim.select(F.col(dim_key).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    return df.join(names, F.col(key) == F.col("__k"), "left_anti")


def outcome_counts(df: DataFrame, by: str, expected: DataFrame | None = None, other: str | None = None,
                   distinct_of: str | None = None) -> DataFrame:
    """Rows per value of ``by``; with ``expected`` (one column named like ``by``) every expected
    value appears, zeros included, and unexpected values count under ``other``."""
    spark = df.sparkSession
    key = F.col(by)
    if expected is not None and other is not None:
        known = expected.select(F.col(by).alias("__e"))
        df = df.join(F.broadcast(known), key == F.col("__e"), "left").withColumn(
            by, F.when(F.col("__e").isNull(), F.lit(other)).otherwise(key)
        ).drop("__e")
    aggs = [F.count(F.lit(1)).alias("n")]
    if distinct_of:
        aggs.append(F.count_distinct(distinct_of).alias("distinct_n"))
    counts = df.groupBy(by).agg(*aggs)
    if expected is None:
        return counts
    keys = expected.select(by)
    if other is not None:
        keys = keys.unionByName(spark.createDataFrame([(other,)], f"{by} string"))
    out = keys.join(counts, by, "left").fillna(0, ["n"] + (["distinct_n"] if distinct_of else []))
    return out


def review_sample(df: DataFrame, key: str, n: int = 3, seed: str = "") -> DataFrame:
    """The first ``n`` rows by the hex MD5 of seed + key, then key; all rows when fewer.

    Repeatable for a seed and independent of partitioning; a distributed top-n, never a sort of
    the whole table in one task. Adds ``rank`` (1-based).
    """
    h = F.md5(F.concat(F.lit(seed), F.col(key)))
    top = df.withColumn("__h", h).orderBy("__h", key).limit(n)
    from pyspark.sql import Window
    # At most n rows remain, so a window without partitions is cheap here.
    return top.withColumn("rank", F.row_number().over(Window.orderBy("__h", key))).drop("__h")
