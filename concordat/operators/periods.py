"""Office periods: begin and end text turned into graph date clauses in the right mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordat.functions.dates import clause_text, date_clauses, with_parsed_date, with_parsed_dates
from concordat.operators.shape import BROADCAST_ROW_LIMIT, measured

PAIRS = "array<struct<property:string,value:string>>"


def with_parsed_texts(df: DataFrame, pairs: list[tuple[str, str]], limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Parse date text columns, each distinct text once.

    Date texts repeat heavily (a few forms and years), so the distinct texts are parsed, measured
    and broadcast back to the rows: the regular expressions run once per distinct text and the row
    table is not shuffled. When the distinct texts exceed ``limit`` the rows are parsed in place.
    A null text gives a null.
    """
    texts = None
    for col, _ in pairs:
        t = df.select(F.col(col).alias("__text")).filter(F.col("__text").isNotNull())
        texts = t if texts is None else texts.unionByName(t)
    lookup, rows = measured(with_parsed_date(texts.distinct(), "__text", "__parsed"))
    if rows > limit:
        return with_parsed_dates(df, pairs).withColumns({name: F.when(F.col(col).isNotNull(), F.col(name)) for col, name in pairs})
    out = df
    for col, name in pairs:
        side = F.broadcast(lookup.select(F.col("__text").alias(f"{name}_text"), F.col("__parsed").alias(name)))
        out = out.join(side, F.col(col) == F.col(f"{name}_text"), "left").drop(f"{name}_text")
    return out


def normalize_periods(df: DataFrame, begin: str = "date_begin", end: str = "date_end") -> DataFrame:
    """Add ``clauses`` (begin's pairs, then end's), ``clause_text`` (the same pairs as statement
    text), ``error`` (the first failing side's error) and ``failing_text``. With both texts present
    they are read in modes BEGIN and END, with one present in mode ONLY; a lone '?' contributes
    nothing. A row with an error gets null clauses."""
    b, e = F.col(begin), F.col(end)
    both = b.isNotNull() & e.isNotNull()
    mode_b = F.when(both, F.lit("BEGIN")).otherwise(F.lit("ONLY"))
    mode_e = F.when(both, F.lit("END")).otherwise(F.lit("ONLY"))
    parsed = with_parsed_texts(df, [(begin, "__pb"), (end, "__pe")])
    pb, pe = F.col("__pb"), F.col("__pe")
    err_b = pb.getField("error")
    err_e = pe.getField("error")
    error = F.coalesce(err_b, err_e)
    empty = F.array().cast(PAIRS)
    clauses = F.concat(
        F.when(b.isNull(), empty).otherwise(date_clauses(pb, mode_b)),
        F.when(e.isNull(), empty).otherwise(date_clauses(pe, mode_e)),
    )
    text = F.concat(
        F.when(b.isNull(), F.lit("")).otherwise(clause_text(pb, mode_b)),
        F.when(e.isNull(), F.lit("")).otherwise(clause_text(pe, mode_e)),
    )
    drop = ("__pb", "__pe", "clauses", "clause_text", "failing_text", "error")
    return parsed.select(
        *[c for c in parsed.columns if c not in drop],
        F.when(error.isNull(), clauses).alias("clauses"),
        F.when(error.isNull(), text).alias("clause_text"),
        F.when(err_b.isNotNull(), b).when(err_e.isNotNull(), e).alias("failing_text"),
        error.alias("error"),
    )
