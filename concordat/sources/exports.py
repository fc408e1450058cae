"""CSV exports of the relational databases, read with declared schemas.

Exports come comma- or semicolon-separated, with or without a header, with empty cells or a
``NULL`` token for nulls. Types are never inferred (GSNs keep their leading zeros). A row whose
typed cells do not parse, or that has too few or too many cells, is kept apart with a reason,
never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of one written file; a file whose values may hold line breaks is read back in one task.
FILE_ROWS = 250_000

OFFICE_EXPORT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("person_id", T.StringType()),
    T.StructField("factgrid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("role_group", T.StringType()),
    T.StructField("role_group_en", T.StringType()),
    T.StructField("role_group_fq_id", T.StringType()),
    T.StructField("institution", T.StringType()),
    T.StructField("institution_id", T.LongType()),
    T.StructField("diocese", T.StringType()),
    T.StructField("diocese_id", T.StringType()),
    T.StructField("date_begin", T.StringType()),
    T.StructField("date_end", T.StringType()),
    T.StructField("date_sort_key", T.LongType()),
    T.StructField("source", T.StringType()),
])

ROLE_EXPORT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("factgrid_id", T.StringType()),
])


def read_export(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = True,
                null_token: str = "", multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read a CSV export → (typed rows with an ``ok`` flag, rejected rows with ``reason`` and ``raw``).

    Cells are bound to the declared columns by position (the header, when present, is skipped,
    never trusted for names). A quoted empty cell is ''. Every cell is read as text and then cast
    to its declared type; a cell that does not cast leaves null in the typed row, ``ok`` false, and
    the row also goes to the rejects with the failing columns named and the raw cells joined by
    the separator. A row with too few or too many cells is rejected likewise, with its whole line.
    With ``multi_line`` values may contain line breaks and each file is read in one task. Turn it
    off only for large files known to hold none: a row with one would be cut in two there.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]).add("__line", T.StringType())
    raw = (
        spark.read.schema(text_schema)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("nullValue", null_token)
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "__line")
        .option("columnPruning", "false")  # cells are only counted when all columns are read
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", str(multi_line).lower())
        .option("encoding", "UTF-8")
        .csv(path)
    )
    typed = [
        (F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    failed = F.concat_ws(",", *[
        F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f.name))
        for f in schema.fields if not isinstance(f.dataType, T.StringType)
    ])
    reason = F.when(F.col("__line").isNotNull(), F.lit("number of cells")).when(failed != "", F.concat(F.lit("typing: "), failed))
    checked = raw.select("*", reason.alias("reason"))
    rows = checked.select(*typed, F.col("reason").isNull().alias("ok"))
    cells = F.concat_ws(sep, *[F.coalesce(F.col(f.name), F.lit(null_token)) for f in schema.fields])
    rejected = checked.filter(F.col("reason").isNotNull()).select(*typed, "reason", F.coalesce("__line", cells).alias("raw"))
    return rows, rejected


def write_export(df: DataFrame, path: str, sep: str = ",", header: bool = True, null_token: str = "") -> None:
    """Write a table as CSV the way the exports look: quotes doubled, nothing trimmed, UTF-8; at most ``FILE_ROWS`` rows a file."""
    (
        df.write.option("sep", sep)
        .option("header", str(header).lower())
        .option("nullValue", null_token)
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .option("maxRecordsPerFile", FILE_ROWS)
        .mode("errorifexists")
        .csv(path)
    )
