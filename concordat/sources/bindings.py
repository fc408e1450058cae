"""Stored graph query results (SPARQL JSON) flattened to one row per binding.

A result document is ``{"results": {"bindings": [{var: {"type", "value", "xml:lang"}, ...}]}}``.
Documents are rows of a DataFrame (one per stored result or result page), so flattening runs in
parallel; a variable that is not bound in a binding gives null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TERM = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("xml:lang", T.StringType()),
])
RESULT_SCHEMA = T.StructType([
    T.StructField("results", T.StructType([
        T.StructField("bindings", T.ArrayType(T.MapType(T.StringType(), TERM))),
    ])),
])


def unreadable_documents(documents: DataFrame, doc_col: str = "doc") -> DataFrame:
    """The documents that hold no list of bindings (null, truncated or an error page), with a ``reason``.

    A result without matches holds an empty list and is readable.
    """
    missing = F.from_json(F.col(doc_col), RESULT_SCHEMA)["results"]["bindings"].isNull()
    reason = F.when(F.col(doc_col).isNull(), F.lit("no document")).otherwise(F.lit("no list of bindings"))
    return documents.filter(missing).withColumn("reason", reason)


def flatten_bindings(documents: DataFrame, variables: dict[str, str], entity_prefix: str | None = None,
                     doc_col: str = "doc") -> DataFrame:
    """Documents → one row per binding with one column per variable (``variables``: var → column).

    Type and language fields are dropped. URI values are reduced to the item ID: the text after
    ``entity_prefix`` when given (a real prefix, never a character set), else after the last '/'.
    Documents that can't be read give no rows here; ``unreadable_documents`` returns them.
    """
    parsed = documents.select(F.explode(F.from_json(F.col(doc_col), RESULT_SCHEMA)["results"]["bindings"]).alias("b"))
    cols = []
    for var, out in variables.items():
        term = F.col("b").getItem(var)
        value = term.getField("value")
        if entity_prefix is not None:
            as_id = F.when(value.startswith(entity_prefix), F.substring(value, len(entity_prefix) + 1, 1 << 30)).otherwise(value)
        else:
            as_id = F.substring_index(value, "/", -1)
        cols.append(F.when(term.getField("type") == "uri", as_id).otherwise(value).alias(out))
    return parsed.select(*cols)
