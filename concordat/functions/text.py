"""Column expressions for quoting and rendering values in change files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_string(c: Column | str) -> Column:
    """A single-quoted SQL string literal; embedded single quotes are doubled. Null stays null."""
    return F.concat(F.lit("'"), F.replace(col_(c), F.lit("'"), F.lit("''")), F.lit("'"))


def sql_double_quoted(c: Column | str) -> Column:
    """A double-quoted MySQL string literal; embedded double quotes are doubled."""
    return F.concat(F.lit('"'), F.replace(col_(c), F.lit('"'), F.lit('""')), F.lit('"'))


def without_line_breaks(c: Column | str) -> Column:
    """Text safe for an SQL line comment: carriage returns and line feeds removed."""
    return F.regexp_replace(col_(c), "[\\r\\n]", "")


def quoted(c: Column | str) -> Column:
    """Wrapped in double quotes, as graph edit lines hold string values. Null stays null."""
    return F.concat(F.lit('"'), col_(c), F.lit('"'))


def triple_quoted(c: Column | str) -> Column:
    """Wrapped in three double quotes: a quoted value after CSV escaping."""
    return F.concat(F.lit('"""'), col_(c), F.lit('"""'))


def last_segment(c: Column | str) -> Column:
    """Text after the last '/', the whole text when there is none: an item ID from an entity URL."""
    return F.substring_index(col_(c), "/", -1)


def item_number(c: Column | str) -> Column:
    """The number of a graph item ID (up to 18 digits after 'Q') as a long; null when it is not one."""
    return F.regexp_extract(col_(c), "^Q([0-9]{1,18})$", 1).try_cast("long")


def strip_prefix(c: Column | str, prefixes: tuple[str, ...]) -> Column:
    """Remove the first matching literal prefix (a real prefix, never a character set)."""
    c = col_(c)
    out = c
    for p in reversed(prefixes):
        out = F.when(c.startswith(p), F.substring(c, len(p) + 1, 1 << 30)).otherwise(out)
    return out


def tab_join(*parts: Column) -> Column:
    """Parts joined by tabs; null if any part is null."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("\t"))
        pieces.append(p)
    return F.concat(*pieces)
