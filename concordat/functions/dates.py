"""Uncertain German date text → graph date clauses, as column expressions (no Python per row).

A text is tried against the rules below in order; each rule is anchored at the start and ignores
trailing text. ``c`` is a century of 1-2 digits, ``y`` a year of 3-4 digits.

====  =========================================  ===================================  =========
rule  form                                       year                                 precision
====  =========================================  ===================================  =========
1     ``c. Jh.`` / ``c. Jahrhundert``            100c                                 7
2     ``h. Hälfte [des ]c. Jhs.``                100(c-1) + 50(h-1) + 25              7
3     ``erstes … viertes Viertel des c. Jhs.``   100(c-1) + 13 / 38 / 63 / 88         7
4     ``frühes c. Jh.``                          100(c-1) + 10                        7
5     ``spätes c. Jh.``                          100c - 10                            7
6     ``Anfang / Mitte / Ende c. Jh.``           100(c-1) + 17 / 50 / 83              7
7     ``yer Jahre``                              y                                    8
8     ``Wende zum c. Jh.``                       100(c-1) - 10                        7
9     ``Anfang der yer Jahre``                   y                                    8
10    ``(y1?) y2``                               y2                                   9
11    ``zwischen y1 und y2``                     y1                                   9
12    ``y1/y2``                                  y1                                   9
13    ``[wohl ][[kurz ]bound ][etwa |ca. |um ]y[?]``  y                               9
====  =========================================  ===================================  =========

A bound word anywhere in the text makes the date a terminus: 'bis', 'vor', 'spätestens' ante quem;
'nach', 'frühestens', 'ab', 'zwischen' post quem; both kinds at once is an error. A lone '?' means
"unknown" and yields nothing. Errors: ``no_rule``, ``bad_year`` (below 1), ``both_bounds``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JH = r"(?:Jh\.|Jahrhundert)"
JHS = r"(?:Jhs\.|Jahrhunderts?)"
ANTE_WORDS = ("bis", "vor", "spätestens")
POST_WORDS = ("nach", "frühestens", "ab", "zwischen")
CIRCA_WORDS = r"etwa|ca\.|um"

# The rule patterns, in the order they are tried.
RULES = {
    1: r"^([0-9]{1,2})\. " + JH,
    2: r"^([0-9])\. Hälfte (?:des )?([0-9]{1,2})\. " + JHS,
    3: r"(?U)^(\w+) Viertel des ([0-9]{1,2})\. " + JHS,
    4: r"^frühes ([0-9]{1,2})\. " + JH,
    5: r"^spätes ([0-9]{1,2})\. " + JH,
    6: r"^(Anfang|Mitte|Ende) ([0-9]{1,2})\. " + JH,
    7: r"^([0-9]{3,4})er Jahre",
    8: r"^Wende zum ([0-9]{1,2})\. " + JH,
    9: r"^Anfang der ([0-9]{3,4})er Jahre",
    10: r"(?U)^\(([0-9]{3,4})\s?\?\) ([0-9]{3,4})",
    11: r"^zwischen ([0-9]{3,4}) und ([0-9]{3,4})",
    12: r"^([0-9]{3,4})/([0-9]{3,4})",
    # wohl, kurz, a circa word, the year, a question mark
    13: rf"^(wohl )?(?:(kurz )?(?:{'|'.join(ANTE_WORDS + POST_WORDS)}) )?((?:{CIRCA_WORDS}) )?([0-9]{{3,4}})(\?)?",
}

# Year offsets of the quarter words (rule 3) and of the thirds (rule 6).
QUARTER_OFFSET = {"erstes": 13, "zweites": 38, "drittes": 63, "viertes": 88}
THIRD_OFFSET = {"Anfang": 17, "Mitte": 50, "Ende": 83}

PRECISION = {1: 7, 2: 7, 3: 7, 4: 7, 5: 7, 6: 7, 7: 8, 8: 7, 9: 8, 10: 9, 11: 9, 12: 9, 13: 9}

# Coded qualifiers: likely, circa, shortly before, shortly after, "or the following year".
Q_LIKELY = "Q23356"
Q_CIRCA = "Q10"
Q_SHORTLY_BEFORE = "Q255211"
Q_SHORTLY_AFTER = "Q266009"
Q_OR_NEXT_YEAR = "Q912616"

# Graph properties per mode: plain date, ante quem, post quem, coded qualifier, text qualifier.
MODE_PROPERTIES = {
    "ONLY": ("P106", "P43", "P41", "P467", "P73"),
    "BEGIN": ("P49", "P1124", "P1126", "P785", "P787"),
    "END": ("P50", "P1123", "P1125", "P786", "P788"),
}

# Gregorian dates start in 1582; earlier years are tagged as Julian.
GREGORIAN_FROM = 1582


def _group(t: Column, rule: int, g: int) -> Column:
    return F.regexp_extract(t, RULES[rule], g)


def _num(t: Column, rule: int, g: int) -> Column:
    return _group(t, rule, g).try_cast("int")


def _lookup(mapping: dict[str, int], key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def _contains_any(t: Column, words: tuple[str, ...]) -> Column:
    out = None
    for w in words:
        term = F.instr(t, w) > 0
        out = term if out is None else out | term
    return out


def matched_rule(t: Column) -> Column:
    """Number of the first rule whose pattern matches the start of the text, else null."""
    expr = None
    for n, pattern in RULES.items():
        expr = F.when(t.rlike(pattern), F.lit(n)) if expr is None else expr.when(t.rlike(pattern), F.lit(n))
    return expr


def _year(t: Column, rule: Column) -> Column:
    def c(n, g):
        return _num(t, n, g)
    return (
        F.when(rule == 1, c(1, 1) * 100)
        .when(rule == 2, (c(2, 2) - 1) * 100 + (c(2, 1) - 1) * 50 + 25)
        .when(rule == 3, (c(3, 2) - 1) * 100 + _lookup(QUARTER_OFFSET, _group(t, 3, 1)))
        .when(rule == 4, (c(4, 1) - 1) * 100 + 10)
        .when(rule == 5, c(5, 1) * 100 - 10)
        .when(rule == 6, (c(6, 2) - 1) * 100 + _lookup(THIRD_OFFSET, _group(t, 6, 1)))
        .when(rule == 7, c(7, 1))
        .when(rule == 8, (c(8, 1) - 1) * 100 - 10)
        .when(rule == 9, c(9, 1))
        .when(rule == 10, c(10, 2))
        .when(rule == 11, c(11, 1))
        .when(rule == 12, c(12, 1))
        .when(rule == 13, c(13, 4))
    )


def with_parsed_date(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out`` = struct<rule, year, precision, time, error, bound, text_qualifier, coded> parsed
    from ``text_col``.

    ``text_qualifier`` is the whole input in double quotes when the date needs a text note, and
    ``coded`` the ordered coded qualifier items otherwise (see ``qualifier_values``). For a lone
    '?' every field is null; for an error only ``error`` is set, and ``bound`` if the text has one kind of bound word.
    """
    return with_parsed_dates(df, [(text_col, out)])


def with_parsed_dates(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Parse several text columns at once: ``pairs`` of (text column, output column).

    The rule number and the year are computed in projections of their own, so each regular
    expression runs once per row however often its result is used; all columns share the same
    three projections.
    """
    def names(out):
        return f"__{out}_rule", f"__{out}_year", f"__{out}_ante", f"__{out}_post"

    first = []
    for text_col, out in pairs:
        t = F.col(text_col)
        r, _, a, p = names(out)
        first += [matched_rule(t).alias(r), _contains_any(t, ANTE_WORDS).alias(a), _contains_any(t, POST_WORDS).alias(p)]
    staged = df.select("*", *first)
    staged = staged.select("*", *[_year(F.col(t), F.col(names(o)[0])).alias(names(o)[1]) for t, o in pairs])
    temps = [n for _, o in pairs for n in names(o)]
    parsed = [_parsed(F.col(t), *[F.col(n) for n in names(o)]).alias(o) for t, o in pairs]
    return staged.select(*[c for c in staged.columns if c not in temps], *parsed)


def _parsed(t: Column, rule: Column, year: Column, ante: Column, post: Column) -> Column:
    unknown = F.coalesce(t == "?", F.lit(True))
    error = (
        F.when(t.isNull(), F.lit(None))
        .when(ante & post, F.lit("both_bounds"))
        .when(unknown, F.lit(None))
        .when(rule.isNull() | year.isNull(), F.lit("no_rule"))
        .when(year < 1, F.lit("bad_year"))
    )
    valid = error.isNull() & ~unknown
    precision = _lookup(PRECISION, rule)
    time = F.concat(
        F.lit("+"), F.lpad(year.cast("string"), 4, "0"), F.lit("-00-00T00:00:00Z/"), precision.cast("string"),
        F.when(year < GREGORIAN_FROM, F.lit("/J")).otherwise(F.lit("")),
    )
    bound = F.when(ante, F.lit("ante")).when(post, F.lit("post"))

    text_q = F.concat(F.lit('"'), t, F.lit('"'))
    empty = F.array().cast("array<string>")

    def when_one(cond: Column, value: Column) -> Column:
        return F.when(cond, F.array(value)).otherwise(empty)

    # Rule 13's coded qualifiers in their fixed order: likely, circa, shortly before/after.
    rule13_coded = F.concat(
        when_one(_group(t, 13, 1) != "", F.lit(Q_LIKELY)),
        when_one(_group(t, 13, 3) != "", F.lit(Q_CIRCA)),
        when_one(_group(t, 13, 2) != "", F.when(ante, F.lit(Q_SHORTLY_BEFORE)).otherwise(F.lit(Q_SHORTLY_AFTER))),
    )
    consecutive = _num(t, 12, 2) - _num(t, 12, 1) == 1
    question = _group(t, 13, 5) != ""
    # Text qualifier (the quoted input) or coded qualifiers; never both.
    text_qualifier = (
        F.when(rule.isin(1, 7), F.lit(None))
        .when(rule == 12, F.when(consecutive, F.lit(None)).otherwise(text_q))
        .when(rule == 13, F.when(question, text_q))
        .otherwise(text_q)
    )
    coded = (
        F.when(rule == 12, when_one(consecutive, F.lit(Q_OR_NEXT_YEAR)))
        .when(rule == 13, F.when(question, empty).otherwise(rule13_coded))
        .otherwise(empty)
    )
    return F.struct(
        F.when(valid, rule).alias("rule"),
        F.when(valid, year).alias("year"),
        F.when(valid, precision).alias("precision"),
        F.when(valid, time).alias("time"),
        error.alias("error"),
        F.when(~(ante & post), bound).alias("bound"),
        F.when(valid, text_qualifier).alias("text_qualifier"),
        F.when(valid, coded).alias("coded"),
    )


def qualifier_values(parsed: Column) -> Column:
    """The ordered qualifiers of a parsed date: [quoted text] or the coded items; null if invalid."""
    text = parsed.getField("text_qualifier")
    return F.when(text.isNotNull(), F.array(text)).otherwise(parsed.getField("coded"))


def _mode_property(mode: Column, index: int) -> Column:
    expr = None
    for m, props in MODE_PROPERTIES.items():
        expr = F.when(mode == m, F.lit(props[index])) if expr is None else expr.when(mode == m, F.lit(props[index]))
    return expr


def _date_property(parsed: Column, mode: Column) -> Column:
    bound = parsed.getField("bound")
    return (
        F.when(bound == "ante", _mode_property(mode, 1))
        .when(bound == "post", _mode_property(mode, 2))
        .otherwise(_mode_property(mode, 0))
    )


def date_clauses(parsed: Column, mode: Column) -> Column:
    """Parsed date + mode ('ONLY', 'BEGIN', 'END') → array<struct<property, value>>.

    First the date property chosen by mode and bound with the time literal, then one pair per
    qualifier (coded or text property of the mode). Empty for a lone '?' or a missing text.
    Built from plain array expressions (no lambdas), so it stays inside generated code.
    """
    pair = "array<struct<property:string,value:string>>"
    head = F.array(F.struct(_date_property(parsed, mode).alias("property"), parsed.getField("time").alias("value")))
    text = parsed.getField("text_qualifier")
    coded = parsed.getField("coded")
    coded_pairs = F.arrays_zip(F.array_repeat(_mode_property(mode, 3), F.size(coded)), coded).cast(pair)
    text_pair = F.array(F.struct(_mode_property(mode, 4).alias("property"), text.alias("value")))
    quals = F.when(text.isNotNull(), text_pair).otherwise(coded_pairs)
    empty = F.array().cast(pair)
    return F.when(parsed.getField("time").isNull(), empty).otherwise(F.concat(head, quals))


def clause_text(parsed: Column, mode: Column) -> Column:
    """The same clauses rendered as statement text: TAB property TAB value for each pair ('' if none)."""
    text = parsed.getField("text_qualifier")
    coded = parsed.getField("coded")
    coded_prop = F.concat(F.lit("\t"), _mode_property(mode, 3), F.lit("\t"))
    head = F.concat(F.lit("\t"), _date_property(parsed, mode), F.lit("\t"), parsed.getField("time"))
    quals = (
        F.when(text.isNotNull(), F.concat(F.lit("\t"), _mode_property(mode, 4), F.lit("\t"), text))
        .when(F.size(coded) > 0, F.concat(coded_prop, F.replace(F.array_join(coded, "\u0001"), F.lit("\u0001"), coded_prop)))
        .otherwise(F.lit(""))
    )
    return F.when(parsed.getField("time").isNull(), F.lit("")).otherwise(F.concat(head, quals))
