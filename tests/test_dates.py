"""Uncertain date text: the golden cases in all three modes, edge cases and office periods."""

import pytest
from pyspark.sql import functions as F

from concordat.functions.dates import MODE_PROPERTIES, clause_text, date_clauses, qualifier_values, with_parsed_date
from concordat.operators.periods import normalize_periods, with_parsed_texts

TEXT = "text"
# (input, bound, year, precision, qualifiers, asserted in all three modes)
GOLDEN = [
    ("1605", None, 1605, 9, [], False),
    ("1205", None, 1205, 9, [], False),
    ("1205?", None, 1205, 9, [TEXT], True),
    ("12. Jahrhundert", None, 1200, 7, [], True),
    ("1. Hälfte des 12. Jhs.", None, 1125, 7, [TEXT], False),
    ("1. Hälfte des 12. Jahrhunderts", None, 1125, 7, [TEXT], False),
    ("2. Hälfte des 12. Jhs.", None, 1175, 7, [TEXT], False),
    ("erstes Viertel des 12. Jhs.", None, 1113, 7, [TEXT], False),
    ("zweites Viertel des 12. Jhs.", None, 1138, 7, [TEXT], False),
    ("drittes Viertel des 12. Jhs.", None, 1163, 7, [TEXT], True),
    ("viertes Viertel des 12. Jhs.", None, 1188, 7, [TEXT], False),
    ("frühes 12. Jh.", None, 1110, 7, [TEXT], False),
    ("spätes 12. Jh.", None, 1190, 7, [TEXT], False),
    ("Anfang 12. Jh.", None, 1117, 7, [TEXT], False),
    ("Anfang 15. Jahrhundert", None, 1417, 7, [TEXT], False),
    ("Mitte 12. Jh.", None, 1150, 7, [TEXT], False),
    ("Mitte 14. Jahrhundert?", None, 1350, 7, [TEXT], False),
    ("Ende 12. Jh.", None, 1183, 7, [TEXT], False),
    ("Ende 12. Jahrhundert", None, 1183, 7, [TEXT], False),
    ("bis etwa 1147", "ante", 1147, 9, ["Q10"], True),
    ("etwa 1147", None, 1147, 9, ["Q10"], False),
    ("ca. 1050", None, 1050, 9, ["Q10"], False),
    ("um 1050", None, 1050, 9, ["Q10"], True),
    ("1230er Jahre", None, 1230, 8, [], False),
    ("Wende zum 12. Jh.", None, 1090, 7, [TEXT], False),
    ("Anfang der 1480er Jahre", None, 1480, 8, [TEXT], True),
    ("1164/1165", None, 1164, 9, ["Q912616"], True),
    ("1164/1177", None, 1164, 9, [TEXT], True),
    ("(1014?) 1015", None, 1015, 9, [TEXT], True),
    ("ab 1534", "post", 1534, 9, [], True),
    ("nach 1230", "post", 1230, 9, [], True),
    ("kurz nach 1200", "post", 1200, 9, ["Q266009"], False),
    ("frühestens 1342", "post", 1342, 9, [], True),
    ("vor 1230", "ante", 1230, 9, [], True),
    ("wohl vor 1249", "ante", 1249, 9, ["Q23356"], True),
    ("kurz vor 1200", "ante", 1200, 9, ["Q255211"], False),
    ("wohl etwa 1249", None, 1249, 9, ["Q23356", "Q10"], False),
    ("spätestens 1277", "ante", 1277, 9, [], False),
    ("zwischen 1087 und 1093", "post", 1087, 9, [TEXT], True),
]


def expected_clauses(text, bound, year, precision, qualifiers, mode):
    plain, ante, post, coded, note = MODE_PROPERTIES[mode]
    prop = {"ante": ante, "post": post}.get(bound, plain)
    time = f"+{year:04d}-00-00T00:00:00Z/{precision}" + ("/J" if year < 1582 else "")
    out = [(prop, time)]
    for q in qualifiers:
        out.append((note, f'"{text}"') if q == TEXT else (coded, q))
    return out


def cases():
    for row in GOLDEN:
        yield row + ("BEGIN",)
        if row[5]:
            yield row + ("END",)
            yield row + ("ONLY",)


@pytest.fixture(scope="module")
def parsed(spark):
    texts = sorted({g[0] for g in GOLDEN} | {
        "?", "nach 1177/vor 1305", "(996)", "12. oder 13. Jahrhundert", "(vor 1254) 1256",
        "Ende 11. Jahrhundert/1. Viertel 12. Jahrhundert", "(1140) 1145", "996", "1581", "1582",
        "um 1200?", "Wende zum 1. Jh.", "fünftes Viertel des 12. Jhs.", "1205 und später", "",
    })
    df = with_parsed_date(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "p")
    rows = df.select(
        "t", "p", qualifier_values(F.col("p")).alias("q"),
        *[date_clauses(F.col("p"), F.lit(m)).alias(f"c_{m}") for m in MODE_PROPERTIES],
        *[clause_text(F.col("p"), F.lit(m)).alias(f"t_{m}") for m in MODE_PROPERTIES],
    ).collect()
    return {r.t: r for r in rows}


@pytest.mark.parametrize("text,bound,year,precision,qualifiers,all_modes,mode", list(cases()))
def test_golden(parsed, text, bound, year, precision, qualifiers, all_modes, mode):
    r = parsed[text]
    assert r.p.error is None
    assert (r.p.year, r.p.precision, r.p.bound) == (year, precision, bound)
    want = expected_clauses(text, bound, year, precision, qualifiers, mode)
    assert [(c.property, c.value) for c in r[f"c_{mode}"]] == want
    assert r[f"t_{mode}"] == "".join(f"\t{p}\t{v}" for p, v in want)


@pytest.mark.parametrize("text,error", [
    ("nach 1177/vor 1305", "both_bounds"),
    ("(996)", "no_rule"),
    ("12. oder 13. Jahrhundert", "no_rule"),
    ("(vor 1254) 1256", "no_rule"),
    ("(1140) 1145", "no_rule"),
    ("Wende zum 1. Jh.", "bad_year"),
    ("fünftes Viertel des 12. Jhs.", "no_rule"),
    ("", "no_rule"),
])
def test_errors(parsed, text, error):
    r = parsed[text]
    assert r.p.error == error
    assert r.p.rule is None and r.p.time is None and r.q is None


def test_edge_cases(parsed):
    q = parsed["?"]
    assert q.p.error is None and q.p.time is None and q.c_BEGIN == []
    assert parsed["Ende 11. Jahrhundert/1. Viertel 12. Jahrhundert"].p.year == 1083
    assert parsed["996"].p.time == "+0996-00-00T00:00:00Z/9/J"
    assert parsed["1581"].p.time.endswith("/J") and not parsed["1582"].p.time.endswith("/J")
    assert parsed["um 1200?"].q == ['"um 1200?"']
    # trailing text is ignored once a rule matches the start
    assert parsed["1205 und später"].p.year == 1205


def test_periods_modes(spark):
    rows = [
        (1, "um 1050", "vor 1230"),  # both: BEGIN and END
        (2, "ca. 1050", None),  # one: ONLY
        (3, None, "nach 1230"),  # one: ONLY
        (4, "?", "1299"),  # lone '?' gives nothing; the other side keeps END
        (5, None, None),  # no clauses, no error
        (6, "1205", "(996)"),  # an error on either side rejects the row
        (7, "1205", "1205"),
        (7, "1205", "1205"),  # repeated rows repeat
    ]
    df = normalize_periods(spark.createDataFrame(rows, "id long, date_begin string, date_end string"))
    got = {}
    for r in df.collect():
        got.setdefault(r.id, []).append(r)
    assert [(c.property, c.value) for c in got[1][0].clauses] == [
        ("P49", "+1050-00-00T00:00:00Z/9/J"), ("P785", "Q10"), ("P1123", "+1230-00-00T00:00:00Z/9/J")]
    assert [c.property for c in got[2][0].clauses] == ["P106", "P467"]
    assert [c.property for c in got[3][0].clauses] == ["P41"]
    assert [c.property for c in got[4][0].clauses] == ["P50"]
    assert got[5][0].clauses == [] and got[5][0].error is None
    assert got[6][0].clauses is None and got[6][0].error == "no_rule" and got[6][0].failing_text == "(996)"
    assert len(got[7]) == 2
    for r in df.collect():
        if r.clauses is not None:
            assert r.clause_text == "".join(f"\t{c.property}\t{c.value}" for c in r.clauses)


def test_texts_parsed_in_place_equal_those_parsed_once(spark):
    rows = [("um 1050", "vor 1230"), (None, "nach 1230"), ("?", "1299"), ("(996)", None), ("1205", "1205"), ("1205", "1205"), ("", "kein Jahr")]
    df = spark.createDataFrame(rows, "b string, e string")
    once, in_place = (with_parsed_texts(df, [("b", "pb"), ("e", "pe")], limit=n).select("b", "e", "pb", "pe") for n in (1000, 0))
    assert in_place.count() == len(rows) and once.exceptAll(in_place).isEmpty() and in_place.exceptAll(once).isEmpty()
