"""Date jobs over the office export: parsing report, qualifiers, office periods and rule coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concordat.functions.dates import qualifier_values, with_parsed_date
from concordat.operators.periods import normalize_periods, with_parsed_texts
from concordat.sources.snapshot import Snapshot


def date_texts(offices: DataFrame) -> DataFrame:
    """All non-null begin and end texts of the offices, repeats kept → text."""
    return (
        offices.select(F.col("date_begin").alias("text"))
        .unionByName(offices.select(F.col("date_end").alias("text")))
        .filter(F.col("text").isNotNull())
    )


def _parsed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = date_texts(Snapshot(spark, data_dir).wiag_offices).distinct()
    return with_parsed_date(texts, "text", "p")


def normalize_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text with its rule, year, precision, time literal or error."""
    return _parsed_texts(spark, data_dir).select(
        "text", F.col("p.rule").alias("rule"), F.col("p.year").alias("year"),
        F.col("p.precision").alias("precision"), F.col("p.time").alias("time"), F.col("p.error").alias("error"),
    )


def date_bounds_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text with its bound and ordered qualifiers (coded items or quoted text)."""
    return _parsed_texts(spark, data_dir).select(
        "text", F.col("p.bound").alias("bound"),
        qualifier_values(F.col("p")).alias("qualifiers"),
    )


def office_periods(offices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Offices → (periods: id, clauses, error; rejects: id, error, failing_text)."""
    periods = normalize_periods(offices.select("id", "date_begin", "date_end"))
    rejects = periods.filter(F.col("error").isNotNull()).select("id", "error", "failing_text")
    return periods.select("id", "clauses", "error"), rejects


def normalize_office_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each office row's date clauses from its begin and end text; failing offices carry the error."""
    periods, _rejects = office_periods(Snapshot(spark, data_dir).wiag_offices)
    return periods


_JH = r"(Jh\.|Jahrhundert)"
_JHS = r"(Jhs\.|Jahrhunderts?)"
# The rule patterns in the SQL engine's regular-expression syntax, in rule order.
_SQL_RULES = [
    r"^([0-9]{1,2})\. " + _JH,
    r"^([0-9])\. Hälfte (des )?([0-9]{1,2})\. " + _JHS,
    r"^([\pL\pN_]+) Viertel des ([0-9]{1,2})\. " + _JHS,
    r"^frühes ([0-9]{1,2})\. " + _JH,
    r"^spätes ([0-9]{1,2})\. " + _JH,
    r"^(Anfang|Mitte|Ende) ([0-9]{1,2})\. " + _JH,
    r"^([0-9]{3,4})er Jahre",
    r"^Wende zum ([0-9]{1,2})\. " + _JH,
    r"^Anfang der ([0-9]{3,4})er Jahre",
    r"^\(([0-9]{3,4})\s?\?\) ([0-9]{3,4})",
    r"^zwischen ([0-9]{3,4}) und ([0-9]{3,4})",
    r"^([0-9]{3,4})/([0-9]{3,4})",
    r"^(wohl )?(?:(kurz )?(?:bis|vor|spätestens|nach|frühestens|ab|zwischen) )?((?:etwa|ca\.|um) )?([0-9]{3,4})(\?)?",
]


def _g(rule: int, group: int) -> str:
    return f"TRY_CAST(regexp_extract(text, '{_SQL_RULES[rule - 1]}', {group}) AS INTEGER)"


def _s(rule: int, group: int) -> str:
    return f"regexp_extract(text, '{_SQL_RULES[rule - 1]}', {group})"


DATE_TEXT_PARSE_SQL = f"""
WITH t AS (
  SELECT DISTINCT text FROM (SELECT date_begin AS text FROM wiag_offices UNION ALL SELECT date_end FROM wiag_offices)
  WHERE text IS NOT NULL
),
r AS (
  SELECT text,
    contains(text, 'bis') OR contains(text, 'vor') OR contains(text, 'spätestens') AS ante,
    contains(text, 'nach') OR contains(text, 'frühestens') OR contains(text, 'ab') OR contains(text, 'zwischen') AS post,
    CASE {" ".join(f"WHEN regexp_matches(text, '{p}') THEN {i + 1}" for i, p in enumerate(_SQL_RULES))} END AS rule
  FROM t
),
y AS (
  SELECT *, CASE rule
    WHEN 1 THEN 100 * {_g(1, 1)}
    WHEN 2 THEN 100 * ({_g(2, 3)} - 1) + 50 * ({_g(2, 1)} - 1) + 25
    WHEN 3 THEN 100 * ({_g(3, 2)} - 1) + CASE {_s(3, 1)} WHEN 'erstes' THEN 13 WHEN 'zweites' THEN 38
                                                         WHEN 'drittes' THEN 63 WHEN 'viertes' THEN 88 END
    WHEN 4 THEN 100 * ({_g(4, 1)} - 1) + 10
    WHEN 5 THEN 100 * {_g(5, 1)} - 10
    WHEN 6 THEN 100 * ({_g(6, 2)} - 1) + CASE {_s(6, 1)} WHEN 'Anfang' THEN 17 WHEN 'Mitte' THEN 50 ELSE 83 END
    WHEN 7 THEN {_g(7, 1)}
    WHEN 8 THEN 100 * ({_g(8, 1)} - 1) - 10
    WHEN 9 THEN {_g(9, 1)}
    WHEN 10 THEN {_g(10, 2)}
    WHEN 11 THEN {_g(11, 1)}
    WHEN 12 THEN {_g(12, 1)}
    WHEN 13 THEN {_g(13, 4)}
  END AS year,
  CASE WHEN rule IN (7, 9) THEN 8 WHEN rule >= 10 THEN 9 ELSE 7 END AS precision
  FROM r
),
e AS (
  SELECT *, CASE WHEN ante AND post THEN 'both_bounds' WHEN text = '?' THEN NULL
                 WHEN rule IS NULL OR year IS NULL THEN 'no_rule' WHEN year < 1 THEN 'bad_year' END AS error
  FROM y
)
SELECT text, ante, post, error, error IS NULL AND text <> '?' AS valid,
  CASE WHEN error IS NULL AND text <> '?' THEN rule END AS rule,
  CASE WHEN error IS NULL AND text <> '?' THEN year END AS year,
  CASE WHEN error IS NULL AND text <> '?' THEN precision END AS precision,
  CASE WHEN error IS NULL AND text <> '?' THEN '+' || lpad(CAST(year AS VARCHAR), 4, '0') || '-00-00T00:00:00Z/'
       || CAST(precision AS VARCHAR) || CASE WHEN year < 1582 THEN '/J' ELSE '' END END AS time
FROM e
"""

NORMALIZE_DATE_TEXT_SQL = f"SELECT text, rule, year, precision, time, error FROM ({DATE_TEXT_PARSE_SQL})"

DATE_BOUNDS_QUALIFIERS_SQL = f"""
SELECT text,
  CASE WHEN ante AND post THEN NULL WHEN ante THEN 'ante' WHEN post THEN 'post' END AS bound,
  CASE WHEN NOT valid THEN NULL
       WHEN rule IN (1, 7) THEN []
       WHEN rule = 12 THEN CASE WHEN {_g(12, 2)} - {_g(12, 1)} = 1 THEN ['Q912616'] ELSE ['"' || text || '"'] END
       WHEN rule = 13 THEN CASE WHEN {_s(13, 5)} <> '' THEN ['"' || text || '"']
            ELSE list_filter([CASE WHEN {_s(13, 1)} <> '' THEN 'Q23356' END,
                              CASE WHEN {_s(13, 3)} <> '' THEN 'Q10' END,
                              CASE WHEN {_s(13, 2)} <> '' THEN CASE WHEN ante THEN 'Q255211' ELSE 'Q266009' END END],
                             lambda x: x IS NOT NULL) END
       ELSE ['"' || text || '"'] END AS qualifiers
FROM ({DATE_TEXT_PARSE_SQL})
"""


def office_date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offices whose begin or end text fails to parse, with the error and the failing text."""
    _periods, rejects = office_periods(Snapshot(spark, data_dir).wiag_offices)
    return rejects


def plain_year(parsed: Column) -> Column:
    """The year of a parsed date that names just a year, without bound or qualifier; else null."""
    plain = (parsed["precision"] == 9) & parsed["bound"].isNull() & parsed["text_qualifier"].isNull() & (F.size(parsed["coded"]) == 0)
    return F.when(plain, parsed["year"])


def offices_outside_life(offices: DataFrame, persons: DataFrame) -> DataFrame:
    """Offices that end before they begin, or begin or end outside their holder's life, one row per reason.

    → id, person_id, date_begin, date_end, birth, death, reason. Only plain years count; of several births of a person the
    earliest does, of several deaths the latest. The same year is never a fault.
    """
    dated = with_parsed_texts(offices.select("id", "person_id", "date_begin", "date_end").distinct(), [("date_begin", "b"), ("date_end", "e")])
    dated = dated.select("id", "person_id", "date_begin", "date_end", plain_year(F.col("b")).alias("begins"), plain_year(F.col("e")).alias("ends"))
    dated = dated.filter(F.coalesce("begins", "ends").isNotNull())
    lives = with_parsed_texts(persons.select("id", "date_of_birth", "date_of_death"), [("date_of_birth", "b"), ("date_of_death", "d")])
    lives = lives.groupBy(F.col("id").alias("person_id")).agg(F.min(plain_year(F.col("b"))).alias("birth"), F.max(plain_year(F.col("d"))).alias("death"))
    lives = lives.filter(F.coalesce("birth", "death").isNotNull())
    first, last = F.least("begins", "ends"), F.greatest("begins", "ends")  # nulls don't count
    reasons = F.array(
        F.when(F.col("ends") < F.col("begins"), "end_before_begin"),
        F.when(first < F.col("birth"), "before_birth"),
        F.when(last > F.col("death"), "after_death"),
    )
    found = dated.join(lives, "person_id", "left").withColumn("reason", F.explode(F.array_compact(reasons)))
    return found.select("id", "person_id", "date_begin", "date_end", "birth", "death", "reason")


def impossible_office_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offices whose dates can't be right, with the reason."""
    s = Snapshot(spark, data_dir)
    return offices_outside_life(s.wiag_offices, s.wiag_persons)


def date_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date texts counted per parsing rule and error, with up to three example texts each.

    Texts are first counted per distinct value (a partial aggregation), so a very common text
    costs one row; the examples are the three smallest texts of each group, taken with a ranked
    window that Spark limits per partition before the shuffle.
    """
    texts = date_texts(Snapshot(spark, data_dir).wiag_offices)
    per_text = with_parsed_date(texts.groupBy("text").agg(F.count(F.lit(1)).alias("n")), "text", "p")
    per_text = per_text.select("text", "n", F.col("p.rule").alias("rule"), F.col("p.error").alias("error"))
    counts = per_text.groupBy("rule", "error").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("rule", "error").orderBy("text")
    examples = (
        per_text.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= 3)
        .groupBy("rule", "error")
        .agg(F.array_sort(F.collect_list("text")).alias("examples"))
    )
    return counts.join(examples, [counts.rule.eqNullSafe(examples.rule), counts.error.eqNullSafe(examples.error)]).select(
        counts.rule, counts.error, counts.n.cast("long").alias("n"), examples.examples
    )
