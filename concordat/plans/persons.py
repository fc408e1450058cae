"""Step 3: create graph items for WIAG persons not yet in the graph.

Functions ``name(spark, data_dir)`` return one DataFrame each; ``*_SQL`` constants state the
same results in SQL over the snapshot tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordat import profile
from concordat.functions.text import quoted
from concordat.operators import quality, summaries
from concordat.sources.snapshot import Snapshot


def person_office_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person described by their two highest-ranked distinct office texts."""
    return summaries.ranked_summary(Snapshot(spark, data_dir).wiag_offices)


OFFICE_TEXT_SQL = """
  coalesce(name, '')
  || CASE WHEN coalesce(institution, diocese) IS NOT NULL THEN ' ' || coalesce(institution, diocese) ELSE '' END
  || CASE WHEN coalesce(CASE WHEN date_begin IS NOT NULL AND date_end IS NOT NULL THEN date_begin || '-' || date_end
                             WHEN date_begin IS NOT NULL THEN date_begin
                             WHEN date_end IS NOT NULL THEN 'bis ' || date_end END, '') <> ''
          THEN ' ' || CASE WHEN date_begin IS NOT NULL AND date_end IS NOT NULL THEN date_begin || '-' || date_end
                           WHEN date_begin IS NOT NULL THEN date_begin ELSE 'bis ' || date_end END
          ELSE '' END
"""

RANKED_OFFICES_SQL = f"""
SELECT person_id, id, role_group_en, {OFFICE_TEXT_SQL} AS text,
  row_number() OVER (PARTITION BY person_id ORDER BY
    CASE role_group_fq_id WHEN 'Q648236' THEN 0 WHEN 'Q648232' THEN 1 WHEN 'Q648226' THEN 2 WHEN 'Q648233' THEN 3 ELSE 4 END,
    date_sort_key DESC NULLS FIRST, id) AS pos
FROM wiag_offices WHERE person_id IS NOT NULL
"""

PERSON_OFFICE_SUMMARY_SQL = f"""
WITH r AS ({RANKED_OFFICES_SQL}),
t AS (SELECT person_id, text, min(pos) AS pos FROM r GROUP BY person_id, text),
k AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY pos) AS rk FROM t)
SELECT person_id, string_agg(text, ', ' ORDER BY rk) AS summary_roles FROM k WHERE rk <= 2 GROUP BY person_id
"""


def best_role_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's English role group name of their top-ranked office."""
    return summaries.best_per_group(Snapshot(spark, data_dir).wiag_offices)


BEST_ROLE_GROUP_SQL = f"""
SELECT person_id, role_group_en AS best_role_group_en FROM ({RANKED_OFFICES_SQL}) WHERE pos = 1
"""


def person_role_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person the distinct exported role groups of their offices, sorted."""
    return summaries.group_values(Snapshot(spark, data_dir).wiag_offices)


EXPORTED_GROUPS_SQL = ", ".join(f"'{g}'" for g in profile.EXPORTED_GROUPS)

PERSON_ROLE_GROUPS_SQL = f"""
SELECT person_id, list_sort(list(DISTINCT role_group_fq_id)) AS groups FROM wiag_offices
WHERE role_group_fq_id IN ({EXPORTED_GROUPS_SQL}) AND person_id IS NOT NULL GROUP BY person_id
"""


def office_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offices and distinct persons per counted role group, zeros included, plus 'other'."""
    return group_counts(Snapshot(spark, data_dir))


def group_counts(s: Snapshot) -> DataFrame:
    """The check before an import: offices and persons per counted role group."""
    offices = s.wiag_offices
    expected = s.spark.createDataFrame([(g,) for g in profile.COUNTED_GROUPS], "role_group_fq_id string")
    counts = quality.outcome_counts(offices, "role_group_fq_id", expected=expected, other="other",
                                    distinct_of="person_id")
    return counts.select(
        F.col("role_group_fq_id").alias("group_id"), F.col("n").alias("offices"), F.col("distinct_n").alias("persons")
    )


OFFICE_GROUP_COUNTS_SQL = f"""
WITH e(g) AS (VALUES {", ".join(f"('{g}')" for g in profile.COUNTED_GROUPS)}, ('other')),
o AS (
  SELECT CASE WHEN role_group_fq_id IN (SELECT g FROM e WHERE g <> 'other') THEN role_group_fq_id ELSE 'other' END AS g, person_id
  FROM wiag_offices
)
SELECT e.g AS group_id, count(o.g) AS offices, count(DISTINCT o.person_id) AS persons
FROM e LEFT JOIN o ON o.g = e.g GROUP BY e.g
"""


def _candidates(s: Snapshot) -> DataFrame:
    return s.wiag_persons.filter(F.col("factgrid_id").isNull()).distinct()


def persons_without_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons to create who hold no office: a review set, so they are not silently dropped."""
    return without_offices(Snapshot(spark, data_dir))


def without_offices(s: Snapshot) -> DataFrame:
    holders = s.wiag_offices.select(F.col("person_id").alias("id"))
    return _candidates(s).join(holders, "id", "left_anti").select("id", "displayname", "biographical_dates")


PERSONS_WITHOUT_OFFICES_SQL = """
SELECT id, displayname, biographical_dates FROM (SELECT DISTINCT * FROM wiag_persons WHERE factgrid_id IS NULL) p
WHERE NOT EXISTS (SELECT 1 FROM wiag_offices o WHERE o.person_id = p.id)
"""


def persons_to_create(s: Snapshot) -> DataFrame:
    """The distinct WIAG person rows (ID as person_id) without a graph item whose person holds at least one office."""
    holders = s.wiag_offices.select(F.col("person_id").alias("id"))
    return _candidates(s).join(holders, "id", "left_semi").withColumnRenamed("id", "person_id")


def new_person_rows(s: Snapshot) -> DataFrame:
    """Creation records of persons not yet in the graph who hold at least one office."""
    offices = s.wiag_offices
    summary = summaries.ranked_summary(offices)
    best = summaries.best_per_group(offices)
    groups = summaries.group_values(offices)
    bio = F.col("biographical_dates")
    return (
        persons_to_create(s)
        .join(summary, "person_id")
        .join(best, "person_id")
        .join(groups, "person_id", "left")
        .select(
            "person_id",
            F.col("displayname").alias("label"),
            F.concat(bio, F.lit(", "), F.col("summary_roles")).alias("dde"),
            F.concat(bio, F.lit(", "), F.col("best_role_group_en")).alias("den"),
            "gsn", "gnd_id", "wikidata_id", "wikipedia",
            F.coalesce(F.col("groups"), F.array().cast("array<string>")).alias("groups"),
        )
    )


def import_new_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation records (labels, descriptions, identifiers, groups) for WIAG persons not in the graph."""
    return new_person_rows(Snapshot(spark, data_dir))


IMPORT_NEW_PERSONS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM wiag_persons WHERE factgrid_id IS NULL),
s AS ({PERSON_OFFICE_SUMMARY_SQL}), b AS ({BEST_ROLE_GROUP_SQL}), g AS ({PERSON_ROLE_GROUPS_SQL})
SELECT p.id AS person_id, p.displayname AS label, p.biographical_dates || ', ' || s.summary_roles AS dde,
  p.biographical_dates || ', ' || b.best_role_group_en AS den, p.gsn, p.gnd_id, p.wikidata_id, p.wikipedia,
  coalesce(g.groups, []) AS groups
FROM p JOIN s ON s.person_id = p.id JOIN b ON b.person_id = p.id LEFT JOIN g ON g.person_id = p.id
"""


# ---------------------------------------------------------------- creation blocks

# Columns of a person's creation block, in order; the flag says whether the value is quoted.
BLOCK_COLUMNS = (
    ("Lde", "label", True), ("Len", "label", True), ("Lfr", "label", True), ("Les", "label", True),
    ("Dde", "dde", True), ("Den", "den", True),
    ("P2", None, False), ("P131", None, False), ("P154", None, False),
    ("P601", "person_id", True), ("P76", "gnd_id", True), ("P472", "gsn", True),
    ("Swikidatawiki", "wikidata_id", True), ("Sdewiki", "wikipedia", True),
)
BLOCK_CONSTANTS = {"P2": profile.Q_HUMAN, "P131": profile.Q_PROJECT, "P154": profile.Q_MALE}


def block_lines(rows: DataFrame) -> DataFrame:
    """Creation records → one array of block lines per person: 'CREATE', then 'LAST⇥column⇥value'
    for each non-null value, then 'LAST⇥P165⇥group' per group. → person_id, lines."""
    items: list[Column] = []
    for col, source, is_quoted in BLOCK_COLUMNS:
        value = F.lit(BLOCK_CONSTANTS[col]) if source is None else F.col(source)
        if is_quoted:
            value = quoted(value)
        items.append(F.concat(F.lit(f"LAST\t{col}\t"), value))
    fixed = F.filter(F.array(F.lit("CREATE"), *items), lambda x: x.isNotNull())
    groups = F.transform(F.col("groups"), lambda g: F.concat(F.lit(f"LAST\t{profile.P_OFFICE}\t"), g))
    return rows.select("person_id", F.concat(fixed, groups).alias("lines"))


def person_create_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new person's creation block as numbered tab-separated lines."""
    blocks = block_lines(new_person_rows(Snapshot(spark, data_dir)))
    return blocks.select("person_id", F.posexplode("lines").alias("pos", "line")).select(
        "person_id", (F.col("pos") + 1).cast("int").alias("seq"), "line"
    )


def chapter_of_offices(offices: DataFrame) -> DataFrame:
    """Distinct (person_id, chapter) of offices at a cathedral chapter."""
    inst = F.col("institution")
    return offices.filter(inst.startswith(profile.CHAPTER_PREFIX)).select("person_id", inst.alias("chapter")).distinct()


def chapter_block_sizes(new_persons: DataFrame, offices: DataFrame) -> DataFrame:
    """New persons by cathedral chapter ('' for none) with the number of lines of their creation blocks."""
    blocks = block_lines(new_persons).select("person_id", F.size("lines").cast("int").alias("blocks"))
    by_chapter = blocks.join(chapter_of_offices(offices), "person_id", "left")
    return by_chapter.select(F.coalesce("chapter", F.lit("")).alias("chapter"), "person_id", "blocks")
