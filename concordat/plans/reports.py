"""Reports across the three systems: identifier validation, crosswalk, estimates and run health.

Functions ``name(spark, data_dir)`` return one DataFrame each; ``*_SQL`` constants state the
same results in SQL over the snapshot tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordat import profile
from concordat.functions.ids import PATTERNS, well_formed
from concordat.operators import extracts, graph
from concordat.operators.shape import bounded_broadcast
from concordat.plans import graph_links, offices, register
from concordat.sources.snapshot import Snapshot


# ---------------------------------------------------------------- identifier validation

def identifier_columns(s: Snapshot) -> list[tuple[str, str, DataFrame]]:
    """Every identifier column of the snapshot as (source, kind, DataFrame with one column 'value')."""
    t = s.fg_triples
    url = s.wiag_url_external
    links = graph.person_links(t)
    return [
        ("dpr_gsn.nummer", "gsn", s.dpr_gsn.select(F.col("nummer").alias("value"))),
        ("wiag_persons.gsn", "gsn", s.wiag_persons.select(F.col("gsn").alias("value"))),
        ("wiag_url_external.value", "gsn",
         url.filter(F.col("authority_id") == profile.AUTHORITY_GSN).select("value")),
        ("fg_triples.object", "gsn", t.filter(F.col("predicate") == profile.P_GSN).select(F.col("object").alias("value"))),
        ("dpr_persons.wiag", "wiag", s.dpr_persons.select(F.col("wiag").alias("value"))),
        ("wiag_item_corpus.id_public", "wiag", s.wiag_item_corpus.select(F.col("id_public").alias("value"))),
        ("wiag_persons.id", "wiag", s.wiag_persons.select(F.col("id").alias("value"))),
        ("wiag_offices.person_id", "wiag", s.wiag_offices.select(F.col("person_id").alias("value"))),
        ("fg_triples.object", "wiag", t.filter(F.col("predicate") == profile.P_WIAG_ID).join(
            links.select(F.col("qid").alias("subject")).distinct(), "subject", "left_semi").select(
            F.col("object").alias("value"))),
        ("dpr_persons.factgrid", "qid", s.dpr_persons.select(F.col("factgrid").alias("value"))),
        ("wiag_persons.factgrid_id", "qid", s.wiag_persons.select(F.col("factgrid_id").alias("value"))),
        ("wiag_offices.factgrid", "qid", s.wiag_offices.select(F.col("factgrid").alias("value"))),
        ("wiag_url_external.value", "qid",
         url.filter(F.col("authority_id") == profile.AUTHORITY_GRAPH).select("value")),
    ]


def malformed_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier values that break their format, per source column, with the number of rows holding each."""
    s = Snapshot(spark, data_dir)
    out = None
    for source, kind, df in identifier_columns(s):
        bad = df.filter(F.col("value").isNotNull() & ~well_formed(F.col("value"), kind)).select(
            F.lit(source).alias("source"), F.lit(kind).alias("kind"), "value")
        out = bad if out is None else out.unionByName(bad)
    return out.groupBy("source", "kind", "value").agg(F.count(F.lit(1)).alias("rows"))


def _malformed_sql() -> str:
    parts = []
    checks = [
        ("dpr_gsn.nummer", "gsn", "SELECT nummer AS v FROM dpr_gsn"),
        ("wiag_persons.gsn", "gsn", "SELECT gsn AS v FROM wiag_persons"),
        ("wiag_url_external.value", "gsn", "SELECT value AS v FROM wiag_url_external WHERE authority_id = 200"),
        ("fg_triples.object", "gsn", "SELECT object AS v FROM fg_triples WHERE predicate = 'P472'"),
        ("dpr_persons.wiag", "wiag", "SELECT wiag AS v FROM dpr_persons"),
        ("wiag_item_corpus.id_public", "wiag", "SELECT id_public AS v FROM wiag_item_corpus"),
        ("wiag_persons.id", "wiag", "SELECT id AS v FROM wiag_persons"),
        ("wiag_offices.person_id", "wiag", "SELECT person_id AS v FROM wiag_offices"),
        ("fg_triples.object", "wiag", "SELECT t.object AS v FROM fg_triples t WHERE t.predicate = 'P601' AND EXISTS "
                                      "(SELECT 1 FROM fg_triples h WHERE h.subject = t.subject AND h.predicate = 'P2' "
                                      "AND h.object = 'Q7')"),
        ("dpr_persons.factgrid", "qid", "SELECT factgrid AS v FROM dpr_persons"),
        ("wiag_persons.factgrid_id", "qid", "SELECT factgrid_id AS v FROM wiag_persons"),
        ("wiag_offices.factgrid", "qid", "SELECT factgrid AS v FROM wiag_offices"),
        ("wiag_url_external.value", "qid", "SELECT value AS v FROM wiag_url_external WHERE authority_id = 42"),
    ]
    for source, kind, sql in checks:
        parts.append(
            f"SELECT '{source}' AS source, '{kind}' AS kind, v AS value FROM ({sql}) "
            f"WHERE v IS NOT NULL AND NOT regexp_full_match(v, '{PATTERNS[kind]}')")
    return ("SELECT source, kind, value, count(*) AS rows FROM (" + " UNION ALL ".join(parts)
            + ") GROUP BY source, kind, value")


MALFORMED_IDENTIFIERS_SQL = _malformed_sql()


# ---------------------------------------------------------------- crosswalk

def cross_system_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each WIAG ID lined up across register, WIAG and graph, with a flag where all three agree."""
    s = Snapshot(spark, data_dir)
    reg = s.dpr_persons.filter((F.col("deleted") == 0) & F.col("wiag").isNotNull() & (F.col("wiag") != "")).select(
        F.col("wiag").alias("wiag_id"), F.col("id").alias("register_id"),
        F.lit(None).cast("string").alias("wiag_fg"), F.lit(None).cast("string").alias("graph_item"))
    wiag = s.wiag_persons.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("wiag_id"), F.lit(None).cast("long").alias("register_id"),
        F.col("factgrid_id").alias("wiag_fg"), F.lit(None).cast("string").alias("graph_item"))
    links = graph.person_links(s.fg_triples).select(
        F.col("value").alias("wiag_id"), F.lit(None).cast("long").alias("register_id"),
        F.lit(None).cast("string").alias("wiag_fg"), F.col("qid").alias("graph_item"))
    rows = reg.unionByName(wiag).unionByName(links)
    grouped = rows.groupBy("wiag_id").agg(
        F.array_sort(F.collect_set("register_id")).alias("register_ids"),
        F.array_sort(F.collect_set("wiag_fg")).alias("wiag_fg"),
        F.array_sort(F.collect_set("graph_item")).alias("graph_items"),
    )
    agree = (
        (F.size("graph_items") == 1) & (F.size("wiag_fg") == 1) & (F.size("register_ids") == 1)
        & (F.col("graph_items")[0] == F.col("wiag_fg")[0])
    )
    return grouped.select("wiag_id", "register_ids", "wiag_fg", "graph_items", agree.alias("agree"))


CROSS_SYSTEM_CROSSWALK_SQL = f"""
WITH r AS (SELECT wiag AS w, id FROM dpr_persons WHERE deleted = 0 AND wiag IS NOT NULL AND wiag <> ''),
p AS (SELECT id AS w, factgrid_id AS fg FROM wiag_persons),
g AS (SELECT value AS w, qid FROM ({graph_links.GRAPH_LINKS_SQL})),
k AS (SELECT w FROM r UNION SELECT w FROM p UNION SELECT w FROM g),
a AS (
  SELECT k.w AS wiag_id,
    coalesce((SELECT list_sort(list(DISTINCT id)) FROM r WHERE r.w = k.w), []) AS register_ids,
    coalesce((SELECT list_sort(list(DISTINCT fg) FILTER (WHERE fg IS NOT NULL)) FROM p WHERE p.w = k.w), []) AS wiag_fg,
    coalesce((SELECT list_sort(list(DISTINCT qid)) FROM g WHERE g.w = k.w), []) AS graph_items
  FROM k
)
SELECT *, len(graph_items) = 1 AND len(wiag_fg) = 1 AND len(register_ids) = 1 AND graph_items[1] = wiag_fg[1] AS agree
FROM a
"""


# ---------------------------------------------------------------- estimates

def approx_persons_per_group(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                             exact_below: int = 2000) -> DataFrame:
    """Distinct persons per role group, estimated with a HyperLogLog++ sketch (relative standard
    deviation ``rsd``); groups whose estimate is below ``exact_below`` are counted exactly, so
    small groups are never off. Both passes aggregate partially on the map side."""
    o = Snapshot(spark, data_dir).wiag_offices.select("role_group_fq_id", "person_id")
    est = o.groupBy("role_group_fq_id").agg(F.approx_count_distinct("person_id", rsd).alias("est"))
    small = est.filter(F.col("est") < exact_below).select("role_group_fq_id")
    exact = (
        o.filter(F.col("person_id").isNotNull())
        .join(bounded_broadcast(small), o["role_group_fq_id"].eqNullSafe(small["role_group_fq_id"]), "left_semi")
        .groupBy("role_group_fq_id").agg(F.count_distinct("person_id").alias("exact"))
    )
    return est.join(exact, est["role_group_fq_id"].eqNullSafe(exact["role_group_fq_id"]), "left").select(
        est["role_group_fq_id"], F.coalesce(F.col("exact"), F.col("est")).cast("double").alias("persons"))


APPROX_PERSONS_PER_GROUP_SQL = """
SELECT role_group_fq_id, CAST(count(DISTINCT person_id) AS DOUBLE) AS persons FROM wiag_offices GROUP BY role_group_fq_id
"""


def approx_shared_gsns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many GSNs the register, WIAG and the graph share, pairwise and all together.

    One pass: each distinct GSN gets a bit per system (a partial aggregation, so a GSN held by
    very many rows costs one row per map task), then the sets and intersections are counted.
    """
    s = Snapshot(spark, data_dir)
    reg = extracts.active_links(s.dpr_items, s.dpr_persons, s.dpr_gsn).select(F.col("gsn"), F.lit(1).alias("bit"))
    wiag = s.wiag_url_external.filter(F.col("authority_id") == profile.AUTHORITY_GSN).select(
        F.col("value").alias("gsn"), F.lit(2).alias("bit"))
    grph = s.fg_triples.filter(F.col("predicate") == profile.P_GSN).select(F.col("object").alias("gsn"), F.lit(4).alias("bit"))
    bits = (
        reg.unionByName(wiag).unionByName(grph).filter(F.col("gsn").isNotNull())
        .groupBy("gsn").agg(F.bit_or("bit").alias("m"))
    )
    combos = [("register", 1), ("wiag", 2), ("graph", 4), ("register&wiag", 3), ("register&graph", 5),
              ("wiag&graph", 6), ("all", 7)]
    counts = bits.agg(*[F.sum(((F.col("m").bitwiseAND(mask)) == mask).cast("long")).alias(f"c{mask}")
                        for _, mask in combos])
    stacked = F.expr("stack({}, {})".format(
        len(combos), ", ".join(f"'{name}', c{mask}" for name, mask in combos)))
    return counts.select(stacked.alias("sets", "n")).select(
        "sets", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("estimate"))


APPROX_SHARED_GSNS_SQL = f"""
WITH r AS (SELECT DISTINCT gsn FROM ({register.ACTIVE_REGISTER_LINKS_SQL}) WHERE gsn IS NOT NULL),
w AS (SELECT DISTINCT value AS gsn FROM wiag_url_external WHERE authority_id = 200 AND value IS NOT NULL),
g AS (SELECT DISTINCT object AS gsn FROM fg_triples WHERE predicate = 'P472')
SELECT 'register' AS sets, CAST((SELECT count(*) FROM r) AS DOUBLE) AS estimate
UNION ALL SELECT 'wiag', (SELECT count(*) FROM w)
UNION ALL SELECT 'graph', (SELECT count(*) FROM g)
UNION ALL SELECT 'register&wiag', (SELECT count(*) FROM r JOIN w USING (gsn))
UNION ALL SELECT 'register&graph', (SELECT count(*) FROM r JOIN g USING (gsn))
UNION ALL SELECT 'wiag&graph', (SELECT count(*) FROM w JOIN g USING (gsn))
UNION ALL SELECT 'all', (SELECT count(*) FROM r JOIN w USING (gsn) JOIN g USING (gsn))
"""


# ---------------------------------------------------------------- run health

def sync_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outcome of every sync job for one run, counted, with change sets over the plausible
    size flagged."""
    s = Snapshot(spark, data_dir)
    spark_ = s.spark
    parts = [
        register.register_id_sync(s)["changes"].select(F.lit("register_wiag").alias("job"), F.lit("update").alias("outcome")),
        graph_links._classified(s).select(F.lit("graph_links").alias("job"), F.col("outcome")),
        graph_links.graph_link_sync(s)["changes"].select(F.lit("graph_links").alias("job"), F.col("kind").alias("outcome")),
        register.register_link_triage(s)["triage"].distinct().select(F.lit("register_fg").alias("job"), "outcome"),
        register._live_gsn_changes(s).select(F.lit("graph_gsn").alias("job"), F.lit("update").alias("outcome")),
        offices.annotate_offices(s).select(
            F.lit("offices").alias("job"), F.coalesce(F.col("blocked_by"), F.lit("emitted")).alias("outcome")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("job", "outcome").agg(F.count(F.lit(1)).alias("n"))
    expected = spark_.createDataFrame(HEALTH_OUTCOMES, "job string, outcome string")
    full = expected.join(counts, ["job", "outcome"], "full").fillna(0, ["n"])
    change = F.col("outcome").isin("update", "replace", "backfill", "fill")
    return full.select("job", "outcome", F.col("n").cast("long").alias("n"),
                       (change & (F.col("n") > profile.PLAUSIBLE_CHANGES)).alias("over_limit"))


# Outcomes reported even when they do not occur in a run.
HEALTH_OUTCOMES = [
    ("register_wiag", "update"),
    ("graph_links", "ok"), ("graph_links", "conflict"), ("graph_links", "outdated"),
    ("graph_links", "missing_backlink"), ("graph_links", "unresolved"),
    ("graph_links", "replace"), ("graph_links", "backfill"),
    ("register_fg", "orphan"), ("register_fg", "fill"), ("register_fg", "conflict"),
    ("graph_gsn", "update"),
    ("offices", "emitted"), ("offices", "place"), ("offices", "scope"), ("offices", "role"),
    ("offices", "person"), ("offices", "institution_role:not_found"), ("offices", "institution_role:ambiguous"),
    ("offices", "date"),
]
