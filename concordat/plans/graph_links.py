"""Graph-side jobs: graph extracts, the WIAG ID links of graph persons and their audits.

Functions ``name(spark, data_dir)`` return one DataFrame each; ``*_SQL`` constants state the
same results in SQL over the snapshot tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordat import profile
from concordat.functions.text import sql_double_quoted, sql_string
from concordat.operators import graph, quality, reconcile
from concordat.operators.shape import with_sequence
from concordat.sources.registry import flatten_registry
from concordat.sources.snapshot import Snapshot

GRAPH_LINKS_SQL = """
SELECT DISTINCT t.subject AS qid, t.object AS value FROM fg_triples t
WHERE t.predicate = 'P601'
  AND EXISTS (SELECT 1 FROM fg_triples h WHERE h.subject = t.subject AND h.predicate = 'P2' AND h.object = 'Q7')
"""


# ---------------------------------------------------------------- graph extracts

def graph_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All values of the three identifier properties: WIAG IDs of persons, GSNs, institution numbers."""
    t = Snapshot(spark, data_dir).fg_triples
    runs = [(profile.P_WIAG_ID, profile.Q_HUMAN), (profile.P_GSN, None), (profile.P_INSTITUTION_NUMBER, None)]
    out = None
    for prop, cls in runs:
        part = graph.property_values(t, prop, cls).select(F.lit(prop).alias("prop"), "item", "value")
        out = part if out is None else out.unionByName(part)
    return out


GRAPH_PROPERTY_VALUES_SQL = f"""
SELECT 'P601' AS prop, qid AS item, value FROM ({GRAPH_LINKS_SQL})
UNION ALL SELECT DISTINCT 'P472', subject, object FROM fg_triples WHERE predicate = 'P472'
UNION ALL SELECT DISTINCT 'P471', subject, object FROM fg_triples WHERE predicate = 'P471'
"""


def class_members_transitive(spark: SparkSession, data_dir: str, root: str = profile.Q_DIOCESE) -> DataFrame:
    """Instances of a class or of any class below it, with the least number of subclass hops."""
    return graph.class_members(Snapshot(spark, data_dir).fg_triples, root)


CLASS_MEMBERS_SQL = """
WITH RECURSIVE below(cls, hops) AS (
  SELECT 'Q164535', 0
  UNION
  SELECT t.subject, b.hops + 1 FROM fg_triples t JOIN below b ON t.object = b.cls
  WHERE t.predicate = 'P3' AND b.hops < 64
),
c AS (SELECT cls, min(hops) AS hops FROM below GROUP BY cls)
SELECT t.subject AS item, CAST(min(c.hops) AS INTEGER) AS hops
FROM fg_triples t JOIN c ON t.object = c.cls WHERE t.predicate = 'P2' GROUP BY t.subject
"""


def diocese_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diocese lookup: labels (de/en) × aliases × WIAG IDs of every diocese item."""
    return graph.diocese_catalogue(Snapshot(spark, data_dir).fg_triples)


DIOCESE_LABELS_SQL = f"""
WITH d AS (SELECT item FROM ({CLASS_MEMBERS_SQL})),
l AS (SELECT subject, object FROM fg_triples WHERE predicate = 'label' AND lang IN ('de', 'en')),
a AS (SELECT subject, CASE WHEN starts_with(object, 'BITECA') OR starts_with(object, 'BETA') THEN '' ELSE object END AS alt
      FROM fg_triples WHERE predicate = 'alias'),
w AS (SELECT subject, object FROM fg_triples WHERE predicate = 'P601')
SELECT DISTINCT d.item AS fg_diocese_id, l.object AS dioc_label, a.alt AS dioc_alt, w.object AS dioc_wiag_id
FROM d JOIN l ON l.subject = d.item LEFT JOIN a ON a.subject = d.item LEFT JOIN w ON w.subject = d.item
"""


def institution_role_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution-role items with their German labels: the catalogue office matching searches."""
    return graph.institution_role_catalogue(Snapshot(spark, data_dir).fg_triples)


INSTITUTION_ROLE_LABELS_SQL = """
SELECT DISTINCT r.subject AS fg_inst_role_id, l.object AS inst_role
FROM fg_triples r JOIN fg_triples l ON l.subject = r.subject AND l.predicate = 'label' AND l.lang = 'de'
WHERE r.predicate = 'P2' AND r.object = 'Q257052'
"""


def graph_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution numbers mapped to the one graph item holding each; shared numbers dropped."""
    kept, _review = graph.institutions(Snapshot(spark, data_dir).fg_triples)
    return kept


GRAPH_INSTITUTIONS_SQL = """
WITH p AS (
  SELECT DISTINCT subject AS fg_institution_id, CAST(object AS BIGINT) AS fg_gsn_id FROM fg_triples
  WHERE predicate = 'P471' AND regexp_full_match(object, '[0-9]+') AND length(object) <= 18
)
SELECT min(fg_institution_id) AS fg_institution_id, fg_gsn_id FROM p GROUP BY fg_gsn_id
HAVING count(DISTINCT fg_institution_id) = 1
"""


def flatten_registry_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lookup responses → one row per requested ID: current ID, linked graph item, status."""
    return flatten_registry(Snapshot(spark, data_dir).registry_responses)


# ---------------------------------------------------------------- step 2: graph WIAG links

def _links(s: Snapshot) -> DataFrame:
    return s.derived("graph_links", lambda: graph.person_links(s.fg_triples))


def _classified(s: Snapshot) -> DataFrame:
    return s.derived("classified_links",
                     lambda: reconcile.classify_links(_links(s), flatten_registry(s.registry_responses)))


def classify_graph_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each graph person's WIAG link checked against the stored lookup answer."""
    return _classified(Snapshot(spark, data_dir))


def _mismatch(s: Snapshot) -> DataFrame:
    return reconcile.backlink_mismatch(_links(s), s.wiag_persons)


def backlink_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph persons whose WIAG ID differs from the one WIAG stores for the same graph item."""
    return _mismatch(Snapshot(spark, data_dir))


BACKLINK_MISMATCH_SQL = f"""
SELECT DISTINCT l.qid, l.value AS old, w.id AS new
FROM ({GRAPH_LINKS_SQL}) l JOIN wiag_persons w ON w.factgrid_id = l.qid
WHERE w.id IS DISTINCT FROM l.value
"""


def _outdated(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") == "outdated").select(
        "qid", F.col("requested_id").alias("old"), F.col("current_id").alias("new")
    )


def _replacements(s: Snapshot) -> DataFrame:
    return s.derived("replacements", lambda: reconcile.replacement_set(_mismatch(s), _outdated(_classified(s))))


def graph_replacement_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatch and outdated-link changes as one distinct set of WIAG ID replacements."""
    return _replacements(Snapshot(spark, data_dir))


def one_way_wiag_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """WIAG persons naming a graph item while no graph person holds their WIAG ID."""
    s = Snapshot(spark, data_dir)
    return reconcile.one_way_links(s.wiag_persons, _links(s))


ONE_WAY_WIAG_LINKS_SQL = f"""
SELECT DISTINCT w.id AS wiag_id, w.factgrid_id AS wiag_fg_id FROM wiag_persons w
WHERE w.factgrid_id IS NOT NULL AND w.id NOT IN (SELECT value FROM ({GRAPH_LINKS_SQL}))
"""


def backfill_wiag_fg_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph IDs to add to WIAG persons that lack one, sparing protected bishop entries."""
    s = Snapshot(spark, data_dir)
    return reconcile.backfill_links(_links(s), s.wiag_persons)


BACKFILL_WIAG_FG_LINKS_SQL = f"""
SELECT DISTINCT l.qid AS fg_id, w.id AS wiag_id
FROM ({GRAPH_LINKS_SQL}) l JOIN wiag_persons w ON w.id = l.value
WHERE w.factgrid_id IS NULL AND NOT starts_with(w.id, 'WIAG-Pers-EPISCGatz')
"""


def graph_link_sync(s: Snapshot) -> dict[str, DataFrame]:
    """Step 2: replace outdated or wrong WIAG IDs on graph persons, then backfill graph IDs in WIAG.

    Returns the change rows (kind replace/backfill), the audits before and after the update,
    the classification review sets, the projected graph links and the rendered outputs.
    """
    links = _links(s)
    classified = _classified(s)
    replacements = reconcile.replacement_set(_mismatch(s), _outdated(classified))
    projected = reconcile.apply_replacements(links, replacements)
    backfill = reconcile.backfill_links(projected, s.wiag_persons)
    changes = (
        replacements.select(F.lit("replace").alias("kind"), "qid", "old", "new")
        .unionByName(backfill.select(
            F.lit("backfill").alias("kind"), F.col("fg_id").alias("qid"),
            F.lit(None).cast("string").alias("old"), F.col("wiag_id").alias("new")))
        .distinct()
    )
    return {
        "changes": changes,
        "audit_before": link_audits(links, s.wiag_persons),
        "audit_after": link_audits(projected, s.wiag_persons),
        "repeated_wiag_id_review": quality.duplicate_keys(s.wiag_persons, "id"),
        "conflict_review": classified.filter(F.col("outcome") == "conflict"),
        "unresolved_review": classified.filter(F.col("outcome") == "unresolved"),
        "ambiguous_review": replacements.filter(F.col("ambiguous")),
        "edit_rows": replacement_rows(replacements),
        "projected_links": projected,
        "insert_rows": insert_rows(backfill),
        "backfill_review": backfill,
    }


def sync_graph_wiag_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """WIAG ID replacements on graph persons, then graph links to backfill in WIAG (kind, qid, old, new)."""
    return graph_link_sync(Snapshot(spark, data_dir))["changes"]


def replacement_rows(replacements: DataFrame) -> DataFrame:
    """Edit-file rows for unambiguous replacements: qid,-P601,P601 with tripled quotes."""
    from concordat.plans.register import graph_csv_line
    return replacements.filter(~F.col("ambiguous")).select(
        "qid", "old", "new", graph_csv_line(F.col("qid"), F.col("old"), F.col("new")).alias("line")
    )


def graph_replacement_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """WIAG ID replacements rendered as graph edit CSV rows (header qid,-P601,P601)."""
    return replacement_rows(_replacements(Snapshot(spark, data_dir)))


def insert_rows(backfill: DataFrame) -> DataFrame:
    """One SQL insert per backfilled link, adding the graph ID as an external identifier in WIAG."""
    line = F.concat(
        F.lit("INSERT INTO url_external (item_id, value, authority_id) SELECT item_id, "),
        sql_string(F.col("fg_id")),
        F.lit(f", {profile.AUTHORITY_GRAPH} FROM item_corpus WHERE id_public = "),
        sql_double_quoted(F.col("wiag_id")),
        F.lit(";"),
    )
    return backfill.select("fg_id", "wiag_id", line.alias("line"))


def url_insert_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL insert statements for the backfilled graph links (the lock lines wrap them in the file)."""
    s = Snapshot(spark, data_dir)
    return insert_rows(reconcile.backfill_links(_links(s), s.wiag_persons))


URL_INSERT_SCRIPT_SQL = f"""
SELECT fg_id, wiag_id,
  'INSERT INTO url_external (item_id, value, authority_id) SELECT item_id, ''' || replace(fg_id, '''', '''''')
  || ''', 42 FROM item_corpus WHERE id_public = ' || chr(34) || replace(wiag_id, chr(34), chr(34) || chr(34)) || chr(34) || ';' AS line
FROM ({BACKFILL_WIAG_FG_LINKS_SQL})
"""


# ---------------------------------------------------------------- audits

def link_audits(links: DataFrame, wiag_persons: DataFrame) -> DataFrame:
    """One-to-one and one-way audits of graph links (qid, value) → check, key_value, ref."""
    qid_dups = quality.duplicate_keys(links, "qid").select(
        F.lit("graph_qid").alias("check"), F.col("qid").alias("key_value"), F.col("value").alias("ref"))
    wiag_dups = quality.duplicate_keys(links, "value").select(
        F.lit("graph_wiag").alias("check"), F.col("value").alias("key_value"), F.col("qid").alias("ref"))
    one_way = reconcile.one_way_links(wiag_persons, links).select(
        F.lit("one_way").alias("check"), F.col("wiag_id").alias("key_value"), F.col("wiag_fg_id").alias("ref"))
    return qid_dups.unionByName(wiag_dups).unionByName(one_way)


def reaudit_after_link_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link audits rerun on the graph links as they will be after the unambiguous replacements."""
    s = Snapshot(spark, data_dir)
    replacements = _replacements(s).filter(~F.col("ambiguous"))
    projected = reconcile.apply_replacements(_links(s), replacements)
    return link_audits(projected, s.wiag_persons).distinct()


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row whose key repeats, on both sides of each cross-reference, numbered in key order."""
    s = Snapshot(spark, data_dir)
    wp = s.wiag_persons
    reg = s.dpr_persons.filter(F.col("deleted") == 0)
    links = _links(s)
    parts = [
        quality.duplicate_keys(wp, "gsn", ignore=profile.IGNORED_GSNS).select(
            F.lit("persons_gsn").alias("check"), F.col("gsn").alias("key_value"), F.col("id").alias("ref"), "n"),
        quality.duplicate_keys(wp, "id").select(
            F.lit("persons_id").alias("check"), F.col("id").alias("key_value"), F.col("id").alias("ref"), "n"),
        quality.duplicate_keys(reg, "wiag").select(
            F.lit("register_wiag").alias("check"), F.col("wiag").alias("key_value"),
            F.col("id").cast("string").alias("ref"), "n"),
        quality.duplicate_keys(links, "qid").select(
            F.lit("graph_qid").alias("check"), F.col("qid").alias("key_value"), F.col("value").alias("ref"), "n"),
        quality.duplicate_keys(links, "value").select(
            F.lit("graph_wiag").alias("check"), F.col("value").alias("key_value"), F.col("qid").alias("ref"), "n"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    order = [F.col("check").asc_nulls_last(), F.col("key_value").asc_nulls_last(), F.col("ref").asc_nulls_last()]
    return with_sequence(rows, order).select("check", "key_value", "ref", "n", "seq")


DUPLICATE_KEY_AUDIT_SQL = f"""
WITH l AS ({GRAPH_LINKS_SQL}),
r AS (
  SELECT 'persons_gsn' AS "check", gsn AS key_value, id AS ref, count(*) OVER (PARTITION BY gsn) AS n
  FROM wiag_persons WHERE gsn IS NULL OR gsn NOT IN ('046-02872-001', '007-00413-001')
  UNION ALL SELECT 'persons_id', id, id, count(*) OVER (PARTITION BY id) FROM wiag_persons
  UNION ALL SELECT 'register_wiag', wiag, CAST(id AS VARCHAR), count(*) OVER (PARTITION BY wiag) FROM dpr_persons WHERE deleted = 0
  UNION ALL SELECT 'graph_qid', qid, value, count(*) OVER (PARTITION BY qid) FROM l
  UNION ALL SELECT 'graph_wiag', value, qid, count(*) OVER (PARTITION BY value) FROM l
)
SELECT "check", key_value, ref, n, row_number() OVER (ORDER BY "check", key_value NULLS LAST, ref NULLS LAST) AS seq
FROM r WHERE n > 1
"""


def null_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a missing key: persons without GSN, register persons without WIAG ID, offices
    without role group (one row per person)."""
    s = Snapshot(spark, data_dir)
    persons = quality.null_keys(s.wiag_persons.select("id", "gsn"), "gsn").select(
        F.lit("persons_gsn").alias("check"), F.col("id").alias("ref"), F.lit(None).cast("long").alias("row_id"))
    register = quality.null_keys(s.dpr_persons.select("id", "wiag"), "wiag").select(
        F.lit("register_wiag").alias("check"), F.col("id").cast("string").alias("ref"),
        F.lit(None).cast("long").alias("row_id"))
    offices = quality.null_keys(
        s.wiag_offices.select("person_id", "id", "role_group"), "role_group", one_per="person_id", order="id"
    ).select(F.lit("offices_group").alias("check"), F.col("person_id").alias("ref"), F.col("id").alias("row_id"))
    return persons.unionByName(register).unionByName(offices)


NULL_KEY_AUDIT_SQL = """
SELECT 'persons_gsn' AS "check", id AS ref, CAST(NULL AS BIGINT) AS row_id FROM wiag_persons WHERE gsn IS NULL
UNION ALL SELECT 'register_wiag', CAST(id AS VARCHAR), NULL FROM dpr_persons WHERE wiag IS NULL
UNION ALL SELECT 'offices_group', person_id, min(id) FROM wiag_offices WHERE role_group IS NULL GROUP BY person_id
"""


FLATTEN_REGISTRY_RESPONSES_SQL = """
WITH latest AS (
  SELECT requested_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY requested_id ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
    FROM registry_responses
  ) WHERE rn = 1
),
j AS (SELECT requested_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM latest),
f AS (
  SELECT requested_id, doc,
    coalesce(json_type(doc) = 'OBJECT' AND json_type(doc, '$.persons[0].wiagId') = 'VARCHAR', false) AS readable
  FROM j
)
SELECT requested_id,
  CASE WHEN readable THEN json_extract_string(doc, '$.persons[0].wiagId') END AS current_id,
  CASE WHEN readable THEN regexp_extract(json_extract_string(doc, '$.persons[0].identifier.Factgrid'), '[^/]*$') END AS linked_id,
  CASE WHEN readable THEN 'resolved' ELSE 'unresolved' END AS status
FROM f
"""

CLASSIFY_GRAPH_LINKS_SQL = f"""
WITH l AS ({GRAPH_LINKS_SQL}), r AS ({FLATTEN_REGISTRY_RESPONSES_SQL}),
j AS (SELECT l.qid, l.value AS requested_id, r.current_id, r.linked_id, r.status FROM l LEFT JOIN r ON r.requested_id = l.value)
SELECT qid, requested_id, current_id, linked_id,
  CASE WHEN status IS NULL OR status = 'unresolved' THEN NULL ELSE current_id <> requested_id END AS redirected,
  CASE WHEN status IS NULL OR status = 'unresolved' THEN 'unresolved'
       WHEN linked_id = qid THEN 'ok'
       WHEN linked_id IS NOT NULL THEN 'conflict'
       WHEN current_id <> requested_id THEN 'outdated'
       ELSE 'missing_backlink' END AS outcome
FROM j
"""

GRAPH_REPLACEMENT_SET_SQL = f"""
WITH u AS (
  SELECT qid, old, new FROM ({BACKLINK_MISMATCH_SQL})
  UNION SELECT qid, requested_id, current_id FROM ({CLASSIFY_GRAPH_LINKS_SQL}) WHERE outcome = 'outdated'
)
SELECT qid, old, new, count(*) OVER (PARTITION BY qid, old) > 1 AS ambiguous FROM u
"""

GRAPH_REPLACEMENT_CSV_SQL = f"""
SELECT qid, old, new,
  qid || ',' || repeat(chr(34), 3) || old || repeat(chr(34), 3) || ',' || repeat(chr(34), 3) || new || repeat(chr(34), 3) AS line
FROM ({GRAPH_REPLACEMENT_SET_SQL}) WHERE NOT ambiguous
"""

SYNC_GRAPH_WIAG_LINKS_SQL = f"""
WITH l AS ({GRAPH_LINKS_SQL}), rep AS ({GRAPH_REPLACEMENT_SET_SQL}),
proj AS (
  SELECT qid, value FROM l WHERE (qid, value) NOT IN (SELECT (qid, old) FROM rep)
  UNION SELECT qid, new FROM rep
)
SELECT 'replace' AS kind, qid, old, new FROM rep
UNION
SELECT 'backfill', p.qid, NULL, p.value FROM proj p JOIN wiag_persons w ON w.id = p.value
WHERE w.factgrid_id IS NULL AND NOT starts_with(p.value, 'WIAG-Pers-EPISCGatz')
"""

REAUDIT_AFTER_LINK_UPDATE_SQL = f"""
WITH l AS ({GRAPH_LINKS_SQL}), rep AS (SELECT * FROM ({GRAPH_REPLACEMENT_SET_SQL}) WHERE NOT ambiguous),
p AS (
  SELECT qid, value FROM l WHERE (qid, value) NOT IN (SELECT (qid, old) FROM rep)
  UNION SELECT qid, new FROM rep
),
c AS (SELECT *, count(*) OVER (PARTITION BY qid) AS nq, count(*) OVER (PARTITION BY value) AS nv FROM p)
SELECT DISTINCT 'graph_qid' AS "check", qid AS key_value, value AS ref FROM c WHERE nq > 1
UNION SELECT 'graph_wiag', value, qid FROM c WHERE nv > 1
UNION SELECT 'one_way', w.id, w.factgrid_id FROM wiag_persons w
  WHERE w.factgrid_id IS NOT NULL AND w.id NOT IN (SELECT value FROM p)
"""
