"""Register-side jobs: keep the register's WIAG IDs, graph IDs and the graph's GSNs in step.

Each public function of the form ``name(spark, data_dir)`` reads the snapshot tables from
``data_dir`` and returns one DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over the snapshot tables and serve as a second, independent statement of what each job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordat import profile
from concordat.functions.text import sql_string, without_line_breaks
from concordat.operators import extracts, graph, quality, reconcile
from concordat.sources.snapshot import Snapshot


# ---------------------------------------------------------------- extracts

def active_register_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live register person links: graph ID, person ID and GSN of online, undeleted rows."""
    s = Snapshot(spark, data_dir)
    return extracts.active_links(s.dpr_items, s.dpr_persons, s.dpr_gsn)


ACTIVE_REGISTER_LINKS_SQL = """
SELECT p.factgrid AS fg_id, p.id AS person_id, g.nummer AS gsn
FROM dpr_persons p JOIN dpr_items i ON p.item_id = i.id JOIN dpr_gsn g ON g.item_id = i.id
WHERE i.status = 'online' AND i.deleted = 0 AND p.deleted = 0 AND g.deleted = 0
"""


def register_links_with_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register person links of online items, deleted rows included, with the GSN's deletion flag."""
    s = Snapshot(spark, data_dir)
    return extracts.links_with_deleted(s.dpr_items, s.dpr_persons, s.dpr_gsn)


REGISTER_LINKS_WITH_DELETED_SQL = """
SELECT p.factgrid AS fg_id, p.id AS person_id, g.nummer AS gsn, g.deleted AS is_deleted
FROM dpr_persons p JOIN dpr_items i ON p.item_id = i.id JOIN dpr_gsn g ON g.item_id = i.id
WHERE i.status = 'online'
"""


def earliest_gsn_per_wiag_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per WIAG ID stored in the register, the live row with the lowest GSN row ID."""
    s = Snapshot(spark, data_dir)
    return extracts.earliest_link(s.dpr_items, s.dpr_persons, s.dpr_gsn)


EARLIEST_GSN_PER_WIAG_ID_SQL = """
WITH a AS (
  SELECT p.wiag AS wiag_id, p.id AS person_id, g.id AS gsn_table_id, g.nummer AS gsn
  FROM dpr_persons p JOIN dpr_items i ON p.item_id = i.id JOIN dpr_gsn g ON g.item_id = i.id
  WHERE i.status = 'online' AND i.deleted = 0 AND p.deleted = 0 AND g.deleted = 0
    AND p.wiag IS NOT NULL AND p.wiag <> ''
)
SELECT wiag_id, person_id, gsn_table_id, gsn FROM (
  SELECT *, row_number() OVER (PARTITION BY wiag_id ORDER BY gsn_table_id, person_id) AS rn FROM a
) WHERE rn = 1
"""


def preferred_public_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public WIAG ID of each online person item with a GSN and an office, by corpus priority."""
    s = Snapshot(spark, data_dir)
    return extracts.preferred_id(s.wiag_item, s.wiag_item_corpus, s.wiag_url_external, s.wiag_item_name_role)


PREFERRED_PUBLIC_IDS_SQL = """
WITH base AS (
  SELECT i.id FROM wiag_item i
  WHERE i.is_online = 1
    AND EXISTS (SELECT 1 FROM wiag_url_external u WHERE u.item_id = i.id AND u.authority_id = 200)
    AND EXISTS (SELECT 1 FROM wiag_item_name_role r WHERE r.item_id_name = i.id)
),
c3 AS (SELECT DISTINCT item_id FROM wiag_item_corpus WHERE corpus_id IN ('epc', 'can', 'dreg-can')),
e AS (SELECT c3.item_id, c.id_public FROM c3 LEFT JOIN wiag_item_corpus c ON c.item_id = c3.item_id AND c.corpus_id = 'epc'),
k AS (SELECT c3.item_id, c.id_public FROM c3 LEFT JOIN wiag_item_corpus c ON c.item_id = c3.item_id AND c.corpus_id = 'can'),
d AS (SELECT c3.item_id, c.id_public FROM c3 LEFT JOIN wiag_item_corpus c ON c.item_id = c3.item_id AND c.corpus_id = 'dreg-can'),
combos AS (
  SELECT e.item_id, coalesce(e.id_public, k.id_public, d.id_public) AS wiag_id
  FROM e JOIN k ON e.item_id = k.item_id JOIN d ON e.item_id = d.item_id
)
SELECT DISTINCT b.id, c.wiag_id, u.value AS gsn
FROM base b JOIN combos c ON c.item_id = b.id
JOIN wiag_url_external u ON u.item_id = b.id AND u.authority_id = 200
WHERE c.wiag_id IS NOT NULL
"""


def role_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """WIAG roles with their graph IDs as the role export holds them, numbered in role ID order."""
    s = Snapshot(spark, data_dir)
    return extracts.role_catalog(s.wiag_roles, s.wiag_url_external)


ROLE_CATALOG_SQL = """
SELECT r.id, r.name, r.factgrid_id, row_number() OVER (ORDER BY r.id) AS seq
FROM wiag_roles r LEFT JOIN (SELECT item_id FROM wiag_url_external WHERE authority_id = 42) u ON u.item_id = r.id
"""


def changed_items_since(spark: SparkSession, data_dir: str, since: str = "2026-07-01 00:00:00") -> DataFrame:
    """Public IDs of WIAG person items changed after ``since`` (null change time counts as changed),
    to limit a rerun of the register sync to them."""
    s = Snapshot(spark, data_dir)
    changed = s.wiag_item.filter(
        F.col("date_changed").isNull() | (F.col("date_changed") > F.lit(since).cast("timestamp"))
    ).select("id", F.col("date_changed").cast("timestamp").alias("date_changed"))
    ids = extracts.preferred_id(s.wiag_item, s.wiag_item_corpus, s.wiag_url_external, s.wiag_item_name_role)
    return ids.join(changed, "id").select("id", "wiag_id", "gsn", "date_changed")


# ---------------------------------------------------------------- step 1: register WIAG IDs

def _register_side(s: Snapshot) -> DataFrame:
    return s.derived("earliest_links", lambda: extracts.earliest_link(s.dpr_items, s.dpr_persons, s.dpr_gsn))


def _wiag_side(s: Snapshot) -> DataFrame:
    return s.derived("preferred_ids", lambda: extracts.preferred_id(
        s.wiag_item, s.wiag_item_corpus, s.wiag_url_external, s.wiag_item_name_role))


def _register_id_changes(s: Snapshot) -> DataFrame:
    register = _register_side(s)
    wiag = _wiag_side(s)
    pairs = reconcile.stale_values(
        wiag.select("id", "wiag_id", "gsn"), register.select("wiag_id", "person_id", "gsn"),
        key="gsn", value="wiag_id", ignore=profile.IGNORED_GSNS,
    )
    return pairs.select(
        F.col("t_gsn").alias("gsn"),
        F.col("t_id").alias("wiag_item_id"),
        F.col("r_person_id").alias("person_id"),
        F.col("r_wiag_id").alias("old"),
        F.col("t_wiag_id").alias("new"),
    )


def stale_register_wiag_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """WIAG and register rows joined on GSN whose WIAG IDs differ; WIAG's value wins."""
    return _register_id_changes(Snapshot(spark, data_dir)).distinct()


STALE_REGISTER_WIAG_IDS_SQL = f"""
WITH reg AS ({EARLIEST_GSN_PER_WIAG_ID_SQL}), wiag AS ({PREFERRED_PUBLIC_IDS_SQL})
SELECT DISTINCT w.gsn, w.id AS wiag_item_id, r.person_id, r.wiag_id AS old, w.wiag_id AS new
FROM wiag w JOIN reg r ON w.gsn = r.gsn
WHERE w.gsn NOT IN ('046-02872-001', '007-00413-001')
  AND w.wiag_id IS NOT NULL AND w.wiag_id IS DISTINCT FROM r.wiag_id
"""


def update_statement(column: str, new, person_id, gsn):
    """``UPDATE persons SET <column> = '<new>' WHERE id = <id>; -- id: <gsn>`` with the literal escaped,
    the ID printed as an integer and line breaks kept out of the comment."""
    return F.concat(
        F.lit(f"UPDATE persons SET {column} = "), sql_string(new),
        F.lit(" WHERE id = "), person_id.cast("long").cast("string"),
        F.lit("; -- id: "), F.coalesce(without_line_breaks(gsn), F.lit("")),
    )


def register_id_sync(s: Snapshot) -> dict[str, DataFrame]:
    """Step 1: propose new WIAG IDs for register persons, with the audits a reviewer needs first."""
    register = _register_side(s)
    wiag = _wiag_side(s)
    changes = (
        _register_id_changes(s)
        .select("gsn", "person_id", "old", "new")
        .distinct()
        .withColumn("statement", update_statement("wiag", F.col("new"), F.col("person_id"), F.col("gsn")))
    )
    null_gsn = (
        quality.null_keys(wiag, "gsn").select(F.lit("wiag").alias("side"), F.col("wiag_id"), F.col("id").alias("ref"))
        .unionByName(quality.null_keys(register, "gsn").select(
            F.lit("register").alias("side"), F.col("wiag_id"), F.col("person_id").alias("ref")))
    )
    repeated = (
        quality.duplicate_keys(wiag, "gsn", ignore=profile.IGNORED_GSNS).select(
            F.lit("wiag").alias("side"), "gsn", "wiag_id", F.col("id").alias("ref"), "n")
        .unionByName(quality.duplicate_keys(register, "gsn", ignore=profile.IGNORED_GSNS).select(
            F.lit("register").alias("side"), "gsn", "wiag_id", F.col("person_id").alias("ref"), "n"))
    )
    return {"changes": changes, "null_gsn_review": null_gsn, "repeated_gsn_review": repeated}


def sync_register_wiag_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed WIAG ID updates for register persons, each with its SQL update statement."""
    return register_id_sync(Snapshot(spark, data_dir))["changes"]


SYNC_REGISTER_WIAG_IDS_SQL = f"""
WITH reg AS ({EARLIEST_GSN_PER_WIAG_ID_SQL}), wiag AS ({PREFERRED_PUBLIC_IDS_SQL}),
ch AS (
  SELECT DISTINCT r.gsn, r.person_id, r.wiag_id AS old, w.wiag_id AS new
  FROM wiag w JOIN reg r ON w.gsn = r.gsn
  WHERE r.gsn NOT IN ('046-02872-001', '007-00413-001')
    AND w.wiag_id IS NOT NULL AND w.wiag_id IS DISTINCT FROM r.wiag_id
)
SELECT gsn, person_id, old, new,
  'UPDATE persons SET wiag = ''' || replace(new, '''', '''''') || ''' WHERE id = ' || CAST(person_id AS VARCHAR)
  || '; -- id: ' || regexp_replace(gsn, '[\\r\\n]', '', 'g') AS statement
FROM ch
"""


# ---------------------------------------------------------------- step 5: register graph IDs

def _graph_gsns(triples: DataFrame) -> DataFrame:
    return graph.property_values(triples, profile.P_GSN).select("item", F.col("value").alias("gsn"))


def _compare_gsns(s: Snapshot) -> DataFrame:
    left = extracts.active_links(s.dpr_items, s.dpr_persons, s.dpr_gsn).select(
        "gsn", "person_id", F.col("fg_id").alias("register_fg"))
    right = _graph_gsns(s.fg_triples).select("gsn", F.col("item").alias("graph_fg"))
    return reconcile.compare_sources(left, right, "gsn")


def compare_register_graph_gsns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register links and graph GSN links fully compared on GSN, tagged left_only, right_only or both."""
    return _compare_gsns(Snapshot(spark, data_dir)).select("gsn", "person_id", "register_fg", "graph_fg", "side")


COMPARE_REGISTER_GRAPH_GSNS_SQL = f"""
WITH l AS ({ACTIVE_REGISTER_LINKS_SQL}),
r AS (SELECT DISTINCT subject AS item, object AS gsn FROM fg_triples WHERE predicate = 'P472')
SELECT coalesce(l.gsn, r.gsn) AS gsn, l.person_id, l.fg_id AS register_fg, r.item AS graph_fg,
  CASE WHEN r.item IS NULL THEN 'left_only' WHEN l.person_id IS NULL THEN 'right_only' ELSE 'both' END AS side
FROM l FULL OUTER JOIN r ON l.gsn = r.gsn
"""


def register_link_triage(s: Snapshot) -> dict[str, DataFrame]:
    """Step 5: fill empty graph IDs in the register; orphans and conflicts go to review."""
    triaged = reconcile.triage_links(_compare_gsns(s))
    fills = triaged.filter(F.col("outcome") == "fill").select(
        "gsn", "person_id", "graph_fg",
        update_statement("factgrid", F.col("graph_fg"), F.col("person_id"), F.col("gsn")).alias("statement"),
    )
    return {
        "triage": triaged,
        "fills": fills,
        "conflicts_review": triaged.filter(F.col("outcome") == "conflict"),
        "orphans_review": triaged.filter(F.col("outcome") == "orphan"),
    }


def triage_register_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compared links sorted into orphans, fills and conflicts, with review links for conflicts."""
    return register_link_triage(Snapshot(spark, data_dir))["triage"]


TRIAGE_REGISTER_LINKS_SQL = f"""
WITH c AS ({COMPARE_REGISTER_GRAPH_GSNS_SQL}),
t AS (
  SELECT *, CASE WHEN side = 'right_only' THEN 'orphan'
                 WHEN side = 'both' AND register_fg IS NULL THEN 'fill'
                 WHEN side = 'both' AND register_fg <> graph_fg THEN 'conflict' END AS outcome
  FROM c
)
SELECT gsn, person_id, register_fg, graph_fg, outcome,
  CASE WHEN outcome = 'conflict' THEN 'https://graph.example.org/wiki/Item:' || register_fg END AS register_url,
  CASE WHEN outcome = 'conflict' THEN 'https://graph.example.org/wiki/Item:' || graph_fg END AS graph_url
FROM t WHERE outcome IS NOT NULL
"""


def backfill_register_fg_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each register/graph GSN pair classified as fill, orphan or conflict; fills carry their SQL update."""
    triaged = register_link_triage(Snapshot(spark, data_dir))["triage"]
    fill = F.col("outcome") == "fill"
    return triaged.select(
        "gsn", "person_id", "register_fg", "graph_fg", "outcome",
        F.when(fill, update_statement("factgrid", F.col("graph_fg"), F.col("person_id"), F.col("gsn"))).alias("statement"),
    ).distinct()


BACKFILL_REGISTER_FG_LINKS_SQL = f"""
WITH t AS ({TRIAGE_REGISTER_LINKS_SQL})
SELECT DISTINCT gsn, person_id, register_fg, graph_fg, outcome,
  CASE WHEN outcome = 'fill' THEN 'UPDATE persons SET factgrid = ''' || replace(graph_fg, '''', '''''')
       || ''' WHERE id = ' || CAST(person_id AS VARCHAR) || '; -- id: ' || regexp_replace(gsn, '[\\r\\n]', '', 'g') END AS statement
FROM t
"""


# ---------------------------------------------------------------- step 6: graph GSNs

def _live_gsn_changes(s: Snapshot) -> DataFrame:
    register = extracts.links_with_deleted(s.dpr_items, s.dpr_persons, s.dpr_gsn)
    return reconcile.live_value_changes(register, _graph_gsns(s.fg_triples))


def live_gsn_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph items whose GSN differs from a live register GSN of the linked person; register wins."""
    return _live_gsn_changes(Snapshot(spark, data_dir))


LIVE_GSN_CHANGES_SQL = f"""
WITH reg AS ({REGISTER_LINKS_WITH_DELETED_SQL}),
g AS (SELECT DISTINCT subject AS item, object AS gsn FROM fg_triples WHERE predicate = 'P472'),
ch AS (
  SELECT DISTINCT g.item AS qid, r.gsn AS new, g.gsn AS old
  FROM reg r JOIN g ON r.fg_id = g.item
  WHERE r.is_deleted = 0 AND r.gsn IS NOT NULL AND r.gsn IS DISTINCT FROM g.gsn
)
SELECT qid, new, old,
  EXISTS (SELECT 1 FROM reg r2 WHERE r2.fg_id = ch.qid AND r2.is_deleted = 0 AND r2.gsn = ch.old) AS old_is_live
FROM ch
"""


def graph_csv_line(qid, first, second):
    """A graph edit CSV row: item, then two values each wrapped in three double quotes."""
    from concordat.functions.text import triple_quoted
    return F.concat(qid, F.lit(","), triple_quoted(first), F.lit(","), triple_quoted(second))


def graph_gsn_sync(s: Snapshot) -> dict[str, DataFrame]:
    """Step 6: GSN replacements for the graph; replacements of a live GSN are held for review."""
    changes = _live_gsn_changes(s).withColumn("line", graph_csv_line(F.col("qid"), F.col("new"), F.col("old")))
    return {
        "changes": changes,
        "edit_rows": changes.filter(~F.col("old_is_live")),
        "live_old_review": changes.filter(F.col("old_is_live")),
    }


def sync_graph_gsns(spark: SparkSession, data_dir: str) -> DataFrame:
    """GSN replacements on graph items as graph edit CSV lines (qid,P472,-P472)."""
    return graph_gsn_sync(Snapshot(spark, data_dir))["changes"]


SYNC_GRAPH_GSNS_SQL = f"""
SELECT qid, new, old, old_is_live,
  qid || ',' || repeat(chr(34), 3) || new || repeat(chr(34), 3) || ',' || repeat(chr(34), 3) || old || repeat(chr(34), 3) AS line
FROM ({LIVE_GSN_CHANGES_SQL})
"""
