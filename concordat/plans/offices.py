"""Step 4: add missing roles, institution roles and office statements to the graph.

Every office passes gates in order – its place (institution or diocese item), scope (no
applicants), role item, person item, institution-role match and dates – and is either emitted as
an office statement or blocked by exactly one gate. A blocked office gets through on a later run
once the item it waits for exists. The annotated office table (``annotate_offices``) holds every
gate's result; each office output is a filter of it.

Functions ``name(spark, data_dir)`` return one DataFrame each; ``*_SQL`` constants state the
same results in SQL over the snapshot tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordat import profile
from concordat.functions.text import tab_join
from concordat.operators import extracts, graph, matching, quality, translation
from concordat.operators.periods import normalize_periods
from concordat.operators.shape import bounded_broadcast, deny, measured
from concordat.sources.snapshot import Snapshot

DIOCESE_TIERS = [
    ("wiag_id", "diocese_id", "dioc_wiag_id"),
    ("label", "diocese", "dioc_label"),
    ("alias", "diocese", "dioc_alt"),
]


class Catalogues:
    """The graph and role catalogues the office gates look things up in.

    Each is built on first use, persisted and counted once; the count is the proven size bound
    that decides whether it (or a table derived from it) is broadcast.
    """

    def __init__(self, s: Snapshot):
        self._s = s
        self._built: dict[str, tuple[DataFrame, int]] = {}

    def _get(self, name: str, build) -> tuple[DataFrame, int]:
        if name not in self._built:
            self._built[name] = measured(build())
        return self._built[name]

    @property
    def institutions(self) -> tuple[DataFrame, int]:
        return self._get("institutions", lambda: graph.institutions(self._s.fg_triples)[0])

    @property
    def institution_review(self) -> DataFrame:
        return graph.institutions(self._s.fg_triples)[1]

    @property
    def dioceses(self) -> tuple[DataFrame, int]:
        return self._get("dioceses", lambda: graph.diocese_catalogue(self._s.fg_triples))

    @property
    def institution_roles(self) -> tuple[DataFrame, int]:
        return self._get("institution_roles", lambda: graph.institution_role_catalogue(self._s.fg_triples))

    @property
    def institution_role_prefixes(self) -> tuple[DataFrame, int]:
        return self._get("institution_role_prefixes",
                         lambda: matching.label_prefixes(self.institution_roles[0]).join(self._searched_roles(), "role", "left_semi"))

    def _searched_roles(self) -> DataFrame:
        """The roles that offices are searched by: no other beginning of a label can match."""
        names = self._s.wiag_offices.select(F.col("name").alias("role")).distinct()
        return bounded_broadcast(names.unionByName(self._s.spark.createDataFrame([("Bischof",)], "role string")))

    def _role_split(self):
        return quality.drop_ambiguous(extracts.role_export_rows(self._s.wiag_roles, self._s.wiag_url_external), "name")

    @property
    def roles(self) -> tuple[DataFrame, int]:
        return self._get("roles", lambda: self._role_split()[0])

    @property
    def ambiguous_roles(self) -> DataFrame:
        return self._role_split()[1]

    @property
    def glossary(self) -> DataFrame:
        return graph.glossary(self._s.fg_triples)

    def role_lookup(self, offices: DataFrame) -> DataFrame:
        """Offices with role_id and role_fg_id of their role name (unambiguous roles only)."""
        roles, rows = self.roles
        r = roles.select(F.col("name").alias("__role_name"), F.col("id").alias("role_id"),
                         F.col("factgrid_id").alias("role_fg_id"))
        return offices.join(bounded_broadcast(r, rows=rows), offices["name"] == F.col("__role_name"), "left").drop(
            "__role_name")

    def institution_lookup(self, offices: DataFrame) -> DataFrame:
        """Offices with fg_institution_id of their institution number."""
        inst, rows = self.institutions
        return matching.lookup(offices, inst.select("fg_institution_id", "fg_gsn_id"), "institution_id", "fg_gsn_id",
                               rows=rows)


# ---------------------------------------------------------------- place gate

def with_places(offices: DataFrame, cat: Catalogues) -> DataFrame:
    """Add fg_institution_id (by institution number) and fg_diocese_id with its tier."""
    o = cat.institution_lookup(offices)
    dioceses, rows = cat.dioceses
    return matching.cascade_match(o, dioceses, DIOCESE_TIERS, "fg_diocese_id", out="fg_diocese_id", tier_col="tier",
                                  catalogue_rows=rows)


def place_reasons() -> F.Column:
    """Sorted reasons why an office's place blocks it: institution_missing, diocese_missing."""
    group = F.col("role_group")
    needs_institution = F.coalesce(~group.isin(list(profile.UNBOUND_GROUPS + profile.DIOCESE_GROUPS)), F.lit(False))
    inst_missing = F.col("fg_institution_id").isNull() & needs_institution
    diocesan = F.coalesce(group.isin(list(profile.DIOCESE_GROUPS)), F.lit(False))
    dioc_missing = (
        F.col("fg_diocese_id").isNull() & diocesan
        & F.coalesce(F.col("name") != profile.DIOCESE_EXCEPTION_ROLE, F.lit(False))
    )
    reasons = F.array(
        F.when(dioc_missing, F.lit("diocese_missing")),
        F.when(inst_missing, F.lit("institution_missing")),
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def with_place_gate(offices: DataFrame, cat: Catalogues) -> DataFrame:
    return with_places(offices, cat).withColumn("reasons", place_reasons()).withColumn(
        "kept", F.size("reasons") == 0)


# ---------------------------------------------------------------- institution-role resolution

def resolution(offices: DataFrame, cat: Catalogues) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per office key (name, institution, diocese): status, match_id, candidates.

    → (resolution by key, label candidates, pattern candidates).
    """
    keys = offices.select("name", "institution", "diocese").distinct()
    label = label_candidates(keys.select("name", "institution").distinct(), cat)
    pattern = pattern_candidates(keys.filter(F.col("institution").isNull()).select("name", "diocese").distinct(), cat)
    return matching.resolve_matches(keys, label, pattern), label, pattern


def label_candidates(keys: DataFrame, cat: Catalogues) -> DataFrame:
    roles, rows = cat.institution_roles
    return matching.label_candidates(keys, roles, rows)


def pattern_candidates(keys: DataFrame, cat: Catalogues) -> DataFrame:
    roles, _ = cat.institution_roles
    prefixes, rows = cat.institution_role_prefixes
    return matching.pattern_candidates(keys, roles, prefixes, rows)


def _key_join(offices: DataFrame, keyed: DataFrame, cols: list[str]) -> DataFrame:
    k = bounded_broadcast(keyed.select([F.col(c).alias(f"__{c}") for c in cols] +
                                       [c for c in keyed.columns if c not in cols]))
    cond = None
    for c in cols:
        t = F.col(c).eqNullSafe(F.col(f"__{c}"))
        cond = t if cond is None else cond & t
    return offices.join(k, cond, "left").drop(*[f"__{c}" for c in cols])


# ---------------------------------------------------------------- offices that no gate tells apart

KIND = ["name", "role_group", "role_group_fq_id", "institution", "institution_id", "diocese", "diocese_id"]


def office_kinds(offices: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Each combination of the columns that gates and creation sets read, and of the columns in ``more``, with the number ``n`` of
    its offices. Of the person's item only its presence is kept."""
    has_item = F.when(F.col("factgrid").isNotNull(), F.lit("known")).alias("factgrid")
    return offices.select(*KIND, *more, has_item).groupBy(*KIND, *more, "factgrid").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- the annotated office table

def annotate_offices(s: Snapshot, cat: Catalogues | None = None) -> DataFrame:
    """Every office row with every gate's result and ``blocked_by``, the first gate that fails.

    Gates: place, scope, role, person, institution_role (with the status), date. All lookups go
    against broadcast catalogues or per-key tables, so the office table is not shuffled.
    """
    cat = cat or Catalogues(s)
    # Dates come first: their distinct texts are then read from the bare office table.
    return through_gates(normalize_periods(s.wiag_offices).withColumnRenamed("error", "date_error"), s.wiag_offices, cat)


def annotated_offices(s: Snapshot, cat: Catalogues) -> DataFrame:
    """The annotated office table, written once as a reliable checkpoint. Creation sets built after it read it too."""
    return s.derived("annotated_offices", lambda: annotate_offices(s, cat))


def through_gates(dated: DataFrame, offices: DataFrame, cat: Catalogues) -> DataFrame:
    """Add every gate's result and ``blocked_by`` to offices or office kinds with their ``date_error``."""
    o = cat.role_lookup(with_place_gate(dated, cat))
    res, _, _ = resolution(offices, cat)
    o = _key_join(o, res, ["name", "institution", "diocese"])
    blocked = (
        F.when(~F.col("kept"), F.lit("place"))
        .when(~deny(F.col("name"), profile.APPLICANT_ROLES), F.lit("scope"))
        .when(F.col("role_fg_id").isNull(), F.lit("role"))
        .when(F.col("factgrid").isNull(), F.lit("person"))
        .when(F.col("status") != "matched", F.concat(F.lit("institution_role:"), F.col("status")))
        .when(F.col("date_error").isNotNull(), F.lit("date"))
    )
    return o.withColumn("blocked_by", blocked)


def institution_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each office with the graph institution item of its institution number."""
    s = Snapshot(spark, data_dir)
    cat = Catalogues(s)
    o = cat.institution_lookup(s.wiag_offices.select("id", "institution_id", "institution"))
    return o.select("id", "institution_id", "institution", "fg_institution_id")


def diocese_cascade_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each office's graph diocese by WIAG ID, else label, else alias, with the winning tier."""
    s = Snapshot(spark, data_dir)
    cat = Catalogues(s)
    dioceses, rows = cat.dioceses
    o = matching.cascade_match(s.wiag_offices.select("id", "diocese", "diocese_id"), dioceses, DIOCESE_TIERS,
                               "fg_diocese_id", out="fg_diocese_id", tier_col="tier", catalogue_rows=rows)
    return o.select("id", "diocese", "diocese_id", "fg_diocese_id", "tier")


def missing_parent_rows(s: Snapshot, cat: Catalogues) -> DataFrame:
    o = with_place_gate(s.wiag_offices, cat)
    return o.select("id", "person_id", "name", "role_group", "institution_id", "diocese",
                    F.explode("reasons").alias("reason"))


def missing_parent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offices whose institution or diocese has no graph item although their group needs one."""
    s = Snapshot(spark, data_dir)
    return missing_parent_rows(s, Catalogues(s))


def null_group_audit(s: Snapshot) -> DataFrame:
    """Offices with no role group, over the full table: they pass the place gate unchecked."""
    return s.wiag_offices.filter(F.col("role_group").isNull())


def office_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offices split into kept and rejected by the place gate, with the reasons of each rejection."""
    s = Snapshot(spark, data_dir)
    return with_place_gate(s.wiag_offices, Catalogues(s)).select("id", "kept", "reasons")


def drop_ambiguous_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles whose name occurs once in the role export; repeated names are removed entirely."""
    return Catalogues(Snapshot(spark, data_dir)).roles[0]


def unknown_role_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct offices whose role name is not in the WIAG role table."""
    s = Snapshot(spark, data_dir)
    o = s.wiag_offices.select("id", "person_id", "name", "role_group")
    return quality.unknown_references(o, s.wiag_roles, "name").distinct()


def scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offices of exported groups, minus applicant and diocese-bound roles and protected persons."""
    o = Snapshot(spark, data_dir).wiag_offices
    return quality.apply_scope(
        o,
        include={"role_group_fq_id": profile.EXPORTED_GROUPS},
        exclude={"name": profile.APPLICANT_ROLES + profile.ROLES_NEEDING_DIOCESE},
        exclude_prefix={"person_id": profile.PROTECTED_ID_PREFIX},
    ).select("id", "person_id", "name", "role_group_fq_id", "institution_id", "diocese_id")


def institution_role_label_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution-role candidates of offices at an institution, by exact label."""
    s = Snapshot(spark, data_dir)
    cat = Catalogues(s)
    offices = s.wiag_offices.select("id", "name", "institution")
    label = label_candidates(offices.select("name", "institution").distinct(), cat)
    return offices.join(bounded_broadcast(label), ["name", "institution"]).select("id", "search_label", "candidate").distinct()


def institution_role_pattern_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution-role candidates of diocesan offices: labels starting with the role and naming the place."""
    s = Snapshot(spark, data_dir)
    cat = Catalogues(s)
    offices = s.wiag_offices.filter(F.col("institution").isNull()).select("id", "name", "diocese")
    pattern = pattern_candidates(offices.select("name", "diocese").distinct(), cat)
    return offices.join(bounded_broadcast(pattern), ["name", "diocese"]).select("id", "role", "place", "candidate").distinct()


def resolve_institution_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per office: institution role matched, not found or ambiguous, with the match and candidate count."""
    s = Snapshot(spark, data_dir)
    offices = s.wiag_offices.select("id", "name", "institution", "diocese").distinct()
    res, _, _ = resolution(offices, Catalogues(s))
    return _key_join(offices, res, ["name", "institution", "diocese"]).select("id", "status", "match_id", "candidates")


def office_blocked_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every office with the first gate that stops it, null for offices that are written."""
    return annotate_offices(Snapshot(spark, data_dir)).select("id", "person_id", "blocked_by")


def statement_line(annotated: DataFrame) -> DataFrame:
    """Emitted offices → id, line: person, office property, institution role, source, date clauses."""
    head = tab_join(F.col("factgrid"), F.lit(profile.P_OFFICE), F.col("match_id"), F.lit(profile.S_SOURCE),
                    F.concat(F.lit('"'), F.col("person_id"), F.lit('"')))
    return annotated.filter(F.col("blocked_by").isNull()).select(
        "id", F.concat(head, F.col("clause_text")).alias("line"))


def office_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One graph office statement per fully gated office."""
    return statement_line(annotate_offices(Snapshot(spark, data_dir)))


def office_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The office statement lines as they are written to the upload file."""
    return office_statements(spark, data_dir).select("line")


# ---------------------------------------------------------------- creation sets

def _placed(s: Snapshot, cat: Catalogues) -> DataFrame:
    annotated = s.built("annotated_offices")
    return with_place_gate(s.wiag_offices, cat) if annotated is None else annotated


def new_institution_rows(s: Snapshot, cat: Catalogues) -> DataFrame:
    first = (
        _placed(s, cat)
        .filter(F.array_contains("reasons", "institution_missing") & F.col("institution_id").isNotNull())
        .groupBy("institution_id").agg(F.min("institution").alias("lde"))
    )
    return first.select(
        F.lit(None).cast("string").alias("qid"), "lde", F.lit(None).cast("string").alias("len"),
        F.col("institution_id").alias("p471"), F.lit(None).cast("string").alias("dde"),
        F.lit(None).cast("string").alias("den"), F.lit(profile.Q_PROJECT).alias("p131"),
    )


def new_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation rows for institutions that offices need but the graph lacks."""
    s = Snapshot(spark, data_dir)
    return new_institution_rows(s, Catalogues(s))


def _kept_with_roles(s: Snapshot, cat: Catalogues) -> DataFrame:
    kept = _placed(s, cat).filter(F.col("kept"))
    return kept if "role_fg_id" in kept.columns else cat.role_lookup(kept)


def role_rows(s: Snapshot, cat: Catalogues) -> DataFrame:
    """Distinct (name, role_id, group) of kept, non-applicant offices whose role has no graph item.

    Built once per job (several creation sets and the translations use it)."""
    def build():
        kept = _kept_with_roles(s, cat).filter(deny(F.col("name"), profile.APPLICANT_ROLES))
        return (
            kept.filter(F.col("role_fg_id").isNull())
            .select("name", "role_id", "role_group_fq_id").distinct()
            .dropna()
        )
    return s.derived("new_role_rows", build)


def institution_role_rows(s: Snapshot, cat: Catalogues) -> DataFrame:
    """Distinct complete (role, institution) keys of kept offices whose institution-role search
    found nothing and that lack nothing else: not held by applicants or by persons without an item.
    Built once per job."""
    def build():
        kept = _kept_with_roles(s, cat).filter(
            deny(F.col("name"), profile.APPLICANT_ROLES) & F.col("role_fg_id").isNotNull() & F.col("factgrid").isNotNull())
        if "status" not in kept.columns:
            res, _, _ = resolution(s.wiag_offices, cat)
            kept = _key_join(kept, res, ["name", "institution", "diocese"])
        return (
            kept.filter(F.col("status") == "not_found").select("name", "institution", "institution_id", "role_id", "role_fg_id", "fg_institution_id")
            .distinct().dropna()
        )
    return s.derived("new_institution_role_rows", build)


def translations(s: Snapshot, cat: Catalogues) -> DataFrame:
    """Labels to create, looked up in the graph's own German→English label pairs.

    → context, lde, len, pending.
    """
    wanted = (
        role_rows(s, cat).select(F.lit("role").alias("context"), F.col("name").alias("lde"))
        .unionByName(institution_role_rows(s, cat).select(
            F.lit("institution_role").alias("context"),
            F.concat(matching.search_name(F.col("name")), F.lit(" "), F.col("institution")).alias("lde")))
        .distinct()
    )
    gl = cat.glossary.select(F.col("de").alias("lde"), F.col("en").alias("len"))
    return wanted.join(gl, "lde", "left").select("context", "lde", "len", F.col("len").isNull().alias("pending"))


def machine_translate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending labels (no German–English pair in the graph) translated by a phrase table learned
    from the graph's label pairs → context, lde, len (null if a word of the label is unknown)."""
    s = Snapshot(spark, data_dir)
    pending = translations(s, Catalogues(s)).filter(F.col("pending")).select(
        "context", "lde",
        F.when(F.col("context") == "role", F.lit(profile.Q_ROLE)).otherwise(F.lit(profile.Q_INSTITUTION_ROLE)).alias("cls"))
    pairs = translation.label_pairs(s.fg_triples)
    phrases = translation.learn_phrases(pairs)
    found = translation.translate(pending, phrases, translation.learn_names(pairs), translation.learn_copy_prefixes(pairs))
    return found.select("context", "lde", "len")


def translation_held_out_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the learned translation reproduces held-out label pairs of the graph, next to
    copying the German label: n, model_correct, copy_correct."""
    return translation.held_out_accuracy(translation.label_pairs(Snapshot(spark, data_dir).fg_triples))


def translate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """English labels for new roles and institution roles from the graph's label pairs; the rest pending."""
    s = Snapshot(spark, data_dir)
    return translations(s, Catalogues(s))


def _with_english(rows: DataFrame, cat: Catalogues) -> DataFrame:
    """Add ``len``, the graph's English label for the German one in ``lde``."""
    return rows.join(cat.glossary.select(F.col("de").alias("lde"), F.col("en").alias("len")), "lde", "left")


def new_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation rows for roles used by kept offices that have no graph item."""
    s = Snapshot(spark, data_dir)
    return role_records(s, Catalogues(s))


def role_records(s: Snapshot, cat: Catalogues) -> DataFrame:
    rows = _with_english(role_rows(s, cat).withColumnRenamed("name", "lde"), cat)
    return rows.select(
        F.lit(None).cast("string").alias("qid"), "lde", "len",
        F.lit(None).cast("string").alias("dde"), F.lit(None).cast("string").alias("den"),
        F.lit(profile.Q_ROLE).alias("p2"), F.lit(profile.Q_PROJECT).alias("p131"),
        F.col("role_id").alias("item_id"), F.col("role_group_fq_id").alias("p3"),
    )


def new_institution_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation rows for institution roles that offices need and the graph lacks."""
    s = Snapshot(spark, data_dir)
    return institution_role_records(s, Catalogues(s))


def institution_role_records(s: Snapshot, cat: Catalogues) -> DataFrame:
    """Creation rows for missing institution roles."""
    rows = institution_role_rows(s, cat).withColumn(
        "lde", F.concat(matching.search_name(F.col("name")), F.lit(" "), F.col("institution")))
    rows = _with_english(rows, cat)
    return rows.select(
        F.lit(None).cast("string").alias("qid"), "lde", "len",
        F.lit(None).cast("string").alias("dde"), F.lit(None).cast("string").alias("den"),
        F.lit(profile.Q_INSTITUTION_ROLE).alias("p2"), F.lit(profile.Q_PROJECT).alias("p131"),
        F.col("role_fg_id").alias("p3"), F.col("fg_institution_id").alias("p267"),
        F.concat(F.lit('"off'), F.col("role_id").cast("string"), F.lit("_gsn"),
                 F.col("institution_id").cast("string"), F.lit('"')).alias("p1100"),
    )


# ---------------------------------------------------------------- the whole step

def office_import(s: Snapshot, cat: Catalogues | None = None) -> dict[str, DataFrame]:
    """Step 4 as one job: the annotated office table (checkpointed, every output a filter of it),
    creation sets for institutions, roles and institution roles, and the statement lines."""
    cat = cat or Catalogues(s)
    annotated = annotated_offices(s, cat)
    return {
        "annotated": annotated,
        "rejected_places": annotated.filter(~F.col("kept")),
        "null_group_review": null_group_audit(s),
        "unknown_roles_review": quality.unknown_references(s.wiag_offices, s.wiag_roles, "name"),
        "ambiguous_roles_review": cat.ambiguous_roles,
        "institution_number_review": cat.institution_review,
        "new_institutions": new_institution_rows(s, cat),
        "new_roles": role_records(s, cat),
        "new_institution_roles": institution_role_records(s, cat),
        "translations": translations(s, cat),
        "statements": statement_line(annotated),
    }


def import_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every office in one run of the office import: emitted or blocked, and by what."""
    out = office_import(Snapshot(spark, data_dir))
    return out["annotated"].select("id", "person_id", "name", "match_id", "blocked_by")


# ---------------------------------------------------------------- SQL statements of the same results

def _graph_sql():
    from concordat.plans import graph_links
    return graph_links


_G = _graph_sql()

INSTITUTION_LOOKUP_SQL = f"""
SELECT o.id, o.institution_id, o.institution, g.fg_institution_id
FROM wiag_offices o LEFT JOIN ({_G.GRAPH_INSTITUTIONS_SQL}) g ON g.fg_gsn_id = o.institution_id
"""

_TIER_SQL = """
SELECT k, m FROM (
  SELECT {col} AS k, fg_diocese_id AS m,
    row_number() OVER (PARTITION BY {col} ORDER BY TRY_CAST(substr(fg_diocese_id, 2) AS BIGINT) NULLS LAST, fg_diocese_id) AS rn
  FROM d WHERE {col} IS NOT NULL AND {col} <> ''
) WHERE rn = 1
"""

DIOCESE_CASCADE_MATCH_SQL = f"""
WITH d AS ({_G.DIOCESE_LABELS_SQL}),
t1 AS ({_TIER_SQL.format(col="dioc_wiag_id")}),
t2 AS ({_TIER_SQL.format(col="dioc_label")}),
t3 AS ({_TIER_SQL.format(col="dioc_alt")})
SELECT o.id, o.diocese, o.diocese_id, coalesce(t1.m, t2.m, t3.m) AS fg_diocese_id,
  CASE WHEN t1.m IS NOT NULL THEN 'wiag_id' WHEN t2.m IS NOT NULL THEN 'label' WHEN t3.m IS NOT NULL THEN 'alias' END AS tier
FROM wiag_offices o LEFT JOIN t1 ON t1.k = o.diocese_id LEFT JOIN t2 ON t2.k = o.diocese LEFT JOIN t3 ON t3.k = o.diocese
"""

_UNBOUND = ", ".join(f"'{g}'" for g in profile.UNBOUND_GROUPS)
_DIOCESAN = ", ".join(f"'{g}'" for g in profile.DIOCESE_GROUPS)

OFFICE_PLACES_SQL = f"""
WITH g AS ({_G.GRAPH_INSTITUTIONS_SQL}),
d AS ({_G.DIOCESE_LABELS_SQL}),
t1 AS ({_TIER_SQL.format(col="dioc_wiag_id")}),
t2 AS ({_TIER_SQL.format(col="dioc_label")}),
t3 AS ({_TIER_SQL.format(col="dioc_alt")}),
p AS (
  SELECT o.*, g.fg_institution_id, coalesce(t1.m, t2.m, t3.m) AS fg_diocese_id
  FROM wiag_offices o LEFT JOIN g ON g.fg_gsn_id = o.institution_id
  LEFT JOIN t1 ON t1.k = o.diocese_id LEFT JOIN t2 ON t2.k = o.diocese LEFT JOIN t3 ON t3.k = o.diocese
)
SELECT p.*,
  coalesce(fg_institution_id IS NULL AND role_group NOT IN ({_UNBOUND}, {_DIOCESAN}), false) AS inst_missing,
  coalesce(fg_diocese_id IS NULL AND role_group IN ({_DIOCESAN}) AND name <> 'Erzbischöflicher Prokurator', false) AS dioc_missing
FROM p
"""

MISSING_PARENT_AUDIT_SQL = f"""
WITH p AS ({OFFICE_PLACES_SQL})
SELECT id, person_id, name, role_group, institution_id, diocese, 'institution_missing' AS reason FROM p WHERE inst_missing
UNION ALL
SELECT id, person_id, name, role_group, institution_id, diocese, 'diocese_missing' FROM p WHERE dioc_missing
"""

OFFICE_QUARANTINE_SQL = f"""
SELECT id, NOT (inst_missing OR dioc_missing) AS kept,
  list_sort(list_filter([CASE WHEN inst_missing THEN 'institution_missing' END,
                         CASE WHEN dioc_missing THEN 'diocese_missing' END], lambda x: x IS NOT NULL)) AS reasons
FROM ({OFFICE_PLACES_SQL})
"""

DROP_AMBIGUOUS_ROLES_SQL = """
WITH r AS (
  SELECT r.id, r.name, r.factgrid_id FROM wiag_roles r
  LEFT JOIN (SELECT item_id FROM wiag_url_external WHERE authority_id = 42) u ON u.item_id = r.id
)
SELECT id, name, factgrid_id FROM (SELECT *, count(*) OVER (PARTITION BY name) AS n FROM r) WHERE n = 1
"""

UNKNOWN_ROLE_REFERENCES_SQL = """
SELECT DISTINCT id, person_id, name, role_group FROM wiag_offices o
WHERE o.name IS NULL OR o.name NOT IN (SELECT name FROM wiag_roles WHERE name IS NOT NULL)
"""

SCOPE_FILTER_SQL = f"""
SELECT id, person_id, name, role_group_fq_id, institution_id, diocese_id FROM wiag_offices
WHERE role_group_fq_id IN ({", ".join(f"'{g}'" for g in profile.EXPORTED_GROUPS)})
  AND (name IS NULL OR name NOT IN ({", ".join("'" + n + "'" for n in profile.APPLICANT_ROLES + profile.ROLES_NEEDING_DIOCESE)}))
  AND (person_id IS NULL OR NOT starts_with(person_id, 'WIAG-Pers-EPISCGatz'))
"""

INSTITUTION_ROLE_LABEL_MATCH_SQL = f"""
SELECT DISTINCT o.id, replace(o.name, 'Domkanoniker', 'Domherr') || ' ' || o.institution AS search_label,
  c.fg_inst_role_id AS candidate
FROM wiag_offices o JOIN ({_G.INSTITUTION_ROLE_LABELS_SQL}) c
  ON c.inst_role = replace(o.name, 'Domkanoniker', 'Domherr') || ' ' || o.institution
WHERE o.name IS NOT NULL AND o.institution IS NOT NULL
"""

INSTITUTION_ROLE_PATTERN_MATCH_SQL = f"""
WITH o AS (
  SELECT id, name, diocese,
    CASE WHEN name IN ('Archidiakon', 'Koadjutor') THEN diocese
         ELSE ltrim(CASE WHEN starts_with(diocese, 'Bistum ') THEN substr(diocese, 8)
                         WHEN starts_with(diocese, 'Erzbistum ') THEN substr(diocese, 11)
                         WHEN starts_with(diocese, 'Patriarchat ') THEN substr(diocese, 13)
                         ELSE diocese END, ' ') END AS place
  FROM wiag_offices WHERE institution IS NULL AND name IS NOT NULL AND diocese IS NOT NULL
),
o2 AS (SELECT *, CASE WHEN name = 'Fürstbischof' AND place IN ('Passau', 'Straßburg') THEN 'Bischof' ELSE name END AS role FROM o),
c AS ({_G.INSTITUTION_ROLE_LABELS_SQL})
SELECT DISTINCT o2.id, o2.role, o2.place, c.fg_inst_role_id AS candidate FROM o2 JOIN c ON
  CASE WHEN o2.name = 'Erzbischof' AND o2.place = 'Salzburg' THEN c.fg_inst_role_id = 'Q172567'
       ELSE starts_with(c.inst_role, o2.role) AND contains(substr(c.inst_role, length(o2.role) + 1), o2.place) END
"""

RESOLVE_INSTITUTION_ROLES_SQL = f"""
WITH o AS (SELECT DISTINCT id, name, institution, diocese FROM wiag_offices),
lc AS (SELECT id, count(*) AS n, min(candidate) AS m FROM ({INSTITUTION_ROLE_LABEL_MATCH_SQL}) GROUP BY id),
pc AS (SELECT id, count(*) AS n, min(candidate) AS m FROM ({INSTITUTION_ROLE_PATTERN_MATCH_SQL}) GROUP BY id),
j AS (SELECT o.id, o.name, coalesce(lc.n, pc.n, 0) AS n, coalesce(lc.m, pc.m) AS m FROM o
      LEFT JOIN lc ON lc.id = o.id LEFT JOIN pc ON pc.id = o.id)
SELECT id,
  CASE WHEN name = 'Kardinal' THEN 'matched' WHEN n = 0 THEN 'not_found' WHEN n = 1 THEN 'matched' ELSE 'ambiguous' END AS status,
  CASE WHEN name = 'Kardinal' THEN 'Q254893' WHEN n = 1 THEN m END AS match_id,
  CASE WHEN name = 'Kardinal' THEN 0 ELSE n END AS candidates
FROM j
"""

NEW_INSTITUTIONS_SQL = f"""
SELECT NULL AS qid, min(institution) AS lde, NULL AS len, institution_id AS p471, NULL AS dde, NULL AS den,
  'Q153178' AS p131
FROM ({OFFICE_PLACES_SQL}) WHERE inst_missing AND institution_id IS NOT NULL GROUP BY institution_id
"""

_APPLICANTS = ", ".join("'" + n + "'" for n in profile.APPLICANT_ROLES)

_KEPT_ROLES_SQL = f"""
SELECT k.*, r.id AS role_id, r.factgrid_id AS role_fg_id
FROM (SELECT * FROM ({OFFICE_PLACES_SQL}) WHERE NOT inst_missing AND NOT dioc_missing) k
LEFT JOIN ({DROP_AMBIGUOUS_ROLES_SQL}) r ON r.name = k.name
"""

_GLOSSARY_SQL = """
SELECT de.object AS de, min(en.object) AS en FROM fg_triples de
JOIN fg_triples en ON en.subject = de.subject AND en.predicate = 'label' AND en.lang = 'en'
WHERE de.predicate = 'label' AND de.lang = 'de' GROUP BY de.object
"""

_ROLE_ROWS_SQL = f"""
SELECT DISTINCT name, role_id, role_group_fq_id FROM ({_KEPT_ROLES_SQL})
WHERE (name IS NULL OR name NOT IN ({_APPLICANTS})) AND role_fg_id IS NULL
  AND name IS NOT NULL AND role_id IS NOT NULL AND role_group_fq_id IS NOT NULL
"""

_INSTITUTION_ROLE_ROWS_SQL = f"""
SELECT DISTINCT k.name, k.institution, k.institution_id, k.role_id, k.role_fg_id, k.fg_institution_id
FROM ({_KEPT_ROLES_SQL}) k JOIN (SELECT * FROM ({RESOLVE_INSTITUTION_ROLES_SQL}) WHERE status = 'not_found') r ON r.id = k.id
WHERE k.role_fg_id IS NOT NULL AND k.factgrid IS NOT NULL AND k.name NOT IN ({_APPLICANTS}) AND k.institution IS NOT NULL AND k.institution_id IS NOT NULL
  AND k.role_id IS NOT NULL AND k.fg_institution_id IS NOT NULL
"""

TRANSLATE_LABELS_SQL = f"""
WITH w AS (
  SELECT DISTINCT 'role' AS context, name AS lde FROM ({_ROLE_ROWS_SQL})
  UNION SELECT 'institution_role', replace(name, 'Domkanoniker', 'Domherr') || ' ' || institution FROM ({_INSTITUTION_ROLE_ROWS_SQL})
)
SELECT w.context, w.lde, g.en AS len, g.en IS NULL AS pending FROM w LEFT JOIN ({_GLOSSARY_SQL}) g ON g.de = w.lde
"""

NEW_ROLES_SQL = f"""
SELECT NULL AS qid, r.name AS lde, g.en AS len, NULL AS dde, NULL AS den, 'Q37073' AS p2, 'Q153178' AS p131,
  r.role_id AS item_id, r.role_group_fq_id AS p3
FROM ({_ROLE_ROWS_SQL}) r LEFT JOIN ({_GLOSSARY_SQL}) g ON g.de = r.name
"""

NEW_INSTITUTION_ROLES_SQL = f"""
WITH r AS (SELECT *, replace(name, 'Domkanoniker', 'Domherr') || ' ' || institution AS lde FROM ({_INSTITUTION_ROLE_ROWS_SQL}))
SELECT NULL AS qid, r.lde, g.en AS len, NULL AS dde, NULL AS den, 'Q257052' AS p2, 'Q153178' AS p131,
  r.role_fg_id AS p3, r.fg_institution_id AS p267,
  '"off' || CAST(r.role_id AS VARCHAR) || '_gsn' || CAST(r.institution_id AS VARCHAR) || '"' AS p1100
FROM r LEFT JOIN ({_GLOSSARY_SQL}) g ON g.de = r.lde
"""


def _office_blocked_by_sql() -> str:
    from concordat.plans.dates import DATE_TEXT_PARSE_SQL
    return f"""
WITH p AS ({OFFICE_PLACES_SQL}),
roles AS ({DROP_AMBIGUOUS_ROLES_SQL}),
res AS ({RESOLVE_INSTITUTION_ROLES_SQL}),
d AS (SELECT text, error FROM ({DATE_TEXT_PARSE_SQL})),
j AS (
  SELECT p.id, p.person_id, p.name, p.factgrid, p.inst_missing, p.dioc_missing, r.factgrid_id AS role_fg_id,
    res.status, coalesce(db.error, de.error) AS date_error
  FROM p LEFT JOIN roles r ON r.name = p.name
  LEFT JOIN res ON res.id = p.id
  LEFT JOIN d db ON db.text = p.date_begin
  LEFT JOIN d de ON de.text = p.date_end
)
SELECT id, person_id,
  CASE WHEN inst_missing OR dioc_missing THEN 'place'
       WHEN name IN ({_APPLICANTS}) THEN 'scope'
       WHEN role_fg_id IS NULL THEN 'role'
       WHEN factgrid IS NULL THEN 'person'
       WHEN status <> 'matched' THEN 'institution_role:' || status
       WHEN date_error IS NOT NULL THEN 'date' END AS blocked_by
FROM j
"""


OFFICE_BLOCKED_BY_SQL = _office_blocked_by_sql()
