"""Entity resolution joins: offices matched to graph institutions, dioceses and institution roles.

The graph catalogues are small next to the office table, so each is measured and broadcast
(``bounded_broadcast``): the office table then streams through the lookups without a shuffle.
Matching work that depends only on an office's attributes is done once per distinct attribute
key, never once per office row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concordat import profile
from concordat.functions.text import strip_prefix
from concordat.operators.graph import lowest_item_key
from concordat.operators.shape import bounded_broadcast


def lookup(facts: DataFrame, dim: DataFrame, left_on: str, right_on: str, rows: int | None = None) -> DataFrame:
    """Left lookup of a dimension that holds each key at most once; never multiplies rows."""
    d = bounded_broadcast(dim, rows=rows)
    return facts.join(d, facts[left_on] == d[right_on], "left").drop(d[right_on])


def cascade_match(facts: DataFrame, catalogue: DataFrame, tiers: list[tuple[str, str, str]],
                  item_col: str, out: str = "match_id", tier_col: str = "tier",
                  catalogue_rows: int | None = None) -> DataFrame:
    """Fallback matching: the first tier with a hit wins; within it, the lowest item number.

    ``tiers``: (tier name, fact column, catalogue column). Null and '' keys never match.
    Unmatched rows stay with null ``out`` and ``tier_col``. Each tier's lookup has at most as
    many rows as the catalogue, so ``catalogue_rows`` (a measured count) decides the broadcasts.
    """
    result = facts
    picked: list[tuple[str, str]] = []
    for i, (name, fact_col, cat_col) in enumerate(tiers):
        key = F.col(cat_col)
        best = (
            catalogue.filter(key.isNotNull() & (key != ""))
            .groupBy(key.alias(f"__k{i}"))
            .agg(F.min(lowest_item_key(F.col(item_col))).alias("__b"))
            .select(f"__k{i}", F.col("__b.item").alias(f"__m{i}"))
        )
        result = result.join(bounded_broadcast(best, rows=catalogue_rows), F.col(fact_col) == F.col(f"__k{i}"),
                             "left").drop(f"__k{i}")
        picked.append((name, f"__m{i}"))
    match = F.coalesce(*[F.col(m) for _, m in picked])
    tier = None
    for name, m in picked:
        tier = F.when(F.col(m).isNotNull(), F.lit(name)) if tier is None else tier.when(F.col(m).isNotNull(), F.lit(name))
    return result.withColumn(out, match).withColumn(tier_col, tier).drop(*[m for _, m in picked])


def search_name(name: Column) -> Column:
    """Role name as searched and created: 'Domkanoniker' is called 'Domherr' in the graph."""
    return F.replace(name, F.lit("Domkanoniker"), F.lit("Domherr"))


def label_candidates(keys: DataFrame, catalogue: DataFrame, catalogue_rows: int | None = None) -> DataFrame:
    """Offices at an institution: catalogue labels equal to ``search name + ' ' + institution``.

    ``keys``: distinct (name, institution); ``catalogue``: (fg_inst_role_id, inst_role).
    → name, institution, search_label, candidate.
    """
    k = keys.filter(F.col("name").isNotNull() & F.col("institution").isNotNull()).withColumn(
        "search_label", F.concat(search_name(F.col("name")), F.lit(" "), F.col("institution"))
    )
    cat = bounded_broadcast(
        catalogue.select(F.col("inst_role").alias("search_label"), F.col("fg_inst_role_id").alias("candidate")),
        rows=catalogue_rows)
    return k.join(cat, "search_label").select("name", "institution", "search_label", "candidate").distinct()


def pattern_place(name: Column, diocese: Column) -> Column:
    """The diocese as searched: one leading 'Bistum ', 'Erzbistum ' or 'Patriarchat ' and then
    leading blanks removed, except for archdeacons and coadjutors."""
    stripped = F.ltrim(strip_prefix(diocese, profile.DIOCESE_PREFIXES))
    return F.when(name.isin(list(profile.ROLES_KEEPING_PREFIX)), diocese).otherwise(stripped)


def pattern_role(name: Column, place: Column) -> Column:
    """The role as searched: prince-bishops of some places are listed as bishops."""
    return F.when(
        (name == "Fürstbischof") & place.isin(list(profile.PRINCE_BISHOP_PLACES)), F.lit("Bischof")
    ).otherwise(name)


def label_prefixes(catalogue: DataFrame) -> DataFrame:
    """Every prefix of every catalogue label → candidate, role (the prefix), rest (what follows).

    One row per prefix length, a fixed factor of the catalogue; it turns "label starts with role"
    into an equi-join on ``role``.
    """
    label = F.col("inst_role")
    return catalogue.select(
        F.col("fg_inst_role_id").alias("candidate"), label,
        F.explode(F.sequence(F.lit(0), F.length(label))).alias("__n"),
    ).select(
        "candidate",
        F.substring(label, F.lit(1), F.col("__n")).alias("role"),
        F.substring(label, F.col("__n") + 1, F.lit(1 << 30)).alias("rest"),
    )


def pattern_candidates(keys: DataFrame, catalogue: DataFrame, prefixes: DataFrame | None = None,
                       prefix_rows: int | None = None) -> DataFrame:
    """Diocesan offices without institution: labels that start with the role and whose remainder
    contains the place, both literal and case-sensitive.

    ``keys``: distinct (name, diocese) of such offices. The theta condition "label starts with
    role" becomes an equi-join: every label is expanded into its prefixes (one row per prefix
    length, a fixed factor of the catalogue), so the join is on ``prefix = role`` and only the
    "contains" test remains a filter. An archbishop of Salzburg is the one fixed item, if the
    catalogue holds it. → name, diocese, role, place, candidate.
    """
    k = (
        keys.filter(F.col("name").isNotNull() & F.col("diocese").isNotNull())
        .withColumn("place", pattern_place(F.col("name"), F.col("diocese")))
        .withColumn("role", pattern_role(F.col("name"), F.col("place")))
    )
    if prefixes is None:
        prefixes = label_prefixes(catalogue)
    special_name, special_place, special_item = profile.SALZBURG_ARCHBISHOP
    is_special = (F.col("name") == special_name) & (F.col("place") == special_place)
    general = (
        k.filter(~is_special)
        .join(bounded_broadcast(prefixes, rows=prefix_rows), "role")
        .filter(F.instr(F.col("rest"), F.col("place")) > 0)
        .select("name", "diocese", "role", "place", "candidate")
    )
    # The fixed item is a candidate only if the catalogue holds it: one look-up, no join.
    in_catalogue = not catalogue.filter(F.col("fg_inst_role_id") == special_item).limit(1).isEmpty()
    special = (
        k.filter(is_special & F.lit(in_catalogue))
        .withColumn("candidate", F.lit(special_item))
        .select("name", "diocese", "role", "place", "candidate")
    )
    return general.unionByName(special).distinct()


def resolve_matches(keys: DataFrame, label: DataFrame, pattern: DataFrame) -> DataFrame:
    """Per office key (name, institution, diocese): matched (one candidate), not_found (none) or
    ambiguous (several). Cardinals are one fixed item with no search. Offices with an institution
    use the label candidates, others the pattern candidates.

    → name, institution, diocese, status, match_id, candidates.
    """
    lab = label.groupBy("name", "institution").agg(
        F.count(F.lit(1)).alias("__nl"), F.min("candidate").alias("__ml"))
    pat = pattern.groupBy("name", "diocese").agg(
        F.count(F.lit(1)).alias("__np"), F.min("candidate").alias("__mp"))
    j = (
        keys.join(lab, ["name", "institution"], "left")
        .join(pat, ["name", "diocese"], "left")
    )
    has_inst = F.col("institution").isNotNull()
    n = F.when(has_inst, F.coalesce(F.col("__nl"), F.lit(0))).otherwise(F.coalesce(F.col("__np"), F.lit(0)))
    m = F.when(has_inst, F.col("__ml")).otherwise(F.col("__mp"))
    cardinal = F.coalesce(F.col("name") == profile.CARDINAL_ROLE, F.lit(False))
    status = (
        F.when(cardinal, F.lit("matched"))
        .when(n == 0, F.lit("not_found"))
        .when(n == 1, F.lit("matched"))
        .otherwise(F.lit("ambiguous"))
    )
    match_id = F.when(cardinal, F.lit(profile.Q_CARDINAL)).when(n == 1, m)
    return j.select(
        "name", "institution", "diocese", status.alias("status"), match_id.alias("match_id"),
        F.when(cardinal, F.lit(0)).otherwise(n).cast("long").alias("candidates"),
    )
