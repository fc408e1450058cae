"""Reconciliation joins: where two systems disagree about a cross-reference, and what to change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordat import profile
from concordat.operators.shape import deny, with_group_size


def stale_values(truth: DataFrame, target: DataFrame, key: str, value: str,
                 ignore: tuple[str, ...] = ()) -> DataFrame:
    """Pairs joined on ``key`` whose ``value`` differs null-safely; the truth side wins.

    ``truth`` and ``target`` both carry ``key`` and ``value``; other columns are kept with the
    prefixes ``t_`` and ``r_``. A null key never matches and a null new value is never proposed.
    """
    t = truth.select([F.col(c).alias(f"t_{c}") for c in truth.columns])
    r = target.select([F.col(c).alias(f"r_{c}") for c in target.columns])
    if ignore:
        t = t.filter(deny(F.col(f"t_{key}"), ignore))
    joined = t.join(r, F.col(f"t_{key}") == F.col(f"r_{key}"))
    return joined.filter(F.col(f"t_{value}").isNotNull() & ~F.col(f"t_{value}").eqNullSafe(F.col(f"r_{value}")))


def one_way_links(wiag: DataFrame, links: DataFrame) -> DataFrame:
    """WIAG persons naming a graph item while no graph person holds their WIAG ID.

    ``wiag``: (id, factgrid_id); ``links``: (qid, value). → wiag_id, wiag_fg_id.
    """
    named = wiag.filter(F.col("factgrid_id").isNotNull()).select("id", "factgrid_id").distinct()
    held = links.select(F.col("value").alias("id"))
    return named.join(held, "id", "left_anti").select(
        F.col("id").alias("wiag_id"), F.col("factgrid_id").alias("wiag_fg_id")
    )


def classify_links(links: DataFrame, registry: DataFrame) -> DataFrame:
    """Each graph link (qid, value) checked against the lookup service's answer for its WIAG ID.

    ``registry``: requested_id, current_id, linked_id, status. Outcomes: ok (the service links
    back to this item, even when redirected), conflict (it links to another item), outdated (no
    link back, and the ID was superseded), missing_backlink (no link back, ID current),
    unresolved (no readable answer).
    """
    j = links.select("qid", F.col("value").alias("requested_id")).join(registry, "requested_id", "left")
    unresolved = F.col("status").isNull() | (F.col("status") == "unresolved")
    redirected = F.col("current_id") != F.col("requested_id")
    outcome = (
        F.when(unresolved, "unresolved")
        .when(F.col("linked_id") == F.col("qid"), "ok")
        .when(F.col("linked_id").isNotNull(), "conflict")
        .when(redirected, "outdated")
        .otherwise("missing_backlink")
    )
    return j.select(
        "qid", "requested_id", "current_id", "linked_id",
        F.when(~unresolved, redirected).alias("redirected"),
        outcome.alias("outcome"),
    )


def backlink_mismatch(links: DataFrame, wiag: DataFrame) -> DataFrame:
    """Graph items whose WIAG ID differs from the one WIAG stores for that item → qid, old, new."""
    w = wiag.select(F.col("factgrid_id").alias("qid"), F.col("id").alias("new"))
    return (
        links.select("qid", F.col("value").alias("old"))
        .join(w, "qid")
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select("qid", "old", "new")
        .distinct()
    )


def replacement_set(*changes: DataFrame) -> DataFrame:
    """Distinct union of (qid, old, new) replacements; ``ambiguous`` when one (qid, old) has two
    or more new values – those go to review, not to the edit file."""
    union = changes[0].select("qid", "old", "new")
    for c in changes[1:]:
        union = union.unionByName(c.select("qid", "old", "new"))
    distinct = union.distinct()
    sized = with_group_size(distinct, ["qid", "old"], "__n")
    return sized.select("qid", "old", "new", (F.col("__n") > 1).alias("ambiguous"))


def apply_replacements(links: DataFrame, replacements: DataFrame) -> DataFrame:
    """Links (qid, value) after removing each (qid, old) and adding each (qid, new); distinct."""
    removed = links.join(
        replacements.select("qid", F.col("old").alias("value")), ["qid", "value"], "left_anti"
    )
    added = replacements.select("qid", F.col("new").alias("value"))
    return removed.select("qid", "value").unionByName(added).distinct()


def backfill_links(links: DataFrame, wiag: DataFrame,
                   protected_prefix: str = profile.PROTECTED_ID_PREFIX) -> DataFrame:
    """Graph links for WIAG persons with no graph ID, sparing protected IDs → fg_id, wiag_id."""
    w = wiag.filter(
        F.col("factgrid_id").isNull() & ~F.coalesce(F.col("id").startswith(protected_prefix), F.lit(False))
    ).select(F.col("id").alias("value"))
    return links.join(w, "value").select(F.col("qid").alias("fg_id"), F.col("value").alias("wiag_id")).distinct()


def compare_sources(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full comparison of two tables on ``key`` with a ``side`` marker: left_only, right_only or both.

    Written as a left join plus an anti join rather than a full outer join, so that the adaptive
    skew handling can split a key held by very many rows. Null keys never match. Columns other than the key
    must not clash between the sides.
    """
    side = F.when(F.col("__found"), "both").otherwise("left_only")
    joined = left.join(right.withColumn("__found", F.lit(True)), key, "left").withColumn("side", side).drop("__found")
    rest = right.join(left.select(key), key, "left_anti").withColumn("side", F.lit("right_only"))
    return joined.unionByName(rest, allowMissingColumns=True)


def triage_links(compared: DataFrame, url_base: str = profile.GRAPH_ITEM_URL) -> DataFrame:
    """Compared register/graph links → orphan (graph only), fill (register has no graph ID),
    conflict (two different graph IDs, with a review link to each). Other rows are dropped."""
    outcome = (
        F.when(F.col("side") == "right_only", "orphan")
        .when((F.col("side") == "both") & F.col("register_fg").isNull(), "fill")
        .when((F.col("side") == "both") & (F.col("register_fg") != F.col("graph_fg")), "conflict")
    )
    conflict = F.col("outcome") == "conflict"
    return (
        compared.withColumn("outcome", outcome)
        .filter(F.col("outcome").isNotNull())
        .select(
            "gsn", "person_id", "register_fg", "graph_fg", "outcome",
            F.when(conflict, F.concat(F.lit(url_base), F.col("register_fg"))).alias("register_url"),
            F.when(conflict, F.concat(F.lit(url_base), F.col("graph_fg"))).alias("graph_url"),
        )
    )


def live_value_changes(register: DataFrame, graph: DataFrame) -> DataFrame:
    """Graph items whose GSN differs from a live register GSN of the linked person.

    ``register``: fg_id, person_id, gsn, is_deleted; ``graph``: item, gsn. → qid, new, old,
    old_is_live, where old_is_live marks an old value that is itself a live register GSN of the
    same item (two live GSNs on one item give A→B and B→A; both are held for review).
    """
    live = register.filter(F.col("is_deleted") == 0).select(F.col("fg_id").alias("qid"), F.col("gsn").alias("new"))
    g = graph.select(F.col("item").alias("qid"), F.col("gsn").alias("old"))
    changes = (
        live.filter(F.col("new").isNotNull())
        .join(g, "qid")
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .distinct()
    )
    live_pairs = live.select("qid", F.col("new").alias("old"), F.lit(True).alias("old_is_live")).distinct()
    return changes.join(live_pairs, ["qid", "old"], "left").select(
        "qid", "new", "old", F.coalesce(F.col("old_is_live"), F.lit(False)).alias("old_is_live")
    )
