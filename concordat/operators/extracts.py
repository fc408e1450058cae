"""Link extracts from the relational base tables of the register and the person database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordat import profile
from concordat.operators.shape import with_sequence


def _register_rows(items: DataFrame, persons: DataFrame, gsn: DataFrame, live_only: bool) -> DataFrame:
    """Person rows paired with GSN rows of the same online item.

    All three inputs join on the item ID, so each is shuffled once on that key and both joins
    run in the same partitioning.
    """
    item_filter = F.col("status") == "online"
    if live_only:
        item_filter = item_filter & (F.col("deleted") == 0)
    live_items = items.filter(item_filter).select(F.col("id").alias("item_id"))
    p = persons
    g = gsn
    if live_only:
        p = p.filter(F.col("deleted") == 0)
        g = g.filter(F.col("deleted") == 0)
    p = p.select(
        "item_id",
        F.col("id").alias("person_id"),
        F.col("factgrid").alias("fg_id"),
        "wiag",
    )
    g = g.select(
        "item_id",
        F.col("id").alias("gsn_table_id"),
        F.col("nummer").alias("gsn"),
        F.col("deleted").alias("is_deleted"),
    )
    return p.join(live_items, "item_id").join(g, "item_id")


def active_links(items: DataFrame, persons: DataFrame, gsn: DataFrame) -> DataFrame:
    """Live links: online, undeleted items, persons and GSNs → fg_id, person_id, gsn."""
    return _register_rows(items, persons, gsn, live_only=True).select("fg_id", "person_id", "gsn")


def links_with_deleted(items: DataFrame, persons: DataFrame, gsn: DataFrame) -> DataFrame:
    """Links of online items, deleted rows included, flagged by the GSN's own deletion flag."""
    return _register_rows(items, persons, gsn, live_only=False).select("fg_id", "person_id", "gsn", "is_deleted")


def earliest_link(items: DataFrame, persons: DataFrame, gsn: DataFrame) -> DataFrame:
    """Per WIAG ID stored in the register, the live row with the lowest GSN row ID.

    A true arg-min: ``min`` over a struct ordered by (GSN row ID, person ID), computed as a
    partial aggregation so a WIAG ID held by very many rows is reduced on the map side.
    """
    rows = _register_rows(items, persons, gsn, live_only=True).filter(
        F.col("wiag").isNotNull() & (F.col("wiag") != "")
    )
    best = rows.groupBy(F.col("wiag").alias("wiag_id")).agg(
        F.min(F.struct("gsn_table_id", "person_id", "gsn")).alias("b")
    )
    return best.select(
        "wiag_id",
        F.col("b.person_id").alias("person_id"),
        F.col("b.gsn_table_id").alias("gsn_table_id"),
        F.col("b.gsn").alias("gsn"),
    )


def preferred_id(item: DataFrame, item_corpus: DataFrame, url_external: DataFrame,
                 item_name_role: DataFrame, priority: tuple[str, ...] = profile.CORPUS_PRIORITY) -> DataFrame:
    """Public ID of each online person item with a GSN and an office, from the highest-priority corpus.

    A corpus is skipped when the item has no row in it, or has a row there with a null ID (that
    row's combinations fall through to the next corpus). So an ID of corpus k is used when every
    higher corpus is "open" for the item. Output: distinct (id, wiag_id, gsn), one row per public ID
    and GSN value (a null GSN value is kept).
    """
    corpora = item_corpus.filter(F.col("corpus_id").isin(list(priority))).select(
        F.col("item_id").alias("id"), "corpus_id", "id_public"
    )
    open_flags = []
    for name in priority:
        in_corpus = F.col("corpus_id") == name
        has_row = F.max(in_corpus.cast("int"))
        has_null = F.max((in_corpus & F.col("id_public").isNull()).cast("int"))
        open_flags.append(((has_row == 0) | (has_null == 1)).alias(f"open_{name}"))
    flags = corpora.groupBy("id").agg(*open_flags)

    keep = None
    for i, name in enumerate(priority):
        cond = F.col("corpus_id") == name
        for higher in priority[:i]:
            cond = cond & F.col(f"open_{higher}")
        keep = cond if keep is None else keep | cond
    public = (
        corpora.filter(F.col("id_public").isNotNull())
        .join(flags, "id")
        .filter(keep)
        .select("id", F.col("id_public").alias("wiag_id"))
    )

    online = item.filter(F.col("is_online") == 1).select("id")
    with_office = item_name_role.select(F.col("item_id_name").alias("id"))
    gsns = url_external.filter(F.col("authority_id") == profile.AUTHORITY_GSN).select(
        F.col("item_id").alias("id"), F.col("value").alias("gsn")
    )
    return (
        online.join(with_office, "id", "left_semi")
        .join(public, "id")
        .join(gsns, "id")
        .select("id", "wiag_id", "gsn")
        .distinct()
    )


def role_export_rows(roles: DataFrame, url_external: DataFrame) -> DataFrame:
    """Roles as the role export holds them: each role once per graph link row (authority 42).

    No column of the link is kept, so a role with k links appears k times, a role without once.
    """
    links = url_external.filter(F.col("authority_id") == profile.AUTHORITY_GRAPH).select(
        F.col("item_id").alias("id")
    )
    return roles.select("id", "name", "factgrid_id").join(links, "id", "left")


def role_catalog(roles: DataFrame, url_external: DataFrame) -> DataFrame:
    """The role export rows numbered (``seq``) in role ID order."""
    rows = role_export_rows(roles, url_external)
    return with_sequence(rows, [F.col("id").asc_nulls_last()]).select("id", "name", "factgrid_id", "seq")
