"""A made-up snapshot of a few rows in which every office meets another gate."""

from pyspark.sql import DataFrame, SparkSession

from concordat.sources.snapshot import Snapshot

SCHEMAS = {
    "dpr_items": "id long, status string, deleted int",
    "dpr_persons": "id long, item_id long, wiag string, factgrid string, deleted int",
    "dpr_gsn": "id long, item_id long, nummer string, deleted int",
    "wiag_item": "id long, is_online int, date_changed timestamp",
    "wiag_item_corpus": "item_id long, corpus_id string, id_public string",
    "wiag_url_external": "item_id long, authority_id int, value string",
    "wiag_item_name_role": "item_id_name long, item_id_role long",
    "wiag_roles": "id long, name string, factgrid_id string",
    "wiag_persons": "id string, factgrid_id string, displayname string, biographical_dates string, date_of_birth string, date_of_death string, "
                    "gnd_id string, gsn string, wikidata_id string, wikipedia string",
    "wiag_offices": "id long, person_id string, factgrid string, name string, role_group string, role_group_en string, role_group_fq_id string, "
                    "institution string, institution_id long, diocese string, diocese_id string, date_begin string, date_end string, date_sort_key long, source string",
    "fg_triples": "subject string, predicate string, object string, lang string",
    "registry_responses": "requested_id string, body string, fetched_at timestamp",
}


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    columns = [c.split()[0] for c in SCHEMAS[name].split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])


def office(number: int, person: str, item: str | None, role: str, place: int, **more) -> dict:
    chapter = {10: "Domstift A", 11: "Domstift B", 12: "Domstift C"}[place]
    return {"id": number, "person_id": person, "factgrid": item, "name": role, "role_group": "Domkapitel", "role_group_en": "Chapter",
            "role_group_fq_id": "Q648226", "institution": chapter, "institution_id": place, **more}


OFFICES = [
    office(1, "W1", "Q1", "Domherr", 10, date_begin="1300", date_end="um 1310?"),
    office(2, "W2", "Q2", "Propst", 10, date_end="vor 1400"),
    office(3, "W3", None, "Propst", 11),
    office(4, "W4", "Q4", "Küster", 10),
    office(5, "W5", "Q5", "Vikariatsbewerber", 10),
    office(6, "W6", None, "Domdekan", 10),
    office(7, "W7", "Q8", "Propst", 12),
    office(8, "W6", None, "Domkanoniker", 10),
    office(9, "W1", "Q1", "Domherr", 10, date_begin="irgendwann"),
    office(40, "W4", "Q4", "Küster", 10) | {"role_group_fq_id": "Q648227"},  # one role in two groups
]
ROLES = [(1, "Domherr", "Q501"), (2, "Propst", "Q502"), (3, "Küster", None), (4, "Vikariatsbewerber", "Q504"), (5, "Domdekan", "Q505"), (6, "Domkanoniker", "Q506")]
TRIPLES = [
    ("Q100", "P471", "10", None), ("Q300", "P2", "Q257052", None), ("Q300", "label", "Domherr Domstift A", "de"),
    ("Q1", "P2", "Q7", None), ("Q1", "P601", "W1", None),
]


def small_snapshot(spark: SparkSession, **changed: list[dict]) -> Snapshot:
    """The snapshot, with the rows of any named table replaced; a table not needed here is empty."""
    persons = {o["person_id"]: o["factgrid"] for o in OFFICES}
    rows = {
        "wiag_offices": OFFICES + OFFICES[:1],  # repeated rows occur in exports
        "wiag_roles": [dict(zip(("id", "name", "factgrid_id"), r, strict=True)) for r in ROLES],
        "wiag_persons": [{"id": i, "factgrid_id": q, "displayname": f"Hans {i}"} for i, q in persons.items()],
        "fg_triples": [dict(zip(("subject", "predicate", "object", "lang"), t, strict=True)) for t in TRIPLES],
    } | changed
    return Snapshot(spark, "unused", {name: table(spark, name, rows.get(name, [])) for name in SCHEMAS})
