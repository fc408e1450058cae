"""Snapshot tables of the three systems, read by name from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGISTER_TABLES = ("dpr_items", "dpr_persons", "dpr_gsn")
WIAG_TABLES = (
    "wiag_item", "wiag_item_corpus", "wiag_url_external", "wiag_item_name_role",
    "wiag_roles", "wiag_persons", "wiag_offices",
)
GRAPH_TABLES = ("fg_triples",)
LOOKUP_TABLES = ("registry_responses",)
ALL_TABLES = REGISTER_TABLES + WIAG_TABLES + GRAPH_TABLES + LOOKUP_TABLES


# Tables that are also kept as the previous run read them, under their name with "_before".
TABLES_WITH_EARLIER_STATE = ("dpr_persons", "wiag_persons", "fg_triples")


class Snapshot:
    """Lazily opened tables of one snapshot folder (``<folder>/<name>.parquet``).

    Reading is lazy: a job that uses two columns of a table scans only those two, and its
    filters reach the Parquet reader. ``overrides`` replaces a table by a DataFrame, which is how
    projected snapshots (after proposed changes) are fed to a later job.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._tables: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._tables[name]

    def with_tables(self, **tables: DataFrame) -> "Snapshot":
        """A snapshot in which the named tables are replaced, the rest shared.

        Tables derived from the old ones are left behind, so they are built anew when needed.
        """
        merged = {name: df for name, df in self._tables.items() if not name.startswith("derived:")}
        merged.update(tables)
        return Snapshot(self.spark, self.folder, merged)

    def before(self) -> "Snapshot":
        """The snapshot that the previous run read."""
        return self.with_tables(**{name: self.table(f"{name}_before") for name in TABLES_WITH_EARLIER_STATE})

    def derived(self, name: str, build) -> DataFrame:
        """A table derived from this snapshot, built once and written as a reliable checkpoint.

        A job that uses an intermediate table in several places (the graph's person links, the
        classified lookup answers) then reads it from the shared folder instead of scanning and
        joining the inputs again for every use.
        """
        key = f"derived:{name}"
        if key not in self._tables:
            from concordat.session import shared_dir
            shared_dir(self.spark)
            self._tables[key] = build().checkpoint(eager=True)
        return self._tables[key]

    def built(self, name: str) -> DataFrame | None:
        """A derived table if it was built before."""
        return self._tables.get(f"derived:{name}")
