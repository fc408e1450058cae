"""Record reconciliation across a person register, a person and office database and a knowledge graph.

Every job is a chain of DataFrame operations: key audits, cross-source reconciliation joins,
entity resolution, ranked summaries, uncertain-date normalisation and change-set rendering.
The subpackages are:

* ``sources``   – snapshot tables, CSV exports, stored graph query results and lookup responses
* ``functions`` – column expressions (quoting, identifier checks, date parsing)
* ``operators`` – table-in, table-out building blocks
* ``plans``     – the synchronisation jobs and reports, one function per job
* ``streaming`` – incremental versions of the jobs whose input arrives as a stream
"""

__all__ = ["session", "profile"]
