"""skyledger: a Spark ledger of astronomical observing targets.

Targets dropped as files by observing programs are validated, deduplicated
and upserted into an identity and a metadata table, cross-matched with the
sky catalogue by identifiers and by position, given persistent sky ids,
assigned to telescope fields, screened against brightness limits and
bright-star masks, and exported nightly per site. Every step is a DataFrame
job: ``operators`` holds the building blocks, ``functions`` the column
expressions, ``sources`` the readers and writers, ``plans`` the composed
jobs and ready-to-run queries, and ``streaming`` the incremental ingest.
"""

__version__ = "0.1.0"
