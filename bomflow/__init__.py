"""bomflow: bill-of-materials analytics on Apache Spark.

The package reads product-structure (bill of materials) extracts, cleans and
deduplicates them, reports the latest extraction of each product scope, selects
and classifies the parts where a branch enters the OCI/IND disciplines, gives
each part the code of its nearest coded ancestor, and publishes the results to
ORC snapshots, an append-only history, catalog tables and search-index
documents.  Every job is a lazy DataFrame plan; nothing passes through the
driver.

Sub-packages:

* ``functions``  column expressions (time parsing, code validation, paths)
* ``sources``    catalog, Parquet and delimited-file readers
* ``operators``  table-level building blocks (dedupe, inheritance, graphs, ...)
* ``plans``      the end-to-end jobs and dashboard reports
* ``sinks``      snapshot, history, catalog and search-index writers
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
