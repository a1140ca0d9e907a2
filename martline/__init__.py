"""martline: multi-source ETL and incremental star-schema loading on Spark.

The package is a set of plain DataFrame-to-DataFrame operators plus two
pipelines composed from them:

* the retail load, which parses master data (user API pages, workbook rows,
  gender XML), denormalises and cleans landed transactions, appends unseen
  invoices to a fact table under an all-or-nothing commit, and rebuilds
  aggregate marts;
* the toll consolidation, which cuts fields out of three line-aligned members
  of each toll archive, zips them by line number and upper-cases the result.

Sub-packages: ``functions`` (column expressions), ``sources`` (readers),
``sinks`` (writers), ``operators`` (relational building blocks), ``plans``
(batch jobs) and ``streaming`` (Structured Streaming jobs).
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
