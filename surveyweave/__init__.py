"""surveyweave: reconcile household-survey citations with a publisher's catalogue and link
survey modules into person rows, as Spark DataFrame jobs.

The package is organised by layer:

* ``functions``  column expressions (citation parsing, link parsing, year spans, folder names)
* ``sources``    readers and writers (CSV, JSON responses, file trees, archives, Stata/SAS)
* ``operators``  DataFrame -> DataFrame steps (catalogue, coverage, reconciliation, files,
                 modules, linking, codebook, reports)
* ``plans``      multi-step runs with stores (primary ingest, fallback ingest, exports)
* ``streaming``  incremental coverage maintained with Structured Streaming
* ``jobs``       one function of ``(spark, root)`` per named query over a folder of tables
"""

__version__ = "0.1.0"
