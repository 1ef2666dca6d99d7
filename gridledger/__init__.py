"""gridledger: energy-siting warehouse and analytics as Spark DataFrame jobs.

Layers:

* ``functions`` -- column expressions (date parsing, text keys, vocabularies,
  rule values, emissions factors).
* ``operators`` -- DataFrame-to-DataFrame building blocks (deduplication,
  place resolution, temporal joins, spatial joins, checks, reshaping).
* ``sources``   -- readers and writers (declared schemas, dated snapshots,
  versioned releases, stored web pages and outline documents).
* ``plans``     -- the jobs: source pipelines that build warehouse tables and
  marts, each a function of ``(spark, root)`` returning a DataFrame.
* ``streaming`` -- incremental maintenance of warehouse tables.
"""

__version__ = "0.1.0"
