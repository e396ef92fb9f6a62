"""Campaign scoring, score validation and repeated-measures statistics on Spark.

The package is organised by what a module offers a data team:

* ``sources``   -- reading tables from a folder of Parquet files or a catalog
  database, declared schemas, CSV input and the positional table sinks.
* ``functions`` -- Column expressions (economics, change ratios, normal
  distribution) and small numeric helpers for coefficient-sized tables.
* ``operators`` -- DataFrame-to-DataFrame building blocks: lookups, exact and
  approximate quantiles, ranking, profiling, reshaping, descriptive
  statistics, linear and mixed models, batch inference.
* ``plans``     -- the end-to-end jobs: scoring runs, segment summaries, drift
  reports, and the reactor and cohort analyses.

Library code never creates a SparkSession or changes its settings; callers
pass DataFrames, paths or database names in and get DataFrames back.
"""

__all__ = ["sources", "functions", "operators", "plans"]
