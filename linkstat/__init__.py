"""linkstat: registry cleaning, record linkage and coverage indicators on Spark.

The package turns two administrative registries -- a dimension of
municipalities and a fact table of health-care provider sites -- into
inhabitants-per-provider indicators and their statistical study.  Every
step is a DataFrame-to-DataFrame function so that Catalyst plans the
whole job and the work is spread over the cluster.

Sub-packages:

* ``functions`` -- Column expressions (name normalisation, number parsing,
  Jaccard distance, normal distribution helpers).
* ``sources`` -- readers for staged registries and raw delimited files,
  and table writers.
* ``operators`` -- reusable DataFrame operators: cleaning, quality checks,
  linkage, grouped statistics, exact distributed quantiles and ranks,
  models.
* ``plans`` -- the named jobs that compose the operators over a folder of
  registry tables.
* ``streaming`` -- Structured Streaming versions of the file ingest and of
  the regional indicator.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
