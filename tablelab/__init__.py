"""tablelab: a Spark-native tabular preparation and modelling library.

Raw uploaded tables go in as Spark DataFrames; profiles, cleaned tables, chart
tables, fitted pipelines, evaluation tables and bookkeeping reports come out.
Every step is expressed with the DataFrame API, Spark SQL functions and MLlib so
the same code runs on a laptop and on a cluster.

Layout:

* ``tablelab.functions``  column expressions and distributed building blocks
  (exact quantiles, gapless ranking, seeded hashing).
* ``tablelab.sources``    table loading, upload parsing (CSV, workbooks,
  archives), hand-entered sheets and file sinks.
* ``tablelab.operators``  cleaning, profiling, chart tables, features, models,
  metrics, neighbours, clustering and record analytics.
* ``tablelab.plans``      end-to-end jobs over a folder of tables, each a
  function of ``(spark, data_dir)`` returning a DataFrame.
* ``tablelab.streaming``  Structured Streaming versions of the ingest and
  bookkeeping jobs.
"""

__version__ = "0.1.0"
