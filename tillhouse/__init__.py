"""Retail lakehouse jobs on Apache Spark.

The package turns landed order and customer records into raw (bronze), validated
(silver) and aggregated (gold) tables, and carries the catalogue, staff and REST
product analyses that sit beside that pipeline.  Every transformation is a
DataFrame-to-DataFrame function; reading and writing stay at the edges.

Layout:

* ``functions``  -- column expressions (lenient parsing, text cleaning).
* ``operators``  -- reusable DataFrame operators (quality rules, latest row per
  key, profiling, ranking, catalog table maintenance).
* ``sources``    -- readers and writers (Parquet tables, JSON Lines, CSV, REST
  pages).
* ``plans``      -- the business transformations of each layer.
* ``streaming``  -- incremental ingest and the triggered lakehouse refresh.
* ``jobs``       -- runnable jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
