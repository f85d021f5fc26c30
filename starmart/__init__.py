"""starmart: turn raw marketplace exports into a star-schema model on Spark.

Packages:

* ``starmart.functions`` - column expressions (labels, wall-clock parsing, money, geography, text).
* ``starmart.sources``   - typed readers for the seven raw sources (Parquet, CSV, zipped CSV)
  and the model store (atomic six-table writes, SQL views).
* ``starmart.operators`` - DataFrame-to-DataFrame building blocks: surrogate keys, dimensions,
  the sales fact, data-quality checks, profiling.
* ``starmart.plans``     - runnable jobs, one per report or build step, each a function of
  ``(spark, source_dir)`` returning a DataFrame.
* ``starmart.streaming`` - Structured Streaming jobs over the order and order-line exports.
"""

__version__ = "0.1.0"
