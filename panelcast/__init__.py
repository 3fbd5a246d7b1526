"""panelcast: prepare and forecast territory-by-month climate panels on Spark.

Subpackages:

- ``sources``: declared-schema readers and writers (Parquet tables, delivery
  CSV files, per-territory files, upsert tables).
- ``functions``: column expressions and small per-batch helpers.
- ``operators``: reusable DataFrame-to-DataFrame steps (reshape, joins,
  cleaning, windows, metrics, the distributed forecaster).
- ``plans``: the jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs over the series deliveries.
"""

__version__ = "0.1.0"

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers (pandas UDFs, mapInArrow steps)
# are shipped with the task by value, so executors do not need this package
# installed.
_cloudpickle.register_pickle_by_value(__import__(__name__))
