"""Tariff schedules and export statistics on Spark.

Package layers, from lowest to highest:

* ``functions``: column expressions for codes, labels, measures and periods.
* ``sources`` and ``sinks``: readers with explicit schemas, and writers.
* ``operators`` and ``analytics``: DataFrame transformations.
* ``stores``: persistent tables that are updated across runs.
* ``plans`` and ``streaming``: end-to-end jobs, called as ``job(spark, data_dir, **options)``.
"""

__version__ = "0.1.0"
