"""tickvault: a Spark-native store and loader for exchange market data.

The library keeps an instrument catalog, OHLCV bars at 13 intervals and
dividends as Parquet tables, and loads them from landed provider feeds and
yearly zipped minute archives. Every operation is a DataFrame job:

* ``functions``  column expressions (exact money, status labels, price text)
* ``sources``    readers for stored tables, landed feeds and zip archives
* ``operators``  pure ``DataFrame -> DataFrame`` steps (normalize, validate,
                 merge, select, aggregate, resample)
* ``plans``      table-level jobs that read a data folder, compose operators
                 and write the stored tables
* ``streaming``  Structured Streaming loaders that keep the bars current
"""

__version__ = "0.1.0"
