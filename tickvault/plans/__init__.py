"""Table-level jobs: each reads a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir, **parameters)``. ``data_dir`` holds one
``{table}.parquet`` dataset per table; jobs that change stored tables also
take a ``store`` folder to write to (a fresh folder under the session's
checkpoint folder when omitted).
"""
