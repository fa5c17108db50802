"""Runnable jobs over a data folder.

Each job takes ``(spark, data_dir)``: it reads the tables it needs from
``data_dir`` (``<name>.parquet`` each), runs one piece of the ingestion and
standardization work and returns its result as a DataFrame.  Jobs that write
do so into a fresh, self-contained table namespace (see
``Lakehouse.isolated``) and return what they wrote, read back.
"""
